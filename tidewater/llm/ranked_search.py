"""Ranked full-text search over all documents, one query term at a time.

Every task indexes a portion of the documents in memory and runs all queries over it. A
query's terms are taken from the rarest on. A document gets an accumulator when a term first
finds it. Once the terms left can't lift a new document to the k-th best partial score, no
more accumulators are made; those that exist are still updated in full, so scores are exact.
The best documents of all tasks are then merged.

Scores are whole numbers. A term's weight is floor(1000 * ln((2N + 2) / (2 df + 1))), and a
document that holds it tf times adds weight * (10^9 tf div (1000 tf + 20 m)), where m is 50
plus 50 times the document's length over the mean length.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Characters of query texts that are searched for together, which bounds what each task holds of them.
QUERY_CHARS = 8_000_000

#: ASCII letters and digits and all bytes from 128 on make up terms; A-Z count as a-z, the rest separates.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))

#: Stands for a document without an id, which comes last among equal scores.
_NO_ID = np.iinfo(np.int64).max


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order."""
    return text.translate(_TERM_BYTES).split()


class Postings:
    """For a portion of documents, what each term adds to the score of each document that holds it."""

    def __init__(self, texts: list[bytes | None], weights: dict[bytes, int], n_documents: int, n_terms: int) -> None:
        held: dict[bytes, tuple[list[int], list[int]]] = {}
        lengths = np.zeros(len(texts), np.int64)
        for place, text in enumerate(texts):
            words = terms(text or b"")
            lengths[place] = len(words)
            for term, times in Counter(filter(weights.__contains__, words)).items():
                places, counts = held.setdefault(term, ([], []))
                places.append(place)
                counts.append(times)
        spread = 20 * (50 + 50 * lengths * n_documents // max(n_terms, 1))
        self.size = len(texts)
        self.gains: dict[bytes, tuple[np.ndarray, np.ndarray, int]] = {}
        for term, (places, counts) in held.items():
            at, times = np.array(places), np.array(counts, np.int64)
            gains = weights[term] * (1_000_000_000 * times // (1000 * times + spread[at]))
            self.gains[term] = at, gains, int(gains.max())

    def scores(self, query: list[bytes], k: int, least: int) -> np.ndarray:
        """Exact scores of all documents that can be among the ``k`` best with ``least`` or more; others may be too low.

        ``query`` holds its terms from the rarest on.
        """
        total = np.zeros(self.size, np.int64)
        postings = [self.gains[term] for term in query if term in self.gains]
        left = sum(bound for *_, bound in postings)
        growing = True
        for places, gains, bound in postings:
            if growing and left < least:
                growing = False
            elif growing and np.count_nonzero(total) >= k:
                growing = left >= np.partition(total, -k)[-k]
            if not growing:
                alive = total[places] > 0
                places, gains = places[alive], gains[alive]
            total[places] += gains
            left -= bound
        return total


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids, equal scores by id."""
    if len(scores) > k:
        near = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[near], ids[near]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def _statistics(documents: DataFrame, wanted: set[bytes]) -> tuple[int, int, dict[bytes, int]]:
    """Documents with a term, terms in all of them, and how many documents hold each wanted term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filled = total = 0
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                words = terms(text or b"")
                filled += bool(words)
                total += len(words)
                held.update(wanted.intersection(words))
        counts = [(None, filled), (b"", total), *held.items()]
        columns = pa.array([term for term, _ in counts], pa.binary()), pa.array([n for _, n in counts], pa.int64())
        yield pa.RecordBatch.from_arrays(list(columns), ["term", "n"])

    rows = documents.select("text").mapInArrow(count, "term binary, n bigint").groupBy("term").agg(F.sum("n").alias("n")).collect()
    counts = {None if row["term"] is None else bytes(row["term"]): row["n"] for row in rows}
    return counts.pop(None, 0), counts.pop(b"", 0), counts


def _searched(documents: DataFrame, queries: dict[int, set[bytes]], k: int) -> DataFrame:
    """The ``k`` best documents of each task for each query."""
    n_documents, n_terms, held = _statistics(documents, set().union(*queries.values()))
    weights = {term: math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for term, n in held.items()}
    ordered = {
        number: sorted((term for term in own if weights.get(term)), key=lambda term: (-weights[term], term))
        for number, own in queries.items()
    }
    shared = documents.sparkSession.sparkContext.broadcast((weights, ordered))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, ordered = shared.value
        best = {number: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for number in ordered}
        for batch in batches:
            ids = batch.column(0).fill_null(_NO_ID).to_numpy()
            postings = Postings(batch.column(1).cast(pa.large_binary()).to_pylist(), weights, n_documents, n_terms)
            for number, query in ordered.items():
                before, known = best[number]
                least = int(before[-1]) if len(before) == k else 1
                scores = postings.scores(query, k, least)
                hits = np.flatnonzero(scores >= least)
                if len(hits):
                    best[number] = _best(np.concatenate([before, scores[hits]]), np.concatenate([known, ids[hits]]), k)
        for number, (scores, ids) in best.items():
            columns = [pa.array(np.full(len(ids), number)), pa.array(ids, mask=ids == _NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, "query bigint, doc_id bigint, score bigint")


def search_documents(documents: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents with the highest scores for each query: ``item_id``, ``rank`` from 1, ``doc_id``, ``score``.

    ``documents`` has ``doc_id`` and ``text``, ``queries`` has ``item_id`` and ``text``; other
    columns are ignored. Equal scores are ranked by ``doc_id``, null last; documents with score
    0 are left out, so that a query without known terms gives no row. Queries that share an id,
    null too, count as one with the terms of all. Null texts hold no terms. Repeated rows of
    ``documents`` are ranked each. Whole texts count on both sides. Runs Spark work when called.
    """
    items = queries.select(F.col("item_id").cast("long").alias("item_id"), "text").where("text is not null")
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    portions = -(-characters // QUERY_CHARS)
    found = None
    for portion in range(portions):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(portions)) == portion).collect()
        wanted: dict[int | None, set[bytes]] = {}
        for row in rows:
            wanted.setdefault(row["item_id"], set()).update(terms(row["text"].encode()))
        ids = list(wanted)
        part = _searched(documents, dict(enumerate(wanted.values())), k) if ids else None
        if part is not None:
            names = documents.sparkSession.createDataFrame(list(enumerate(ids)), "query bigint, item_id bigint")
            part = part.join(F.broadcast(names), "query").select("item_id", "doc_id", "score")
            found = found.union(part) if found else part
    if found is None:
        return documents.sparkSession.createDataFrame([], "item_id bigint, rank int, doc_id bigint, score bigint")
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 best of all ``documents`` for each ``benchmark`` item."""
    documents, items = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return search_documents(documents, items)
