"""Documents that contain test items: BM25 retrieval with block-max WAND, then an overlap check.

The test items form an inverted index. Each stretch of a document is a query against it. An
item's score is the BM25 weight of the distinct words it shares with the stretch, as a part
of the weight of all its own words. Words with little weight in every item are left out at
first, with a bound on what they could add; for the others, the highest weight within each
block of items bounds the score. Only blocks whose bound reaches the threshold are opened
and scored in full, so that every item above the threshold is found. A hit counts if runs of
words cover enough of the item's question and of its answer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.shingles import PUNCTUATION, run_hashes, text_blocks, word_hashes
from tidewater.llm.tables import written

#: Part of an item's own weight that a stretch has to reach.
THRESHOLD = 0.7

#: Part of the question's and of the answer's words that runs of RUN_WORDS common words cover.
OVERLAP = 0.5
RUN_WORDS = 5

#: Items indexed together, which bounds the index that each task holds; more items take further passes.
INDEX_ITEMS = 20_000
BLOCK_ITEMS = 4

#: What the words left out at first could add to a score, all together.
LEFT_OUT = 0.1

K1, B = 1.2, 0.75

_LEAK = "struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>"


@dataclass
class Item:
    item_id: int
    words: np.ndarray
    question_words: int


def _question_words(text: str, total: int) -> int:
    """Words before the last sentence, the answer; half of all if one of the two would be under RUN_WORDS."""
    ends = [m.end() for m in re.finditer(r"[.?!:]\s", text.rstrip())]
    count = len(_words(text[: ends[-1]])) if ends else 0
    return count if RUN_WORDS <= count <= total - RUN_WORDS else total // 2


def _words(text: str) -> np.ndarray:
    return word_hashes(np.frombuffer(text.encode(), np.uint8), np.zeros(1, np.int64), PUNCTUATION)[0]


def _spread(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges, and for each the number of its range."""
    lengths = ends - starts
    owner = np.repeat(np.arange(len(starts)), lengths)
    return np.arange(len(owner)) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths), owner


class ItemIndex:
    """Inverted index of some of all test items, with per-block maxima.

    ``n_items``, ``mean_words`` and ``held``, in how many items each word occurs, are those of
    all items, so that scores don't depend on which items share an index.
    """

    def __init__(self, items: list[Item], n_items: int, mean_words: float, held: dict[int, int]) -> None:
        self.items = items
        sizes = np.array([len(item.words) for item in items])
        self.step = int(sizes.max())
        pairs = [np.unique(item.words, return_counts=True) for item in items]
        words = np.concatenate([own for own, _ in pairs])
        counts = np.concatenate([n for _, n in pairs])
        owners = np.repeat(np.arange(len(items)), [len(own) for own, _ in pairs])
        self.words, term = np.unique(words, return_inverse=True)
        shared = np.bincount(term)
        everywhere = np.array([held[word] for word in self.words.view(np.int64).tolist()])
        rarity = np.log1p((n_items - everywhere + 0.5) / (everywhere + 0.5))
        weight = rarity[term] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * sizes[owners] / mean_words))
        weight /= np.bincount(owners, weight)[owners]
        order = np.lexsort((owners, term))
        self.owners, self.weights = owners[order], weight[order]
        self.edges = np.concatenate([[0], np.cumsum(shared)])
        highest = np.maximum.reduceat(self.weights, self.edges[:-1])
        low = np.argsort(highest)
        left_out = np.zeros(len(self.words), bool)
        left_out[low[np.cumsum(highest[low]) <= LEFT_OUT]] = True
        block = self.owners // BLOCK_ITEMS
        self.n_blocks = -(-len(items) // BLOCK_ITEMS)
        key, place = np.unique(np.repeat(np.arange(len(shared)), shared) * self.n_blocks + block, return_inverse=True)
        self.block_weights = np.zeros(len(key))
        np.maximum.at(self.block_weights, place, self.weights)
        self.blocks = key % self.n_blocks
        self.block_edges = np.searchsorted(key, np.arange(len(shared) + 1) * self.n_blocks)
        self.block_ends = np.where(left_out, self.block_edges[:-1], self.block_edges[1:])
        # Most words are in no item; a small table by leading bits of the hash tells so at once.
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.words[~left_out] >> np.uint64(44)] = True

    def terms(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the words that items have, and their numbers in the index."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = np.flatnonzero(self.words[at] == words)
        return known, at[known]

    def open_blocks(self, words: np.ndarray, part: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of neighbouring parts and blocks of items whose bound reaches the threshold."""
        some = np.flatnonzero(self.maybe[words >> np.uint64(44)])
        known, term = self.terms(words[some])
        place, term = np.divmod(np.unique(part[some[known]] * len(self.words) + term), len(self.words))
        at, owner = _spread(self.block_edges[term], self.block_ends[term])
        cell = place[owner] * self.n_blocks + self.blocks[at]
        bound = np.bincount(cell, self.block_weights[at], (n_parts + 1) * self.n_blocks).reshape(-1, self.n_blocks)
        return np.nonzero(bound[:-1] + bound[1:] >= THRESHOLD - LEFT_OUT - 1e-9)

    def scores(self, words: np.ndarray, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Items of the given blocks that reach the threshold for these words, and their scores."""
        _, term = self.terms(np.unique(words))
        at, _ = _spread(self.edges[term], self.edges[term + 1])
        at = at[np.isin(self.owners[at] // BLOCK_ITEMS, blocks)]
        total = np.bincount(self.owners[at], self.weights[at], len(self.items))
        found = np.flatnonzero(total >= THRESHOLD)
        return found, total[found]

    def overlaps(self, item: Item, runs: np.ndarray) -> tuple[float, float]:
        """Parts of the item's question and answer that lie in runs of words among ``runs``."""
        own = run_hashes(item.words, RUN_WORDS)
        covered = np.zeros(len(item.words), bool)
        hits = np.flatnonzero(np.isin(own, runs))
        for k in range(min(RUN_WORDS, len(item.words))):
            covered[hits + k] = True
        return float(covered[: item.question_words].mean()), float(covered[item.question_words :].mean())

    def leaks(self, words: np.ndarray, edges: np.ndarray) -> dict[int, dict[int, tuple[float, float, float]]]:
        """For texts that lie between ``edges`` in ``words``: text, item, its score and overlaps."""
        sizes = np.diff(edges)
        parts = -(-sizes // self.step)
        first = np.cumsum(parts) - parts
        place, text = _spread(edges[:-1], edges[1:])
        part = first[text] + (place - edges[text]) // self.step
        owner = np.repeat(np.arange(len(sizes)), parts)
        found: dict[int, dict[int, tuple[float, float, float]]] = {}
        windows, blocks = self.open_blocks(words, part, len(owner))
        cuts = np.flatnonzero(np.diff(windows, prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            text = int(owner[windows[a]])
            start = edges[text] + (windows[a] - first[text]) * self.step
            window = words[start : min(start + 2 * self.step, edges[text + 1])]
            hits, scores = self.scores(window, blocks[a:b])
            runs = run_hashes(window, RUN_WORDS) if len(hits) else window
            for hit, score in zip(hits.tolist(), scores.tolist(), strict=True):
                overlap = self.overlaps(self.items[hit], runs)
                if min(overlap) >= OVERLAP:
                    best = found.setdefault(text, {})
                    best[hit] = max(best.get(hit, (0.0, 0.0, 0.0)), (score, *overlap))
        return found


def _word_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each item with RUN_WORDS words or more its portion, number of words, and distinct words as hashes."""
    for batch in batches:
        rows = [(portion, _words(text)) for portion, text in zip(*(c.to_pylist() for c in batch.columns), strict=True)]
        rows = [(portion, len(words), np.unique(words).view(np.int64)) for portion, words in rows if len(words) >= RUN_WORDS]
        types = {"portion": pa.int64(), "size": pa.int64(), "words": pa.list_(pa.int64())}
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], list(types))


def _searched(documents: DataFrame, index: ItemIndex, kept: list[str]) -> DataFrame:
    held = documents.sparkSession.sparkContext.broadcast(index)
    leak = pa.struct([("item_id", pa.int64()), *((n, pa.float64()) for n in ("score", "question_overlap", "answer_overlap"))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = held.value
        for batch in batches:
            leaks: list[list[dict]] = [[] for _ in range(len(batch))]
            for row, data, offsets in text_blocks(batch.column(batch.schema.get_field_index("text"))):
                words, starts = word_hashes(data, offsets[:-1], PUNCTUATION)
                for text, items in index.leaks(words, np.searchsorted(starts, offsets)).items():
                    leaks[row + text] = [
                        dict(zip(leak.names, (index.items[i].item_id, *values), strict=True)) for i, values in sorted(items.items())
                    ]
            columns = [batch.column(batch.schema.get_field_index(name)) for name in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(leaks, pa.list_(leak))], [*kept, "leaks"])

    fields = [f"`{name}` {documents.schema[name].dataType.simpleString()}" for name in kept]
    return documents.mapInArrow(run, ", ".join([*fields, f"leaks array<{_LEAK}>"]))


def mark_leaks(documents: DataFrame, items: DataFrame, kept: list[str] | None = None) -> DataFrame:
    """``documents`` with ``leaks``: the test items that each whole text contains.

    ``documents`` has ``text``; of its columns, those in ``kept`` stay (all by default), and one
    named ``leaks`` is replaced. ``items`` has ``item_id`` and ``text``. A leak holds
    ``item_id``, ``score`` (at least THRESHOLD), ``question_overlap`` and ``answer_overlap`` (at
    least OVERLAP). Words are compared without ASCII punctuation and case. Items with a null
    id or under RUN_WORDS words match nothing; null texts hold nothing. A repeated item
    counts once.
    """
    kept = [name for name in kept or documents.columns if name.lower() != "leaks"]
    known = items.select(F.col("item_id").cast("long"), "text").where("item_id is not null and text is not null").distinct()
    slices = -(-known.count() // INDEX_ITEMS)
    known = known.withColumn("portion", F.pmod(F.xxhash64("item_id", "text"), F.lit(slices or 1)))
    sets = known.select("portion", "text").mapInArrow(_word_sets, "portion bigint, size bigint, words array<bigint>")
    n_items, mean_words = sets.agg(F.count("*"), F.avg("size")).first()
    held = sets.select(F.explode("words").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    marked = documents.select(*dict.fromkeys([*kept, "text"]))
    found = None
    for portion in range(slices):
        rows = known.where(F.col("portion") == portion).orderBy("item_id", "text").collect()
        chosen = [(r["item_id"], r["text"], _words(r["text"])) for r in rows]
        chosen = [Item(i, words, _question_words(text, len(words))) for i, text, words in chosen if len(words) >= RUN_WORDS]
        if chosen:
            own = sets.where(F.col("portion") == portion).select(F.explode("words").alias("word")).distinct()
            index = ItemIndex(chosen, n_items, mean_words, {word: n for word, n in own.join(held, "word").collect()})
            # Written in between, so that no task holds two indexes at once.
            before = written(found).withColumnRenamed("leaks", "earlier leaks") if found else marked
            found = _searched(before, index, before.columns)
            if "earlier leaks" in found.columns:
                found = found.withColumn("leaks", F.concat("earlier leaks", "leaks")).drop("earlier leaks")
    if found is None:
        return documents.select(*kept).withColumn("leaks", F.array().cast(f"array<{_LEAK}>"))
    return found.select(*kept, "leaks")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it contains, over all ``documents``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    marked = mark_leaks(documents, spark.read.parquet(f"{data_dir}/benchmark.parquet"), kept=["doc_id"])
    return marked.select("doc_id", F.inline("leaks"))
