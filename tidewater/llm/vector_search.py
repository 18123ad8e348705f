"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are dealt into blocks of bounded size. A block keeps one list per dimension,
sorted by component. A query walks down all lists at once, from the end that favours it,
and scores every vector that turns up. What the lists hold at the present depth bounds the
score of all vectors not met yet; once that bound is below the query's k-th best score,
the block is done. The best of all blocks are then ranked for each query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Vectors and queries that one task compares, near enough.
BLOCK_ROWS = 4096

#: Entries first read from each list; every further reading doubles the depth.
FIRST_DEPTH = 8


class SortedLists:
    """The per-dimension lists of a block of vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.rising = np.argsort(self.vectors, axis=0, kind="stable")

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and scores of the k best vectors, ties to smaller ids; the query's own id is passed over."""
        n, dimensions = len(self.ids), np.arange(len(query))
        met = np.zeros(n, bool)
        rows = np.zeros(0, np.int64)
        scores = np.zeros(0, self.vectors.dtype)
        done, depth = 0, min(FIRST_DEPTH, n)
        falling = query > 0
        while done < n:
            met_now = np.zeros(n, bool)
            met_now[self.rising[done:depth][:, ~falling]] = True
            met_now[self.rising[n - depth : n - done][:, falling]] = True
            fresh = np.flatnonzero(met_now & ~met)
            met |= met_now
            fresh = fresh[self.ids[fresh] != query_id]
            rows = np.concatenate([rows, fresh])
            scores = np.concatenate([scores, self.vectors[fresh] @ query])
            keep = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[keep], scores[keep]
            at = np.where(falling, n - depth, depth - 1)
            bound = self.vectors[self.rising[at, dimensions], dimensions] @ query
            if len(rows) == k and scores[-1] > bound:
                break
            done, depth = depth, min(2 * depth, n)
        return self.ids[rows], scores


def _scaled(columns: list[pd.Series], scale: int) -> list[np.ndarray]:
    """floor(scale * x) of each component; all as doubles, which BLAS multiplies, if sums stay exact, else as integers."""
    whole = [np.floor(np.stack(column.to_numpy()).astype(np.float64) * scale) for column in columns]
    largest = np.prod([np.abs(part).max(initial=0) for part in whole])
    return whole if largest * whole[0].shape[1] < 2**52 else [part.astype(np.int64) for part in whole]


def _search(k: int, scale: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            candidates, asked = _scaled([vectors["embedding"], queries["embedding"]], scale)
            lists = SortedLists(vectors["vec_id"].to_numpy(), candidates)
            for query_id, query in zip(queries["vec_id"], asked, strict=True):
                ids, scores = lists.best(query_id, query, k)
                found["query_id"].append(np.full(len(ids), query_id))
                found["vec_id"].append(ids)
                found["score"].append(scores.astype(np.int64))
        return pd.DataFrame({name: np.concatenate([np.zeros(0, np.int64), *parts]) for name, parts in found.items()})

    return run


def nearest_by_inner_product(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, exactly.

    ``vectors`` has ``vec_id`` and ``embedding``, an array of numbers; rows where
    ``is_query`` holds are the queries, and all rows but those of the query's id are
    candidates. A component x counts as ``floor(scale * x)``. Returns ``query_id``, ``rank``
    from 1, ``vec_id`` and ``score``; ties go to the smaller vec_id, and a query with fewer
    candidates has fewer rows. Rows whose id or vector is null, and vectors that are empty
    or hold null or non-finite components, take no part. A repeated row counts once, and only
    vectors of one length are compared. Scores are exact while they fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (
        vectors.withColumn("asks", F.coalesce(is_query, F.lit(False)))
        .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>"), "asks")
        .where(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)) & (F.size("embedding") > 0))
        .distinct()
        .withColumn("size", F.size("embedding"))
    )
    total, asked = usable.agg(F.count("*"), F.count_if("asks")).first()
    n_blocks, n_query_blocks = -(-total // BLOCK_ROWS) or 1, -(-asked // BLOCK_ROWS) or 1
    spread = F.xxhash64("vec_id", "embedding")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = usable.withColumn("block", F.pmod(spread, F.lit(n_blocks)).cast("int")).withColumn(
        "query_block", every(n_query_blocks)
    )
    queries = (
        usable.where("asks")
        .withColumn("query_block", F.pmod(spread, F.lit(n_query_blocks)).cast("int"))
        .withColumn("block", every(n_blocks))
    )
    keys = ["size", "block", "query_block"]
    found = (
        candidates.groupBy(*keys)
        .cogroup(queries.groupBy(*keys))
        .applyInPandas(_search(k, scale), "query_id long, vec_id long, score long")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 5 best of all ``embeddings`` for each row whose vec_id is divisible by 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_by_inner_product(vectors, F.col("vec_id") % 50 == 0)
