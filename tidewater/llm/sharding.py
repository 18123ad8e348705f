"""Shards of near equal size, cut by sampled splitters.

Records are ordered by a hash of their text, then by id. A sample of keys, drawn with a
chance in proportion to record size, gives quantiles at which the order is cut into many
small ranges. Ranges are then measured exactly; an overfull one, such as a text with very
many copies, is cut again by a denser sample of its own. Consecutive ranges make up the
shards. Equal texts share a shard unless their range had to be subdivided.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.session import pinned

#: Ranges that make up one shard, on average; a shard is off by about one range at most.
RANGES_PER_SHARD = 64

#: Expected number of sampled keys for each range.
KEYS_PER_RANGE = 16

LOWEST = -(2**63)


@dataclass(frozen=True)
class ShardPlan:
    """Where the order of (text hash, id) is cut into ranges, and the shard of each range."""

    hashes: np.ndarray
    ids: np.ndarray
    shards: np.ndarray
    first_slots: np.ndarray


def _range_of(hashes: np.ndarray, ids: np.ndarray):
    """A column function: how many cuts lie at or below a record's (text hash, id)."""

    @F.pandas_udf("int")
    def place(text_hash: pd.Series, doc_id: pd.Series) -> pd.Series:
        key, second = text_hash.to_numpy(), doc_id.to_numpy()
        low, high = np.searchsorted(hashes, key, "left"), np.searchsorted(hashes, key, "right")
        for value in np.unique(key[high > low]):
            rows = np.flatnonzero(key == value)
            a, b = low[rows[0]], high[rows[0]]
            low[rows] = a + np.searchsorted(ids[a:b], second[rows], "right")
        return pd.Series(low.astype(np.int32))

    return place(F.col("text_hash"), F.coalesce("doc_id", F.lit(LOWEST)))


def keyed_sizes(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32`` and ``text_hash`` of each row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )


def _sampled_cuts(rows: DataFrame, per_byte: float, every: float, by_id: bool) -> list[tuple[int, int]]:
    """Keys at the size quantiles of ``rows``: one for each ``every`` sampled keys."""
    chance = F.col("size") * F.lit(per_byte)
    draw = (F.xxhash64("doc_id", "text_hash", F.lit(by_id)).bitwiseAND(F.lit(2**52 - 1))) / F.lit(float(2**52))
    drawn = rows.where(draw < chance).select(
        "text_hash", F.coalesce("doc_id", F.lit(LOWEST)), F.greatest(chance, F.lit(1.0))
    )
    keys = sorted(map(tuple, drawn.collect()))
    steps = np.cumsum([weight for *_, weight in keys]) // every
    chosen = [keys[i] for i in np.flatnonzero(np.diff(steps, prepend=0))]
    return [(text_hash, doc_id if by_id else LOWEST) for text_hash, doc_id, _ in chosen]


def plan_shards(sizes: DataFrame, n_shards: int) -> ShardPlan:
    """Cut the records of :func:`keyed_sizes` into ``n_shards`` shards of near equal bytes."""
    total = sizes.agg(F.sum("size")).first()[0] or 1
    target = total / (n_shards * RANGES_PER_SHARD)
    cuts = set(_sampled_cuts(sizes, KEYS_PER_RANGE / target, KEYS_PER_RANGE, by_id=False))
    density = KEYS_PER_RANGE / target
    while True:
        ordered = sorted(cuts)
        hashes = np.array([c[0] for c in ordered], np.int64)
        ids = np.array([c[1] for c in ordered], np.int64)
        placed = sizes.withColumn("range", _range_of(hashes, ids))
        key = F.struct("text_hash", F.coalesce("doc_id", F.lit(LOWEST)))
        measured = placed.groupBy("range").agg(
            F.sum("size").alias("bytes"), F.count("*").alias("rows"), (F.min(key) < F.max(key)).alias("divisible")
        )
        ranges = measured.orderBy("range").collect()
        overfull = [r["range"] for r in ranges if r["bytes"] > 2 * target and r["divisible"]]
        extra = set()
        if overfull:
            extra = set(_sampled_cuts(placed.where(F.col("range").isin(overfull)), density, KEYS_PER_RANGE, by_id=True))
            density *= 2
        if not extra - cuts:
            break
        cuts |= extra
    count = len(ordered) + 1
    held, rows = np.zeros(count), np.zeros(count, np.int64)
    for r in ranges:
        held[r["range"]], rows[r["range"]] = r["bytes"], r["rows"]
    middle = np.cumsum(held) - held / 2
    shards = np.minimum((middle * n_shards / total).astype(np.int64), n_shards - 1)
    before = np.cumsum(rows) - rows
    first_slots = before - before[np.searchsorted(shards, shards, "left")]
    return ShardPlan(hashes, ids, shards, first_slots)


def assign_shards(documents: DataFrame, n_shards: int) -> DataFrame:
    """Shard and slot of each document.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns a row per
    row: ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``: shards have near equal
    sizes), ``shard`` from 0, ``slot`` (gapless from 0 in each shard) and ``grown_shard``,
    which is null under this law. A null text counts as empty, a null id as the lowest.
    """
    sizes = pinned(keyed_sizes(documents))
    plan = plan_shards(sizes, n_shards)
    lookup = pd.DataFrame(
        {"range": np.arange(len(plan.shards)), "shard": plan.shards, "first_slot": plan.first_slots}
    )
    shards = sizes.sparkSession.createDataFrame(lookup, "range int, shard int, first_slot long")
    inside = Window.partitionBy("range").orderBy("text_hash", "doc_id")
    return (
        sizes.withColumn("range", _range_of(plan.hashes, plan.ids))
        .withColumn("place", F.row_number().over(inside) - 1)
        .join(F.broadcast(shards), "range")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first_slot") + F.col("place")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )


def write_shards(documents: DataFrame, n_shards: int, path: str) -> None:
    """Range-partition whole records and write them as Parquet, one folder ``shard=N`` for each shard."""
    plan = plan_shards(pinned(keyed_sizes(documents)), n_shards)
    shards = F.array(*map(F.lit, plan.shards.tolist()))
    keyed = documents.withColumn("text_hash", F.xxhash64(F.coalesce("text", F.lit(""))))
    placed = keyed.withColumn("range", _range_of(plan.hashes, plan.ids)).drop("text_hash")
    placed = placed.withColumn("shard", F.element_at(shards, F.col("range") + 1))
    placed.repartition("range").drop("range").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` in 16 shards of near equal bytes."""
    return assign_shards(spark.read.parquet(f"{data_dir}/documents.parquet"), 16)
