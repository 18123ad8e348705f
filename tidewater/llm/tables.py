"""Tables in between the steps of an operator: written to shared storage, or filtered by a small bitmap."""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.session import ensure_checkpoint_dir

#: Bits of the bitmap that stands for a set of ids, a multiple of the 32768 in each of Spark's bitmaps.
BITMAP_BITS = 1 << 26


#: Rows of a table of hashes up to which it is sent to all tasks.
BROADCAST_HASHES = 2_000_000

#: Size of the batches in which documents go to Python, and the setting for it.
BATCH_BYTES = "4m"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def send_small_batches(spark: SparkSession) -> None:
    """Let documents go to Python by a few MB at a time, unless the session has a size of its own.

    Texts are long, so that Spark's usual batches take many times as much, in the executor and
    in each of its Python workers, which keep that memory between tasks. The setting stays, as
    an operator's result is computed after the operator has returned.
    """
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def new_folder(spark: SparkSession) -> str:
    """A path under the session's checkpoint folder that nothing else uses."""
    return f"{ensure_checkpoint_dir(spark)}/table-{uuid.uuid4()}"


def written(table: DataFrame, folder: str | None = None) -> DataFrame:
    """``table`` written as Parquet under the session's checkpoint folder and read back.

    Takes a fraction of the space of a checkpoint and cuts the lineage alike. The files stay
    until that folder is cleared, or the caller removes the ``folder`` that it named.
    """
    path = folder or new_folder(table.sparkSession)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def for_join(hashes: DataFrame) -> DataFrame:
    """A written one-column table of hashes, to be broadcast if it is small; a larger one meets its partner in a shuffle."""
    return F.broadcast(hashes) if hashes.count() <= BROADCAST_HASHES else hashes


def bit_of(value: Column) -> Column:
    """The place of a value in :func:`bitmap`, from 1 on."""
    return F.pmod(F.xxhash64(value), F.lit(BITMAP_BITS)) + 1


def bitmap(wanted: DataFrame) -> Broadcast:
    """The values in the one column of ``wanted`` as a bitmap of fixed size, for :func:`is_set`."""
    column = F.col(wanted.columns[0])
    parts = (
        wanted.groupBy(F.bitmap_bucket_number(bit_of(column)).alias("bucket"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit_of(column))).alias("bits"))
        .collect()
    )
    bits = np.zeros((BITMAP_BITS // 32768, 4096), np.uint8)
    for part in parts:
        bits[part["bucket"] - 1] = np.frombuffer(part["bits"], np.uint8)
    return wanted.sparkSession.sparkContext.broadcast(bits.reshape(-1))


def is_set(bits: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Whether the bitmap has these places of :func:`bit_of`."""
    places = places - 1
    return bits[places >> 3] >> (places & 7).astype(np.uint8) & 1 > 0


def possibly_among(value: Column, wanted: DataFrame) -> Column:
    """Whether a value may be in the one column of ``wanted``: true for all that are, and for few others.

    Keeps rows that a join would drop from being shuffled for it.
    """
    held = bitmap(wanted)

    @F.pandas_udf("boolean")
    def present(bit: pd.Series) -> pd.Series:
        return pd.Series(is_set(held.value, bit.to_numpy()))

    return present(bit_of(value))
