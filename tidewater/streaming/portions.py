"""Streams that keep tables of state and deliver results while they run.

A job is a function of one micro-batch: it gets the new rows of each input and the state that
the batch before it left, and returns rows to deliver and the state to keep. Everything is a
DataFrame, so a batch is planned and spread like any other job. Each batch writes folders of
its own number. A batch that is repeated after a failure reads the same rows and the same
earlier state and writes the same folders anew, so that nothing is lost or delivered twice.

A feed ends with a row in which every column is null, see :func:`end_feed`.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.session import remove_folder
from tidewater.streaming.jobs import CHECKPOINT_EVERY


@dataclass
class Portion:
    """The new rows of each input, the state tables and small values kept so far, and the inputs that have ended.

    ``delivered(name, schema)`` reads what earlier portions delivered to a sink.
    """

    rows: dict[str, DataFrame]
    tables: dict[str, DataFrame]
    values: dict[str, Any]
    ended: set[str]
    delivered: Callable[[str, str], DataFrame]


@dataclass
class Outcome:
    """Rows to deliver by the name of their sink, in partitions if asked for, and the state for the next portion."""

    deliver: dict[str, DataFrame]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    values: dict[str, Any] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()


def end_feed(spark: SparkSession, landing_dir: str, schema: str) -> None:
    """Land the row that ends a feed; nothing may land after it."""
    empty = spark.createDataFrame([], schema)
    last = spark.range(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in empty.schema))
    last.write.mode("append").parquet(landing_dir)


def run_portions(
    inputs: dict[str, DataFrame], step: Callable[[Portion], Outcome], tables: dict[str, str], sink_dir: str,
    checkpoint_dir: str, available_now: bool = False,
) -> StreamingQuery:
    """Start a stream that calls ``step`` with each micro-batch of all ``inputs`` together.

    ``tables`` gives the schema of each state table. What is delivered lands in
    ``sink_dir/<name>/batch_id=N``, state in ``sink_dir/_state/N``, where the two latest are
    kept. Rows that follow the end of their input fail the stream.
    """
    state_dir = f"{sink_dir}/_state"
    own: list[str] = []

    def advance(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = f"{state_dir}/{batch_id - 1}"
        if batch_id:
            kept = {name: spark.read.schema(schema).parquet(f"{before}/{name}") for name, schema in tables.items()}
            values = json.loads(spark.read.text(f"{before}/values").first()[0])
        else:
            kept = {name: spark.createDataFrame([], schema) for name, schema in tables.items()}
            values = {}

        def delivered(name: str, schema: str) -> DataFrame:
            if not batch_id:
                return spark.createDataFrame([], schema)
            earlier = spark.read.schema(f"{schema}, batch_id bigint").parquet(f"{sink_dir}/{name}")
            return earlier.where(F.col("batch_id") < batch_id).drop("batch_id")

        last = {name: reduce(lambda a, b: a & b, [F.col(name)[c].isNull() for c in df.columns]) for name, df in inputs.items()}
        is_last = reduce(lambda a, b: a | b, [(F.col("input") == name) & end for name, end in last.items()])
        present = batch.groupBy("input").agg(F.bool_or(is_last).alias("ends"), F.bool_or(~is_last).alias("goes_on")).collect()
        ended = set(values.pop("ended", []))
        if late := [row["input"] for row in present if row["goes_on"] and row["input"] in ended]:
            raise ValueError(f"rows after the end of {', '.join(late)}")
        ended |= {row["input"] for row in present if row["ends"]}
        rows = {name: batch.where((F.col("input") == name) & ~is_last).select(f"{name}.*") for name in inputs}
        outcome = step(Portion(rows, kept, values, ended, delivered))
        for name, df in outcome.deliver.items():
            df.write.mode("overwrite").partitionBy(*outcome.partition_by).parquet(f"{sink_dir}/{name}/batch_id={batch_id}")
        after = f"{state_dir}/{batch_id}"
        for name in tables:
            outcome.tables[name].write.mode("overwrite").parquet(f"{after}/{name}")
        text = json.dumps({**outcome.values, "ended": sorted(ended)})
        spark.range(1).select(F.lit(text).alias("value")).write.mode("overwrite").text(f"{after}/values")
        own.append(after)
        if len(own) > 2:
            remove_folder(spark, own.pop(0))

    packed = [df.select(F.lit(name).alias("input"), F.struct(*df.columns).alias(name)) for name, df in inputs.items()]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), packed)
    writer = merged.writeStream.foreachBatch(advance).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_EVERY)
    return writer.start()
