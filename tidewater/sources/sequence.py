"""Integer sequence sources: a bounded range and a rate-limited stream of it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def sequence_source(spark: SparkSession, first: int, last: int, template: str | None = None) -> DataFrame:
    """Integers ``first`` to ``last`` inclusive, spread over the cluster; optionally rendered.

    ``template`` is a ``format_string`` pattern such as ``"val:%d"``; the
    rendered text is in column ``value``, the number in ``n``.
    """
    numbers = spark.range(first, last + 1).withColumnRenamed("id", "n")
    if template is None:
        return numbers
    return numbers.withColumn("value", F.format_string(template, F.col("n")))


def sequence_stream(spark: SparkSession, count: int, rows_per_second: int = 1, template: str | None = None) -> DataFrame:
    """The first ``count`` integers as a rate-limited stream (``n`` from 0), optionally rendered."""
    rate = spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()
    numbers = rate.select(F.col("value").alias("n"), F.col("timestamp")).where(F.col("n") < count)
    if template is None:
        return numbers
    return numbers.withColumn("value", F.format_string(template, F.col("n")))
