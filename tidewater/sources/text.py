"""Text feeds: line tables with declared schemas and plain text files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.windows import epoch_ms
from tidewater.sources.tables import read_table


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-channel text feed with ``t_ms``, its arrival time in epoch milliseconds."""
    return read_table(spark, data_dir, "text_lines").withColumn("t_ms", epoch_ms(F.col("arrived_at")))


def read_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files, one row per line (``value``), the bounded file scan."""
    return spark.read.schema("value string").text(path)
