"""Streaming sources: files landing in a folder, read incrementally with a declared schema.

The file source records which files each micro-batch consumed in the query's
checkpoint, so after a stop the next run resumes with the first unread file:
no line is lost or read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.tables import SCHEMAS


def landed_rows(
    spark: SparkSession, landing_dir: str, schema: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Parquet files landing in ``landing_dir`` as an unbounded stream (oldest files first)."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def landed_feed(spark: SparkSession, landing_dir: str, feed: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A recorded feed (``text_lines``, ``water_readings`` ...) landing as parquet files."""
    return landed_rows(spark, landing_dir, SCHEMAS[feed], max_files_per_trigger)


def landed_text(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text files landing in ``landing_dir``, one row per line (``value``)."""
    reader = spark.readStream.schema("value string")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(landing_dir)
