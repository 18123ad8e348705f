"""Jobs over a recorded copy of a message topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.sources.messages import decode_messages
from tidewater.sources.tables import read_table


def kafka_source_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic's values as strings, each message (partition, offset) once."""
    copy = read_table(spark, data_dir, "wc_messages")
    return decode_messages(copy, partition="kafka_partition", offset="kafka_offset")
