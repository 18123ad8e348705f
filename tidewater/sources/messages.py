"""Message topics: decoding Kafka-shaped records and reading a topic.

A topic read yields ``(partition, offset, value)`` with binary values; a
message is identified by ``(partition, offset)``, so redelivered copies of the
same message collapse to one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def decode_messages(records: DataFrame, partition: str = "partition", offset: str = "offset") -> DataFrame:
    """Values as strings, one row per ``(partition, offset)``."""
    decoded = records.select(
        F.col(partition).cast("int").alias("kafka_partition"),
        F.col(offset).cast("bigint").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
    )
    return decoded.dropDuplicates(["kafka_partition", "kafka_offset"])


def decode_message_stream(
    records: DataFrame,
    partition: str = "partition",
    offset: str = "offset",
    timestamp: str = "timestamp",
    redelivered_within: str | None = None,
) -> DataFrame:
    """Streaming form of ``decode_messages``: each ``(partition, offset)`` once across the stream.

    A source replaying a topic after a failure can deliver a message again.
    By default every key seen stays in the query's state, so a copy is dropped
    whenever it arrives (exact, but the state grows with the topic).  With
    ``redelivered_within`` (e.g. ``"1 hour"``) the state keeps keys only that
    long past the message timestamp's watermark, for feeds whose copies are
    known to arrive within that delay.
    """
    keys = ["kafka_partition", "kafka_offset"]
    decoded = records.select(
        F.col(partition).cast("int").alias("kafka_partition"),
        F.col(offset).cast("bigint").alias("kafka_offset"),
        F.col("value").cast("string").alias("value"),
        F.col(timestamp).alias("_message_time"),
    )
    if redelivered_within is None:
        return decoded.dropDuplicates(keys).drop("_message_time")
    bounded = decoded.withWatermark("_message_time", redelivered_within)
    return bounded.dropDuplicatesWithinWatermark(keys).drop("_message_time")


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """Batch read of a whole topic through the Kafka source (needs the connector on the classpath)."""
    records = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("endingOffsets", "latest")
        .load()
    )
    return decode_messages(records)


def stream_topic(
    spark: SparkSession, bootstrap_servers: str, topic: str, redelivered_within: str | None = None
) -> DataFrame:
    """Streaming read of a topic, decoded with each message once; offsets are tracked in the query's checkpoint."""
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .load()
    )
    return decode_message_stream(records, redelivered_within=redelivered_within)
