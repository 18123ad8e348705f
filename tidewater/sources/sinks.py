"""Sinks: rendered text files and message topics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def write_text(df: DataFrame, value: Column | str, path: str, mode: str = "errorifexists") -> None:
    """Write one text line per row (the ``value`` expression) as distributed files under ``path``."""
    col = F.col(value) if isinstance(value, str) else value
    df.select(col.cast("string").alias("value")).write.mode(mode).text(path)


def without_rejected(df: DataFrame, accepted: Column, columns: list[str], quarantine: str) -> DataFrame:
    """The rows of ``df`` that are ``accepted``; ``columns`` of all others are written to the ``quarantine`` folder."""
    ok = F.coalesce(accepted, F.lit(False))
    df.where(~ok).select(*columns).write.mode("append").parquet(quarantine)
    return df.where(ok)


def publish_to_topic(df: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish the ``value`` column as unkeyed messages to a topic (needs the Kafka connector)."""
    (
        df.select(F.col("value").cast("string").alias("value"))
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
