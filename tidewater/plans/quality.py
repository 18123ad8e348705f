"""Jobs that judge raw feeds: malformed rows go to a quarantine, redeliveries count once, delays are measured."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import try_count_messages, try_sensor_lines
from tidewater.functions.windows import window_start
from tidewater.operators.scan import smallest_covering
from tidewater.operators.watermark import on_time, with_max_seen
from tidewater.session import ensure_checkpoint_dir
from tidewater.sources.sinks import without_rejected
from tidewater.sources.tables import read_table


def _quarantine(spark: SparkSession, feed: str) -> str:
    return f"{ensure_checkpoint_dir(spark)}/quarantine-{feed}-{uuid.uuid4()}"


def sensor_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return delivery_report(read_table(spark, data_dir, "water_readings"))


def delivery_report(readings: DataFrame, percent: int = 99) -> DataFrame:
    """Per sensor, its readings and redeliveries, those without a level, and how far arrival trails event time.

    Rows equal in channel, sensor, time and level are deliveries of one reading, whose lag is
    that of the first. ``p99_lag_ms`` is the disorder to tolerate so that ``percent`` percent
    of the readings are in time.
    """
    unique = readings.groupBy("channel", "sensor_id", "ts_ms", "vc").agg(F.min("arrived_at").alias("first"), F.count("*").alias("n"))
    lags = unique.select("sensor_id", "vc", "n", (F.unix_millis("first") - F.col("ts_ms")).alias("lag"))
    report = lags.groupBy("sensor_id").agg(
        F.count("*").alias("readings"), F.sum(F.col("n") - 1).alias("redelivered"),
        F.count_if(F.col("vc").isNull()).alias("no_level"), F.max("lag").alias("max_lag_ms"),
    )
    chosen = smallest_covering(lags, "sensor_id", "lag", percent, "p99_lag_ms")
    return report.join(chosen, "sensor_id").select("sensor_id", "readings", "redelivered", "no_level", "p99_lag_ms", "max_lag_ms")


def sensor_level_peaks(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """The highest level per sensor and 10-second window, from raw lines.

    Malformed lines are written unchanged to the ``quarantine`` folder, by default a new one
    under the session's checkpoint folder.
    """
    return level_peaks(read_table(spark, data_dir, "sensor_lines"), quarantine or _quarantine(spark, "sensor-lines"))


def level_peaks(lines: DataFrame, quarantine: str, delay_ms: int = 10000, lateness_ms: int = 10000, size_ms: int = 10000) -> DataFrame:
    """Peaks per sensor and event-time window; a line counts until its window has been closed for ``lateness_ms``."""
    valid = without_rejected(try_sensor_lines(lines), F.col("id").isNotNull(), lines.columns, quarantine)
    timed = valid.select("line_id", "arrived_at", "id", "vc", (F.col("ts").cast("bigint") * 1000).alias("ts_ms"))
    seen = with_max_seen(timed, ["arrived_at", "line_id"], "ts_ms").withColumn("window_start", window_start(F.col("ts_ms"), size_ms))
    counted = seen.where(on_time(F.col("max_seen_ms"), F.col("window_start") + size_ms, delay_ms + lateness_ms))
    return counted.groupBy("id", "window_start").agg(F.max("vc").alias("max_vc"), F.count("*").alias("readings"))


def word_topic_totals(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Total frequency of each word in the published word counts.

    Malformed messages are written with partition and offset to the ``quarantine`` folder, by
    default a new one under the session's checkpoint folder.
    """
    return topic_totals(read_table(spark, data_dir, "wc_messages"), quarantine or _quarantine(spark, "wc-messages"))


def topic_totals(messages: DataFrame, quarantine: str) -> DataFrame:
    """Windows, frequency and span of time per word; messages of equal value count once, wherever in the topic they stand."""
    columns = ["kafka_partition", "kafka_offset", "value"]
    valid = without_rejected(try_count_messages(messages), F.col("word").isNotNull(), columns, quarantine)
    return valid.dropDuplicates(["value"]).groupBy("word").agg(
        F.count("*").alias("windows"), F.sum("frequency").alias("frequency"),
        F.min("timein").alias("first_timein"), F.max("timein").alias("last_timein"),
    )
