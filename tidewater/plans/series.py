"""Jobs that look at a sensor's readings as one series over event time: silences, and levels by the minute."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.windows import window_start
from tidewater.operators.scan import Running, running
from tidewater.sources.tables import read_table


def _with_next(moments: DataFrame) -> DataFrame:
    """Each moment of a sensor with ``next_ts``, the one after it; a scan against the order, so no sensor needs a task of its own."""
    later = Running("next_ts", "min", "ts_ms", inclusive=False)
    return running(moments, [F.col("ts_ms").desc(), F.col("sensor_id")], [later], keys=["sensor_id"])


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    return outages(read_table(spark, data_dir, "water_readings"))


def outages(readings: DataFrame, longest_gap_ms: int = 60000) -> DataFrame:
    """Stretches longer than ``longest_gap_ms`` without a reading, of any level, between a sensor's readings or after its last.

    The feed ends with the latest event time of all sensors. An outage still open then has no ``next_ts``.
    """
    moments = _with_next(readings.select("sensor_id", "ts_ms").distinct())
    end = readings.agg(F.max("ts_ms")).scalar()
    silent = moments.withColumn("silent_ms", F.coalesce("next_ts", end) - F.col("ts_ms")).where(F.col("silent_ms") > longest_gap_ms)
    return silent.select("sensor_id", F.col("ts_ms").alias("last_ts"), "next_ts", "silent_ms")


def sensor_minute_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return regular_levels(read_table(spark, data_dir, "water_readings"))


def regular_levels(readings: DataFrame, size_ms: int = 60000, holds_ms: int = 300000) -> DataFrame:
    """Mean, least and greatest level per sensor and interval, each level weighted by how long it held in it.

    A level holds until the sensor's next reading, ``holds_ms`` at most. Of readings of one
    moment the last to arrive counts; those without a level don't.
    """
    latest = F.max_by("vc", F.struct("arrived_at", "reading_id")).alias("vc")
    levels = _with_next(readings.where("vc is not null").groupBy("sensor_id", "ts_ms").agg(latest))
    until = F.least(F.col("next_ts"), F.col("ts_ms") + holds_ms)
    starts = F.sequence(window_start(F.col("ts_ms"), size_ms), window_start(F.col("until") - 1, size_ms), F.lit(size_ms).cast("bigint"))
    pieces = levels.withColumn("until", until).select("*", F.explode(starts).alias("minute_start"))
    held = F.least(F.col("until"), F.col("minute_start") + size_ms) - F.greatest("ts_ms", "minute_start")
    return pieces.withColumn("held", held).groupBy("sensor_id", "minute_start").agg(
        F.sum("held").alias("held_ms"), (F.sum(F.col("vc") * F.col("held")) / F.sum("held")).alias("mean_vc"),
        F.min("vc").alias("min_vc"), F.max("vc").alias("max_vc"),
    )
