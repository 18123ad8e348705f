"""The keyed-time job: parse stamped lines, window them per key, divert late lines.

Arrival order is ``(arrived_at, line_id)``.  A line is late when, before it
arrived, the greatest time seen (any key) minus the delay had already reached
its window's end.  The report and the late side output partition the lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_keyed_time_lines
from tidewater.functions.windows import window_start
from tidewater.operators.watermark import first_max_reaching, record_highs, watermark, with_max_seen
from tidewater.sources.tables import read_table

ORDER = ["arrived_at", "line_id"]


def classify_keyed_lines(
    parsed: DataFrame, delay_ms: int = 60000, size_ms: int = 10000, stamped: str | None = None
) -> DataFrame:
    """Parsed lines (line_id, arrived_at, key, ts_ms) with their window and ``late`` flag.

    ``stamped`` names a column already holding each line's greatest earlier
    time (as a streamed replay records it); otherwise it is computed here.
    """
    if stamped is None:
        scanned = with_max_seen(parsed, ORDER, "ts_ms")
    else:
        scanned = parsed.withColumnRenamed(stamped, "max_seen_ms")
    start = window_start(F.col("ts_ms"), size_ms)
    late = F.col("max_seen_ms").isNotNull() & (F.col("max_seen_ms") - delay_ms >= start + size_ms)
    return scanned.withColumns({"window_start": start, "window_end": start + size_ms, "late": late})


def _classified(spark: SparkSession, data_dir: str, delay_ms: int, size_ms: int) -> DataFrame:
    lines = parse_keyed_time_lines(read_table(spark, data_dir, "keyed_time_lines"), keep=("line_id", "arrived_at"))
    return classify_keyed_lines(lines, delay_ms, size_ms)


def window_report(classed: DataFrame, delay_ms: int = 60000) -> DataFrame:
    """Per key and window of on-time lines: bounds, count, members in arrival order, firing watermark."""
    ordered = F.array_sort(F.collect_list(F.struct(*ORDER, "ts_ms")))
    windows = classed.where(~F.col("late")).groupBy("key", "window_start", "window_end").agg(
        F.count(F.lit(1)).alias("cnt"), F.transform(ordered, lambda x: x["ts_ms"]).alias("members")
    ).withColumn("reach", F.col("window_end") + delay_ms)
    fired = first_max_reaching(windows, "reach", record_highs(classed, "ts_ms", "max_seen_ms"), "fire_max")
    return fired.select(
        "key", "window_start", "window_end", "cnt", "members",
        watermark(F.col("fire_max"), delay_ms).alias("firing_watermark"),
    )


def late_lines(classed: DataFrame) -> DataFrame:
    """Side output: lines whose window had already closed when they arrived."""
    return classed.where(F.col("late")).select("line_id", "key", "ts_ms", "window_end")


def keyed_time_window_report(
    spark: SparkSession, data_dir: str, delay_ms: int = 60000, size_ms: int = 10000
) -> DataFrame:
    """Per key and 10 s window: bounds, count, members in arrival order and the firing watermark."""
    return window_report(_classified(spark, data_dir, delay_ms, size_ms), delay_ms)


def keyed_time_late_rows(spark: SparkSession, data_dir: str, delay_ms: int = 60000, size_ms: int = 10000) -> DataFrame:
    return late_lines(_classified(spark, data_dir, delay_ms, size_ms))
