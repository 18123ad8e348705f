"""Jobs over the typed water-level readings.

Arrival order is ``(arrived_at, reading_id)``.  Event time is ``ts_ms``;
processing time is ``arrived_at``.  Watermarks, lateness and running sums are
replayed along arrival order with the ordered-scan operator, so a sensor that
holds a large share of the feed never lands in a single task.

Each job comes in two forms: a function of a readings DataFrame (any source
with the ``water_readings`` columns it uses), and a function of
``(spark, data_dir)`` that reads the recorded feed, narrowed to those columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions import columns as fc
from tidewater.functions.windows import format_ms, window_start
from tidewater.operators.scan import Running, running
from tidewater.operators.watermark import (
    first_max_reaching,
    lateness_class,
    on_time,
    record_highs,
    watermark,
    with_max_seen,
)
from tidewater.session import scan_buckets
from tidewater.sources.tables import read_table

ARRIVAL_ORDER = ["arrived_at", "reading_id"]
READING_COLUMNS = ["reading_id", "channel", "sensor_id", "ts_ms", "vc", "arrived_at"]


def readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The readings feed, narrowed to ``columns`` when given.

    Jobs that scan along arrival order narrow first: the scan pins its input
    with a checkpoint, which Catalyst's column pruning cannot see through.
    """
    df = read_table(spark, data_dir, "water_readings")
    return df.select(*columns) if columns else df


def _ordered_members(value: str, order: list[str]) -> Column:
    """The ``value`` field of the group's rows, in ``order``."""
    ordered = F.array_sort(F.collect_list(F.struct(*order, value)))
    return F.transform(ordered, lambda x: x[value])


# ---------------------------------------------------------------- watermark and lateness


def watermark_on_arrival(df: DataFrame, delay_ms: int = 3000) -> DataFrame:
    """Per reading, the greatest earlier event time and the watermark in force on its arrival."""
    scanned = with_max_seen(df, ARRIVAL_ORDER, "ts_ms")
    return scanned.select(
        "reading_id", "ts_ms", "max_seen_ms", watermark(F.col("max_seen_ms"), delay_ms).alias("watermark_ms")
    )


def top_levels_per_window(
    df: DataFrame, delay_ms: int = 3000, n: int = 3, size_ms: int = 10000, slide_ms: int = 5000
) -> DataFrame:
    """The ``n`` most frequent water levels per sliding event-time window (ties: smaller level).

    A reading counts in a window only if the window was still open when it
    arrived.  Counts per window and level are a partial aggregate; the rank
    runs on the small count table with a per-window top-n limit.
    """
    scanned = with_max_seen(df, ARRIVAL_ORDER, "ts_ms").where(F.col("vc").isNotNull())
    latest_start = window_start(F.col("ts_ms"), slide_ms)
    ends = F.array(*[latest_start - i * slide_ms + size_ms for i in range(size_ms // slide_ms)])
    counted = (
        scanned.withColumn("window_end", F.explode(ends))
        .where(on_time(F.col("max_seen_ms"), F.col("window_end"), delay_ms))
        .groupBy("window_end", "vc")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    rank = F.row_number().over(Window.partitionBy("window_end").orderBy(F.desc("cnt"), F.asc("vc")))
    return counted.withColumn("rank", rank).where(F.col("rank") <= n).select(
        "window_end", F.col("rank").cast("int").alias("rank"), "vc", "cnt"
    )


def late_firings(
    df: DataFrame, delay_ms: int = 10000, lateness_ms: int = 10000, size_ms: int = 10000, stamped: str | None = None
) -> DataFrame:
    """Event-time windows per sensor that fire on time, then refire for every accepted late reading.

    Firing 0 lists the on-time members; firing k lists them plus the first k
    accepted late readings, all in arrival order.  Dropped readings never show.
    ``stamped`` names a column that already holds each reading's greatest
    earlier event time (as a streamed replay records it); otherwise it is
    computed here.
    """
    if stamped is None:
        scanned = with_max_seen(df, ARRIVAL_ORDER, "ts_ms")
    else:
        scanned = df.withColumnRenamed(stamped, "max_seen_ms")
    classed = scanned.withColumn("window_start", window_start(F.col("ts_ms"), size_ms)).withColumn(
        "status", lateness_class(F.col("max_seen_ms"), F.col("window_start") + size_ms, delay_ms, lateness_ms)
    )
    keys = ["sensor_id", "window_start"]
    on = classed.where(F.col("status") == "on_time").groupBy(*keys).agg(
        _ordered_members("ts_ms", ARRIVAL_ORDER).alias("on_time")
    )
    late = classed.where(F.col("status") == "late").groupBy(*keys).agg(
        _ordered_members("ts_ms", ARRIVAL_ORDER).alias("late")
    )
    first_firing = on.select(*keys, F.lit(0).alias("firing_no"), F.col("on_time").alias("members"))
    refirings = (
        late.join(on, keys, "left")
        .select(*keys, "late", F.coalesce("on_time", F.array().cast("array<bigint>")).alias("on_time"))
        .select(*keys, "late", "on_time", F.explode(F.sequence(F.lit(1), F.size("late"))).alias("firing_no"))
        .select(
            *keys,
            F.col("firing_no").cast("int").alias("firing_no"),
            F.concat("on_time", F.slice("late", 1, F.col("firing_no"))).alias("members"),
        )
    )
    return first_firing.unionByName(refirings)


# ---------------------------------------------------------------- running aggregates and timers


def running_level_sum(df: DataFrame) -> DataFrame:
    """Per sensor, the running level sum (one row per reading), stamped with the first reading's time."""
    scanned = running(
        df,
        ARRIVAL_ORDER,
        [
            Running("vc_sum", "sum", F.coalesce(F.col("vc").cast("bigint"), F.lit(0).cast("bigint"))),
            Running("first_ts", "first", "ts_ms"),
        ],
        keys=["sensor_id"],
    )
    return scanned.select("reading_id", "sensor_id", F.col("first_ts").alias("ts_ms"), "vc_sum")


def arrival_timers(df: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Per sensor, a processing-time callback ``delay_ms`` after each arrival; equal times fire once."""
    return df.groupBy("sensor_id", (F.unix_millis("arrived_at") + delay_ms).alias("fire_ms")).agg(
        F.count(F.lit(1)).alias("registrations")
    )


def event_time_timers(df: DataFrame, delay_ms: int = 10000, after_ms: int = 5000) -> DataFrame:
    """Per sensor, an event-time callback at reading time + ``after_ms`` and the watermark that fires it.

    A timer fires at the first arrival, at or after its first registration,
    whose watermark reaches it.  The running maximum only grows, so that is
    either the maximum at the registration itself or the smallest later record
    high at or above ``timer + delay + 1``; null means it fires at end of input.
    """
    scanned = with_max_seen(df, ARRIVAL_ORDER, "ts_ms").withColumn("max_incl", F.greatest("max_seen_ms", "ts_ms"))
    timers = scanned.groupBy("sensor_id", (F.col("ts_ms") + after_ms).alias("timer_ms")).agg(
        F.count(F.lit(1)).alias("registrations"),
        F.min_by("max_incl", F.struct(*ARRIVAL_ORDER)).alias("max_at_first"),
    ).withColumn("reach", F.col("timer_ms") + delay_ms + 1)
    at_once = timers.where(F.col("max_at_first") >= F.col("reach")).withColumn("fire_max", F.col("max_at_first"))
    later = first_max_reaching(
        timers.where(F.col("max_at_first") < F.col("reach")),
        "reach",
        record_highs(scanned, "ts_ms", "max_seen_ms"),
        "fire_max",
    )
    return at_once.unionByName(later).select(
        "sensor_id", "timer_ms", "registrations", watermark(F.col("fire_max"), delay_ms).alias("fire_watermark")
    )


# ---------------------------------------------------------------- interval join


def classify_two_sided_lateness(df: DataFrame, delay_ms: int = 10000) -> DataFrame:
    """Readings with ``late``: older than the lower of both channels' watermarks on arrival.

    Nothing is late until both channels have delivered a reading.
    """
    scanned = running(
        df,
        ARRIVAL_ORDER,
        [
            Running("m_left", "max", F.when(F.col("channel") == 1, F.col("ts_ms")), inclusive=False),
            Running("m_right", "max", F.when(F.col("channel") == 2, F.col("ts_ms")), inclusive=False),
        ],
    )
    both = F.col("m_left").isNotNull() & F.col("m_right").isNotNull()
    late = both & (F.col("ts_ms") < F.least("m_left", "m_right") - delay_ms - 1)
    return scanned.withColumn("late", late)


def interval_join(classed: DataFrame, lower_ms: int = 0, upper_ms: int = 10000) -> DataFrame:
    """Join channel 1 (left) to channel 2 (right) per sensor when ``l.ts + lower <= r.ts <= l.ts + upper``.

    Besides the sensor, the join key holds a time bucket as wide as the
    interval: a right reading's bucket is the left reading's bucket or the
    next one, so each left row is sent to two buckets and a hot sensor is
    spread over time instead of meeting every row of the other side.
    """
    kept = classed.where(~F.col("late"))
    width = upper_ms - lower_ms
    left = kept.where(F.col("channel") == 1).select(
        F.col("reading_id").alias("left_id"), "sensor_id", F.col("ts_ms").alias("left_ts")
    )
    right = kept.where(F.col("channel") == 2).select(
        F.col("reading_id").alias("right_id"), F.col("sensor_id").alias("r_sensor"), F.col("ts_ms").alias("right_ts")
    ).withColumn("bucket", F.floor((F.col("right_ts") - lower_ms) / width).cast("bigint"))
    lb = F.floor(F.col("left_ts") / width).cast("bigint")
    left_b = left.withColumn("bucket", F.explode(F.array(lb, lb + 1)))
    cond = [
        left_b["sensor_id"] == right["r_sensor"],
        left_b["bucket"] == right["bucket"],
        right["right_ts"] >= left_b["left_ts"] + lower_ms,
        right["right_ts"] <= left_b["left_ts"] + upper_ms,
    ]
    return left_b.join(right, cond).select(
        "left_id", "right_id", "sensor_id", "left_ts", "right_ts", F.greatest("left_ts", "right_ts").alias("max_ts")
    )


def late_left_side_output(classed: DataFrame) -> DataFrame:
    """Side output of the interval join: left readings diverted as late."""
    return classed.where((F.col("channel") == 1) & F.col("late")).select("reading_id", "sensor_id", "ts_ms")


# ---------------------------------------------------------------- routing and partitioning


def route_column(vc: Column) -> Column:
    """``fp`` for remainder 1, ``sp`` for 2, ``main`` otherwise (remainder keeps the sign of ``vc``)."""
    r = vc % 3
    return F.when(r == 1, F.lit("fp")).when(r == 2, F.lit("sp")).otherwise(F.lit("main"))


def with_routes(df: DataFrame) -> DataFrame:
    return df.select("reading_id", "vc", route_column(F.col("vc")).alias("route"))


def split_routes(df: DataFrame) -> dict[str, DataFrame]:
    """Each route as its own output DataFrame (the three filters share one scan when cached by the caller)."""
    return {name: df.where(F.col("route") == name) for name in ("main", "fp", "sp")}


def write_routes(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Deliver every route as its own output folder ``route=<name>`` in one pass."""
    df.write.mode(mode).partitionBy("route").parquet(path)


# ---------------------------------------------------------------- lists and maps


def level_collections(df: DataFrame, size_ms: int = 10000) -> DataFrame:
    """Lists and maps of the water levels per sensor and event-time window.

    Level occurrence counts come from a partial aggregate per level and are
    joined to the ordered list, instead of counting inside the list.
    """
    base = df.withColumn("window_start", window_start(F.col("ts_ms"), size_ms))
    keys = ["sensor_id", "window_start"]
    lists = base.groupBy(*keys).agg(
        F.filter(_ordered_members("vc", ARRIVAL_ORDER), lambda x: x.isNotNull()).alias("vcs")
    )
    counts = (
        base.where(F.col("vc").isNotNull())
        .groupBy(*keys, "vc")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.array_sort(F.collect_list(F.struct("vc", "n")))).alias("vc_counts"))
    )
    sorted_desc = F.sort_array(F.col("vcs"), asc=False)
    return lists.join(counts, keys, "left").select(
        *keys,
        "vcs",
        sorted_desc.alias("sorted_desc"),
        F.get(sorted_desc, 0).alias("top"),
        F.size("vcs").alias("n"),
        F.concat(F.lit("["), F.array_join(F.col("vcs"), ", "), F.lit("]")).alias("rendered"),
        F.coalesce("vc_counts", F.create_map().cast("map<int,bigint>")).alias("vc_counts"),
    )


def decrement_to_zero(df: DataFrame) -> DataFrame:
    """The feedback loop ``v -= 1 while v > 0`` per reading, evaluated to its fixed point.

    The loop body is a fixed decrement, so the emitted value and the number of
    rounds follow directly: a positive value ends at 0 after ``vc`` rounds, any
    other value ends at ``vc - 1`` after one round.
    """
    vc = F.col("vc")
    return df.where(vc.isNotNull()).select(
        "reading_id",
        vc.alias("start_value"),
        F.when(vc >= 1, F.lit(0)).otherwise(vc - 1).alias("result"),
        F.when(vc >= 1, vc).otherwise(F.lit(1)).alias("rounds"),
    )


# The decrement loop run literally as a recursive query over the
# ``loop_input`` view (reading_id, vc): one recursion step per round.
DECREMENT_LOOP_SQL = """
WITH RECURSIVE steps(reading_id, start_value, v, rounds) MAX RECURSION LEVEL {levels} AS (
  SELECT reading_id, vc, vc - 1, 1 FROM loop_input WHERE vc IS NOT NULL
  UNION ALL
  SELECT reading_id, start_value, v - 1, rounds + 1 FROM steps WHERE v > 0
)
SELECT reading_id, start_value, v AS result, rounds FROM steps WHERE v <= 0
"""


def decrement_loop(df: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """The same loop as ``decrement_to_zero``, iterated by Spark as a recursive CTE.

    Each round is a recursion step over the rows still above zero; it exists
    for loop bodies without a closed form and as a check of the fixed point.
    ``max_rounds`` bounds the recursion (values above it fail the query).  The
    session's recursion row limit (``spark.sql.cteRecursionRowLimit``) is
    lifted, since every reading contributes one row per round.
    """
    df.select("reading_id", "vc").createOrReplaceTempView("loop_input")
    spark = df.sparkSession
    spark.conf.set("spark.sql.cteRecursionRowLimit", "-1")
    return spark.sql(DECREMENT_LOOP_SQL.format(levels=max_rounds)).select(
        "reading_id", "start_value", "result", F.col("rounds").cast("int").alias("rounds")
    )


# ---------------------------------------------------------------- processing-time windows


def _processing_windows(df: DataFrame, size_ms: int) -> DataFrame:
    return df.withColumn("window_start", window_start(F.unix_millis("arrived_at"), size_ms))


def level_sum_text(df: DataFrame, size_ms: int = 10000) -> DataFrame:
    """Per sensor and processing-time window, the level sum rendered as text ('0' if all null)."""
    total = F.coalesce(F.sum(F.col("vc").cast("bigint")), F.lit(0).cast("bigint")).cast("string")
    return _processing_windows(df, size_ms).groupBy("sensor_id", "window_start").agg(total.alias("vc_sum"))


def collected_readings(df: DataFrame, size_ms: int = 10000) -> DataFrame:
    """Per sensor and processing-time window, every reading as ``id-vc`` in arrival order."""
    rendered = F.concat(
        F.col("sensor_id"), F.lit("-"), F.coalesce(F.col("vc").cast("string"), F.lit("null")), F.lit("    ")
    )
    windows = _processing_windows(df, size_ms).withColumn("element", rendered)
    return windows.groupBy("sensor_id", "window_start").agg(
        F.count(F.lit(1)).alias("n"),
        F.array_join(_ordered_members("element", ARRIVAL_ORDER), "").alias("elements"),
    )


def finished_level_sums(df: DataFrame, size_ms: int = 10000) -> DataFrame:
    """Incremental window sum per sensor, finished with the window bounds and firing time."""
    end = F.col("window_start") + size_ms
    return level_sum_text(df, size_ms).select(
        "sensor_id", "window_start", end.alias("window_end"), "vc_sum", format_ms(end).alias("fired_at")
    )


# ---------------------------------------------------------------- jobs over the recorded feed


def bounded_watermark(spark: SparkSession, data_dir: str, delay_ms: int = 3000) -> DataFrame:
    """Per reading, the watermark in force on its arrival under a bounded-disorder allowance."""
    return watermark_on_arrival(readings(spark, data_dir, "reading_id", "ts_ms", "arrived_at"), delay_ms)


def sensor_window_top3(spark: SparkSession, data_dir: str, delay_ms: int = 3000, n: int = 3) -> DataFrame:
    """The three most frequent levels per 10 s event-time window sliding by 5 s."""
    return top_levels_per_window(readings(spark, data_dir, "reading_id", "ts_ms", "vc", "arrived_at"), delay_ms, n)


def allowed_lateness(
    spark: SparkSession, data_dir: str, delay_ms: int = 10000, lateness_ms: int = 10000, size_ms: int = 10000
) -> DataFrame:
    """10 s windows per sensor fire on time, then refire for each reading up to 10 s late."""
    narrow = readings(spark, data_dir, "reading_id", "sensor_id", "ts_ms", "arrived_at")
    return late_firings(narrow, delay_ms, lateness_ms, size_ms)


def keyed_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_level_sum(readings(spark, data_dir, "reading_id", "sensor_id", "ts_ms", "vc", "arrived_at"))


def processing_timer(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    return arrival_timers(readings(spark, data_dir, "sensor_id", "arrived_at"), delay_ms)


def event_timer(spark: SparkSession, data_dir: str, delay_ms: int = 10000, after_ms: int = 5000) -> DataFrame:
    return event_time_timers(readings(spark, data_dir, "reading_id", "sensor_id", "ts_ms", "arrived_at"), delay_ms, after_ms)


def _two_sided(spark: SparkSession, data_dir: str, delay_ms: int) -> DataFrame:
    narrow = readings(spark, data_dir, "reading_id", "channel", "sensor_id", "ts_ms", "arrived_at")
    return classify_two_sided_lateness(narrow, delay_ms)


def interval_join_sensors(
    spark: SparkSession, data_dir: str, delay_ms: int = 10000, lower_ms: int = 0, upper_ms: int = 10000
) -> DataFrame:
    """Channel 1 joined to channel 2 per sensor within 0 to 10 s; late readings never join."""
    return interval_join(_two_sided(spark, data_dir, delay_ms), lower_ms, upper_ms)


def interval_join_late_left(spark: SparkSession, data_dir: str, delay_ms: int = 10000) -> DataFrame:
    return late_left_side_output(_two_sided(spark, data_dir, delay_ms))


def side_output_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_routes(readings(spark, data_dir, "reading_id", "vc"))


def partition_by_key(spark: SparkSession, data_dir: str, partitions: int | None = None) -> DataFrame:
    """Hash-partition readings by sensor so each sensor lies in exactly one partition."""
    n = partitions or scan_buckets(spark)
    return readings(spark, data_dir, *READING_COLUMNS).repartition(n, "sensor_id")


def sensor_time_rescale(spark: SparkSession, data_dir: str) -> DataFrame:
    ts = F.col("ts_ms")
    return readings(spark, data_dir).select(
        "reading_id", "sensor_id", "vc", "ts_ms",
        fc.floor_div(ts, 1000).alias("ts_s"), F.timestamp_millis(ts).alias("event_time"),
    )


def datetime_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = fc.datetime_columns(F.col("ts_ms"), F.col("arrived_at"))
    return readings(spark, data_dir).select("reading_id", *[c.alias(n) for n, c in cols.items()])


def numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = fc.numeric_columns(F.col("ts_ms"), F.col("vc"))
    return readings(spark, data_dir).select("reading_id", *[c.alias(n) for n, c in cols.items()])


def collection_columns(spark: SparkSession, data_dir: str, size_ms: int = 10000) -> DataFrame:
    return level_collections(readings(spark, data_dir, "reading_id", "sensor_id", "ts_ms", "vc", "arrived_at"), size_ms)


def iterate_until_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return decrement_to_zero(readings(spark, data_dir, "reading_id", "vc"))


def tumbling_level_sum_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return level_sum_text(readings(spark, data_dir, "sensor_id", "vc", "arrived_at"))


def tumbling_collect_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return collected_readings(readings(spark, data_dir, "reading_id", "sensor_id", "vc", "arrived_at"))


def tumbling_aggregate_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    return finished_level_sums(readings(spark, data_dir, "sensor_id", "vc", "arrived_at"))
