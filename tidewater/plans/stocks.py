"""Stock-tick alerts: the literal timer rule and its intended reading.

Ticks with a null price are ignored; a stock's ticks are ordered by
``(time, tick_id)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.windows import window_start
from tidewater.operators.scan import Running, running
from tidewater.operators.timers import rising_price_timers
from tidewater.session import scan_buckets
from tidewater.sources.tables import read_table

ORDER = ["time", "tick_id"]


def priced_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stock_ticks").where(F.col("stock_price").isNotNull())


def rising_price_alerts(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    """Non-falling prices arm timers, a fall cancels only the newest, firings report buffered prices."""
    return rising_price_timers(priced_ticks(spark, data_dir), scan_buckets(spark), delay_ms)


def rising_price_alerts_intended(spark: SparkSession, data_dir: str, delay_ms: int = 5000) -> DataFrame:
    return uncancelled_alerts(priced_ticks(spark, data_dir), delay_ms)


def uncancelled_alerts(ticks: DataFrame, delay_ms: int = 5000) -> DataFrame:
    """Alert ``delay_ms`` after a non-falling price unless the stock falls within that time.

    The previous price per stock is a skew-safe ordered scan.  Suppression is
    a join of alerts with falls on ``(stock, time bucket)``: a fall in
    ``(t, t + delay]`` lies in one of the two buckets that interval touches.
    """
    ticks = running(
        ticks.where(F.col("stock_price").isNotNull()).select("tick_id", "stock_name", "stock_price", "time"), ORDER, [Running("prev", "last", "stock_price", inclusive=False)],
        keys=["stock_name"],
    )
    fall = F.col("prev").isNotNull() & (F.col("stock_price") < F.col("prev"))
    falls = ticks.where(fall).select(
        F.col("stock_name").alias("f_stock"), F.col("time").alias("fall_time"),
        F.floor(F.col("time") / delay_ms).cast("bigint").alias("f_bucket"),
    )
    arms = ticks.where(F.col("prev").isNotNull() & ~fall).select(
        "stock_name", "tick_id", "time", (F.col("time") + delay_ms).alias("fire_time")
    )
    first_b = F.floor((F.col("time") + 1) / delay_ms).cast("bigint")
    last_b = F.floor(F.col("fire_time") / delay_ms).cast("bigint")
    probes = arms.withColumn("bucket", F.explode(F.array_distinct(F.array(first_b, last_b))))
    cond = [
        probes["stock_name"] == falls["f_stock"],
        probes["bucket"] == falls["f_bucket"],
        falls["fall_time"] > probes["time"],
        falls["fall_time"] <= probes["fire_time"],
    ]
    suppressed = probes.join(falls, cond, "left_semi").select("tick_id")
    return arms.join(suppressed, "tick_id", "left_anti").select("stock_name", "fire_time").distinct()


def stock_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bars(priced_ticks(spark, data_dir))


def price_bars(ticks: DataFrame, size_ms: int = 60000) -> DataFrame:
    """Opening, highest, lowest and closing price per stock and interval of event time that has a tick."""
    order = F.struct(*ORDER)
    return ticks.groupBy("stock_name", window_start(F.col("time"), size_ms).alias("minute_start")).agg(
        F.min_by("stock_price", order).alias("open"), F.max("stock_price").alias("high"),
        F.min("stock_price").alias("low"), F.max_by("stock_price", order).alias("close"), F.count("*").alias("ticks"),
    )


def stock_drawdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    return deepest_losses(priced_ticks(spark, data_dir))


def deepest_losses(ticks: DataFrame) -> DataFrame:
    """Each stock's deepest fall from an earlier peak, relative to the peak, and when the price was back there.

    The peak before a tick is a running maximum, so a hot stock is spread over tasks. Equally
    deep falls go by the earliest trough, then the latest peak. Prices that aren't positive don't count.
    """
    priced = ticks.where("stock_price > 0").select("stock_name", "stock_price", *ORDER)
    peak = Running("peak", "max", F.struct("stock_price", *ORDER), inclusive=False)
    scanned = running(priced, ORDER, [peak], keys=["stock_name"])
    depth = (F.col("peak.stock_price") - F.col("stock_price")) / F.col("peak.stock_price")
    falls = scanned.where(F.col("stock_price") < F.col("peak.stock_price")).withColumn("depth", depth)
    trough = F.struct("time", "tick_id", "stock_price", "peak", "depth")
    deepest = falls.groupBy("stock_name").agg(F.min_by(trough, F.struct(-F.col("depth"), *ORDER)).alias("trough"))
    back = (F.struct(*ORDER) > F.struct("trough.time", "trough.tick_id")) & (F.col("stock_price") >= F.col("trough.peak.stock_price"))
    recovered = priced.join(deepest, "stock_name").where(back).groupBy("stock_name").agg(F.min("time").alias("recovered_time"))
    return deepest.join(recovered, "stock_name", "left").select(
        "stock_name", F.col("trough.peak.time").alias("peak_time"), F.col("trough.peak.stock_price").alias("peak_price"),
        F.col("trough.time").alias("trough_time"), F.col("trough.stock_price").alias("trough_price"), "trough.depth", "recovered_time",
    )
