"""Order-status jobs: latest version per order, counts per latest type, and retraction deltas.

A newer version of an order (greater utime; ties go to the later arrival)
replaces the older one, which can move the order from one type to another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.parsing import parse_order_lines
from tidewater.operators.scan import Running, running
from tidewater.sources.tables import read_table

ORDER = ["arrived_at", "line_id"]


def order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed order versions with their arrival time; a malformed line fails the run."""
    return parse_order_lines(read_table(spark, data_dir, "order_lines"), keep=("arrived_at",))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Newest version per order as a partial aggregate (no per-order sort or window)."""
    newest = F.max_by(
        F.struct("price", "type", "utime", "line_id"), F.struct("utime", "arrived_at", "line_id")
    )
    return versions.groupBy("orderId").agg(newest.alias("v")).select(
        "orderId", "v.price", "v.type", "v.utime", "v.line_id"
    )


def order_latest_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_versions(order_versions(spark, data_dir))


# Distinct orders per latest type over the ``order_updates`` view: the rank
# keeps each order's newest version (ties to the later arrival), the count
# runs over those survivors.
ORDER_TYPE_COUNTS_SQL = """
SELECT type, count(DISTINCT orderId) AS order_count
FROM (
  SELECT orderId, type,
         row_number() OVER (PARTITION BY orderId ORDER BY utime DESC, arrived_at DESC, line_id DESC) AS r
  FROM order_updates
)
WHERE r = 1
GROUP BY type
"""


def type_counts_sql(versions: DataFrame) -> DataFrame:
    """SQL over typed versions registered as ``order_updates``: distinct orders per latest type."""
    versions.createOrReplaceTempView("order_updates")
    return versions.sparkSession.sql(ORDER_TYPE_COUNTS_SQL)


def order_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_counts_sql(order_versions(spark, data_dir))


def type_count_changes(versions: DataFrame) -> DataFrame:
    """Signed count changes per type as versions arrive (the batch replay of the retraction stream).

    A line replaces its order's current version when its utime is at least the
    greatest utime seen so far for the order.  The current version before a
    line is therefore the earlier line with the greatest ``(utime, arrival)``,
    so one running maximum of that struct (a skew-safe ordered scan) gives both
    the utime to beat and the type the order currently counts under.  A
    replacing line of a new order adds one to its type; one that changes the
    type moves the order (-1 on the old type, +1 on the new).
    """
    versions = versions.select("line_id", "arrived_at", "orderId", "type", "utime")
    best = F.struct("utime", "arrived_at", "line_id", "type")
    scanned = running(versions, ORDER, [Running("current", "max", best, inclusive=False)], keys=["orderId"])
    replacing = F.col("current").isNull() | (F.col("utime") >= F.col("current.utime"))
    marked = scanned.where(replacing).withColumn("prev_type", F.col("current.type"))
    plus = F.struct(F.col("type").alias("type"), F.lit(1).alias("delta"))
    minus = F.struct(F.col("prev_type").alias("type"), F.lit(-1).alias("delta"))
    changes = (
        F.when(F.col("prev_type").isNull(), F.array(plus))
        .when(F.col("prev_type") != F.col("type"), F.array(minus, plus))
        .otherwise(F.array().cast("array<struct<type:bigint,delta:int>>"))
    )
    return marked.select("line_id", F.explode(changes).alias("c")).select("line_id", "c.type", "c.delta")


def order_type_count_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return type_count_changes(order_versions(spark, data_dir))


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return validity_periods(order_versions(spark, data_dir))


def validity_periods(versions: DataFrame) -> DataFrame:
    """Periods in which an order's price and type stayed the same, the last one open.

    Versions take their place by utime, however late they arrive; of those with one utime the
    last to arrive counts.
    """
    latest = F.max_by(F.struct("price", "type"), F.struct(*ORDER)).alias("state")
    states = versions.groupBy("orderId", "utime").agg(latest)
    scanned = running(states, ["utime", "orderId"], [Running("before", "last", "state", inclusive=False)], keys=["orderId"])
    starts = scanned.where(~F.col("before").eqNullSafe(F.col("state"))).select("orderId", F.col("utime").alias("valid_from"), "state")
    later = Running("valid_to", "min", "valid_from", inclusive=False)
    periods = running(starts, [F.col("valid_from").desc(), F.col("orderId")], [later], keys=["orderId"])
    return periods.select("orderId", "valid_from", "valid_to", "state.price", "state.type")
