"""Joins the recorded feeds need beyond plain equi-joins: the as-of (latest control value) join."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, running

# Control feeds up to this many rows are broadcast to every task; larger ones
# take the ordered-scan path, which never replicates them.
BROADCAST_CONTROL_ROWS = 200_000
BUCKET_MS = 3_600_000


def latest_control_before(
    rows: DataFrame,
    row_time: str,
    row_id: str,
    controls: DataFrame,
    control_time: str,
    control_id: str,
    control_value: str,
    out: str,
    broadcast_limit: int = BROADCAST_CONTROL_ROWS,
) -> DataFrame:
    """For each row, the control value with the greatest time strictly before the row's time.

    Controls with a null value are skipped; among controls at the same time
    the highest ``control_id`` wins; ``out`` is null before any control.  The
    control feed is counted first: a feed within ``broadcast_limit`` rows is
    broadcast as validity ranges bucketed by hour (a hash join, not a nested
    loop); a larger one is merged into the rows' order with one ordered scan.
    """
    valid = controls.where(F.col(control_value).isNotNull())
    if valid.count() <= broadcast_limit:
        return _broadcast_ranges(rows, row_time, valid, control_time, control_id, control_value, out)
    return _merged_scan(rows, row_time, row_id, valid, control_time, control_id, control_value, out)


def _broadcast_ranges(
    rows: DataFrame, row_time: str, controls: DataFrame, control_time: str, control_id: str, control_value: str,
    out: str,
) -> DataFrame:
    per_time = controls.groupBy(F.col(control_time).alias("_c_from")).agg(
        F.max_by(control_value, control_id).alias("_c_value")
    )
    ranges = per_time.withColumn("_c_to", F.lead("_c_from").over(Window.orderBy("_c_from")))
    from_b = F.floor(F.unix_millis("_c_from") / BUCKET_MS).cast("bigint")
    last_b = ranges.agg(F.max(from_b)).first()[0]
    if last_b is None:
        return rows.withColumn(out, F.lit(None).cast(controls.schema[control_value].dataType))
    to_b = F.coalesce(F.floor(F.unix_millis("_c_to") / BUCKET_MS).cast("bigint"), F.lit(last_b))
    exploded = ranges.withColumn("_c_bucket", F.explode(F.sequence(from_b, to_b)))
    row_b = F.floor(F.unix_millis(F.col(row_time)) / BUCKET_MS).cast("bigint")
    probed = rows.withColumn("_r_bucket", F.least(row_b, F.lit(last_b)))
    cond = [
        probed["_r_bucket"] == exploded["_c_bucket"],
        probed[row_time] > exploded["_c_from"],
        exploded["_c_to"].isNull() | (probed[row_time] <= exploded["_c_to"]),
    ]
    joined = probed.join(F.broadcast(exploded), cond, "left")
    return joined.withColumn(out, F.col("_c_value")).drop("_c_from", "_c_to", "_c_value", "_c_bucket", "_r_bucket")


def _merged_scan(
    rows: DataFrame, row_time: str, row_id: str, controls: DataFrame, control_time: str, control_id: str,
    control_value: str, out: str,
) -> DataFrame:
    marked_rows = rows.withColumns(
        {"_m_t": F.col(row_time), "_m_kind": F.lit(0), "_m_id": F.col(row_id), "_m_v": F.lit(None)}
    )
    marked_controls = controls.select(
        F.col(control_time).alias("_m_t"), F.lit(1).alias("_m_kind"), F.col(control_id).alias("_m_id"),
        F.col(control_value).alias("_m_v"),
    )
    both = marked_rows.unionByName(marked_controls, allowMissingColumns=True)
    scanned = running(both, ["_m_t", "_m_kind", "_m_id"], [Running(out, "last", "_m_v")])
    return scanned.where(F.col("_m_kind") == 0).drop("_m_t", "_m_kind", "_m_id", "_m_v")
