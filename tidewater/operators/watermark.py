"""Event-time watermarks replayed along a recorded arrival order.

A bounded-disorder watermark after a row is ``M - delay - 1`` where ``M`` is
the greatest event time seen so far.  Replaying a recorded feed, the value in
force when a row arrives uses the maximum over strictly earlier arrivals; the
value after it includes the row itself.  Both come from one skew-safe ordered
scan (``tidewater.operators.scan``), never a one-task window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.scan import Running, running, smallest_at_or_above


def with_max_seen(
    df: DataFrame,
    order: Sequence[str],
    ts: Column | str,
    name: str = "max_seen_ms",
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``name``: the greatest ``ts`` over strictly earlier rows in ``order`` (null for the first)."""
    return running(df, order, [Running(name, "max", ts, inclusive=False)], keys=keys)


def watermark(max_seen: Column, delay_ms: int) -> Column:
    return max_seen - F.lit(delay_ms) - F.lit(1)


def on_time(max_seen: Column, window_end: Column, delay_ms: int) -> Column:
    """A row is on time while its window has not closed: no watermark yet, or ``M - D < end``."""
    return max_seen.isNull() | (max_seen - F.lit(delay_ms) < window_end)


def lateness_class(max_seen: Column, window_end: Column, delay_ms: int, lateness_ms: int) -> Column:
    """``on_time``, ``late`` (accepted within the allowed lateness) or ``dropped``."""
    closed_by = max_seen - F.lit(delay_ms)
    return (
        F.when(on_time(max_seen, window_end, delay_ms), F.lit("on_time"))
        .when(closed_by < window_end + F.lit(lateness_ms), F.lit("late"))
        .otherwise(F.lit("dropped"))
    )


def record_highs(scanned: DataFrame, ts: str, max_seen: str) -> DataFrame:
    """Rows that raise the running maximum; their ``ts`` values are all values the maximum takes."""
    return scanned.where(F.col(max_seen).isNull() | (F.col(ts) > F.col(max_seen))).select(
        F.col(ts).alias("high")
    )


def first_max_reaching(probes: DataFrame, threshold: str, highs: DataFrame, out: str) -> DataFrame:
    """For each probe, the running maximum at the first arrival where it reaches ``threshold``.

    The running maximum only grows, so that value is the smallest record high
    at or above the threshold; null when the feed never reaches it.
    """
    return smallest_at_or_above(probes, threshold, highs, "high", out)
