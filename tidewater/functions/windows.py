"""Epoch-aligned time windows on integer millisecond columns.

Windows are half-open ``[start, start + size)`` with starts at multiples of
``slide``; a row belongs to ``size / slide`` windows.  Integer arithmetic
keeps the boundaries exact and the results plain ``bigint`` values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_ms(ts: Column) -> Column:
    """A timestamp as epoch milliseconds, truncated toward the past."""
    return F.unix_millis(ts)


def window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start of the tumbling window of ``size_ms`` holding ``ts_ms``."""
    return ts_ms - F.pmod(ts_ms, F.lit(size_ms))


def sliding_starts(ts_ms: Column, size_ms: int, slide_ms: int) -> Column:
    """Array of the starts of all sliding windows holding ``ts_ms``, latest first."""
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    last = window_start(ts_ms, slide_ms)
    n = size_ms // slide_ms
    return F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: last - i.cast("bigint") * slide_ms)


def format_ms(ts_ms: Column, chars: int = 19) -> Column:
    """Epoch milliseconds as the first ``chars`` of ``yyyy-MM-dd HH:mm:ss``, in UTC whatever the session's zone."""
    since_epoch = F.make_dt_interval(secs=ts_ms.cast("decimal(18,0)") / 1000)
    moment = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since_epoch
    return F.substring(moment.cast("string"), 1, chars)
