"""Row-wise string, regex, date-time, numeric and collection expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidewater.functions.tokens import whitespace_pieces
from tidewater.functions.windows import format_ms

# Characters U+0000 to U+0020, removed from both ends by ``java_trim``.
JAVA_TRIM_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"

# Removed by ``strip_punctuation``: every period, every comma, and a right
# single quotation mark followed by "s".
PUNCTUATION_TO_STRIP = r"\.|,|’s"


def java_trim(value: Column) -> Column:
    """Trim every character from U+0000 to U+0020 at both ends (Spark's trim removes spaces only)."""
    return F.regexp_replace(value, JAVA_TRIM_EDGES, "")


def strip_punctuation(value: Column) -> Column:
    return F.regexp_replace(value, PUNCTUATION_TO_STRIP, "")


def starts_with_digits(value: Column) -> Column:
    """True when ``value`` begins with an ASCII digit (a full match of digits, anything, digits)."""
    return value.rlike("^[0-9]")


def split_whitespace(value: Column) -> Column:
    return whitespace_pieces(value)


def string_columns(value: Column, tag: Column, needle: str = "cool") -> dict[str, Column]:
    """Lower case, Java-style trim, case-sensitive containment of ``needle``, emptiness, length, tag."""
    return {
        "lower_value": F.lower(value),
        "trimmed": java_trim(value),
        f"has_{needle}": value.contains(needle),
        "is_empty": F.length(value) == 0,
        "n_chars": F.length(value),
        "tagged": F.concat(value, F.lit("#"), tag),
    }


def regex_columns(value: Column) -> dict[str, Column]:
    return {
        "pieces": split_whitespace(value),
        "stripped": strip_punctuation(value),
        "digit_start": starts_with_digits(value),
    }


def datetime_columns(ts_ms: Column, arrived_at: Column) -> dict[str, Column]:
    arrival_ms = F.unix_millis(arrived_at)
    return {
        "event_time": F.timestamp_millis(ts_ms),
        "event_text": format_ms(ts_ms),
        "arrival_ms": arrival_ms,
        "lag_ms": arrival_ms - ts_ms,
        "arrival_minute": format_ms(arrival_ms, chars=16),
    }


def floor_div(value: Column, divisor: int) -> Column:
    """Integer division rounded toward negative infinity, exact for any 64-bit value."""
    return F.call_function("div", value - F.pmod(value, F.lit(divisor)), F.lit(divisor))


def numeric_columns(ts_ms: Column, vc: Column) -> dict[str, Column]:
    ts_s = floor_div(ts_ms, 1000)
    return {
        "ts_s": ts_s,
        "ts_back_ms": ts_s * F.lit(1000).cast("bigint"),
        "vc_mod_3": vc % 3,
        "vc_or_zero": F.coalesce(vc, F.lit(0)),
        "vc_capped": F.when(vc.isNotNull(), F.least(vc, F.lit(100))),
        "level_band": (vc / 10).cast("int"),
    }
