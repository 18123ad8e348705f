"""Times are read and written in UTC, whatever the session's zone; large numbers stay exact."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tidewater.functions.columns import datetime_columns, floor_div
from tidewater.functions.windows import format_ms


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_times_are_written_in_utc(zoned):
    at = int(datetime(2026, 3, 8, 2, 30, 5, tzinfo=timezone.utc).timestamp() * 1000) + 123
    rows = zoned.createDataFrame([(at,), (-1,), (None,)], "ms long")
    assert [r[0] for r in rows.select(format_ms(F.col("ms"))).collect()] == ["2026-03-08 02:30:05", "1969-12-31 23:59:59", None]
    columns = datetime_columns(F.col("ms"), F.timestamp_millis("ms"))
    assert rows.select(columns["event_text"], columns["arrival_minute"]).first() == ("2026-03-08 02:30:05", "2026-03-08 02:30")


def test_floor_division_is_exact(spark):
    rows = spark.createDataFrame([(9007199254740993999,), (-1,), (-1000,)], "n long")
    assert [r[0] for r in rows.select(floor_div(F.col("n"), 1000)).collect()] == [9007199254740993, -1, -1]
