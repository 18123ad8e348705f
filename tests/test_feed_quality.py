"""Quarantines, redeliveries, delays, alert episodes and price bars on small hand-built feeds."""

from __future__ import annotations

import tempfile

from tests.tables import BASE_MS, at, write_tables
from tidewater.plans import quality, stocks


def rows(df, *columns):
    return sorted(tuple(r) for r in (df.select(*columns) if columns else df).collect())


def test_malformed_lines_go_to_the_quarantine_unchanged(spark):
    # Made-up lines: only the first, third and last two are well formed; the others must not move the clock.
    values = ["a,10,3", "a,99999,x12", " a, 11 ,+7 ,extra", "id,ts,vc", "", "a;1;2", "a,9000000,1.5", "a,99999999999,1", "b,12", "a,12,5", ",40,-2"]
    lines = [(i + 1, at(i), value) for i, value in enumerate(values)]
    folder, bad = write_tables(spark, {"sensor_lines": lines}), f"{tempfile.mkdtemp(prefix='bad-')}/lines"
    peaks = quality.sensor_level_peaks(spark, folder, bad)
    assert rows(peaks) == [("", 40_000, -2, 1), (" a", 10_000, 7, 1), ("a", 10_000, 5, 2)]
    kept = spark.read.parquet(bad)
    assert kept.columns == ["line_id", "arrived_at", "value"]
    assert rows(kept, "line_id", "value") == [(i + 1, values[i]) for i in (1, 3, 4, 5, 6, 7, 8)]


def test_lines_count_until_their_window_is_long_closed(spark):
    lines = [(i + 1, at(i), f"s,{ts},{i}") for i, ts in enumerate([100, 129, 100, 130, 100])]
    folder = write_tables(spark, {"sensor_lines": lines})
    assert rows(quality.sensor_level_peaks(spark, folder)) == [("s", 100_000, 2, 2), ("s", 120_000, 1, 1), ("s", 130_000, 3, 1)]


def test_topic_totals_ignore_replayed_messages(spark):
    # Made-up messages; the second and fifth have one value, the malformed ones differ in a single detail each.
    values = ["WC a 2 100", "WC b 1 100", "WC a 3 50", "WC  a 3 50", "WC b 1 100", "WC a x 1", "", "wc a 1 1", "WC a 1 1 ", "WC a 1 99999999999999999999", "WC A 4 7"]
    messages = [(i % 3, i, at(i), None, value) for i, value in enumerate(values)]
    want = [("A", 1, 4, 7, 7), ("a", 2, 5, 50, 100), ("b", 1, 1, 100, 100)]
    for replayed in ([], [(5, 70 + i, *message[2:]) for i, message in enumerate(messages)]):
        folder, bad = write_tables(spark, {"wc_messages": messages + replayed}), f"{tempfile.mkdtemp(prefix='bad-')}/messages"
        assert rows(quality.word_topic_totals(spark, folder, bad)) == want
        kept = [(p, o, value) for p, o, _, _, value in messages + replayed if value in values[3:4] + values[5:10]]
        assert rows(spark.read.parquet(bad), "kafka_partition", "kafka_offset", "value") == sorted(kept)


def test_delivery_report_picks_an_actual_lag(spark):
    readings = [(i + 1, 1, "hot", BASE_MS + 1000 * i - i, None if i == 5 else 1, at(i)) for i in range(1000)]
    readings += [(2001, 1, "hot", BASE_MS, 1, at(5000)), (2002, 2, "hot", BASE_MS, 1, at(-1)), (2003, 1, "hot ", BASE_MS, None, at(0)), (2004, 1, "hot ", BASE_MS, None, at(3))]
    found = quality.sensor_delivery_report(spark, write_tables(spark, {"water_readings": readings}))
    assert rows(found) == [("hot", 1001, 1, 1, 989, 999), ("hot ", 1, 1, 1, 0, 0)]


def test_minute_bars(spark):
    ticks = [(4, "x", 5, 60_000), (2, "x", 7, 59_999), (3, "x", 9, 59_999), (1, "x", 8, 10), (9, "x", 3, 10), (5, "x", None, 5), (6, "y", 1, -1)]
    found = stocks.stock_minute_bars(spark, write_tables(spark, {"stock_ticks": ticks}))
    assert rows(found) == [("x", 0, 8, 9, 3, 9, 4), ("x", 60_000, 5, 5, 5, 5, 1), ("y", -60_000, 1, 1, 1, 1, 1)]
