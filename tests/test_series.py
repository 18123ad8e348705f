"""Outages, levels by the minute, order periods, losses and trends on small hand-built feeds."""

from __future__ import annotations

from tests.tables import at, text_lines, write_tables
from tidewater.plans import orders, series, stocks, trends


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_outages_between_readings_and_after_the_last(spark):
    moments = [("a", 0), ("a", 60_000), ("a", 120_001), ("a", 120_001), ("a ", 0), ("b", 200_000)]
    readings = [(i + 1, 1, sensor, ts, None, at(-i)) for i, (sensor, ts) in enumerate(moments)]
    found = series.sensor_outages(spark, write_tables(spark, {"water_readings": readings}))
    assert rows(found) == [("a ", 0, None, 200_000), ("a", 120_001, None, 79_999), ("a", 60_000, 120_001, 60_001)]


def test_levels_hold_until_the_next_reading(spark):
    levels = [(-30_000, 4), (0, 1), (0, 8), (15_000, None), (30_000, 2), (1_000_000, 5)]
    readings = [(i + 1, 1, "s", ts, vc, at(i)) for i, (ts, vc) in enumerate(levels)]
    found = {r[1]: r[2:] for r in rows(series.sensor_minute_levels(spark, write_tables(spark, {"water_readings": readings})))}
    assert found[-60_000] == (30_000, 4.0, 4, 4)
    assert found[0] == (60_000, 5.0, 2, 8)
    assert found[300_000] == (30_000, 2.0, 2, 2)
    assert found[960_000] == (20_000, 5.0, 5, 5) and found[1_260_000] == (40_000, 5.0, 5, 5)
    assert sum(held for held, *_ in found.values()) == 30_000 + 30_000 + 300_000 + 300_000


def test_late_versions_split_a_period(spark):
    lines = ["o,5,1,100", "o,5,1,200", "o,5,1,300", "o,6,1,250", "o,9,9,300", "o,5,1,300", "p,1,1,7"]
    found = orders.order_history(spark, write_tables(spark, {"order_lines": [(i + 1, at(i), v) for i, v in enumerate(lines)]}))
    assert rows(found) == [("o", 100, 250, 5, 1), ("o", 250, 300, 6, 1), ("o", 300, None, 5, 1), ("p", 7, None, 1, 1)]


def test_deepest_loss(spark):
    prices = [10, 8, 20, 20, 16, 16, 19, None, 0, 20, 30, 25]
    ticks = [(i + 1, "x", price, 100 * i) for i, price in enumerate(prices)] + [(50, "rising", 1, 5), (51, "rising", 1, 6), (52, "y", 4, 9), (53, "y", 3, 9)]
    found = stocks.stock_drawdowns(spark, write_tables(spark, {"stock_ticks": ticks}))
    assert rows(found) == [("x", 0, 10, 100, 8, 0.2, 200), ("y", 9, 4, 9, 3, 0.25, None)]


def test_trending_words_need_a_window_before(spark):
    values = ["a b b", "a a a b b b c B", "z z", "a", "late"]
    folder = write_tables(spark, {"text_lines": text_lines(values, [0, 600, 1199.999, 1200, 3000])})
    assert rows(trends.trending_words(spark, folder).drop("window_start")) == [
        (1, "z", 2, 0, 2.0), (2, "a", 3, 1, 1.0), (3, "c", 1, 0, 1.0), (4, "b", 4, 2, 4 / 6),
    ]
