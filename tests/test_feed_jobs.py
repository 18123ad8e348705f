"""Ingest, orders, labels, scores and stock alerts on small hand-built feeds."""

from __future__ import annotations

import pytest

from tests.tables import at, write_tables
from tidewater.plans import labels, orders, scores, stocks


def lines(values):
    return [(i + 1, at(i), v) for i, v in enumerate(values)]


def test_latest_type_counts_move_orders_between_types(spark):
    values = ["o1,5,1,100", "o2,5,1,101", "o1,5,2,102", "o1,5,1,99", "o2,5,2,103", "o2,5,2,103"]
    folder = write_tables(spark, {"order_lines": lines(values)})
    assert [tuple(r) for r in orders.order_type_counts(spark, folder).collect()] == [(2, 2)]
    changes = sorted(tuple(r) for r in orders.order_type_count_changes(spark, folder).collect())
    assert changes == [(1, 1, 1), (2, 1, 1), (3, 1, -1), (3, 2, 1), (5, 1, -1), (5, 2, 1)]
    latest = {r.orderId: (r.type, r.line_id) for r in orders.order_latest_versions(spark, folder).collect()}
    assert latest == {"o1": (2, 3), "o2": (2, 6)}


def test_keyed_label_join_pairs_and_union(spark):
    left = [(1, "f1"), (1, "f2"), (2, "f3"), (3, "f4")]
    right = [(1, "s1"), (1, "s2"), (2, "s3"), (3, "s4"), (4, "s5")]
    rows = [(i + 1, "left", k, lab, at(i)) for i, (k, lab) in enumerate(left)]
    rows += [(i + 10, "right", k, lab, at(i)) for i, (k, lab) in enumerate(right)]
    rows += [(99, "middle", 1, "x", at(0))]
    folder = write_tables(spark, {"keyed_labels": rows})
    pairs = sorted((r.left_label, r.right_label) for r in labels.keyed_label_join(spark, folder).collect())
    assert pairs == [("f1", "s1"), ("f1", "s2"), ("f2", "s1"), ("f2", "s2"), ("f3", "s3"), ("f4", "s4")]
    assert labels.merge_streams(spark, folder).count() == 9


def test_weighted_average_native_and_user_aggregate(spark):
    folder = write_tables(spark, {"weighted_scores": [(1, 90, 10), (2, 80, 80), (3, 70, 10), (4, None, 5), (5, 3, None)]})
    assert scores.weighted_average(spark, folder).collect()[0].result == pytest.approx(80.0)
    assert scores.weighted_average_sql_udaf(spark, folder).collect()[0].result == pytest.approx(80.0)
    zero = write_tables(spark, {"weighted_scores": [(1, 5, 0), (2, None, 1)]})
    assert scores.weighted_average(spark, zero).collect()[0].result is None
    assert scores.weighted_average_sql_udaf(spark, zero).collect()[0].result is None
    big = write_tables(spark, {"weighted_scores": [(1, 2_000_000_000, 2_000_000_000), (2, 0, 2_000_000_000)]})
    assert scores.weighted_average(spark, big).collect()[0].result == pytest.approx(1e9)


TICKS = [(1, 10), (2, 11), (3, 12), (4, 9), (5, 9), (6, 10), (7, 11), (8, 8), (9, 8), (20, 9)]


def simulate_price_alerts(ticks, delay):
    """Straight-line replay of the timer rule for one stock, for comparison."""
    out, armed, buffer, last, remembered, top = [], set(), [], None, None, None
    for t, p in ticks:
        if last is None:
            last = p
        else:
            buffer.append(p)
            if p < last:
                if remembered is not None:
                    armed.discard(remembered)
                    remembered = None
            else:
                armed.add(t + delay)
                remembered = t + delay
            last = p
        top = t if top is None else max(top, t)
        for timer in sorted(x for x in armed if x <= top):
            out.append((timer, list(buffer)))
            buffer, remembered = [], None
            armed.discard(timer)
    for timer in sorted(armed):
        out.append((timer, list(buffer)))
        buffer = []
    return out


def ticks_table(ticks, name="S", start_id=1):
    return [(start_id + i, name, p, t * 1000) for i, (t, p) in enumerate(ticks)]


def test_rising_price_alerts_cancel_only_the_newest_timer(spark):
    folder = write_tables(spark, {"stock_ticks": ticks_table(TICKS) + [(50, "S", None, 3500)]})
    got = sorted((r.fire_time // 1000, list(r.prices)) for r in stocks.rising_price_alerts(spark, folder).collect())
    assert got == [(7, [11, 12, 9, 9, 10, 11]), (10, [8, 8, 9]), (11, []), (12, []), (14, []), (25, [])]
    assert got == [(t // 1000, b) for t, b in simulate_price_alerts([(t * 1000, p) for t, p in TICKS], 5000)]


def test_rising_price_alerts_intended_reading(spark):
    folder = write_tables(spark, {"stock_ticks": ticks_table(TICKS)})
    got = sorted(r.fire_time // 1000 for r in stocks.rising_price_alerts_intended(spark, folder).collect())
    assert got == [14, 25]


def test_rising_price_alerts_match_replay_on_many_stocks(spark):
    import random

    rng = random.Random(7)
    table, expected, next_id = [], [], 1
    for s in range(6):
        ticks = sorted({(rng.randrange(0, 60000), rng.randrange(90, 110)) for _ in range(80)})
        table += [(next_id + i, f"S{s}", p, t) for i, (t, p) in enumerate(ticks)]
        next_id += len(ticks)
        expected += [(f"S{s}", t, b) for t, b in simulate_price_alerts(ticks, 5000)]
    folder = write_tables(spark, {"stock_ticks": table})
    got = sorted((r.stock_name, r.fire_time, list(r.prices)) for r in stocks.rising_price_alerts(spark, folder).collect())
    assert got == sorted(expected)


def test_sequence_source_is_inclusive_and_rendered(spark):
    from tidewater.sources.sequence import sequence_source

    rows = sequence_source(spark, 0, 99, "val:%d").orderBy("n").collect()
    assert len(rows) == 100 and rows[0].value == "val:0" and rows[-1].value == "val:99"
    assert sequence_source(spark, 5, 5).count() == 1


def test_command_line_runs_a_job(spark, tmp_path):
    from tidewater.__main__ import main

    folder = write_tables(spark, {"weighted_scores": [(1, 90, 10), (2, 80, 80), (3, 70, 10)]})
    out = str(tmp_path / "avg")
    main(["run", "plans.scores:weighted_average", "--data", folder, "--out", out])
    assert spark.read.parquet(out).first().result == pytest.approx(80.0)
