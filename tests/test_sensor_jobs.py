"""Watermarks, lateness, running sums, joins, timers and routing on small hand-built feeds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.tables import BASE_MS, at, write_tables
from tidewater.plans import labels, sensors


def readings(rows):
    """(sensor, ts seconds, vc, arrival seconds[, channel]) -> water_readings rows in arrival order."""
    out = []
    for i, r in enumerate(rows):
        sensor, ts, vc, arrival = r[:4]
        channel = r[4] if len(r) > 4 else 1
        out.append((i + 1, channel, sensor, BASE_MS + int(ts * 1000), vc, at(arrival)))
    return out


def test_keyed_running_sum_keeps_first_stamp(spark):
    folder = write_tables(spark, {"water_readings": readings(
        [("s1", 1, 5, 0), ("s1", 9, 2, 1), ("s1 ", 3, None, 2), ("s1", 4, None, 3), ("s1 ", 5, 7, 4)]
    )})
    got = {r.reading_id: (r.sensor_id, r.ts_ms - BASE_MS, r.vc_sum) for r in sensors.keyed_running_sum(spark, folder).collect()}
    assert got == {
        1: ("s1", 1000, 5), 2: ("s1", 1000, 7), 3: ("s1 ", 3000, 0), 4: ("s1", 1000, 7), 5: ("s1 ", 3000, 7),
    }


def test_bounded_watermark_uses_strictly_earlier_arrivals(spark):
    folder = write_tables(spark, {"water_readings": readings([("a", 5, 1, 0), ("b", 2, 1, 1), ("a", 9, 1, 2)])})
    got = {r.reading_id: (r.max_seen_ms, r.watermark_ms) for r in sensors.bounded_watermark(spark, folder).collect()}
    assert got[1] == (None, None)
    assert got[2] == (BASE_MS + 5000, BASE_MS + 5000 - 3001)
    assert got[3] == (BASE_MS + 5000, BASE_MS + 5000 - 3001)


def test_allowed_lateness_refires_for_each_accepted_late_row(spark):
    times = [1, 19, 2, 20, 3, 30, 4]
    folder = write_tables(spark, {"water_readings": readings([("k", t, 1, i) for i, t in enumerate(times)])})
    got = {
        (r.window_start - BASE_MS, r.firing_no): [m - BASE_MS for m in r.members]
        for r in sensors.allowed_lateness(spark, folder).collect()
    }
    assert got == {
        (0, 0): [1000, 2000],
        (0, 1): [1000, 2000, 3000],
        (10000, 0): [19000],
        (20000, 0): [20000],
        (30000, 0): [30000],
    }


def test_window_top3_counts_levels_per_sliding_window(spark):
    pairs = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (9, 4), (12, 2)]
    folder = write_tables(spark, {"water_readings": readings([("s", t, vc, i) for i, (t, vc) in enumerate(pairs)])})
    got: dict[int, list[tuple[int, int]]] = {}
    for r in sensors.sensor_window_top3(spark, folder).collect():
        got.setdefault(r.window_end - BASE_MS, []).append((r.rank, r.vc, r.cnt))
    got = {k: [(vc, cnt) for _, vc, cnt in sorted(v)] for k, v in got.items()}
    assert got == {
        5000: [(1, 2), (2, 1)],
        10000: [(3, 3), (1, 2), (2, 1)],
        15000: [(3, 3), (2, 1), (4, 1)],
        20000: [(2, 1)],
    }


def test_interval_join_bounds_are_inclusive(spark):
    folder = write_tables(spark, {"water_readings": readings(
        [("k", 100, 1, 0, 1), ("k", 100, 1, 1, 2), ("k", 110, 1, 2, 2), ("k", 111, 1, 3, 2), ("j", 100, 1, 4, 2)]
    )})
    got = sorted((r.left_ts - BASE_MS, r.right_ts - BASE_MS) for r in sensors.interval_join_sensors(spark, folder).collect())
    assert got == [(100000, 100000), (100000, 110000)]


def test_interval_join_diverts_late_left_rows(spark):
    rows = [("k", 100, 1, 0, 1), ("k", 50, 1, 1, 1), ("k", 100, 1, 2, 2), ("k", 89, 1, 3, 1), ("k", 90, 1, 4, 1)]
    folder = write_tables(spark, {"water_readings": readings(rows)})
    late = [r.ts_ms - BASE_MS for r in sensors.interval_join_late_left(spark, folder).collect()]
    assert late == [89000]


def test_event_timer_fires_when_the_watermark_reaches_it(spark, monkeypatch):
    folder = write_tables(spark, {"water_readings": readings([("k", 1, 1, 0), ("k", 1, 1, 1), ("k", 20, 1, 2), ("k", 25, 1, 3)])})
    got = {
        r.timer_ms - BASE_MS: (r.registrations, None if r.fire_watermark is None else r.fire_watermark - BASE_MS)
        for r in sensors.event_timer(spark, folder, delay_ms=0).collect()
    }
    assert got == {6000: (2, 19999), 25000: (1, None), 30000: (1, None)}


def test_side_output_routes_partition_the_input(spark):
    folder = write_tables(spark, {"water_readings": readings([("s", i, v, i) for i, v in enumerate([1, 2, 3, 4, 5, 6, 7, 8, -1, None])])})
    df = sensors.side_output_routes(spark, folder)
    routes = {name: sorted(r.vc if r.vc is not None else -99 for r in part.collect()) for name, part in sensors.split_routes(df).items()}
    assert routes == {"main": [-99, -1, 3, 6], "fp": [1, 4, 7], "sp": [2, 5, 8]}


def test_partition_by_key_colocates_each_sensor(spark):
    folder = write_tables(spark, {"water_readings": readings([(f"s{i % 5}", i, i, i) for i in range(50)])})
    df = sensors.partition_by_key(spark, folder, partitions=4)
    placed = df.select("sensor_id", F.spark_partition_id().alias("p")).distinct().collect()
    assert len(placed) == len({r.sensor_id for r in placed}) == 5
    assert df.count() == 50


def test_partition_custom_places_rows_by_key_modulo(spark):
    rows = [(i + 1, "left", k, f"l{k}", at(i)) for i, k in enumerate([0, 1, 2, 3, 5, 8])]
    folder = write_tables(spark, {"keyed_labels": rows})
    df = labels.partition_custom(spark, folder, n=3)
    assert df.rdd.getNumPartitions() == 3
    assert all(r.p == r.partition_no for r in df.select("partition_no", F.spark_partition_id().alias("p")).collect())
    bad = write_tables(spark, {"keyed_labels": rows + [(99, "left", -1, "neg", at(9))]})
    with pytest.raises(Exception):
        labels.partition_custom(spark, bad).collect()


def test_iterate_until_zero_matches_the_loop(spark):
    folder = write_tables(spark, {"water_readings": readings([("s", i, v, i) for i, v in enumerate([0, 1, 2, 5, -3, None])])})
    got = sorted((r.start_value, r.result, r.rounds) for r in sensors.iterate_until_zero(spark, folder).collect())

    def loop(v):
        rounds = 0
        while True:
            v -= 1
            rounds += 1
            if v <= 0:
                return v, rounds

    assert got == sorted((v, *loop(v)) for v in [0, 1, 2, 5, -3])


def test_collection_columns_render_and_count(spark):
    folder = write_tables(spark, {"water_readings": readings([("s", 1, 3, 0), ("s", 2, None, 1), ("s", 3, 7, 2), ("s", 4, 3, 3), ("t", 1, None, 4)])})
    got = {r.sensor_id: r for r in sensors.collection_columns(spark, folder).collect()}
    s = got["s"]
    assert (s.vcs, s.sorted_desc, s.top, s.n, s.rendered, s.vc_counts) == ([3, 7, 3], [7, 3, 3], 7, 3, "[3, 7, 3]", {3: 2, 7: 1})
    t = got["t"]
    assert (t.vcs, t.top, t.n, t.rendered, t.vc_counts) == ([], None, 0, "[]", {})


def test_routes_are_written_as_one_folder_each(spark, tmp_path):
    folder = write_tables(spark, {"water_readings": readings([("s", i, v, i) for i, v in enumerate([1, 2, 3, None])])})
    out = str(tmp_path / "routes")
    sensors.write_routes(sensors.side_output_routes(spark, folder), out)
    back = {r.route: r.n for r in spark.read.parquet(out).groupBy("route").agg(F.count("*").alias("n")).collect()}
    assert back == {"fp": 1, "sp": 1, "main": 2}


def test_recursive_loop_equals_the_fixed_point(spark):
    folder = write_tables(spark, {"water_readings": readings([("s", i, v, i) for i, v in enumerate([0, 1, 2, 5, -3, None, 12])])})
    df = sensors.readings(spark, folder)
    looped = sorted(tuple(r) for r in sensors.decrement_loop(df).collect())
    closed = sorted(tuple(r) for r in sensors.decrement_to_zero(df).collect())
    assert looped == closed
