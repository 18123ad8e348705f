"""Streaming jobs resume from their checkpoints and end equal to the batch jobs."""

from __future__ import annotations

import os
import tempfile
import time

from tests.tables import at, text_lines, write_tables
from tidewater.plans import orders, sensors, text_jobs
from tidewater.sources.tables import read_table
from tidewater.streaming import jobs


def land(spark, df, order, folder, parts):
    """Write ``df`` as ``parts`` parquet files in arrival order, oldest modification time first."""
    staging = tempfile.mkdtemp(prefix="staging-")
    df.repartitionByRange(parts, *order).write.mode("overwrite").parquet(staging)
    names = sorted(n for n in os.listdir(staging) if n.startswith("part-"))
    paths = []
    for i, name in enumerate(names):
        target = os.path.join(folder, f"batch-{i:03d}.parquet")
        os.replace(os.path.join(staging, name), target)
        os.utime(target, (time.time() - 1000 + i, time.time() - 1000 + i))
        paths.append(target)
    return paths


def test_running_sensor_sum_survives_restart(spark):
    rows = []
    for i in range(40):
        rows.append((i + 1, 1, ["a", "b", "a", "a "][i % 4], 1_000 * i, None if i % 7 == 0 else i, at(i)))
    folder = write_tables(spark, {"water_readings": rows})
    readings = read_table(spark, folder, "water_readings")
    root = tempfile.mkdtemp(prefix="stream-")
    landing, later = os.path.join(root, "landing"), os.path.join(root, "later")
    os.makedirs(landing)
    os.makedirs(later)
    files = land(spark, readings, ["arrived_at", "reading_id"], later, 4)
    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    for batch in (files[:2], files[2:]):
        for path in batch:
            os.replace(path, os.path.join(landing, os.path.basename(path)))
        jobs.running_sensor_sum(spark, landing, sink, ckpt, available_now=True).awaitTermination()
    streamed = spark.read.parquet(sink).select("reading_id", "sensor_id", "ts_ms", "vc_sum")
    batch = sensors.keyed_running_sum(spark, folder)
    assert streamed.count() == 40
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_order_changes_stream_sums_to_the_batch_counts(spark):
    values = ["o1,5,1,100", "o2,5,1,101", "o1,5,2,102", "o1,5,1,99", "o2,5,2,103", "o3,1,1,5", "o3,1,1,5"]
    folder = write_tables(spark, {"order_lines": [(i + 1, at(i), v) for i, v in enumerate(values)]})
    root = tempfile.mkdtemp(prefix="orders-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "order_lines"), ["arrived_at", "line_id"], landing, 3)
    changes, ckpt = os.path.join(root, "changes"), os.path.join(root, "ckpt")
    jobs.order_type_changes(spark, landing, changes, ckpt, available_now=True).awaitTermination()
    counts = {r.type: r.order_count for r in jobs.type_counts_from_changes(spark.read.parquet(changes)).collect()}
    assert counts == {r.type: r.order_count for r in orders.order_type_counts(spark, folder).collect()}
    assert counts == {1: 1, 2: 2}


def test_windowed_word_counts_stream_equals_batch(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["b a", "b", "a c", "c"], [1, 4, 6, 30])})
    root = tempfile.mkdtemp(prefix="words-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "text_lines"), ["arrived_at", "line_id"], landing, 2)
    counts = jobs.windowed_word_counts(spark, landing)
    q = counts.writeStream.format("memory").queryName("wc_stream").outputMode("complete").start()
    q.processAllAvailable()
    q.stop()
    streamed = sorted(tuple(r) for r in spark.sql("SELECT word, window_start, cnt FROM wc_stream").collect())
    batch = sorted(tuple(r) for r in text_jobs.socket_windowed_word_count(spark, folder).collect())
    assert streamed == batch


def _stream_to_rows(spark, df, root, name):
    sink, ckpt = os.path.join(root, name), os.path.join(root, f"{name}-ckpt")
    q = df.writeStream.format("parquet").option("checkpointLocation", ckpt).trigger(availableNow=True).start(sink)
    q.awaitTermination()
    return spark.read.parquet(sink)


def test_keyed_label_pairs_stream_equals_batch_join(spark):
    from tidewater.plans import labels
    from tidewater.streaming.sources import landed_feed

    rows = [(i + 1, "left" if i % 2 else "right", i % 5, None if i == 3 else f"l{i}", at(i)) for i in range(30)]
    folder = write_tables(spark, {"keyed_labels": rows})
    root = tempfile.mkdtemp(prefix="pairs-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "keyed_labels"), ["arrived_at", "label_id"], landing, 3)
    stream = landed_feed(spark, landing, "keyed_labels", 1)
    pairs = jobs.keyed_label_pairs(stream.where("side = 'left'"), stream.where("side = 'right'"))
    streamed = _stream_to_rows(spark, pairs, root, "pairs")
    batch = labels.keyed_label_join(spark, folder)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_interval_join_stream_matches_batch_on_ordered_input(spark):
    from tidewater.streaming.sources import landed_feed

    rows = []
    for i in range(40):
        rows.append((i + 1, 1 + i % 2, f"s{i % 3}", 1_700_000_000_000 + 1_000 * i, i, at(i)))
    folder = write_tables(spark, {"water_readings": rows})
    root = tempfile.mkdtemp(prefix="ijoin-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "water_readings"), ["arrived_at", "reading_id"], landing, 2)
    stream = landed_feed(spark, landing, "water_readings", 1)
    joined = jobs.interval_join_stream(stream.where("channel = 1"), stream.where("channel = 2"))
    streamed = _stream_to_rows(spark, joined, root, "joined")
    batch = sensors.interval_join_sensors(spark, folder)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_window_top_n_stream_matches_batch_for_closed_windows(spark):
    pairs = [(1, 1), (2, 1), (3, 2), (6, 3), (7, 3), (8, 3), (9, 4), (12, 2), (40, 7)]
    rows = [(i + 1, 1, "s", 1_700_000_000_000 + t * 1000, vc, at(i)) for i, (t, vc) in enumerate(pairs)]
    folder = write_tables(spark, {"water_readings": rows})
    root = tempfile.mkdtemp(prefix="topn-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "water_readings"), ["arrived_at", "reading_id"], landing, 3)
    from tidewater.streaming.sources import landed_feed

    top = jobs.window_top_n_stream(landed_feed(spark, landing, "water_readings", 1))
    streamed = sorted(tuple(r) for r in _stream_to_rows(spark, top, root, "top").collect())
    batch = sorted(
        tuple(r) for r in sensors.sensor_window_top3(spark, folder).where("window_end <= 1700000020000").collect()
    )
    assert streamed == batch


def test_replayed_watermark_stream_equals_batch(spark):
    rows = [(i + 1, 1, "s", 1_000 * t, 1, at(i)) for i, t in enumerate([5, 2, 9, 1, 12, 3, 15, 4, 20, 6])]
    folder = write_tables(spark, {"water_readings": rows})
    root = tempfile.mkdtemp(prefix="marks-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "water_readings"), ["arrived_at", "reading_id"], landing, 4)
    from tidewater.streaming.sources import landed_feed

    sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
    stream = landed_feed(spark, landing, "water_readings", 1)
    jobs.replay_watermark_stream(spark, stream, ["arrived_at", "reading_id"], "ts_ms", sink, ckpt, True).awaitTermination()
    got = {r.reading_id: r.max_seen for r in spark.read.parquet(os.path.join(sink, "rows")).collect()}
    want = {r.reading_id: r.max_seen_ms for r in sensors.bounded_watermark(spark, folder).collect()}
    assert got == want


def test_event_timer_stream_fires_each_timer_once(spark):
    from tidewater.streaming.sources import landed_feed
    from tidewater.streaming.timers import event_timer_stream

    base = 1_700_000_000_000
    times = [1, 1, 20, 25, 3, 40, 200]
    rows = [(i + 1, 1, "k" if i % 2 == 0 else "j", base + 1000 * t, 1, at(i)) for i, t in enumerate(times)]
    folder = write_tables(spark, {"water_readings": rows})
    root = tempfile.mkdtemp(prefix="timers-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "water_readings"), ["arrived_at", "reading_id"], landing, 3)
    fired = event_timer_stream(landed_feed(spark, landing, "water_readings", 1), delay="0 seconds")
    got = {(r.sensor_id, r.timer_ms - base): r for r in _stream_to_rows(spark, fired, root, "fired").collect()}
    batch = {
        (r.sensor_id, r.timer_ms - base): r.registrations
        for r in sensors.event_timer(spark, folder, delay_ms=0).collect()
        if r.fire_watermark is not None
    }
    assert {k: r.registrations for k, r in got.items() if k in batch} == batch
    assert all(r.fire_watermark >= r.timer_ms for r in got.values())


def test_message_stream_drops_redelivered_copies(spark):
    # Made-up topic records for the test: offset 1 of partition 0 is delivered twice.
    rows = [(0, 0, at(0), None, "WC a 1 1"), (0, 1, at(1), None, "WC b 2 2"), (1, 0, at(2), None, ""),
            (0, 1, at(1), None, "WC b 2 2"), (1, 1, at(4), "k", "WC c x 4")]
    folder = write_tables(spark, {"wc_messages": rows})
    for within in (None, "1 hour"):
        root = tempfile.mkdtemp(prefix="topic-")
        landing = os.path.join(root, "landing")
        os.makedirs(landing)
        land(spark, read_table(spark, folder, "wc_messages"), ["msg_timestamp", "kafka_partition", "kafka_offset"], landing, 2)
        sink, ckpt = os.path.join(root, "sink"), os.path.join(root, "ckpt")
        jobs.capture_messages(spark, landing, sink, ckpt, available_now=True, redelivered_within=within).awaitTermination()
        got = sorted(tuple(r) for r in spark.read.parquet(sink).collect())
        assert got == [(0, 0, "WC a 1 1"), (0, 1, "WC b 2 2"), (1, 0, ""), (1, 1, "WC c x 4")]


def test_sql_over_a_streaming_view_stays_a_stream(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["ab c ab", "c de", "x", "y"], [1, 2, 30, 60])})
    root = tempfile.mkdtemp(prefix="sqlview-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "text_lines"), ["arrived_at", "line_id"], landing, 4)
    long_words = text_jobs.long_word_counts_sql(jobs.windowed_word_counts(spark, landing))
    assert long_words.isStreaming
    q = long_words.writeStream.format("memory").queryName("long_words").outputMode("complete").start()
    q.processAllAvailable()
    q.stop()
    got = sorted((r.word, r.frequency) for r in spark.sql("SELECT word, frequency FROM long_words").collect())
    assert got == [("ab", 2), ("de", 1)]


def test_window_join_stream_equals_batch(spark):
    from tidewater.streaming.sources import landed_feed

    values = ["w", "w", "w", "w", "v", "v", "", ""]
    seconds = [1, 2, 12, 6, 7, 9, 3600, 7200]
    channels = [1, 1, 1, 2, 1, 2, 1, 1]
    folder = write_tables(spark, {"text_lines": text_lines(values, seconds, channels)})
    root = tempfile.mkdtemp(prefix="wjoin-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "text_lines"), ["arrived_at", "line_id"], landing, 4)
    joined = jobs.window_join_stream(landed_feed(spark, landing, "text_lines", 1))
    streamed = sorted(tuple(r) for r in _stream_to_rows(spark, joined, root, "pairs").collect())
    batch = sorted(tuple(r) for r in text_jobs.window_join_word_counts(spark, folder).collect())
    assert streamed == batch and len(batch) == 10


def test_session_cogroup_stream_equals_batch(spark):
    from tidewater.streaming.sources import landed_feed

    values = ["w a", "w", "w b", "a w", "", ""]
    seconds = [1, 4, 9, 10, 3600, 7200]
    channels = [1, 2, 1, 2, 1, 1]
    folder = write_tables(spark, {"text_lines": text_lines(values, seconds, channels)})
    root = tempfile.mkdtemp(prefix="cogroup-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    land(spark, read_table(spark, folder, "text_lines"), ["arrived_at", "line_id"], landing, 4)
    sessions = jobs.session_cogroup_stream(landed_feed(spark, landing, "text_lines", 1))
    streamed = sorted(tuple(r) for r in _stream_to_rows(spark, sessions, root, "sessions").collect() if r.word != "")
    batch = sorted(
        tuple(r) for r in text_jobs.session_cogroup_word_counts(spark, folder).collect() if r.word != ""
    )
    assert streamed == batch and len(batch) == 5
