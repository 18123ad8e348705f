"""Live jobs deliver what the batch jobs find, wherever the feed is cut and the stream restarted."""

from __future__ import annotations

import os
import random
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, duck_for, spark_rows, sql_rows
from tests.tables import BASE_MS, at, text_lines, write_tables
from tidewater.operators.timers import PriceAlertState
from tidewater.plans import sensors, stocks, text_jobs
from tidewater.plans.series_sql import READINGS_ARCHIVE_SQL
from tidewater.sources.tables import SCHEMAS, read_table
from tidewater.streaming import jobs, live
from tidewater.streaming.portions import end_feed
from tidewater.streaming.sources import landed_feed

# After which files the stream is stopped and started again; each file is a micro-batch.
CUTS = [[1], [1, 2, 1]]


class Landing:
    """Feeds that land file by file, in their order."""

    def __init__(self, spark, folder):
        self.spark, self.folder, self.root = spark, folder, tempfile.mkdtemp(prefix="live-")
        self.sink, self.checkpoint = f"{self.root}/sink", f"{self.root}/checkpoint"

    def stream(self, feed):
        return landed_feed(self.spark, f"{self.root}/{feed}", feed, 1)

    def parts(self, feed, order, n):
        rows = read_table(self.spark, self.folder, feed).orderBy(order).collect()
        cut = [round(i * len(rows) / n) for i in range(n + 1)]
        frames = [self.spark.createDataFrame(rows[a:b], SCHEMAS[feed]) for a, b in zip(cut, cut[1:])]
        return [lambda df=df: df.coalesce(1).write.mode("append").parquet(f"{self.root}/{feed}") for df in frames]

    def end(self, feed):
        return lambda: end_feed(self.spark, f"{self.root}/{feed}", SCHEMAS[feed])

    def result(self, name):
        return self.spark.read.parquet(f"{self.sink}/{name}").drop("batch_id")


def run_in_portions(landing, feed, order, start, cuts):
    files = [*landing.parts(feed, order, sum(cuts)), landing.end(feed)]
    for count in [*cuts, 1]:
        for _ in range(count):
            files.pop(0)()
        start().awaitTermination()


@pytest.fixture(scope="module")
def readings(spark):
    pick = random.Random(6)
    rows = []
    for i in range(160):
        late = pick.choice([0, 0, 0, 2_000, 12_000, 18_000, 25_000, 60_000])
        ts = BASE_MS + 700 * i - late
        rows.append((i + 1, 1 + i % 2, pick.choice(["a", "a", "a ", "b"]), ts, pick.choice([None, *range(9)]), at(0.7 * (i // 2))))
    thresholds = [(i + 1, at(0.7 * pick.randrange(90)), pick.choice([None, 2, 4, 6, 7])) for i in range(25)]
    return write_tables(spark, {"water_readings": rows, "level_thresholds": thresholds})


@pytest.mark.parametrize("cuts", CUTS)
def test_late_firings(spark, readings, cuts):
    landing = Landing(spark, readings)
    start = lambda: live.late_firing_stream(landing.stream("water_readings"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "water_readings", ["arrived_at", "reading_id"], start, cuts)
    found = landing.result("firings")
    assert found.where("firing_no > 1").count() > 0
    if len(cuts) > 1:  # firings leave the stream while it runs
        assert spark.read.parquet(f"{landing.sink}/firings").select("batch_id").distinct().count() > 2
    assert_same_rows(spark_rows(found), spark_rows(sensors.allowed_lateness(spark, readings).select(found.columns)))


@pytest.mark.parametrize("cuts", CUTS)
def test_arrival_timers(spark, readings, cuts):
    landing = Landing(spark, readings)
    start = lambda: live.arrival_timer_stream(landing.stream("water_readings"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "water_readings", ["arrived_at", "reading_id"], start, cuts)
    found = landing.result("firings")
    assert found.agg(F.sum("registrations")).first()[0] == 160
    assert_same_rows(spark_rows(found), spark_rows(sensors.processing_timer(spark, readings).select(found.columns)))


@pytest.mark.parametrize("cuts", CUTS)
def test_price_alerts(spark, cuts):
    pick = random.Random(7)
    rows = []
    for i in range(200):
        moment = BASE_MS + 800 * i - pick.choice([0, 0, 0, 900, 2_900])
        rows.append((i + 1, pick.choice(["x", "x", "y"]), pick.choice([None, *range(20, 26)]), moment))
    folder = write_tables(spark, {"stock_ticks": rows})
    landing = Landing(spark, folder)
    start = lambda: live.price_alert_stream(landing.stream("stock_ticks"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "stock_ticks", ["tick_id"], start, cuts)
    found = landing.result("alerts")
    assert_same_rows(spark_rows(found), spark_rows(stocks.rising_price_alerts(spark, folder).select(found.columns)))


def test_ticks_pass_open_timers_without_a_look_at_each():
    state, fired = PriceAlertState("A", delay_ms=200_000), []
    started = time.process_time()
    for moment in range(200_000):
        state.tick(moment, 1, fired)
    assert time.process_time() - started < 20
    state.fire_due(fired, None)
    assert [at for _, at, _ in fired] == list(range(200_001, 400_000))


def test_a_tick_too_late_fails_the_stream(spark):
    landing = Landing(spark, write_tables(spark, {"stock_ticks": [(1, "x", 5, 10_000), (2, "x", 6, 20_000), (3, "x", 7, 16_000)]}))
    for land in landing.parts("stock_ticks", ["tick_id"], 3):
        land()
    with pytest.raises(Exception, match="tick 3 is more than 3000 ms behind"):
        live.price_alert_stream(landing.stream("stock_ticks"), landing.sink, landing.checkpoint, available_now=True).awaitTermination()


def test_rows_after_the_end_fail_the_stream(spark, readings):
    landing = Landing(spark, readings)
    part, other = landing.parts("water_readings", ["arrived_at", "reading_id"], 2)
    part(), landing.end("water_readings")(), other()
    with pytest.raises(Exception, match="rows after the end of readings"):
        live.arrival_timer_stream(landing.stream("water_readings"), landing.sink, landing.checkpoint, available_now=True).awaitTermination()


@pytest.mark.parametrize("cuts", CUTS)
def test_first_seen_flags(spark, cuts):
    pick = random.Random(8)
    values = [" ".join(pick.choices(["a", "A", "b", "", "é", *map(str, range(40))], k=pick.randrange(6))) for _ in range(60)]
    folder = write_tables(spark, {"text_lines": text_lines(values, [i // 3 for i in range(60)])})
    landing = Landing(spark, folder)
    start = lambda: live.first_seen_stream(landing.stream("text_lines"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "text_lines", ["arrived_at", "line_id"], start, cuts)
    found = landing.result("tokens")
    assert_same_rows(spark_rows(found), spark_rows(text_jobs.first_seen_flags(spark, folder).select(found.columns)))
    assert not os.path.exists(f"{landing.checkpoint}/state")  # words are looked up in the table delivered


@pytest.mark.parametrize("cuts", CUTS)
def test_archive_holds_every_reading_once(spark, cuts):
    pick = random.Random(9)
    rows = []
    for i in range(120):
        hours_late = pick.choice([0, 0, 1, 30])
        new = (1 + i % 2, pick.choice(["a", "a ", "é"]), BASE_MS + 60_000 * i - 3_600_000 * hours_late, pick.choice([None, 1, 2]))
        rows.append((i + 1, *(pick.choice(rows)[1:5] if i % 3 == 2 else new), at(60 * (i // 2))))
    folder = write_tables(spark, {"water_readings": rows})
    landing = Landing(spark, folder)
    start = lambda: live.archive_stream(landing.stream("water_readings"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "water_readings", ["arrived_at", "reading_id"], start, cuts)
    found = landing.result("archive")
    assert_same_rows(spark_rows(found), sql_rows(duck_for(folder), READINGS_ARCHIVE_SQL, found.columns))
    assert not os.path.exists(f"{landing.checkpoint}/state")  # readings are looked up in the archive
    hour = spark.read.parquet(f"{landing.sink}/archive").where(f"hour_start = {BASE_MS}")
    assert "hour_start" in hour._jdf.queryExecution().executedPlan().toString().split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("cuts", CUTS)
def test_sessions(spark, cuts):
    pick = random.Random(10)
    values = [" ".join(pick.choices(["a", "A", "b", "", "c"], k=pick.randrange(5))) for _ in range(80)]
    lines = text_lines(values, [1.5 * (i // 2) for i in range(80)], [pick.choice([1, 2]) for _ in range(80)])
    folder = write_tables(spark, {"text_lines": lines})
    landing = Landing(spark, folder)
    start = lambda: live.session_stream(landing.stream("text_lines"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "text_lines", ["arrived_at", "line_id"], start, cuts)
    found = landing.result("sessions")
    assert_same_rows(spark_rows(found), spark_rows(text_jobs.session_cogroup_word_counts(spark, folder).select(found.columns)))


@pytest.mark.parametrize("cuts", CUTS)
def test_window_pairs_equal_the_batch_join_without_a_state_store(spark, cuts):
    pick = random.Random(14)
    values = [" ".join(pick.choices(["a", "b", "c", "d", ""], k=3)) for _ in range(120)]
    lines = text_lines(values, [1.5 * (i // 2) for i in range(120)], [pick.choice([1, 2]) for _ in range(120)])
    folder = write_tables(spark, {"text_lines": lines})
    landing = Landing(spark, folder)
    start = lambda: live.window_pair_stream(landing.stream("text_lines"), landing.sink, landing.checkpoint, available_now=True)
    run_in_portions(landing, "text_lines", ["arrived_at", "line_id"], start, cuts)
    found = landing.result("pairs")
    assert_same_rows(spark_rows(found), spark_rows(text_jobs.window_join_word_counts(spark, folder).select(found.columns)))
    assert not os.path.exists(f"{landing.checkpoint}/state")


def test_running_sums_need_no_task_for_a_whole_sensor(spark, readings):
    landing = Landing(spark, readings)
    for land in landing.parts("water_readings", ["arrived_at", "reading_id"], 2):
        land()
        jobs.running_sensor_sum(spark, f"{landing.root}/water_readings", landing.sink, landing.checkpoint, available_now=True).awaitTermination()
    found = landing.result("sums")
    assert_same_rows(spark_rows(found), spark_rows(sensors.keyed_running_sum(spark, readings).select(found.columns)))
    assert not os.path.exists(f"{landing.checkpoint}/state")
