"""Jobs whose results leave the running stream as soon as they are due.

Each returns a stream started with :func:`~tidewater.streaming.portions.run_portions`. Its
results, read from the sink folder, are those of the batch job over the whole feed, wherever
the feed is cut into micro-batches and however often the stream is stopped and started again.
Feeds are delivered in their arrival order and end with
:func:`~tidewater.streaming.portions.end_feed`.
"""

from __future__ import annotations

from collections import deque

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.windows import window_start
from tidewater.operators.scan import Running, running
from tidewater.operators.timers import PRICE_ALERT_SCHEMA, PriceAlertState
from tidewater.operators.watermark import lateness_class, with_max_seen
from tidewater.plans.ingest import alerts_above_threshold
from tidewater.plans.sensors import ARRIVAL_ORDER, arrival_timers
from tidewater.plans.text_jobs import channel_word_counts, first_occurrence_flags, first_occurrences
from tidewater.plans.text_jobs import joined_in_windows, merged_sessions, session_parts, token_rows
from tidewater.session import pinned
from tidewater.streaming.portions import Outcome, Portion, run_portions


def _greatest(df: DataFrame, value: Column | str, before: int | None) -> int | None:
    """The greatest ``value`` so far, ``before`` included; null if there is none."""
    found = df.agg(F.max(value)).first()[0]
    return max((v for v in (found, before) if v is not None), default=None)


def late_firing_stream(
    readings: DataFrame, sink_dir: str, checkpoint_dir: str, delay_ms: int = 10000, lateness_ms: int = 10000,
    size_ms: int = 10000, available_now: bool = False,
) -> StreamingQuery:
    """Event-time windows per sensor that fire when they close, and again for each accepted late reading.

    The clock is the greatest event time that has arrived, from any sensor. A window closes
    once the clock, less ``delay_ms``, reaches its end; its readings are kept for
    ``lateness_ms`` more. Firings land in ``sink_dir/firings``.
    """
    keys = ["sensor_id", "window_start"]
    window_end = F.col("window_start") + size_ms

    def step(portion: Portion) -> Outcome:
        rows, before = portion.rows["readings"], portion.values.get("clock")
        clock = _greatest(rows, "ts_ms", before)
        passed = lambda moment, clock: F.lit(False) if clock is None else moment <= clock - delay_ms
        scanned = with_max_seen(rows, ARRIVAL_ORDER, "ts_ms").withColumns(
            {"max_seen_ms": F.greatest("max_seen_ms", F.lit(before).cast("bigint")), "window_start": window_start(F.col("ts_ms"), size_ms)}
        )
        status = lateness_class(F.col("max_seen_ms"), window_end, delay_ms, lateness_ms)
        accepted = scanned.withColumn("status", status).where("status != 'dropped'").select(
            *keys, *ARRIVAL_ORDER, "ts_ms", (F.col("status") == "late").alias("late"), F.lit(True).alias("fresh")
        )
        held = pinned(portion.tables["open"].withColumn("fresh", F.lit(False)).unionByName(accepted))
        windows = held.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(*ARRIVAL_ORDER, "ts_ms", "late", "fresh"))).alias("all"))
        windows = windows.select(
            *keys, F.filter("all", lambda r: ~r.late).alias("on_time"), F.filter("all", lambda r: r.late).alias("late")
        )
        times = lambda readings: F.transform(readings, lambda r: r.ts_ms)
        closes = ~passed(window_end, before) & (F.lit("readings" in portion.ended) | passed(window_end, clock))
        first = windows.where((F.size("on_time") > 0) & closes).select(
            *keys, F.lit(0).alias("firing_no"), times("on_time").alias("members")
        )
        again = windows.select("*", F.posexplode("late").alias("place", "reading")).where("reading.fresh").select(
            *keys, (F.col("place") + 1).cast("int").alias("firing_no"),
            times(F.concat("on_time", F.slice("late", F.lit(1), F.col("place") + 1))).alias("members"),
        )
        stays = F.lit("readings" not in portion.ended) & ~passed(window_end + lateness_ms, clock)
        return Outcome({"firings": first.unionByName(again)}, {"open": held.where(stays).drop("fresh")}, {"clock": clock})

    feed = {"readings": readings.select(*ARRIVAL_ORDER, "sensor_id", "ts_ms")}
    state = {"open": "sensor_id string, window_start bigint, arrived_at timestamp, reading_id bigint, ts_ms bigint, late boolean"}
    return run_portions(feed, step, state, sink_dir, checkpoint_dir, available_now)


def controlled_alert_stream(
    readings: DataFrame, thresholds: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False
) -> StreamingQuery:
    """Alerts on readings above the threshold in force when they arrived, both feeds being live.

    A reading waits until the threshold feed has got as far as its arrival; then no update
    that it would have to follow can still come. A row with a null threshold changes nothing
    but moves that feed's clock, so it serves as a sign of life. Of the thresholds, those stay
    that a reading may still need. Alerts land in ``sink_dir/alerts``, thresholds that have
    taken effect in ``sink_dir/thresholds``.
    """
    received, arrived = F.unix_micros("received_at"), F.unix_micros("arrived_at")

    def step(portion: Portion) -> Outcome:
        before = portion.values.get("received")
        clock = _greatest(portion.rows["thresholds"], received, before)
        arrivals = _greatest(portion.rows["readings"], arrived, portion.values.get("arrived"))
        over = F.lit("thresholds" in portion.ended)
        known = F.lit(clock).cast("bigint")
        waiting = portion.tables["waiting"].unionByName(portion.rows["readings"].where("vc is not null"))
        versions = portion.tables["versions"].unionByName(portion.rows["thresholds"].where("threshold is not null"))
        judged = over | F.coalesce(arrived <= known, F.lit(False))
        alerts = alerts_above_threshold(waiting.where(judged), versions)

        # An update is settled once the clock has left its moment, as a later one of the same moment replaces it.
        newest = versions.groupBy("received_at").agg(F.max(F.struct("threshold_id", "threshold")).alias("v"))
        settled = (over | (received < known)) & (F.lit(before is None) | (received >= F.lit(before).cast("bigint")))
        settled = settled & F.lit(not portion.values.get("over"))
        effective = newest.where(settled).select("v.threshold_id", "received_at", "v.threshold")

        needed = None if clock is None or arrivals is None else min(clock, arrivals)
        oldest = versions.where(received < F.lit(needed).cast("bigint")).agg(F.max(received)).first()[0]
        return Outcome(
            {"alerts": alerts, "thresholds": effective},
            {"waiting": waiting.where(~judged), "versions": versions.where(received >= oldest) if oldest else versions},
            {"received": clock, "arrived": arrivals, "over": "thresholds" in portion.ended},
        )

    feeds = {
        "readings": readings.select("reading_id", "sensor_id", "vc", "arrived_at"),
        "thresholds": thresholds.select("threshold_id", "received_at", "threshold"),
    }
    state = {
        "waiting": "reading_id bigint, sensor_id string, vc int, arrived_at timestamp",
        "versions": "threshold_id bigint, received_at timestamp, threshold int",
    }
    return run_portions(feeds, step, state, sink_dir, checkpoint_dir, available_now)


def arrival_timer_stream(
    readings: DataFrame, sink_dir: str, checkpoint_dir: str, delay_ms: int = 5000, available_now: bool = False
) -> StreamingQuery:
    """Per sensor, a callback ``delay_ms`` after each reading's arrival, once the feed's clock gets there.

    The clock is the latest arrival. Equal times of a sensor fire once, with the number of
    readings that asked for them. Firings land in ``sink_dir/firings``.
    """

    def step(portion: Portion) -> Outcome:
        rows = portion.rows["readings"]
        clock = _greatest(rows, F.unix_millis("arrived_at"), portion.values.get("clock"))
        timers = portion.tables["armed"].unionByName(arrival_timers(rows, delay_ms))
        timers = timers.groupBy("sensor_id", "fire_ms").agg(F.sum("registrations").alias("registrations"))
        due = F.lit("readings" in portion.ended) | F.coalesce(F.col("fire_ms") <= F.lit(clock).cast("bigint"), F.lit(False))
        return Outcome({"firings": timers.where(due)}, {"armed": timers.where(~due)}, {"clock": clock})

    state = {"armed": "sensor_id string, fire_ms bigint, registrations bigint"}
    return run_portions({"readings": readings.select("sensor_id", "arrived_at")}, step, state, sink_dir, checkpoint_dir, available_now)


_PRICE_STATE = "stock_name string, last_price bigint, max_time bigint, remembered bigint, armed array<bigint>, buffer array<bigint>"


def _advance_prices(delay_ms: int, ended: bool):
    """Walk one stock's ordered ticks from its saved state on; firings first, then a row with the new state."""
    columns = ["fire_time", "prices", *(part.split()[0] for part in _PRICE_STATE.split(", "))]

    def optional(value: float | None) -> int | None:
        return None if pd.isna(value) else int(value)

    def advance(key: tuple, ticks: pd.DataFrame, saved: pd.DataFrame) -> pd.DataFrame:
        state = PriceAlertState(key[0], delay_ms)
        for row in saved.itertuples():
            state.last_price, state.max_time, state.remembered = map(optional, (row.last_price, row.max_time, row.remembered))
            state.armed, state.buffer = deque(map(int, row.armed)), list(map(int, row.buffer))
        fired: list[tuple[str, int, list[int]]] = []
        ticks = ticks.sort_values(["time", "tick_id"])
        for time, price in zip(ticks["time"], ticks["stock_price"], strict=True):
            state.tick(int(time), int(price), fired)
        if ended:
            state.fire_due(fired, None)
        rows = [(time, prices, name, None, None, None, None, None) for name, time, prices in fired]
        rows.append((None, None, key[0], state.last_price, state.max_time, state.remembered, list(state.armed), state.buffer))
        return pd.DataFrame(rows, columns=columns, dtype=object)

    return advance


def price_alert_stream(
    ticks: DataFrame, sink_dir: str, checkpoint_dir: str, delay_ms: int = 5000, disorder_ms: int = 3000, available_now: bool = False
) -> StreamingQuery:
    """Per stock, timers armed by prices that don't fall, which fire on the running stream with the prices in between.

    Ticks wait until their stock has got ``disorder_ms`` further, so that the rule sees them
    in order of time. One that comes later than that fails the stream: its turn is over, and
    leaving it out would change later alerts. Alerts land in ``sink_dir/alerts``.
    """

    def step(portion: Portion) -> Outcome:
        ended = "ticks" in portion.ended
        fresh = portion.rows["ticks"].where("stock_price is not null")
        clocks = portion.tables["clocks"]
        late = fresh.join(clocks, "stock_name").where(F.col("time") < F.col("clock") - disorder_ms)
        if worst := late.select("tick_id").first():
            raise ValueError(f"tick {worst[0]} is more than {disorder_ms} ms behind")
        clocks = clocks.unionByName(fresh.select("stock_name", F.col("time").alias("clock"))).groupBy("stock_name").agg(F.max("clock").alias("clock"))
        waiting = pinned(portion.tables["waiting"].unionByName(fresh).join(clocks, "stock_name"))
        due = F.lit(ended) | (F.col("time") < F.col("clock") - disorder_ms)
        walked = pinned(
            waiting.where(due).groupBy("stock_name").cogroup(portion.tables["stocks"].groupBy("stock_name"))
            .applyInPandas(_advance_prices(delay_ms, ended), f"fire_time bigint, prices array<bigint>, {_PRICE_STATE}")
        )
        names = [part.split()[0] for part in PRICE_ALERT_SCHEMA.split(", ")]
        return Outcome(
            {"alerts": walked.where("fire_time is not null").select(*names)},
            {
                "stocks": walked.where("fire_time is null").drop("fire_time", "prices"),
                "waiting": waiting.where(~due).drop("clock"),
                "clocks": clocks,
            },
        )

    state = {"stocks": _PRICE_STATE, "waiting": "stock_name string, tick_id bigint, time bigint, stock_price bigint", "clocks": "stock_name string, clock bigint"}
    feed = {"ticks": ticks.select("stock_name", "tick_id", "time", "stock_price")}
    return run_portions(feed, step, state, sink_dir, checkpoint_dir, available_now)


def first_seen_stream(lines: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Each token of a stream of text lines, and whether its word is seen for the first time.

    Flagged tokens land in ``sink_dir/tokens``. Words land in ``sink_dir/words`` once, when they
    are new; there the next portions look up what has been seen.
    """

    def step(portion: Portion) -> Outcome:
        fresh, seen = portion.rows["lines"], portion.delivered("words", "token string")
        firsts = pinned(first_occurrences(fresh).join(seen, "token", "left_anti"))
        return Outcome({"tokens": first_occurrence_flags(fresh, firsts), "words": firsts.select("token")})

    return run_portions({"lines": lines.select("line_id", "value", "arrived_at")}, step, {}, sink_dir, checkpoint_dir, available_now)


def session_stream(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, gap_ms: int = 3000, available_now: bool = False
) -> StreamingQuery:
    """Both channels' running word counts grouped per word into sessions, which land in ``sink_dir/sessions`` once over.

    The clock is the latest arrival. Counts go on from those kept: these come before all new
    tokens in one ordered scan, so that a frequent word is spread over tasks.
    """

    def step(portion: Portion) -> Outcome:
        ended = "lines" in portion.ended
        tokens = token_rows(portion.rows["lines"]).withColumn("n", F.lit(1).cast("bigint"))
        clock = _greatest(portion.rows["lines"], F.unix_millis("arrived_at"), portion.values.get("clock"))
        both = tokens.unionByName(portion.tables["counts"], allowMissingColumns=True)
        parts = session_parts(both, gap_ms).unionByName(portion.tables["open"])
        sessions = pinned(merged_sessions(parts, gap_ms))
        over = F.lit(ended) | F.coalesce(F.col("session_end") < F.lit(clock).cast("bigint"), F.lit(False))
        still_open = sessions.where(~over).select(
            "word", F.col("session_start").alias("first_ms"), (F.col("session_end") - gap_ms).alias("last_ms"), "left_n", "right_n", "total"
        )
        counts = both.groupBy("channel", "token").agg(F.sum("n").alias("n"))
        return Outcome({"sessions": sessions.where(over)}, {"counts": counts, "open": still_open}, {"clock": clock})

    state = {
        "counts": "channel int, token string, n bigint",
        "open": "word string, first_ms bigint, last_ms bigint, left_n bigint, right_n bigint, total bigint",
    }
    feed = {"lines": lines.select("line_id", "channel", "value", "arrived_at")}
    return run_portions(feed, step, state, sink_dir, checkpoint_dir, available_now)


def window_pair_stream(
    lines: DataFrame, sink_dir: str, checkpoint_dir: str, tumble_ms: int = 5000, size_ms: int = 20000, slide_ms: int = 5000,
    available_now: bool = False,
) -> StreamingQuery:
    """Both channels' tumbling word counts joined per word within sliding windows, which land in ``sink_dir/pairs`` once over.

    The clock is the latest arrival. Counts stay as long as a window that holds them is open.
    """

    def step(portion: Portion) -> Outcome:
        rows, before = portion.rows["lines"], portion.values.get("clock")
        clock = _greatest(rows, F.unix_millis("arrived_at"), before)
        ended = F.lit("lines" in portion.ended)
        passed = lambda start, clock: F.lit(False) if clock is None else start + size_ms <= clock
        counts = portion.tables["counts"].unionByName(channel_word_counts(token_rows(rows), tumble_ms))
        counts = counts.groupBy("channel", "word", "start").agg(F.sum("cnt").alias("cnt"))
        over = (ended | passed(F.col("window_start"), clock)) & ~passed(F.col("window_start"), before)
        last_window = window_start(F.col("start") + (tumble_ms - 1), slide_ms)
        return Outcome(
            {"pairs": joined_in_windows(counts, tumble_ms, size_ms, slide_ms).where(over)},
            {"counts": counts.where(~ended & ~passed(last_window, clock))},
            {"clock": clock},
        )

    feed = {"lines": lines.select("line_id", "channel", "value", "arrived_at")}
    state = {"counts": "channel int, word string, start bigint, cnt bigint"}
    return run_portions(feed, step, state, sink_dir, checkpoint_dir, available_now)


def running_sum_stream(readings: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False) -> StreamingQuery:
    """Per sensor, the running sum of levels and the first reading's time, for each reading, in ``sink_dir/sums``.

    Sums kept come before all new readings in one ordered scan, so that a busy sensor is spread over tasks.
    """

    def step(portion: Portion) -> Outcome:
        fresh = portion.rows["readings"].withColumn("level", F.coalesce("vc", F.lit(0)).cast("bigint")).drop("vc")
        both = fresh.unionByName(portion.tables["sums"], allowMissingColumns=True)
        sums = [Running("vc_sum", "sum", "level"), Running("first_ms", "first", "ts_ms")]
        summed = running(both, ARRIVAL_ORDER, sums, keys=["sensor_id"]).where("reading_id is not null")
        kept = both.groupBy("sensor_id").agg(F.min_by("ts_ms", F.struct(*ARRIVAL_ORDER)).alias("ts_ms"), F.sum("level").alias("level"))
        return Outcome({"sums": summed.select("reading_id", "sensor_id", F.col("first_ms").alias("ts_ms"), "vc_sum")}, {"sums": kept})

    feed = {"readings": readings.select("reading_id", "sensor_id", "ts_ms", "vc", "arrived_at")}
    return run_portions(feed, step, {"sums": "sensor_id string, ts_ms bigint, level bigint"}, sink_dir, checkpoint_dir, available_now)


#: Rows equal in these are deliveries of one reading.
READING_IDENTITY = ["channel", "sensor_id", "ts_ms", "vc"]


def archive_stream(
    readings: DataFrame, sink_dir: str, checkpoint_dir: str, size_ms: int = 3600000, available_now: bool = False
) -> StreamingQuery:
    """Every reading once, as first delivered, in ``sink_dir/archive``, a table partitioned by hour of event time.

    New readings are looked up in the archive itself, in the hours that they belong to, so
    that no delivery is too late to be recognised, and no reading too late to be kept.
    """

    def step(portion: Portion) -> Outcome:
        first = F.min(F.struct(*ARRIVAL_ORDER)).alias("first")
        hour = window_start(F.col("ts_ms"), size_ms).alias("hour_start")
        fresh = portion.rows["readings"].groupBy(*READING_IDENTITY).agg(first).select("first.reading_id", hour, *READING_IDENTITY, "first.arrived_at")
        span = portion.rows["readings"].agg(F.min(hour), F.max(hour)).first()
        archived = portion.delivered("archive", "channel int, sensor_id string, ts_ms bigint, vc int, hour_start bigint")
        archived = archived.where(F.col("hour_start").between(*span) | F.col("hour_start").isNull())
        archived = archived.select(*(F.col(name).alias(f"old_{name}") for name in READING_IDENTITY))
        same = [F.col(name).eqNullSafe(F.col(f"old_{name}")) for name in READING_IDENTITY]
        return Outcome({"archive": fresh.join(archived, same, "left_anti")}, partition_by=("hour_start",))

    return run_portions({"readings": readings}, step, {}, sink_dir, checkpoint_dir, available_now)
