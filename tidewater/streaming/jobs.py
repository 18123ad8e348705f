"""Streaming jobs with checkpointed progress and exactly-once file sinks.

Every job takes a checkpoint folder.  Offsets (which landed files were read)
and keyed state are committed there after each micro-batch, and the folder is
kept when a query stops, so starting the job again resumes from the last
committed batch.  The default trigger commits every 10 seconds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.parsing import parse_order_lines
from tidewater.functions.tokens import delimited_tokens, normalized_words
from tidewater.plans.text_jobs import render_word_count
from tidewater.streaming.sources import landed_feed
from tidewater.streaming.stateful import latest_version_stream, order_change_stream, running_total_stream

CHECKPOINT_EVERY = "10 seconds"


def start_with_state_partitions(spark: SparkSession, writer, state_partitions: int | None, *args) -> StreamingQuery:
    """Start ``writer``; ``state_partitions`` sets the query's state-store partition count.

    The count is taken from the session when a query first starts and is then
    fixed in its checkpoint, so it only matters for a fresh checkpoint.
    """
    if state_partitions is None:
        return writer.start(*args)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions))
    try:
        return writer.start(*args)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def _start(df: DataFrame, sink_dir: str, checkpoint_dir: str, fmt: str, available_now: bool,
           mode: str = "append", state_partitions: int | None = None) -> StreamingQuery:
    writer = df.writeStream.format(fmt).outputMode(mode).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_EVERY)
    return start_with_state_partitions(df.sparkSession, writer, state_partitions, sink_dir)


def capture_lines(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                  max_files_per_trigger: int | None = None, available_now: bool = False,
                  state_partitions: int | None = None) -> StreamingQuery:
    """Copy landed text lines into a parquet table, each line exactly once across restarts."""
    lines = landed_feed(spark, landing_dir, "text_lines", max_files_per_trigger)
    return _start(lines.select("line_id", "arrived_at", "value"), sink_dir, checkpoint_dir, "parquet", available_now,
                  state_partitions=state_partitions)


def running_sensor_sum(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = False) -> StreamingQuery:
    """Per-sensor running level sum on landed readings, restartable from its checkpoint."""
    from tidewater.streaming.live import running_sum_stream

    readings = landed_feed(spark, landing_dir, "water_readings", max_files_per_trigger)
    return running_sum_stream(readings, sink_dir, checkpoint_dir, available_now)


def running_word_count_text(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, available_now: bool = False,
                            stopwords: tuple[str, ...] = ("cool",), state_partitions: int | None = None) -> StreamingQuery:
    """Running normalized-word counts rendered as text lines; counts survive restarts."""
    lines = landed_feed(spark, landing_dir, "text_lines", max_files_per_trigger)
    words = lines.select(
        "line_id", "arrived_at", F.posexplode(normalized_words(F.col("value"))).alias("pos", "word")
    ).withColumn("pos", F.col("pos").cast("int"))
    counts = running_total_stream(
        words, key="word", order=["arrived_at", "line_id", "pos"], ids=["line_id", "pos"], value=None,
        stamp="line_id", out_stamp="first_line", out_total="cnt",
    )
    rendered = counts.where(~F.col("word").isin(*stopwords)).select(
        render_word_count(F.col("word"), F.col("cnt")).alias("value")
    )
    return _start(rendered, sink_dir, checkpoint_dir, "text", available_now, state_partitions=state_partitions)


def order_type_changes(spark: SparkSession, landing_dir: str, change_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = None, available_now: bool = False,
                       state_partitions: int | None = None) -> StreamingQuery:
    """Append signed per-type count changes to a change table; per-order state survives restarts."""
    raw = landed_feed(spark, landing_dir, "order_lines", max_files_per_trigger)
    versions = parse_order_lines(raw, keep=("arrived_at",))
    return _start(order_change_stream(versions), change_dir, checkpoint_dir, "parquet", available_now,
                  state_partitions=state_partitions)


def latest_order_versions(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                          max_files_per_trigger: int | None = None, available_now: bool = False,
                          state_partitions: int | None = None) -> StreamingQuery:
    """Upsert each order's newest version into an update table keyed by ``orderId``.

    Read the table with ``latest_updates(spark, table_dir, ["orderId"], ...)``.
    """
    raw = landed_feed(spark, landing_dir, "order_lines", max_files_per_trigger)
    versions = parse_order_lines(raw, keep=("arrived_at",))
    return record_updates(latest_version_stream(versions), table_dir, checkpoint_dir, available_now, mode="append",
                          state_partitions=state_partitions)


def capture_messages(spark: SparkSession, landing_dir: str, sink_dir: str, checkpoint_dir: str,
                     max_files_per_trigger: int | None = None, available_now: bool = False,
                     state_partitions: int | None = None, redelivered_within: str | None = None) -> StreamingQuery:
    """Decode a landed copy of a topic into a table, each message once across restarts."""
    from tidewater.sources.messages import decode_message_stream

    records = landed_feed(spark, landing_dir, "wc_messages", max_files_per_trigger)
    decoded = decode_message_stream(
        records, partition="kafka_partition", offset="kafka_offset", timestamp="msg_timestamp",
        redelivered_within=redelivered_within,
    )
    return _start(decoded, sink_dir, checkpoint_dir, "parquet", available_now, state_partitions=state_partitions)


def type_counts_from_changes(changes: DataFrame) -> DataFrame:
    """Current distinct orders per type: the sum of the signed changes, empty types dropped."""
    return changes.groupBy("type").agg(F.sum("delta").cast("bigint").alias("order_count")).where(
        F.col("order_count") != 0
    )


def windowed_word_counts(spark: SparkSession, landing_dir: str, size: str = "5 seconds",
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Delimited tokens counted per word and tumbling arrival-time window, as a streaming DataFrame.

    Arrival time never goes back, so a zero watermark delay closes each window
    as soon as a later line arrives; run it in append mode for final counts.
    """
    lines = landed_feed(spark, landing_dir, "text_lines", max_files_per_trigger)
    tokens = lines.select("arrived_at", F.explode(delimited_tokens(F.col("value"))).alias("word"))
    counted = tokens.withWatermark("arrived_at", "0 seconds").groupBy(
        F.window("arrived_at", size).alias("w"), "word"
    ).count()
    return counted.select("word", F.unix_millis("w.start").alias("window_start"), F.col("count").alias("cnt"))


def record_updates(updates: DataFrame, sink_dir: str, checkpoint_dir: str, available_now: bool = False,
                   mode: str = "update", state_partitions: int | None = None) -> StreamingQuery:
    """Write each micro-batch's updated rows to ``sink_dir/batch_id=N``.

    A retried batch overwrites its own folder, so the table holds every batch
    exactly once; ``latest_updates`` reads the current value of every key.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    writer = updates.writeStream.outputMode(mode).foreachBatch(write_batch).option(
        "checkpointLocation", checkpoint_dir
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_EVERY)
    return start_with_state_partitions(updates.sparkSession, writer, state_partitions)


def latest_updates(spark: SparkSession, sink_dir: str, keys: list[str], values: list[str]) -> DataFrame:
    """The newest recorded value of every key in an update table written by ``record_updates``."""
    newest = F.max_by(F.struct(*values), F.col("batch_id"))
    return spark.read.parquet(sink_dir).groupBy(*keys).agg(newest.alias("v")).select(
        *keys, *[F.col(f"v.{c}").alias(c) for c in values]
    )


def keyed_label_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Stream-stream inner join of two labelled inputs on their key over all history.

    Neither side has a watermark, so both sides' rows stay in the join state
    (as the connected-stream join keeps its maps); every pair is emitted once,
    when its later row arrives.
    """
    l_ = left.select(F.col("label_id").alias("left_id"), "key", F.col("label").alias("left_label"))
    r_ = right.select(F.col("label_id").alias("right_id"), F.col("key").alias("r_key"), F.col("label").alias("right_label"))
    return l_.join(r_, l_["key"] == r_["r_key"]).select("left_id", "right_id", "key", "left_label", "right_label")


def interval_join_stream(left: DataFrame, right: DataFrame, delay: str = "10 seconds",
                         lower_ms: int = 0, upper_ms: int = 10000) -> DataFrame:
    """Stream-stream interval join of two reading streams per sensor: ``l.ts <= r.ts <= l.ts + 10 s``.

    Both sides carry a watermark of ``delay`` on their event time, which bounds
    the join state; rows older than the watermark are dropped by Spark.
    """
    def side(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            F.col("reading_id").alias(f"{prefix}_id"), F.col("sensor_id").alias(f"{prefix}_sensor"),
            F.col("ts_ms").alias(f"{prefix}_ts"), F.timestamp_millis("ts_ms").alias(f"{prefix}_time"),
        ).withWatermark(f"{prefix}_time", delay)

    l_, r_ = side(left, "left"), side(right, "right")
    cond = (
        (l_["left_sensor"] == r_["right_sensor"])
        & (r_["right_time"] >= l_["left_time"] + F.expr(f"INTERVAL {lower_ms} MILLISECONDS"))
        & (r_["right_time"] <= l_["left_time"] + F.expr(f"INTERVAL {upper_ms} MILLISECONDS"))
    )
    return l_.join(r_, cond).select(
        "left_id", "right_id", F.col("left_sensor").alias("sensor_id"), "left_ts", "right_ts",
        F.greatest("left_ts", "right_ts").alias("max_ts"),
    )


def window_join_stream(lines: DataFrame, tumble_ms: int = 5000, size_ms: int = 20000, slide_ms: int = 5000,
                       delay: str = "0 seconds") -> DataFrame:
    """Both channels' tumbling word counts joined per word within sliding windows, as a stream.

    Each channel's counts are an append-mode windowed aggregation (a count is
    final once the watermark passes its window), stamped with its window's last
    instant and exploded into the sliding windows holding that stamp.  The two
    count streams meet in a stream-stream join keyed on ``(word, sliding
    window)``, so a frequent word meets only the few counts of one window; the
    event-time range condition lets Spark evict join state behind the
    watermark.  A pair appears once per shared window.
    """
    from tidewater.functions.windows import sliding_starts

    tokens = lines.select(
        "channel", "arrived_at", F.explode(delimited_tokens(F.col("value"))).alias("word")
    ).withWatermark("arrived_at", delay)

    def side(channel: int, name: str) -> DataFrame:
        counts = tokens.where(F.col("channel") == channel).groupBy(
            F.window("arrived_at", f"{tumble_ms} milliseconds").alias("w"), "word"
        ).count()
        start = F.unix_millis(F.col("w.start"))
        return counts.select(
            F.col("word").alias(f"{name}_word"),
            start.alias(f"{name}_start"),
            F.col("count").alias(f"{name}_cnt"),
            F.window_time("w").alias(f"{name}_time"),
            F.explode(sliding_starts(start + (tumble_ms - 1), size_ms, slide_ms)).alias(f"{name}_window"),
        )

    left, right = side(1, "left"), side(2, "right")
    reach = F.expr(f"INTERVAL {size_ms - slide_ms} MILLISECONDS")
    pairs = left.join(
        right,
        (F.col("left_word") == F.col("right_word"))
        & (F.col("left_window") == F.col("right_window"))
        & F.col("right_time").between(F.col("left_time") - reach, F.col("left_time") + reach),
    )
    return pairs.select(
        F.col("left_word").alias("word"), F.col("left_window").alias("window_start"), "left_start", "right_start",
        (F.col("left_cnt") + F.col("right_cnt")).alias("total"),
    )


def session_cogroup_stream(lines: DataFrame, gap: str = "3 seconds", delay: str = "0 seconds") -> DataFrame:
    """Both channels' running word counts grouped per word into sessions, as a stream.

    Running counts per (channel, word) come from bucketed keyed state; the
    counted tokens then feed a session-window aggregation in append mode,
    which emits a session once the watermark passes its end.
    """
    tokens = lines.select(
        "line_id", "channel", "arrived_at", F.posexplode(delimited_tokens(F.col("value"))).alias("pos", "token")
    ).select(
        "line_id", F.col("pos").cast("int").alias("pos"), "channel", "token", "arrived_at",
        F.unix_millis("arrived_at").alias("t_ms"),
        F.concat(F.col("channel").cast("string"), F.lit(":"), F.col("token")).alias("channel_word"),
    )
    counted = running_total_stream(
        tokens, key="channel_word", order=["arrived_at", "line_id", "pos"],
        ids=["line_id", "pos", "channel", "token", "t_ms"], value=None, stamp="t_ms", out_stamp="first_t",
        out_total="rc",
    )
    sessions = counted.withColumn("event_time", F.timestamp_millis("t_ms")).withWatermark("event_time", delay).groupBy(
        F.col("token").alias("word"), F.session_window("event_time", gap).alias("s")
    ).agg(
        F.count_if(F.col("channel") == 1).alias("left_n"),
        F.count_if(F.col("channel") == 2).alias("right_n"),
        F.sum("rc").cast("bigint").alias("total"),
    )
    return sessions.select(
        "word", F.unix_millis("s.start").alias("session_start"), F.unix_millis("s.end").alias("session_end"),
        "left_n", "right_n", "total",
    )


def window_top_n_stream(readings: DataFrame, n: int = 3, delay: str = "3 seconds", size: str = "10 seconds",
                        slide: str = "5 seconds") -> DataFrame:
    """The ``n`` most frequent levels per sliding event-time window, as an append-mode stream.

    Counts per (window, level) are a windowed aggregation; a second, chained
    aggregation groups the counts by their window (the slide-sized window that
    ends where the sliding window ends) and keeps the top ``n`` by count, then
    level.  Rows behind the watermark are dropped by Spark at micro-batch
    granularity.
    """
    timed = readings.where(F.col("vc").isNotNull()).withColumn("event_time", F.timestamp_millis("ts_ms"))
    counts = timed.withWatermark("event_time", delay).groupBy(F.window("event_time", size, slide).alias("w"), "vc").count()
    per_window = counts.groupBy(F.window(F.window_time("w"), slide).alias("closing")).agg(
        F.slice(F.sort_array(F.collect_list(F.struct((-F.col("count")).alias("neg"), F.col("vc")))), 1, n).alias("top")
    )
    return per_window.select(
        F.unix_millis("closing.end").alias("window_end"), F.posexplode("top").alias("pos", "x")
    ).select(
        "window_end", (F.col("pos") + 1).cast("int").alias("rank"), F.col("x.vc").alias("vc"),
        (-F.col("x.neg")).alias("cnt"),
    )


def replay_watermark_stream(
    spark: SparkSession, stream: DataFrame, order: list[str], ts: str, sink_dir: str, checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Stamp every row of a stream with the greatest ``ts`` of all strictly earlier arrivals.

    Each micro-batch is replayed in ``foreachBatch`` with the ordered scan and
    the previous batch's high-water mark, stored under ``sink_dir/_marks``; the
    result is exact whatever the micro-batch boundaries, and a retried batch
    rewrites its own folders, so every row is stamped once.  Rows go to
    ``sink_dir/rows/batch_id=N`` with a ``max_seen`` column.
    """
    from tidewater.operators.scan import Running, running

    marks = os.path.join(sink_dir, "_marks")

    def previous_mark(batch_id: int):
        path = os.path.join(marks, f"batch_id={batch_id - 1}")
        if batch_id == 0:
            return None
        return spark.read.parquet(path).first()[0]

    def stamp(batch: DataFrame, batch_id: int) -> None:
        before = previous_mark(batch_id)
        scanned = running(batch, order, [Running("max_seen", "max", ts, inclusive=False)])
        if before is not None:
            scanned = scanned.withColumn("max_seen", F.greatest(F.col("max_seen"), F.lit(before)))
        scanned.write.mode("overwrite").parquet(os.path.join(sink_dir, "rows", f"batch_id={batch_id}"))
        high = batch.agg(F.max(ts).alias("m")).select(F.greatest(F.col("m"), F.lit(before)).alias("m"))
        high.write.mode("overwrite").parquet(os.path.join(marks, f"batch_id={batch_id}"))

    writer = stream.writeStream.foreachBatch(stamp).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_EVERY)
    return writer.start()


def threshold_alert_stream(
    spark: SparkSession, readings: DataFrame, thresholds_path: str, sink_dir: str, checkpoint_dir: str,
    available_now: bool = False,
) -> StreamingQuery:
    """Alert on streamed readings above the latest threshold received before each of them.

    The control table at ``thresholds_path`` (parquet, ``level_thresholds``
    columns) is re-read for every micro-batch, so a threshold written there
    reaches every worker for the next batch and applies to readings that
    arrive after it.  Alerts go to ``sink_dir/batch_id=N``; a retried batch
    rewrites its own folder.
    """
    from tidewater.plans.ingest import alerts_above_threshold
    from tidewater.sources.tables import SCHEMAS

    def judge(batch: DataFrame, batch_id: int) -> None:
        thresholds = spark.read.schema(SCHEMAS["level_thresholds"]).parquet(thresholds_path)
        alerts = alerts_above_threshold(batch.select("reading_id", "sensor_id", "vc", "arrived_at"), thresholds)
        alerts.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    writer = readings.writeStream.foreachBatch(judge).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=CHECKPOINT_EVERY)
    return writer.start()


def publish_word_counts(counts: DataFrame, bootstrap_servers: str, topic: str, checkpoint_dir: str) -> StreamingQuery:
    """Publish ``WC word frequency timein`` messages to a topic (needs the Kafka connector)."""
    return (
        counts.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(processingTime=CHECKPOINT_EVERY)
        .start()
    )
