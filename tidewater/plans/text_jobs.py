"""Jobs over the free-text feed: tokenizing, word counts, running counts and time windows.

Tokens keep their line's arrival order ``(arrived_at, line_id, pos)``; every
order-sensitive job (first occurrence, running counts, first token of a
window, concatenation) uses that order, so results do not depend on how the
feed was split into files or partitions.

Each job comes in two forms: a function of a lines DataFrame (or of its token
rows), usable on any feed with the ``text_lines`` columns, and a function of
``(spark, data_dir)`` that reads the recorded feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions import columns as fc
from tidewater.functions.tokens import delimited_tokens, explode_tokens, normalized_words
from tidewater.functions.windows import epoch_ms, format_ms, sliding_starts, window_start
from tidewater.operators.scan import Running, running
from tidewater.session import scan_buckets
from tidewater.sources.tables import read_table
from tidewater.sources.text import text_lines

TOKEN_ORDER = ["arrived_at", "line_id", "pos"]
STOPWORDS = ("cool",)


# ---------------------------------------------------------------- token rows


def token_rows(lines: DataFrame) -> DataFrame:
    """One row per delimited token: line_id, pos, token, channel, arrived_at, t_ms (arrival in ms)."""
    timed = lines if "t_ms" in lines.columns else lines.withColumn("t_ms", epoch_ms(F.col("arrived_at")))
    keep = [c for c in ["line_id", "channel", "arrived_at", "t_ms"] if c in timed.columns]
    return explode_tokens(timed, delimited_tokens(F.col("value")), keep)


def word_rows(lines: DataFrame, punctuation: str = "drop") -> DataFrame:
    """One row per normalized word: line_id, pos, word, arrived_at, t_ms."""
    timed = lines if "t_ms" in lines.columns else lines.withColumn("t_ms", epoch_ms(F.col("arrived_at")))
    return explode_tokens(
        timed, normalized_words(F.col("value"), punctuation), ["line_id", "arrived_at", "t_ms"], token_name="word"
    )


def delimited_token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_rows(text_lines(spark, data_dir))


def normalized_word_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_rows(text_lines(spark, data_dir))


# ---------------------------------------------------------------- counts and folds


def with_running_count(
    tokens: DataFrame, word: str, name: str = "cnt", keys: tuple[str, ...] = (), order: list[str] = TOKEN_ORDER, times: str | None = None
) -> DataFrame:
    """Occurrences of the row's word so far (itself included), in token order or the ``order`` given.

    A row is one occurrence, or as many as its column ``times`` says.
    """
    counted = Running(name, "sum", times) if times else Running(name, "count", F.lit(1))
    return running(tokens, order, [counted], keys=[*keys, word])


def count_words(tokens: DataFrame, word: str = "token") -> DataFrame:
    return tokens.groupBy(F.col(word).alias("word")).agg(F.count(F.lit(1)).alias("cnt"))


def drop_empty_and_digit_led(counts: DataFrame) -> DataFrame:
    """Drop the empty word and words whose first character is an ASCII digit."""
    return counts.where((F.col("word") != "") & ~F.col("word").rlike("^[0-9]"))


def fold_words(counts: DataFrame) -> DataFrame:
    """Concatenate words in code-point order and add their counts; no row when empty."""
    folded = counts.agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("word", "cnt"))), lambda x: x["word"]), ""
        ).alias("word"),
        F.sum("cnt").alias("cnt"),
    )
    return folded.where(F.col("cnt").isNotNull())


def first_words_folded(counts: DataFrame, n: int = 3) -> DataFrame:
    """The first ``n`` words in code-point order folded into one row (a top-k, then a fold)."""
    return fold_words(counts.orderBy("word").limit(n))


def first_occurrences(lines: DataFrame) -> DataFrame:
    """Each token of ``lines`` with the place where it first occurs, from a partial aggregate."""
    firsts = token_rows(lines).groupBy("token").agg(F.min(F.struct(*TOKEN_ORDER)).alias("f"))
    return firsts.select("token", "f.line_id", "f.pos")


def first_occurrence_flags(lines: DataFrame, firsts: DataFrame) -> DataFrame:
    """Each token of ``lines``, flagged if its place is one of ``firsts``.

    The places are gathered per line and joined to the lines before these are split, so that
    lines are shuffled, not their tokens, and a very frequent word never concentrates in one task.
    """
    places = firsts.groupBy("line_id").agg(F.collect_set("pos").alias("firsts"))
    marked = lines.select("line_id", "value").join(places, "line_id", "left")
    tokens = explode_tokens(marked, delimited_tokens(F.col("value")), ["line_id", "firsts"])
    is_first = F.coalesce(F.array_contains("firsts", F.col("pos")), F.lit(False))
    return tokens.select("line_id", "pos", F.col("token").alias("word"), is_first.alias("is_first"))


def running_word_counts(words: DataFrame) -> DataFrame:
    """Each word with its running count per word (a pairwise add reducer)."""
    counted = with_running_count(words, "word")
    return counted.select("line_id", "pos", "word", F.col("cnt").cast("bigint").alias("cnt"))


def render_word_count(word: Column, cnt: Column) -> Column:
    """The sink's rendering of a running count: ``{ Word: "w", Cnt:n}``."""
    return F.concat(F.lit('{ Word: "'), word, F.lit('", Cnt:'), cnt.cast("string"), F.lit("}"))


def rendered_running_counts(words: DataFrame, stopwords: tuple[str, ...] = STOPWORDS) -> DataFrame:
    """Running word counts without the stopwords, each rendered for the text sink."""
    counts = running_word_counts(words).where(~F.col("word").isin(*stopwords))
    return counts.withColumn("rendered", render_word_count(F.col("word"), F.col("cnt")))


def repeated_by_occurrence(tokens: DataFrame) -> DataFrame:
    """The n-th occurrence of a token emits the token repeated n times, and n.

    Counted tokens are dealt out in the order of the lines before they are repeated, so that the
    long texts of a frequent token lie in all tasks, and in each among short ones.
    """
    counted = with_running_count(tokens, "token").select("line_id", "pos", "token", "cnt")
    dealt = counted.repartition(scan_buckets(tokens.sparkSession), "line_id", "pos").sortWithinPartitions("line_id", "pos")
    return dealt.select(
        "line_id", "pos", F.repeat(F.col("token"), F.col("cnt").cast("int")).alias("word"),
        F.col("cnt").cast("bigint").alias("cnt"),
    )


# The newest running count of each word longer than one character, ranked by
# stamp with later updates winning ties.  Runs over the ``word_updates`` view.
LATEST_WORD_COUNT_SQL = """
SELECT word, frequency, timein, r
FROM (
  SELECT word, frequency, timein,
         row_number() OVER (PARTITION BY word ORDER BY timein DESC, seq_at DESC, seq_line DESC, seq_pos DESC) AS r
  FROM word_updates
  WHERE char_length(word) > 1
)
WHERE r = 1
"""


def word_update_stream(tokens: DataFrame) -> DataFrame:
    """The running word count as an update stream: word, frequency, timein and its order."""
    counted = with_running_count(tokens, "token", name="frequency")
    return counted.select(
        F.col("token").alias("word"),
        F.col("frequency").cast("bigint").alias("frequency"),
        F.col("t_ms").alias("timein"),
        F.col("arrived_at").alias("seq_at"),
        F.col("line_id").alias("seq_line"),
        F.col("pos").alias("seq_pos"),
    )


def latest_word_counts(updates: DataFrame) -> DataFrame:
    """SQL over the update stream registered as the ``word_updates`` view.

    The rank filter becomes a per-partition top-1 before the shuffle, so a
    frequent word is reduced map-side.
    """
    updates.createOrReplaceTempView("word_updates")
    return updates.sparkSession.sql(LATEST_WORD_COUNT_SQL).select(
        "word", "frequency", "timein", F.col("r").cast("bigint").alias("r")
    )


# ---------------------------------------------------------------- time windows


def windowed_counts(tokens: DataFrame, size_ms: int, word: str = "token") -> DataFrame:
    """Count of each word per epoch-aligned tumbling window of its line's arrival time."""
    return tokens.groupBy(
        F.col(word).alias("word"), window_start(F.col("t_ms"), size_ms).alias("window_start")
    ).agg(F.count(F.lit(1)).alias("cnt"))


# Windowed counts of words longer than one character, over the
# ``windowed_word_counts`` view (columns renamed to the message fields).
LONG_WORD_COUNTS_SQL = """
SELECT word, window_start, frequency, timein
FROM windowed_word_counts
WHERE char_length(word) > 1
"""


def long_word_counts_sql(counts: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Name windowed counts as a view with message field names and filter them with SQL.

    Works for batch and streaming counts alike: a view over a streaming
    DataFrame yields a streaming result.
    """
    named = counts.select(
        "word", "window_start", "cnt", (F.col("window_start") + size_ms).alias("end")
    ).toDF("word", "window_start", "frequency", "timein")
    named.createOrReplaceTempView("windowed_word_counts")
    return counts.sparkSession.sql(LONG_WORD_COUNTS_SQL)


def word_count_messages(counts: DataFrame) -> DataFrame:
    """``WC word frequency timein`` message values for windowed counts of long words."""
    return long_word_counts_sql(counts).withColumn(
        "value",
        F.concat_ws(" ", F.lit("WC"), F.col("word"), F.col("frequency").cast("string"), F.col("timein").cast("string")),
    )


def three_letter_matches(counts: DataFrame) -> DataFrame:
    """One-stage pattern over windowed word counts: every word of exactly three code points."""
    return counts.where(F.length("word") == 3).select("word", "window_start", "cnt", F.lit("start").alias("stage"))


def window_first_tokens(tokens: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per tumbling window over all words: the first token and the token count."""
    return tokens.groupBy(window_start(F.col("t_ms"), size_ms).alias("window_start")).agg(
        F.min_by("token", F.struct(*TOKEN_ORDER)).alias("word"), F.count(F.lit(1)).alias("cnt")
    )


def window_concatenations(tokens: DataFrame, size_ms: int = 5000) -> DataFrame:
    """Per tumbling window, every token concatenated in arrival order, and the token count."""
    ordered = F.array_sort(F.collect_list(F.struct(*TOKEN_ORDER, "token")))
    return tokens.groupBy(window_start(F.col("t_ms"), size_ms).alias("window_start")).agg(
        F.array_join(F.transform(ordered, lambda x: x["token"]), "").alias("words"),
        F.count(F.lit(1)).alias("cnt"),
    )


def window_line_lists(lines: DataFrame, size_ms: int = 1000) -> DataFrame:
    """Per tumbling window, its bounds and all raw lines in arrival order."""
    timed = lines.withColumn("t_ms", epoch_ms(F.col("arrived_at")))
    ordered = F.array_sort(F.collect_list(F.struct("arrived_at", "line_id", "value")))
    grouped = timed.groupBy(window_start(F.col("t_ms"), size_ms).alias("window_start")).agg(
        F.transform(ordered, lambda x: x["value"]).alias("lines")
    )
    return grouped.select("window_start", (F.col("window_start") + size_ms).alias("window_end"), "lines")


def _sliding_windows(tokens: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Per word and sliding window: token count and first token (order and time).

    A sliding window is a union of whole slide-sized slots, so the tokens are
    counted per slot first and the (much smaller) slot table is exploded into
    windows, doing the same work on far fewer rows than exploding every token.
    """
    slots = tokens.groupBy(F.col("token").alias("word"), window_start(F.col("t_ms"), slide_ms).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct(*TOKEN_ORDER, "t_ms")).alias("first")
    )
    windows = slots.withColumn("window_start", F.explode(sliding_starts(F.col("slot"), size_ms, slide_ms)))
    return windows.groupBy("word", "window_start").agg(F.sum("n").alias("n"), F.min("first").alias("first"))


def stamped_sliding_sums(tokens: DataFrame, size_ms: int = 5000, slide_ms: int = 1000) -> DataFrame:
    """Per word, sliding-window sums stamped with the first record and the firing time."""
    return _sliding_windows(tokens, size_ms, slide_ms).select(
        "word",
        "window_start",
        F.col("n").alias("frequency"),
        F.col("first.t_ms").alias("time_in"),
        F.concat(
            format_ms(F.col("first.t_ms")), F.lit(" | "), format_ms(F.col("window_start") + size_ms)
        ).alias("formatted_time_in"),
    )


def sliding_sums_by_end(tokens: DataFrame, size_ms: int = 5000, slide_ms: int = 1000) -> DataFrame:
    """Per word, sliding-window sums keyed by window end."""
    return _sliding_windows(tokens, size_ms, slide_ms).select(
        "word", (F.col("window_start") + size_ms).alias("window_end"), F.col("n").alias("total")
    )


# ---------------------------------------------------------------- two-input jobs


def channel_word_counts(tokens: DataFrame, tumble_ms: int = 5000) -> DataFrame:
    """Tokens counted per channel, word and tumbling window of arrival."""
    return tokens.groupBy(
        "channel", F.col("token").alias("word"), window_start(F.col("t_ms"), tumble_ms).alias("start")
    ).agg(F.count(F.lit(1)).alias("cnt"))


def window_joined_counts(tokens: DataFrame, tumble_ms: int = 5000, size_ms: int = 20000, slide_ms: int = 5000) -> DataFrame:
    """Join both channels' tumbling word counts per word within sliding windows."""
    return joined_in_windows(channel_word_counts(tokens, tumble_ms), tumble_ms, size_ms, slide_ms)


def joined_in_windows(counts: DataFrame, tumble_ms: int, size_ms: int, slide_ms: int) -> DataFrame:
    """Pairs of both channels' counts of a word that share a sliding window.

    A count is stamped at the last instant of its tumbling window and belongs
    to the sliding windows holding that instant; the join key is
    ``(word, sliding window)``, so even a frequent word meets only a few
    counts per side in one join group.  Pairs repeat once per shared window.
    """
    stamped = counts.withColumn(
        "window_start", F.explode(sliding_starts(F.col("start") + (tumble_ms - 1), size_ms, slide_ms))
    )
    left = stamped.where(F.col("channel") == 1).select(
        "word", "window_start", F.col("start").alias("left_start"), F.col("cnt").alias("left_cnt")
    )
    right = stamped.where(F.col("channel") == 2).select(
        "word", "window_start", F.col("start").alias("right_start"), F.col("cnt").alias("right_cnt")
    )
    return left.join(right, ["word", "window_start"]).select(
        "word", "window_start", "left_start", "right_start",
        (F.col("left_cnt") + F.col("right_cnt")).alias("total"),
    )


def session_parts(tokens: DataFrame, gap_ms: int) -> DataFrame:
    """Tokens folded per channel, word and stretch of ``gap_ms``; ``total`` adds up their running counts.

    Tokens of a stretch are never more than the gap apart, so they are of one session. Their
    running counts are consecutive numbers, so the last one gives the sum: stretches go through
    the ordered scan, not tokens. A row is one token, or ``n`` if it has that column. Rows
    without a time are counted before all others and are in no session.
    """
    n = F.col("n") if "n" in tokens.columns else F.lit(1)
    stretches = tokens.groupBy("channel", F.col("token").alias("word"), window_start(F.col("t_ms"), gap_ms).alias("stretch")).agg(
        F.min("t_ms").alias("first_ms"), F.max("t_ms").alias("last_ms"), F.sum(n).alias("n")
    )
    counted = with_running_count(
        stretches.drop("stretch"), "word", name="last", keys=("channel",), order=["first_ms", "word", "channel"], times="n"
    )
    side = lambda channel: F.when(F.col("channel") == channel, F.col("n")).otherwise(0)
    return counted.where("first_ms is not null").select(
        "word", "first_ms", "last_ms", side(1).alias("left_n"), side(2).alias("right_n"),
        F.expr("n * last - n * (n - 1) div 2").alias("total"),
    )


def merged_sessions(parts: DataFrame, gap_ms: int) -> DataFrame:
    """Parts of sessions that are at most one gap apart, merged per word."""
    lasts = F.make_interval(secs=((F.col("last_ms") - F.col("first_ms") + gap_ms) / 1000).cast("decimal(18,6)"))
    sessions = parts.groupBy("word", F.session_window(F.timestamp_millis("first_ms"), lasts).alias("s")).agg(
        *(F.sum(name).alias(name) for name in ("left_n", "right_n", "total"))
    )
    start, end = F.unix_millis("s.start").alias("session_start"), F.unix_millis("s.end").alias("session_end")
    return sessions.select("word", start, end, "left_n", "right_n", "total")


def session_cogroups(tokens: DataFrame, gap_ms: int = 3000) -> DataFrame:
    """Group both channels' running word counts per word into sessions.

    Each token counts with its running count within its own channel. Sessions are Spark's session
    windows (records at most one gap apart merge).
    """
    return merged_sessions(session_parts(tokens, gap_ms), gap_ms)


# ---------------------------------------------------------------- jobs over the recorded feed


def text_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the text feed, unchanged, read with its declared schema."""
    return read_table(spark, data_dir, "text_lines").select("line_id", "value")


def tokenize_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited_token_rows(spark, data_dir).select("line_id", "pos", "token")


def tokenize_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized_word_rows(spark, data_dir).select("line_id", "pos", "word")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count of every delimited token (the empty token included)."""
    return count_words(delimited_token_rows(spark, data_dir))


def batch_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word count without the empty token and tokens that start with a digit."""
    return drop_empty_and_digit_led(word_count(spark, data_dir))


def batch_token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return first_words_folded(batch_word_count(spark, data_dir), 3)


def global_reduce_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return fold_words(batch_word_count(spark, data_dir))


def first_seen_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = text_lines(spark, data_dir)
    return first_occurrence_flags(lines, first_occurrences(lines))


def file_word_running_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    return running_word_counts(normalized_word_rows(spark, data_dir))


def file_word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return rendered_running_counts(normalized_word_rows(spark, data_dir))


def running_reduce_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return repeated_by_occurrence(delimited_token_rows(spark, data_dir))


def word_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return word_update_stream(delimited_token_rows(spark, data_dir))


def latest_word_count_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_word_counts(word_updates(spark, data_dir))


def socket_windowed_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited tokens counted per word in 5-second tumbling windows."""
    return windowed_counts(delimited_token_rows(spark, data_dir), 5000)


def tumbling_reduce_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise add-reducer per word and 5-second window; a native count is the same reduction."""
    return windowed_counts(delimited_token_rows(spark, data_dir), 5000)


def kafka_word_count_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """5-second word counts of words longer than one character, rendered as ``WC`` messages.

    ``sources.sinks.publish_to_topic`` (batch) or
    ``streaming.jobs.publish_word_counts`` (stream) sends the ``value`` column.
    """
    return word_count_messages(windowed_counts(delimited_token_rows(spark, data_dir), 5000))


def pattern_three_letter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return three_letter_matches(windowed_counts(delimited_token_rows(spark, data_dir), 5000))


def global_window_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_first_tokens(delimited_token_rows(spark, data_dir), 5000)


def global_window_concat(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_concatenations(delimited_token_rows(spark, data_dir), 5000)


def global_window_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_line_lists(read_table(spark, data_dir, "text_lines"), 1000)


def sliding_word_sum_stamped(spark: SparkSession, data_dir: str) -> DataFrame:
    return stamped_sliding_sums(delimited_token_rows(spark, data_dir), 5000, 1000)


def sliding_event_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time sums over 5 s windows sliding by 1 s; event time is arrival time, so nothing is late."""
    return sliding_sums_by_end(delimited_token_rows(spark, data_dir), 5000, 1000)


def window_join_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return window_joined_counts(delimited_token_rows(spark, data_dir))


def session_cogroup_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return session_cogroups(delimited_token_rows(spark, data_dir))


def string_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = fc.string_columns(F.col("value"), F.col("source_file"))
    return read_table(spark, data_dir, "text_lines").select("line_id", *[c.alias(n) for n, c in cols.items()])


def regex_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    cols = fc.regex_columns(F.col("value"))
    return read_table(spark, data_dir, "text_lines").select("line_id", *[c.alias(n) for n, c in cols.items()])
