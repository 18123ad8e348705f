"""Tokenizers, word counts and text windows on small hand-built feeds."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tests.tables import BASE_MS, at, text_lines, write_tables
from tidewater.plans import text_jobs


def tokens_by_line(df):
    out: dict[int, list[tuple[int, str]]] = {}
    for r in df.collect():
        out.setdefault(r[0], []).append((r[1], r[2]))
    return {k: [t for _, t in sorted(v)] for k, v in out.items()}


def test_delimited_tokens_keep_inner_and_leading_empties(spark):
    values = ["a,,b,", "", ",,", ",a", "a+b (c)", "x y.z's", "\t"]
    folder = write_tables(spark, {"text_lines": text_lines(values)})
    got = tokens_by_line(text_jobs.tokenize_delimited(spark, folder))
    assert got[1] == ["a", "", "b"]
    assert got[2] == [""]
    assert 3 not in got
    assert got[4] == ["", "a"]
    assert got[5] == ["a", "b", "", "c"]
    assert got[6] == ["x y.z's"]
    assert 7 not in got


def test_normalized_words_drop_punctuated_pieces_and_keep_i(spark):
    values = ["I Like it. Tom’s dog, it's", "", "\x01Hello\x02 WORLD", "I i ÉTÉ"]
    folder = write_tables(spark, {"text_lines": text_lines(values)})
    got = tokens_by_line(text_jobs.tokenize_normalized(spark, folder))
    assert got[1] == ["I", "like", "it's"]
    assert 2 not in got
    assert got[3] == ["hello", "world"]
    assert got[4] == ["I", "i", "été"]


def test_batch_word_count_drops_empty_and_digit_led(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["1a a1", "", "3.5 a1 ١x"])})
    got = {r.word: r.cnt for r in text_jobs.batch_word_count(spark, folder).collect()}
    assert got == {"a1": 2, "١x": 1}


def test_token_report_folds_first_three_words(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["d c b a", "a 1z"])})
    rows = text_jobs.batch_token_report(spark, folder).collect()
    assert [(r.word, r.cnt) for r in rows] == [("abc", 4)]
    assert [tuple(r) for r in text_jobs.global_reduce_words(spark, folder).collect()] == [("abcd", 5)]
    empty = write_tables(spark, {"text_lines": text_lines(["", "42"])})
    assert text_jobs.batch_token_report(spark, empty).collect() == []


def test_running_reduce_concat_repeats_the_word(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["a a", "a"])})
    rows = sorted(tuple(r) for r in text_jobs.running_reduce_concat(spark, folder).collect())
    assert rows == [(1, 0, "a", 1), (1, 1, "aa", 2), (2, 0, "aaa", 3)]


def test_first_seen_flags(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["a b a", "b"])})
    rows = sorted(tuple(r) for r in text_jobs.first_seen_flags(spark, folder).collect())
    assert [r[3] for r in rows] == [True, True, False, False]


def test_windows_over_arrival_time(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["b", "a", "b", "a"], [1, 2, 4, 5])})
    counts = {(r.word, r.window_start - BASE_MS): r.cnt for r in text_jobs.socket_windowed_word_count(spark, folder).collect()}
    assert counts == {("a", 0): 1, ("b", 0): 2, ("a", 5000): 1}
    firsts = {r.window_start - BASE_MS: (r.word, r.cnt) for r in text_jobs.global_window_sum(spark, folder).collect()}
    assert firsts == {0: ("b", 3), 5000: ("a", 1)}
    concat = {r.window_start - BASE_MS: (r.words, r.cnt) for r in text_jobs.global_window_concat(spark, folder).collect()}
    assert concat == {0: ("bab", 3), 5000: ("a", 1)}


def test_sliding_event_sum_covers_five_windows(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["a"], [10])})
    ends = sorted((r.window_end - BASE_MS, r.total) for r in text_jobs.sliding_event_sum(spark, folder).collect())
    assert ends == [(11000, 1), (12000, 1), (13000, 1), (14000, 1), (15000, 1)]


def test_window_join_repeats_pairs_per_shared_window(spark):
    rows = text_lines(["w", "w", "w", "w"], [1, 2, 12, 6], channels=[1, 1, 1, 2])
    folder = write_tables(spark, {"text_lines": rows})
    got = sorted((r.window_start - BASE_MS, r.total) for r in text_jobs.window_join_word_counts(spark, folder).collect())
    assert got == [(-10000, 3), (-5000, 2), (-5000, 3), (0, 2), (0, 3), (5000, 2)]


def test_session_cogroup_adds_running_counts(spark):
    rows = text_lines(["w", "w", "w"], [1, 9, 4], channels=[1, 1, 2])
    rows = [rows[0], rows[2], rows[1]]
    folder = write_tables(spark, {"text_lines": rows})
    got = sorted(
        (r.session_start - BASE_MS, r.session_end - BASE_MS, r.left_n, r.right_n, r.total)
        for r in text_jobs.session_cogroup_word_counts(spark, folder).collect()
    )
    assert got == [(1000, 7000, 1, 1, 2), (9000, 12000, 1, 0, 2)]


def test_latest_word_count_takes_the_last_update(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["ab x ab", "ab"], [1, 1])})
    got = {r.word: (r.frequency, r.timein - BASE_MS, r.r) for r in text_jobs.latest_word_count_sql(spark, folder).collect()}
    assert got == {"ab": (3, 1000, 1)}


def test_normalized_words_strip_mode(spark):
    from pyspark.sql import functions as F

    from tidewater.functions.tokens import normalized_words

    df = spark.createDataFrame([("I Like it. Tom’s dog, it's",)], "value string")
    words = df.select(normalized_words(F.col("value"), punctuation="strip").alias("w")).first().w
    assert words == ["I", "like", "it", "tom", "dog", "it's"]


def test_rendered_counts_are_written_as_text_files(spark, tmp_path):
    from tidewater.sources.sinks import write_text

    folder = write_tables(spark, {"text_lines": text_lines(["Cool dog cool", "dog"])})
    rendered = text_jobs.file_word_running_count(spark, folder)
    out = str(tmp_path / "rendered")
    write_text(rendered, "rendered", out)
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ['{ Word: "dog", Cnt:1}', '{ Word: "dog", Cnt:2}']


def test_first_seen_flags_join_lines_not_tokens(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["a b a"])})
    plan = text_jobs.first_seen_flags(spark, folder)._jdf.queryExecution().optimizedPlan().toString()
    assert 0 <= plan.index("Generate") < plan.index("Join")


def test_a_frequent_word_leaves_few_rows_to_merge_into_sessions(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["a " * 50] * 100, [i / 20 for i in range(100)])})
    counted = text_jobs.with_running_count(text_jobs.delimited_token_rows(spark, folder), "token", "rc", ("channel",))
    assert text_jobs.session_parts(counted, 3000).count() == 2
    (row,) = text_jobs.session_cogroup_word_counts(spark, folder).collect()
    assert (row.left_n, row.total) == (5000, 5000 * 5001 // 2)


def test_long_repeats_of_a_frequent_token_lie_in_all_tasks(spark):
    folder = write_tables(spark, {"text_lines": text_lines(["often"] * 2000)})
    repeats = text_jobs.running_reduce_concat(spark, folder)
    sizes = [r[1] for r in repeats.groupBy(F.spark_partition_id()).agg(F.sum(F.length("word"))).collect()]
    assert sum(sizes) == 5 * 2000 * 2001 // 2
    assert max(sizes) < sum(sizes) / 4


def test_sessions_take_folded_stretches_through_the_ordered_scan(spark, monkeypatch):
    folder = write_tables(spark, {"text_lines": text_lines(["a " * 50] * 100, [i / 20 for i in range(100)])})
    scanned, running = [], text_jobs.running
    monkeypatch.setattr(text_jobs, "running", lambda df, *args, **named: scanned.append(df.count()) or running(df, *args, **named))
    (row,) = text_jobs.session_cogroup_word_counts(spark, folder).collect()
    assert scanned == [2]
    assert (row.left_n, row.total) == (5000, 5000 * 5001 // 2)


def test_sessions_count_lines_without_time_first_and_each_channel_apart(spark):
    lines = [
        (i + 1, channel, "feed.txt", i + 1, None if second is None else at(second), value)
        for i, (channel, second, value) in enumerate([
            (1, None, "a b"), (None, None, "a"), (1, 0.5, "a a"), (1, 2.9, "a"), (None, 3, "a"), (3, 5.9, "a b"), (2, 8.9, "a"),
            (2, 11.901, "a"), (1, 11.901, None), (1, 12, ""), (None, 12, "a"), (3, 12, "a"), (1, 12, "a,,a"), (1, 12, "a"),
        ])
    ]
    lines += lines[-2:]  # delivered twice
    seen, records = Counter(), defaultdict(list)
    for _, channel, _, _, moment, value in sorted(lines, key=lambda r: (r[4] is not None, r[4] or 0, r[0])):
        for word in [] if value is None else value.replace(",", " ").split(" "):
            seen[channel, word] += 1
            if moment:
                records[word].append((round(moment.timestamp() * 1000), channel, seen[channel, word]))
    expected = []
    for word, found in records.items():
        for k, (ms, channel, count) in enumerate(found):
            if k == 0 or ms - found[k - 1][0] > 3000:
                expected.append([word, ms, 0, 0, 0, 0])
            session = expected[-1]
            session[2:] = [ms + 3000, session[3] + (channel == 1), session[4] + (channel == 2), session[5] + count]
    got = text_jobs.session_cogroup_word_counts(spark, write_tables(spark, {"text_lines": lines}))
    assert len(expected) == 4
    assert sorted(map(list, got.collect())) == sorted(expected)
