"""Recurring lines go from all documents but the first; other lines stay word for word."""

from pyspark.sql import functions as F

from tidewater.llm.line_templates import drop_recurring_lines

SCHEMA = "doc_id long, text string, dropped string, line int"

NOTICE = "Page {} of 9 printed on 2024-0{}-11 by the office of records"
PASSAGE = "this long passage stands in many documents with one name {} changed and all of its other words as they were"


def own(i, j):
    return f"own line {'abcdefghij'[i % 10]}{'klmnopqrst'[i // 10 % 10]} number {'xyzuvw'[j]} says nothing new"


def test_recurring_templates(spark):
    rows = []
    for i in range(40):
        lines = [own(i, 0), NOTICE.format(i, i % 9), "", own(i, 1), PASSAGE.format("abcdefghij"[i % 10] * 3), "ok then"]
        rows.append((i + 5, "\n".join(lines), "x", 1))
    copies = [(100 + i, "an exact copy\nof a whole text\nwith three lines", "x", 1) for i in range(30)]
    odd = [(200, None, "x", 1), (201, "", "x", 1), (None, NOTICE.format(3, 3), "x", 1), (7, rows[2][1], "x", 1)]
    odd += [(202, "word " * 100_000, "x", 1)]
    table = spark.createDataFrame(rows + copies + odd, SCHEMA)
    found = drop_recurring_lines(table)
    assert found.columns == table.columns
    texts = {}
    for r in found.collect():
        texts.setdefault(r["doc_id"], []).append(r["text"])
    assert texts[None] == [NOTICE.format(3, 3)]  # a null id comes first, and so keeps the notice
    assert texts[5] == ["\n".join([own(0, 0), "", own(0, 1), PASSAGE.format("aaa"), "ok then"])]
    for i in range(1, 40):
        want = "\n".join([own(i, 0), "", own(i, 1), "ok then"])
        assert texts[i + 5] == [want] * (2 if i == 2 else 1)
    assert all(texts[100 + i] == [copies[i][1]] for i in range(30))
    assert texts[200] == [None] and texts[201] == [""] and texts[202] == [odd[4][1]]


def test_empty_table_and_plan(spark):
    found = drop_recurring_lines(spark.createDataFrame([], SCHEMA))
    assert found.collect() == []
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and "CartesianProduct" not in plan


def test_least_texts(spark):
    table = spark.createDataFrame([(i, f"own {'abc'[i]}\nshared by all three", "x", 1) for i in range(3)], SCHEMA)
    texts = lambda n: {r["text"] for r in drop_recurring_lines(table, n).select(F.col("text")).collect()}
    assert texts(3) == {"own a\nshared by all three", "own b", "own c"}
    assert texts(4) == {"own a\nshared by all three", "own b\nshared by all three", "own c\nshared by all three"}


def words(seed, n):
    """``n`` made-up words that no other seed has."""
    letters = lambda i: "".join("abcdefghij"[int(d)] for d in str(i))
    return " ".join(f"{letters(seed)}x{letters(i)}" for i in range(n))


def dropped_from(spark, texts):
    """What :func:`drop_recurring_lines` leaves of each text, in order."""
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    return [r["text"] for r in drop_recurring_lines(table).orderBy("doc_id").collect()]


def test_long_lines_need_fewer_texts(spark):
    long, middle, short = words(1, 55), words(2, 20), words(3, 6)
    texts = [f"{words(10 + i, 9)}\n{long}\n{short}" for i in range(2)] + [f"{words(20 + i, 9)}\n{middle}" for i in range(6)]
    found = dropped_from(spark, texts)
    assert found[:2] == [texts[0], f"{words(11, 9)}\n{short}"]
    assert found[2:] == [texts[2], *(words(20 + i, 9) for i in range(1, 6))]
    assert dropped_from(spark, texts[2:7]) == texts[2:7]


def test_rows_of_figures_stay(spark):
    rows = ["{} {} {}", "| {} | {} | {} |", "Total {} {} {}", " ".join(["{}"] * 15)]
    texts = ["\n".join([words(i, 9), *(row.format(*range(i, i + 15)) for row in rows), "0 0 0"]) for i in range(12)]
    assert dropped_from(spark, texts) == [texts[0], *(text.removesuffix("\n0 0 0") for text in texts[1:])]


def test_passages_within_lines(spark):
    notice = "This notice was printed by the office on day {}. All rights reserved."
    long = f"{words(1, 12)}. Oh. {words(2, 14)}? {words(3, 15)}."
    own = [(f"{words(10 + i, 7)}. Yes. {words(30 + i, 7)}.", f"{words(70 + i, 7)}.  Two spaces") for i in range(14)]
    texts = [f"{a} {notice.format(i)} {b}\n{a}" for i, (a, b) in enumerate(own[:12])]
    texts += [f"{a} {long} {b}" for a, b in own[12:]]
    texts += [f"{words(50, 7)}.\n{long}\nend"]
    left = [texts[0], *(f"{a} {b}\n{a}" for a, b in own[1:12]), texts[12], " ".join(own[13]), f"{words(50, 7)}.\nend"]
    assert dropped_from(spark, texts) == left


def test_copies_keep_no_line_of_the_first(spark):
    shared = words(1, 40)
    texts = [f"{words(5, 9)}\n{shared}"] * 250 + [f"{words(6, 9)}\n{shared}"] * 3
    assert dropped_from(spark, texts) == [texts[0], *[words(5, 9)] * 249, *[words(6, 9)] * 3]


def test_near_copies_of_short_sentences(spark):
    sentences = [f"{words(i, 2 + i % 4)}." for i in range(1, 40)]
    own = [(f"{words(100 + i, 7)}.", f"{words(200 + i, 7)}.") for i in range(15)]
    texts = [" ".join([a, *sentences, b]) for a, b in own]
    assert dropped_from(spark, texts) == [texts[0], *(f"{a} {b}" for a, b in own[1:])]
