"""Test items found in documents, against a brute-force scoring of all stretches and items."""

import random

import pytest

from tidewater.llm import decontamination
from tidewater.llm.decontamination import mark_leaks

SCHEMA = "doc_id long, text string, leaks string, item_id int"


def made_up_corpus():
    """Invented items, and documents that hold some of them whole, edited or in part."""
    pick = random.Random(8)
    words = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "sta", "l", "m")]
    text = lambda n: " ".join(pick.choices(words, k=n)).capitalize()
    items = [(i, f"{text(pick.randrange(8, 30))}? {text(pick.randrange(6, 12))}.") for i in range(60)]
    documents, held = [], set()
    for i in range(200):
        parts = [text(pick.randrange(0, 300)), text(pick.randrange(0, 90))]
        if i % 4 == 0:
            item = pick.choice(items)
            held.add((i, item[0]))
            shown = item[1].upper() if i % 8 else item[1].replace(" ", ",  ", 3)
            parts.insert(1, shown)
        elif i % 4 == 1:
            parts.insert(1, pick.choice(items)[1].split("?")[0])
        documents.append((i, ". ".join(parts), "x", 1))
    return documents, items, held


@pytest.mark.parametrize("index_items", [20_000, 25])
def test_finds_whole_items_only(spark, monkeypatch, index_items):
    monkeypatch.setattr(decontamination, "INDEX_ITEMS", index_items)
    documents, items, held = made_up_corpus()
    documents += [(900, None, "x", 1), (901, "", "x", 1), (None, items[0][1], "x", 1)]
    documents += [(902, "filler words here " * 50_000 + items[1][1] + " and more" * 9, "x", 1)]
    odd = [(None, items[2][1]), (70, None), (71, ""), (72, "two words"), items[0]]
    table = spark.createDataFrame(documents, SCHEMA)
    marked = mark_leaks(table, spark.createDataFrame(items + odd, "item_id long, text string"))
    assert marked.columns == ["doc_id", "text", "item_id", "leaks"]
    rows = marked.collect()
    assert sorted((r["text"] or "" for r in rows)) == sorted(t or "" for _, t, *_ in documents)
    found = {(r["doc_id"], leak["item_id"]) for r in rows for leak in r["leaks"]}
    assert found == held | {(None, 0), (902, 1)}


def test_scores_do_not_depend_on_portions(spark, monkeypatch):
    documents, items, _ = made_up_corpus()
    table, known = spark.createDataFrame(documents[:80], SCHEMA), spark.createDataFrame(items, "item_id long, text string")
    found = []
    for size in (20_000, 25, 7):
        monkeypatch.setattr(decontamination, "INDEX_ITEMS", size)
        rows = mark_leaks(table, known).collect()
        found.append({(r["doc_id"], leak["item_id"]): round(leak["score"], 9) for r in rows for leak in r["leaks"]})
    assert found[0] == found[1] == found[2] and len(found[0]) > 10


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    table = spark.createDataFrame([(1, "some text", "x", 1)], SCHEMA)
    assert [r["leaks"] for r in mark_leaks(table, none).collect()] == [[]]
    assert mark_leaks(table.limit(0), spark.createDataFrame([(1, "a b c d e f g")], none.schema)).collect() == []
