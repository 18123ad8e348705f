"""Quality and toxicity: held-out accuracy on documents that the tests invent, and odd rows."""

import random
import zlib

import pytest

from tidewater.llm.quality import score_quality
from tidewater.llm.toxicity import folded, learn_lexicon, score_toxicity

SCHEMA = "doc_id long, text string, score string, label int"

#: Made-up insults, one with endings that vary.
BAD = ["zorbag", "plimf", "kratto"]


def prose(pick):
    words = ["the", "of", "and", "mila", "toren", "basik", "lumer", "fendo", "karis", "velu", "oster", "pim"]
    return [pick.choice(words) + pick.choice(["", "", "", ".", ",", "s"]) for _ in range(pick.randrange(5, 120))]


def documents():
    pick = random.Random(4)
    rows = []
    for i in range(1200):
        words = prose(pick)
        if i % 4 == 0:
            words = [w.upper() + "!!" for w in words] if i % 8 else [words[0]] * 50
        rows.append((i, " ".join(words), "x", int(i % 4 != 0)))
    return rows


def toxic_documents():
    pick = random.Random(6)
    rows = []
    for i in range(1200):
        words = prose(pick)
        if i % 5 == 0:
            words.insert(pick.randrange(len(words)), pick.choice(BAD[:2] + [BAD[2] + pick.choice(["en", "is", "u", "a"])]))
        rows.append((i, " ".join(words), "x", int(i % 5 == 0)))
    return rows


@pytest.mark.parametrize("score,target,rows", [(score_quality, "quality", documents()), (score_toxicity, "toxic", toxic_documents())])
def test_held_out_accuracy_and_odd_rows(spark, score, target, rows):
    odd = [(5000, None, "x", None), (5001, "", "x", 1), (None, "text", "x", 1), (5002, "word " * 60_000, "x", None)]
    table = spark.createDataFrame(rows + odd + rows[:1], SCHEMA)
    labels = table.selectExpr("doc_id", f"label as {target}")
    found = score(table, labels).collect()
    assert len(found) == len(rows) + 5
    assert all(0 <= r["score"] <= 1 and r["predicted"] in (0, 1) for r in found)
    held = [r for r in found if r["doc_id"] is not None and r["doc_id"] < 5000 and zlib.crc32(str(r["doc_id"]).encode()) % 4 == 2]
    assert sum(r["predicted"] == r["label"] for r in held) >= 0.97 * len(held)
    assert score(table.limit(0), labels).collect() == []
    assert len(score(table, labels.limit(0)).collect()) == len(found)


def test_folding_undoes_disguises():
    assert folded("Zоrb4G, PL1MF").split() == ["zorbag", "plimf"]


def test_harmless_phrases_take_a_match_back():
    toxic = [f"{w} plimf {v}" for w in "abcdefghij" for v in "kl"]
    clean = [f"nice {w} day" for w in "abcdefghij" * 30] + ["blue plimf bird"] * 5
    lexicon = learn_lexicon(toxic + clean, [1] * len(toxic) + [0] * len(clean))
    assert lexicon.probability(lexicon.found("what a plimf")) > 0.3 > lexicon.probability(lexicon.found("a blue plimf"))
