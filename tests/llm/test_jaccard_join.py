"""Near-duplicate components against a brute-force comparison of all pairs."""

import random
import re

import pytest

from tidewater.llm import jaccard_join
from tidewater.llm.jaccard_join import similar_documents

SCHEMA = "doc_id long, text string, token string, size int"


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} if words else set()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def brute_force(rows):
    sets = [shingles(text) for _, text, *_ in rows]
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]) and root[i] != root[j]:
                old, new = root[i], root[j]
                root = [new if r == old else r for r in root]
    least = {}
    for r, row in zip(root, rows):
        least[r] = min(least.get(r, row[0]), row[0])
    return sorted((row[0], len(s), least[r]) for row, s, r in zip(rows, sets, root))


def made_up_documents():
    """Invented texts: copies, chains of edits, a shared passage, odd white space and short texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts = [None, "", " \t\n", "one two", "ONE two", "one two three four five", "é É", " x", "a\x0bb", "a b"]
    passage = " ".join(pick.choices(words, k=60))
    for _ in range(25):
        text = pick.choices(words, k=pick.choice([8, 40, 150]))
        for _ in range(6):
            texts.append(" ".join(text))
            text = list(text)
            text[pick.randrange(len(text))] = pick.choice(words)
        texts.append(passage + " " + " ".join(pick.choices(words, k=30)))
    texts += [passage] * 5 + [" ".join(pick.choices(words, k=30_000))] * 2
    pick.shuffle(texts)
    return [(3 * i + 1, text, "x", 1) for i, text in enumerate(texts)]


@pytest.mark.parametrize("group_size", [256, 2])
def test_components_equal_brute_force(spark, monkeypatch, group_size):
    monkeypatch.setattr(jaccard_join, "GROUP_SIZE", group_size)
    rows = made_up_documents()
    found = similar_documents(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_empty_table_null_and_repeated_ids(spark):
    assert similar_documents(spark.createDataFrame([], SCHEMA)).collect() == []
    text = "a b c d e f g"
    rows = [(None, "p q r s t u", "x", 1), (7, text, "x", 1), (7, text, "x", 1), (9, text, "x", 1), (None, text, "x", 1)]
    found = similar_documents(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, None), (7, 3, 7), (7, 3, 7), (9, 3, 7), (None, 3, 7)], key=str
    )
