"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from tidewater.llm import ranked_search
from tidewater.llm.ranked_search import Postings, search_documents, terms

SCHEMA = "doc_id long, text string, score string, term int"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def split(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in TERM.findall(text or "")]


def brute_force(documents, queries, k):
    words = [(i, split(text)) for i, text, *_ in documents]
    filled, total = sum(bool(own) for _, own in words), sum(len(own) for _, own in words)
    held = Counter(term for _, own in words for term in set(own))
    wanted = {}
    for item, text in queries:
        wanted.setdefault(item, set()).update(split(text))
    out = []
    for item, query in wanted.items():
        scores = []
        for doc, own in words:
            m = 50 + (50 * len(own) * filled) // total
            score = 0
            for term, times in Counter(own).items():
                if term in query:
                    weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * held[term] + 1)))
                    score += weight * (1_000_000_000 * times // (1000 * times + 20 * m))
            if score:
                scores.append((-score, doc is None, doc))
        out += [(item, rank + 1, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores, key=str_last)[:k])]
    return Counter(out)


def str_last(entry):
    return entry[0], entry[1], entry[2] or 0


@pytest.fixture(scope="module")
def corpus():
    pick = random.Random(4)
    vocabulary = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in ("n", "r", "sta", "é", "7")]
    text = lambda n: " ".join(pick.choices(vocabulary, weights=[1 / (i + 1) for i in range(len(vocabulary))], k=n))
    documents = [(i, text(pick.randrange(1, 120)), "x", 1) for i in range(400)]
    documents += [(500 + i, documents[7][1], "x", 1) for i in range(40)]
    documents += [(600, None, "x", 1), (601, "", "x", 1), (602, "-- !!", "x", 1), (None, documents[7][1], "x", 1), documents[3]]
    documents += [(603, "common filler " * 60_000 + "bana-BANÉ", "x", 1)]
    queries = [(i, text(12)) for i in range(12)] + [(3, "Ban, ban; 7x"), (40, None), (41, ""), (42, "unknownword"), (None, "ban dar")]
    return documents, queries


@pytest.mark.parametrize(("k", "characters"), [(5, 8_000_000), (50, 200), (1000, 8_000_000)])
def test_equals_brute_force(spark, monkeypatch, corpus, k, characters):
    monkeypatch.setattr(ranked_search, "QUERY_CHARS", characters)
    documents, queries = corpus
    found = search_documents(
        spark.createDataFrame(documents, SCHEMA).repartition(5), spark.createDataFrame(queries, "item_id long, text string"), k
    )
    assert Counter(map(tuple, found.collect())) == brute_force(documents, queries, k)


def test_stops_making_accumulators():
    texts = [b"rare common"] * 3 + [b"common"] * 50
    postings = Postings(texts, {b"rare": 3000, b"common": 40}, 53, 56)
    scores = postings.scores([b"rare", b"common"], k=3, least=1)
    assert (scores[:3] > postings.gains[b"rare"][1]).all() and not scores[3:].any()


def test_empty_tables(spark):
    documents = spark.createDataFrame([(1, "some text", "x", 1)], SCHEMA)
    queries = spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search_documents(documents.limit(0), queries).collect() == []
    assert search_documents(documents, queries.limit(0)).collect() == []
    assert terms("Été A_b".encode()) == ["Été".encode(), b"a", b"b"]
