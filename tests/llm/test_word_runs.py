"""Runs of repeating words against a search of all places and periods."""

import hashlib
import random

import numpy as np

from tidewater.llm.word_runs import lyndon_groups, periodic_runs, run_report, word_runs

SCHEMA = "doc_id long, text string, runs string, longest int"


def brute_force(words, least_length=6, least_exponent=4):
    found = set()
    for period in range(1, len(words) // least_exponent + 1):
        place = 0
        while place + period < len(words):
            end = place
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[place : end + period]
            smaller = any(run[q:] == run[:-q] for q in range(1, period))
            if len(run) >= max(least_length, least_exponent * period) and not smaller:
                found.add((place, len(run), period))
            place = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def made_up_words(pick):
    words = [pick.randrange(pick.choice([1, 2, 3, 6])) for _ in range(pick.randrange(30))]
    part = words[: pick.randrange(1, 7)]
    return words + part * pick.randrange(1, 9) + words[pick.randrange(9) :]


def test_lyndon_groups():
    pick = random.Random(1)
    for _ in range(300):
        words = made_up_words(pick)
        lengths, groups = lyndon_groups(words)
        longest = []
        for i in range(len(words)):
            later = (j for j in range(i + 1, len(words)) if words[j:] < words[i:])
            longest.append(next(later, len(words)) - i)
        assert lengths == longest
        roots = {}
        for i, (length, group) in enumerate(zip(lengths, groups, strict=True)):
            assert roots.setdefault(group, words[i : i + length]) == words[i : i + length]
        assert len({tuple(root) for root in roots.values()}) == len(roots)


def test_periodic_runs():
    pick = random.Random(2)
    for _ in range(600):
        words = made_up_words(pick)
        assert periodic_runs(np.array(words, np.int64)) == brute_force(words)
        assert periodic_runs(np.array(words, np.int64), 3, 3) == brute_force(words, 3, 3)


def test_report(spark):
    pick = random.Random(3)
    texts = [" ".join("wxyzab"[w] for w in made_up_words(pick)) for _ in range(80)]
    texts += [None, "", " \t\n", "one word", "a b a b\n\na b a b\x0ba b a b", "A a A a A a A a"]
    texts += ["so it goes " * 60_000 + "on", texts[0]]
    table = spark.createDataFrame([(i, text, "x", 1) for i, text in enumerate(texts)], SCHEMA)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    rows = {row["doc_id"]: row for row in run_report(table.repartition(3)).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = [(0, 180_000, 3)] if len(words) > 1000 else brute_force(words)
        kept = set(range(len(words))) - {j for s, n, p in runs for j in range(s + p, s + n)}
        best = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        assert tuple(rows[i]) == (
            i, len(runs), *best, 1000 * best[1] // best[2] if runs else None,
            digest("".join(f"{s},{n},{p}\n" for s, n, p in runs)), digest(b" ".join(words[j] for j in sorted(kept)).decode()),
        )
    assert run_report(table.limit(0)).collect() == []
    found = table.select("*", word_runs("text").alias("found")).where("doc_id = 84").first()
    assert found["found"]["collapsed"] == "a b" and found["runs"] == "x"
