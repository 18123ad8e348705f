"""Top-k inner products against a brute-force ranking of all pairs."""

import math
import random

from pyspark.sql import functions as F

from tidewater.llm import vector_search
from tidewater.llm.vector_search import nearest_by_inner_product

SCHEMA = "vec_id long, embedding array<float>, score string"


def brute_force(rows, k):
    usable = {
        (i, tuple(v)) for i, v, _ in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    }
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in usable]
    out = []
    for q, v in whole:
        if q % 5 == 0:
            scores = [(-sum(a * b for a, b in zip(v, w)), i) for i, w in whole if i != q and len(w) == len(v)]
            out += [(q, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])]
    return sorted(out)


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_ROWS", 60)
    pick = random.Random(3)
    rows = [(i, [pick.gauss(0, 1) for _ in range(6)], "x") for i in range(300)]
    rows += [(400 + i, [0.5] * 6, "x") for i in range(90)]
    rows += [(500 + i, [1.0, 2.0], "x") for i in range(3)]
    rows += [(None, [1.0] * 6, "x"), (600, None, "x"), (605, [], "x"), (610, [1.0, None], "x"), (615, [math.nan] * 6, "x")]
    rows += [(620, [math.inf] * 6, "x"), rows[0], (625, [-3e4, 3e7, 0.0, 0.0, 1.0, 1.0], "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    exact = [(i, v, t) for i, v, t in map(tuple, table.collect())]
    found = nearest_by_inner_product(table, F.col("vec_id") % 5 == 0, k=4)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(exact, 4)


def test_empty_table(spark):
    assert nearest_by_inner_product(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []


def test_large_and_small_vectors_multiply_exactly(spark):
    rows = [(5, [3.0, 1.0], "x"), (1, [2.0**52 + 1.0, 5.0], "x"), (2, [2.0**52, 7.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score string")
    found = nearest_by_inner_product(table, F.col("vec_id") == 5, scale=1)
    assert [tuple(row)[2:] for row in found.orderBy("rank").collect()] == [(1, 3 * (2**52 + 1) + 5), (2, 3 * 2**52 + 7)]
