"""The corpus pipeline: columns between stages, the decisions of each, odd rows."""

import os
import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.test_classifiers import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages(spark, tmp_path):
    pick = random.Random(2)
    text = lambda: " ".join(prose(pick) + prose(pick))
    good = [(i, text()) for i in range(300)]
    bad = [(1000 + i, " ".join(w.upper() + "!!" for w in prose(pick))) for i in range(100)]
    copies = [(2000 + i, good[i][1]) for i in range(20)]
    item = "which of the karis was first seen near the old velu? it was the small lumer of basik and toren"
    leaked = [(3000 + i, f"{text()} {item} {text()}") for i in range(10)]
    odd = [(4000, None), (4001, ""), (None, text())]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in good + bad + copies + leaked + odd]
    folder = str(tmp_path / "tables")
    clashing = {name: F.lit(i) for i, name in enumerate(["score", "predicted", "row_key", "leaks"])}
    spark.createDataFrame(rows, SCHEMA).withColumns(clashing).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(i < 1000)) for i, _ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = docs
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        assert docs.schema == before.schema
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    ids = lambda rows: {i for i, _ in rows}
    accepted = kept["quality classifier"]
    assert len(accepted & ids(good)) >= 295 and len(accepted & ids(bad)) <= 3
    assert kept["line dedup"] == accepted
    assert not kept["n-gram Jaccard join"] & {i for i, _ in copies if i - 2000 in accepted}
    assert kept["n-gram Jaccard join"] >= accepted & ids(good)
    assert kept["benchmark decontamination"] == kept["n-gram Jaccard join"] - ids(leaked)
    final = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in final} == kept["benchmark decontamination"]
    assert all(r["n_tokens"] == len(r["ids"]) for r in final)
    assert os.path.isdir(folder)


def test_one_row_of_each_group_stays(spark):
    pick = random.Random(3)
    a, b, c, d = (" ".join(prose(pick) + prose(pick)) for _ in range(4))
    near = f"{a} end"
    rows = [(5, a), (5, a), (7, near), (7, b), (None, a), (None, c), (None, c), (9, d), (3, None), (3, None), (None, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert found.columns == docs.columns
    left = sorted(((r["doc_id"], r["text"]) for r in found.collect()), key=str)
    assert left == sorted([(5, a), (7, b), (None, c), (9, d), (3, None), (3, None), (None, "")], key=str)
