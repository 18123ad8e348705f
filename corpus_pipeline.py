"""Prepares a document corpus for training, stage by stage.

Each stage takes the session, the documents that its predecessor kept and the folder of the
other tables, and returns the documents for the next one. Results are written as Parquet in
between, so that a lost executor costs one stage at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.bpe import encode_documents, word_vocabulary
from tidewater.llm.decontamination import mark_leaks
from tidewater.llm.jaccard_join import similar_documents
from tidewater.llm.line_templates import drop_recurring_lines
from tidewater.llm.quality import score_quality
from tidewater.llm.tables import written
from tidewater.session import ensure_checkpoint_dir, remove_folder


def _set_aside(docs: DataFrame, *names: str) -> tuple[DataFrame, dict[str, str]]:
    """``docs`` with columns of these names renamed, as a stage uses the names itself, and how to name them back."""
    taken = {f"own {name}": name for name in docs.columns if name.lower() in names}
    return docs.withColumnsRenamed({name: aside for aside, name in taken.items()}), taken


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier, learnt from ``labels``, accepts."""
    docs, taken = _set_aside(docs, "score", "predicted")
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return scored.where("predicted = 1").select(*docs.columns).withColumnsRenamed(taken)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without lines that recur across them; ``n_chars`` follows the text."""
    shorter = drop_recurring_lines(docs)
    return shorter.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else shorter


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, one row: that with the smallest id, and one with an id if there is any.

    Rows are told apart by id and text, so that a repeated id doesn't matter. Texts without words all stay.
    """
    docs, taken = _set_aside(docs, "row_key")
    keyed = docs.withColumn("row_key", F.xxhash64("doc_id", F.xxhash64("text")))
    found = similar_documents(keyed.select(F.col("row_key").alias("doc_id"), "text")).where("n_shingles > 0")
    groups = found.groupBy(F.col("doc_id").alias("row_key")).agg(
        F.first("component_id").alias("component"), F.count("*").alias("copies")
    )
    ids = keyed.groupBy("row_key").agg(F.first("doc_id").alias("id"))
    rows = written(groups.join(ids, "row_key"))
    first = F.min(F.struct(F.col("id").isNull(), "id", "row_key"))["row_key"]
    kept = rows.groupBy("component").agg(first.alias("kept"))
    others = rows.join(kept, "component").where("row_key != kept").select("row_key")
    left = keyed.join(others, "row_key", "left_anti")
    repeated = rows.where("copies > 1").select("row_key")
    once = left.join(repeated, "row_key", "left_anti")
    kept_rows = once.union(left.join(repeated, "row_key", "left_semi").dropDuplicates(["row_key"]))
    return kept_rows.select(*docs.columns).withColumnsRenamed(taken)


def remove_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no item of ``benchmark``."""
    docs, taken = _set_aside(docs, "leaks")
    marked = mark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return marked.where(F.size("leaks") == 0).select(*docs.columns).withColumnsRenamed(taken)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``ids`` and their number, ``n_tokens``, in place of each text."""
    return encode_documents(docs, word_vocabulary()).drop("text").withColumn("n_tokens", F.size("ids"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", remove_boilerplate),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", remove_benchmark_leaks),
    ("BPE encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written under the session's checkpoint folder until the next one is."""
    folder = f"{ensure_checkpoint_dir(spark)}/corpus-{uuid.uuid4()}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        if number:
            remove_folder(spark, f"{folder}/{number - 1}")
    return docs
