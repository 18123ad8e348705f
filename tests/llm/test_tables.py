"""The bitmap filter passes every wanted value and few others; long texts go to Python in small batches."""

import pyarrow as pa
from pyspark.sql import functions as F

from tidewater.llm.jaccard_join import similar_documents
from tidewater.llm.tables import BATCH_SETTING, possibly_among


def test_possibly_among(spark):
    wanted = spark.range(0, 50_000, 7).withColumnRenamed("id", "doc_id")
    found = spark.range(50_000).where(possibly_among(F.col("id"), wanted))
    ids = {r["id"] for r in found.collect()}
    assert ids >= set(range(0, 50_000, 7)) and len(ids) < 7143 + 50
    assert spark.range(9).where(possibly_among(F.col("id"), wanted.limit(0))).collect() == []


def test_long_texts_go_to_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([len(batch)]), pa.array([batch.nbytes])], ["n", "size"])

    session = spark.newSession()
    texts = session.range(0, 2_000, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 2_000).alias("text"))
    assert similar_documents(texts).where("component_id = 0 and n_shingles = 1").count() == 2_000
    found = texts.mapInArrow(sizes, "n long, size long").collect()
    assert sum(r["n"] for r in found) == 2_000 and max(r["size"] for r in found) < 5_000_000

    own = spark.newSession()
    own.conf.set(BATCH_SETTING, "1m")
    similar_documents(own.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert own.conf.get(BATCH_SETTING) == "1m"
