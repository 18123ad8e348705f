"""Two labelled inputs: their many-to-many key join, their union, and a user-chosen partitioner."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    labels = read_table(spark, data_dir, "keyed_labels")
    return labels.where(F.col("side") == "left"), labels.where(F.col("side") == "right")


def keyed_label_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return label_pairs(*_sides(spark, data_dir))


def label_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Every left/right pair with equal key over all history (adaptive skew splitting handles hot keys)."""
    l_ = left.select(F.col("label_id").alias("left_id"), "key", F.col("label").alias("left_label"))
    r_ = right.select(F.col("label_id").alias("right_id"), "key", F.col("label").alias("right_label"))
    return l_.join(r_, "key").select("left_id", "right_id", "key", "left_label", "right_label")


def merge_streams(spark: SparkSession, data_dir: str) -> DataFrame:
    return merged_inputs(*_sides(spark, data_dir))


def merged_inputs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Both inputs forwarded as one bag (a union, repeats kept)."""
    cols = ["label_id", "side", "key", "label"]
    return left.select(*cols).unionByName(right.select(*cols))


def partition_custom(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    return place_by_key(read_table(spark, data_dir, "keyed_labels"), n)


def place_by_key(labels: DataFrame, n: int = 2) -> DataFrame:
    """Place each row in partition ``key mod n`` exactly; a negative key fails the run."""
    target = F.when(F.col("key") < 0, F.raise_error(F.lit("negative key has no partition"))).otherwise(
        F.col("key") % n
    ).cast("int")
    placed = labels.select("label_id", "key", target.alias("partition_no"))
    return placed.repartitionById(n, F.col("partition_no"))
