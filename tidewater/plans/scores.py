"""Weighted average of scores, natively and as a user aggregate called from SQL."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tidewater.sources.tables import read_table

UDAF_NAME = "weighted_avg"


def weighted_average_of(score: Column, weight: Column) -> Column:
    """``sum(score * weight) / sum(weight)`` with 64-bit sums; null for no rows or zero weight."""
    both = score.isNotNull() & weight.isNotNull()
    sw = F.sum(F.when(both, score.cast("bigint") * weight.cast("bigint")))
    w = F.sum(F.when(both, weight.cast("bigint")))
    return F.when(w != 0, sw.cast("double") / w.cast("double"))


def weighted_average(spark: SparkSession, data_dir: str) -> DataFrame:
    scores = read_table(spark, data_dir, "weighted_scores")
    return scores.agg(weighted_average_of(F.col("score"), F.col("weight")).alias("result"))


@pandas_udf(DoubleType())
def weighted_avg(score: pd.Series, weight: pd.Series) -> float | None:
    """User aggregate of ``(score, weight)``: rows with a null in either are ignored.

    Products and sums are taken over Python integers, so they never wrap.
    """
    keep = score.notna() & weight.notna()
    scores = score[keep].astype("int64").tolist()
    weights = weight[keep].astype("int64").tolist()
    total = sum(weights)
    if total == 0:
        return None
    return float(sum(s * w for s, w in zip(scores, weights, strict=True))) / float(total)


# The weighted average computed by the registered user aggregate over the
# ``weighted_scores`` view. Weights are summed for each score first, so that the
# aggregate gets one row for each distinct score.
WEIGHTED_AVERAGE_UDAF_SQL = f"""
SELECT {UDAF_NAME}(score, weight) AS result
FROM (
  SELECT score, SUM(CAST(weight AS BIGINT)) AS weight
  FROM weighted_scores
  WHERE score IS NOT NULL AND weight IS NOT NULL
  GROUP BY score
)"""


def register_weighted_avg(spark: SparkSession) -> None:
    spark.udf.register(UDAF_NAME, weighted_avg)


def weighted_average_sql_udaf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weighted average as a named two-argument user aggregate, called from SQL."""
    read_table(spark, data_dir, "weighted_scores").createOrReplaceTempView("weighted_scores")
    register_weighted_avg(spark)
    return spark.sql(WEIGHTED_AVERAGE_UDAF_SQL)
