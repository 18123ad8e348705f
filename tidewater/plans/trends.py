"""Words that become more frequent from one stretch of the text feed to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.windows import window_start
from tidewater.plans.text_jobs import normalized_word_rows


def trending_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return rising_words(normalized_word_rows(spark, data_dir))


def rising_words(words: DataFrame, size_ms: int = 600000, most: int = 10) -> DataFrame:
    """Per window, the ``most`` words whose count rose most noticeably over the window before.

    The score is the squared rise over the sum of both counts. Windows that follow one without
    any word are left out, as everything would be new in them. Equal scores go by the word.
    """
    counts = words.groupBy(window_start(F.col("t_ms"), size_ms).alias("window_start"), "word").agg(F.count("*").alias("n"))
    # Each count serves its own window and the next one, so both meet in one aggregate.
    role = lambda start, cnt, prev: F.struct(start.alias("window_start"), cnt.alias("cnt"), prev.alias("prev_cnt"))
    none, start = F.lit(0).cast("bigint"), F.col("window_start")
    roles = F.array(role(start, F.col("n"), none), role(start + size_ms, none, F.col("n")))
    pairs = counts.select("word", F.inline(roles)).groupBy("window_start", "word").agg(F.sum("cnt").alias("cnt"), F.sum("prev_cnt").alias("prev_cnt"))
    follows = counts.select((start + size_ms).alias("window_start")).distinct()
    rise = F.col("cnt") - F.col("prev_cnt")
    scored = pairs.where(rise > 0).join(follows, "window_start", "left_semi").withColumn("score", rise * rise / (F.col("cnt") + F.col("prev_cnt")))
    best = Window.partitionBy("window_start").orderBy(F.desc("score"), "word")
    ranked = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select("window_start", "rank", "word", "cnt", "prev_cnt", "score")
