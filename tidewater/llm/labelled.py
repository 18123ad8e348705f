"""Labelled documents to fit classifiers on: a bounded sample, apart from the rows held out."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Labelled documents that a classifier is fitted on at most, and the longest text among them.
FITTING_ROWS = 6_000
FITTING_CHARS = 30_000


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: the CRC-32 of its id, as text, is 2 modulo 4."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fitting_rows(documents: DataFrame, labels: DataFrame, target: str) -> DataFrame:
    """``text`` and 0/1 ``label`` of up to FITTING_ROWS labelled documents that are not held out.

    Rows with a null id or label, ids with contradicting labels and texts over
    FITTING_CHARS characters are left out. The choice follows a hash of the id.
    """
    known = (
        labels.where(F.col("doc_id").isNotNull() & F.col(target).isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.min(target).alias("label"), F.max(target).alias("other"))
        .where("label = other")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(FITTING_ROWS)
        .select("doc_id", "label")
    )
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts = texts.where(F.length("text") <= FITTING_CHARS)
    return texts.join(F.broadcast(known), "doc_id").orderBy("doc_id", "text").limit(FITTING_ROWS)


def fitting_sample(documents: DataFrame, labels: DataFrame, target: str) -> tuple[list[str], list[int]]:
    """:func:`fitting_rows` as lists of texts and labels."""
    rows = fitting_rows(documents, labels, target).collect()
    return [r["text"] for r in rows], [int(r["label"]) for r in rows]


def fitted_in_task(sample: DataFrame, fit: Callable[[list[str], list[int]], Any]) -> Any:
    """What ``fit`` makes of the texts and labels of a bounded ``sample``, in one task; null without rows.

    Only the model comes to the driver, not the texts or the memory that fitting takes.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([frame for frame in frames] or [pd.DataFrame({"text": [], "label": []})])
        if len(rows):
            model = fit(rows["text"].tolist(), rows["label"].astype(int).tolist())
            yield pd.DataFrame({"model": [pickle.dumps(model)]})

    ordered = sample.select("doc_id", "text", "label").coalesce(1).sortWithinPartitions("doc_id", "text")
    found = ordered.select("text", "label").mapInPandas(run, "model binary").first()
    return pickle.loads(found["model"]) if found else None
