"""Document quality: random-indexing word vectors, pooled and judged by a small neural network.

Each word has a sparse random index vector; its word vector is the sum of its neighbours'
index vectors over the fitting sample. A document is pooled into the mean of its word
vectors, the length of that mean, and the likeness and repetition of neighbouring words. A
two-layer network turns this into a probability, calibrated by a temperature on rows it was not
fitted to.
"""

from __future__ import annotations

import operator
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import fitted_in_task, fitting_rows, held_out
from tidewater.llm.tables import send_small_batches

DIMENSIONS = 48
INDEX_ENTRIES = 6
NEIGHBOURS = 2
VOCABULARY = 30_000
HIDDEN = 24
STEPS = 600

#: Probability from which a document passes as good.
GOOD_FROM = 0.7

#: Words pooled in one numpy pass.
_PASS_WORDS = 1 << 15


def shape(word: str) -> str:
    """What a rare word counts as: its case, whether it has digits, and the sign it ends with."""
    case = "A" if word.isupper() else "a" if word.islower() else "Aa" if word.istitle() else "?"
    digits = "" if word.isalpha() else "0" if any(map(str.isdigit, word)) else "-"
    return f" {case}{digits}{'' if word[-1].isalnum() else word[-1]}"


@dataclass
class WordVectors:
    """Unit vectors of frequent words and of the shapes of all others."""

    rows: dict[str, int]
    vectors: np.ndarray

    def places(self, words: list[str]) -> np.ndarray:
        get = self.rows.get
        found = [get(word, -1) for word in words]
        places = np.array(found, np.int64)
        for i in np.flatnonzero(places < 0):
            places[i] = get(shape(words[i]), 0)
        return places

    def pooled(self, text: str) -> np.ndarray:
        """Mean word vector and its length; how alike neighbouring words are and how many repeat; if there are any."""
        words = text.split()
        places = self.places(words)
        total, alike = np.zeros(self.vectors.shape[1]), 0.0
        for start in range(0, len(places), _PASS_WORDS):
            part = self.vectors[places[start : start + _PASS_WORDS + 1]]
            alike += float(np.einsum("ij,ij->", part[1:], part[:-1]))
            total += part[:_PASS_WORDS].sum(0)
        mean = total / max(1, len(places))
        pairs = max(1, len(words) - 1)
        repeats = sum(map(operator.eq, words, words[1:]))
        return np.array([*mean, np.sqrt(mean @ mean), alike / pairs, repeats / pairs, len(words) > 0])


def learn_word_vectors(texts: list[str], seed: int = 7) -> WordVectors:
    """Random indexing over whole texts: sums of the neighbours' index vectors, centred and scaled to length 1."""
    counts = Counter(word for text in texts for word in text.split())
    kept = [word for word, n in counts.most_common(VOCABULARY) if n >= 5]
    shapes = sorted({shape(word) for word in counts})
    rows = {word: i for i, word in enumerate(["", *shapes, *kept])}
    chance = np.random.default_rng(seed)
    index = np.zeros((len(rows), DIMENSIONS), np.float32)
    where = chance.integers(0, DIMENSIONS, (len(rows), INDEX_ENTRIES))
    np.put_along_axis(index, where, chance.choice(np.array([-1, 1], np.float32), where.shape), 1)
    index[0] = 0
    vectors = WordVectors(rows, index)
    context = index.copy()
    for start in range(0, len(texts), 200):
        gap = np.zeros(NEIGHBOURS, np.int64)
        places = np.concatenate([part for text in texts[start : start + 200] for part in (vectors.places(text.split()), gap)])
        for distance in range(1, NEIGHBOURS + 1):
            np.add.at(context, places[distance:], index[places[:-distance]])
            np.add.at(context, places[:-distance], index[places[distance:]])
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    context -= context[1:].mean(0)
    context /= np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)
    context[0] = 0
    return WordVectors(rows, context)


@dataclass
class QualityNetwork:
    """tanh layer, linear layer, temperature, sigmoid."""

    centre: np.ndarray
    spread: np.ndarray
    weights: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        inner, shift, outer, offset = self.weights
        return np.tanh((pooled - self.centre) / self.spread @ inner + shift) @ outer + offset

    def probability(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(pooled: np.ndarray, labels: np.ndarray, seed: int = 7) -> QualityNetwork:
    """Fit on four fifths of the rows by Adam; the rest sets the temperature."""
    chance = np.random.default_rng(seed)
    late = np.arange(len(labels)) % 5 == 4
    x, y = pooled[~late], labels[~late].astype(float)
    spread = x.std(0) + 1e-3
    weights = [
        chance.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)),
        np.zeros(HIDDEN),
        chance.normal(0, HIDDEN**-0.5, HIDDEN),
        np.zeros(1),
    ]
    network = QualityNetwork(x.mean(0), spread, weights)
    z = (x - network.centre) / spread
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, STEPS + 1):
        hidden = np.tanh(z @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(hidden @ weights[2] + weights[3], -30, 30))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - hidden**2)
        slopes = [z.T @ back + 1e-4 * weights[0], back.sum(0), hidden.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            weights[i] -= 0.02 * first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    if late.any():
        logits, sign = network.logits(pooled[late]), 2 * labels[late] - 1
        losses = {t: np.logaddexp(0, -sign * logits / t).mean() for t in np.geomspace(0.25, 8, 25)}
        network.temperature = min(losses, key=losses.get)
    return network


def fit_model(texts: list[str], labels: list[int]) -> tuple[WordVectors, QualityNetwork]:
    vectors = learn_word_vectors(texts)
    return vectors, fit_network(np.stack([vectors.pooled(text) for text in texts]), np.array(labels))


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely good) and ``predicted`` (1 from GOOD_FROM on).

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``quality``, 1 for
    good. The model is fitted on a bounded sample of labelled rows that are not held out;
    every whole text is scored by its words alone. Null texts score as empty ones. Columns
    named ``score`` or ``predicted`` are replaced, others stay. Without labels every score
    is 0.5.
    """
    send_small_batches(documents.sparkSession)
    fitted = fitted_in_task(fitting_rows(documents, labels, "quality"), fit_model)
    if fitted:
        model = documents.sparkSession.sparkContext.broadcast(fitted)

        @F.pandas_udf("double")
        def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            vectors, network = model.value
            for part in parts:
                yield pd.Series([float(network.probability(vectors.pooled(text or ""))[0]) for text in part], dtype=float)

        scored = documents.withColumn("score", score("text"))
    else:
        scored = documents.withColumn("score", F.lit(0.5))
    return scored.withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all ``documents``, learnt from ``labels``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_quality(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
