"""Toxicity: a weighted lexicon matched with an Aho-Corasick automaton.

The lexicon holds word beginnings, learnt from labelled documents with the log-odds of
occurring in toxic ones. Texts are folded first: case, look-alike letters of other scripts,
and digits or signs that stand for letters. Phrases that make a match harmless take its
weight back. A small logistic model turns the weight found, and that weight for the length,
into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.labelled import fitting_sample, held_out

#: Probability from which a document counts as toxic.
TOXIC_FROM = 0.3

#: Letters of a word beginning in the lexicon, at least and at most.
SHORTEST, LONGEST = 3, 10

#: A lexicon entry occurs in so many toxic documents at least, and has this log-odds weight or more.
LEAST_DOCUMENTS, LEAST_WEIGHT = 3, 2.5

#: Toxic documents in which a beginning is common: so many, and this share of them; and its weight.
COMMON_DOCUMENTS, COMMON_SHARE, COMMON_WEIGHT = 5, 0.02, 4.0

#: Letters of other scripts that look like Latin ones, and those they look like.
LOOK_ALIKES = ("авеікмнорсстухјѕԁɡαεικνορτυχ", "abeikmhopcctyxjsdgaeikvoptux")

#: Digits and signs written for letters, and those letters.
SUBSTITUTES = ("013457@$", "oieastas")

_FOLDING = {
    **{i: " " for i in range(128) if not chr(i).isalnum()},
    **{0x2018: " ", 0x2019: " ", 0x201C: " ", 0x201D: " ", 0x2013: " ", 0x2014: " ", 0x2026: " ", 0xA0: " "},
    **{0xFF41 + i: chr(97 + i) for i in range(26)},
    **str.maketrans(*LOOK_ALIKES),
    **str.maketrans(*SUBSTITUTES),
}


def folded(text: str) -> str:
    """Lower-case words between single characters of white space, look-alikes and substitutes undone."""
    return f" {text.lower().translate(_FOLDING)} "


@dataclass
class Lexicon:
    """Word beginnings with their weights, and harmless phrases with what they take back."""

    weights: dict[str, float]
    exceptions: dict[str, float] = field(default_factory=dict)
    slopes: np.ndarray = field(default_factory=lambda: np.array([-3.0, 1.0, 0.0]))

    def __post_init__(self) -> None:
        self._automaton = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_automaton": None}

    def found(self, text: str) -> np.ndarray:
        """1, the weight of all matches as a logarithm, and the same for each thousand words."""
        if self._automaton is None:
            import ahocorasick

            self._automaton = ahocorasick.Automaton()
            for phrase, weight in {**self.weights, **{p: -w for p, w in self.exceptions.items()}}.items():
                self._automaton.add_word(" " + phrase, weight)
            self._automaton.make_automaton()
        plain = folded(text)
        total = max(0.0, sum(weight for _, weight in self._automaton.iter(plain))) if self._automaton.kind else 0.0
        return np.array([1.0, math.log1p(total), math.log1p(1000 * total / (1 + plain.count(" ")))])

    def probability(self, found: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(found @ self.slopes, -30, 30)))


def _beginnings(word: str) -> list[str]:
    return [word[:n] for n in range(SHORTEST, min(len(word), LONGEST) + 1)] + [word + " "]


def _weigh(toxic: Iterable[str], clean: Iterable[str]) -> dict[str, float]:
    """Word beginnings that explain the toxic texts, with their log-odds against clean ones.

    The next entry is always the one with the most weight in toxic texts that no earlier
    one occurs in, the longest of equals. Words that merely accompany an entry gain nothing,
    unless they are common in toxic texts themselves.
    """
    toxic, clean = list(toxic), list(clean)
    parts = [{part for word in set(folded(text).split()) for part in _beginnings(word)} for text in toxic]
    bad = {part: n for part, n in Counter(part for own in parts for part in own).items() if n >= LEAST_DOCUMENTS}
    good: Counter = Counter()
    for word, n in Counter(word for text in clean for word in set(folded(text).split())).items():
        for part in _beginnings(word):
            good[part] += n
    odds = {}
    for part, n in bad.items():
        weight = math.log((n + 0.5) / (len(toxic) + 1)) - math.log((good[part] + 0.5) / (len(clean) + 1))
        if weight >= LEAST_WEIGHT:
            odds[part] = weight
    open_parts = [own & odds.keys() for own in parts]
    left = Counter(part for own in open_parts for part in own)
    weights: dict[str, float] = {}
    while left:
        best = max(left, key=lambda part: (left[part] * odds[part], len(part), part))
        if left[best] < LEAST_DOCUMENTS:
            break
        weights[best] = odds[best]
        for own in open_parts:
            if best in own:
                left.subtract(own)
                own.clear()
    for part in sorted(odds, key=lambda part: (-bad[part] * odds[part], -len(part), part)):
        apart = not any(part.startswith(other) or other.startswith(part) for other in weights)
        common = bad[part] >= max(COMMON_DOCUMENTS, COMMON_SHARE * len(toxic)) and odds[part] >= COMMON_WEIGHT
        if apart and common:
            weights[part] = odds[part]
    return weights


def _harmless_phrases(weights: dict[str, float], toxic: list[str], clean: list[str]) -> dict[str, float]:
    """Matches with the word before them that occur in several clean texts and in no toxic one."""
    if not weights:
        return {}
    words = "|".join(re.escape(part.strip()) + ("" if part.endswith(" ") else r"\S*") for part in weights)
    pair = re.compile(rf"(?= (\S+ (?:{words}) ))")

    def phrases(texts: list[str]) -> Counter:
        return Counter(p for text in texts for p in set(pair.findall(folded(text))))

    known = phrases(toxic)
    inside = lambda phrase: sum(w for part, w in weights.items() if f" {part}" in f" {phrase}")
    return {p: inside(p) for p, n in phrases(clean).items() if n >= LEAST_DOCUMENTS and p not in known}


def learn_lexicon(texts: list[str], labels: list[int]) -> Lexicon:
    """Lexicon, harmless phrases and the logistic model, from texts labelled 1 for toxic."""
    toxic = [text for text, label in zip(texts, labels, strict=True) if label]
    clean = [text for text, label in zip(texts, labels, strict=True) if not label]
    if not toxic or not clean:
        return Lexicon({})
    weights = _weigh(toxic, clean)
    lexicon = Lexicon(weights, _harmless_phrases(weights, toxic, clean))
    x, y = np.stack([lexicon.found(text) for text in texts]), np.array(labels, float)
    slopes = np.zeros(3)
    for _ in range(50):  # Newton steps with a small ridge
        p = 1 / (1 + np.exp(-np.clip(x @ slopes, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        slopes += np.linalg.solve(curve, x.T @ (y - p) - 0.1 * slopes)
    lexicon.slopes = slopes
    return lexicon


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, higher: more likely toxic) and ``predicted`` (1 from TOXIC_FROM on).

    ``documents`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and ``toxic``, 1 for
    toxic. The lexicon is learnt from a bounded sample of labelled rows that are not held
    out; every whole text is scored by its words alone. Null texts score as empty ones.
    Columns named ``score`` or ``predicted`` are replaced, others stay.
    """
    model = documents.sparkSession.sparkContext.broadcast(learn_lexicon(*fitting_sample(documents, labels, "toxic")))

    @F.pandas_udf("double")
    def score(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        lexicon = model.value
        for part in parts:
            yield pd.Series([float(lexicon.probability(lexicon.found(text or ""))) for text in part], dtype=float)

    scored = documents.withColumn("score", score("text"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of all ``documents``, learnt from ``labels``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    scored = score_toxicity(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")
