"""Stretches of text that repeat the same few words over and over, found as runs of periodic words.

A run with period p holds a Lyndon word of length p again and again, in one of two opposite
orders of the words: the least rotation of what repeats. The first phase of Baier's suffix
sorter groups all places by the longest Lyndon word that starts there, so that equal numbers
of neighbours show a repeat at once. Each repeat is extended to both sides as far as words a
period apart agree.

Most texts hold no run. Places where none can lie are left out beforehand: within a run each
word comes again soon, and that for a long stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that a run has at least, and how often it holds its period.
LEAST_LENGTH = 6
LEAST_EXPONENT = 4

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"


def lyndon_groups(symbols: list[int]) -> tuple[list[int], list[int]]:
    """For each place the length of the longest Lyndon word that starts there, and a number that equal words share.

    Groups of places are taken from the highest down. Each place in one extends the nearest
    place to its left that lies in a lower group, whose word goes on with that of the group.
    Places so extended move to a group of their own, just above the one they leave.
    """
    values = sorted(set(symbols))
    number = {value: i for i, value in enumerate(values)}
    group = [number[symbol] for symbol in symbols]
    members: list[list[int]] = [[] for _ in values]
    for place, own in enumerate(group):
        members[own].append(place)
    length = [1] * len(values)
    below = list(range(-1, len(values) - 1))
    above = [*range(1, len(values)), -1]
    lengths = [0] * len(symbols)
    left = list(range(len(symbols)))  # the nearest place to the left, itself included, that is not taken yet
    top = len(values) - 1
    while top >= 0:
        taken = [place for place in members[top] if group[place] == top]
        members[top] = []
        for place in taken:
            lengths[place] = length[top]
            left[place] = place - 1
        extended: dict[int, int] = {}
        for place in taken:
            root = place
            while root >= 0 and left[root] != root:
                root = left[root]
            while place >= 0 and left[place] != place:
                left[place], place = root, left[place]
            if root >= 0:
                extended[root] = extended.get(root, 0) + 1
        moved: dict[tuple[int, int], int] = {}
        for (old, times), place in sorted(((group[place], times), place) for place, times in extended.items()):
            new = moved.get((old, times))
            if new is None:
                new = moved[old, times] = len(members)
                members.append([])
                length.append(length[old] + times * length[top])
                # Groups of one origin come in order of their growth, so each goes on top of those before it.
                lower = max((moved[key] for key in moved if key[0] == old and key[1] < times), default=old)
                below.append(lower)
                above.append(above[lower])
                below[above[lower]] = new
                above[lower] = new
            members[new].append(place)
            group[place] = new
        top = below[top]
    return lengths, group


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading entries are equal, compared in growing steps."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        end = min(done + step, most)
        differ = a[done:end] != b[done:end]
        if differ.any():
            return done + int(differ.argmax())
        done, step = end, 2 * step
    return most


def _possible_parts(words: np.ndarray, least_length: int, least_exponent: int) -> list[tuple[int, int]]:
    """Parts of ``words`` that hold all runs.

    A run of period q has, but for its last q words, only words that recur within q, and at
    least ``least_exponent`` - 1 times q of those. Periods are tried by powers of two.
    """
    order = np.argsort(words, kind="stable")
    again = np.full(len(words), len(words), np.int64)
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    near = np.zeros(len(words) + 2, bool)
    parts = []
    widest = 1
    while least_exponent * widest < 2 * len(words):
        near[1:-1] = again <= widest
        edges = np.flatnonzero(near[1:] != near[:-1])
        least = max((least_exponent - 1) * (widest // 2 + 1), least_length - widest)
        for k in np.flatnonzero(edges[1::2] - edges[::2] >= least).tolist():
            parts.append((int(edges[2 * k]), min(int(edges[2 * k + 1]) + widest, len(words))))
        widest *= 2
    merged: list[tuple[int, int]] = []
    for a, b in sorted(parts):
        if merged and a <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(b, merged[-1][1])
        else:
            merged.append((a, b))
    return merged


def periodic_runs(
    words: np.ndarray, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT
) -> list[tuple[int, int, int]]:
    """Start, length and smallest period of each run in ``words`` (numbers), in that order.

    A run holds its period at least ``least_exponent`` times, 3 or more, and can't be extended.
    """
    found = set()
    for first, end in _possible_parts(words, least_length, least_exponent):
        part = words[first:end]
        for symbols in (part, -part):
            lengths, groups = (np.array(column) for column in lyndon_groups(symbols.tolist()))
            places = np.arange(len(part))
            following = places + lengths
            repeats = following < len(part)
            repeats[repeats] = groups[following[repeats]] == groups[repeats]
            before = places - lengths
            begun = (before >= 0) & (groups[before] == groups)
            for place in np.flatnonzero(repeats & ~begun):
                period = int(lengths[place])
                start = first + int(place)
                right = _agreeing(words[start:], words[start + period :])
                back = _agreeing(words[:start][::-1], words[: start + period][::-1])
                length = back + period + right
                if length >= max(least_length, least_exponent * period):
                    found.add((start - back, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _search(text: bytes, least_length: int, least_exponent: int) -> tuple[list[tuple[int, int, int]], bytes]:
    words = text.split()
    numbers = {word: number for number, word in enumerate(dict.fromkeys(words))}
    coded = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = periodic_runs(coded, least_length, least_exponent) if len(words) >= least_length else []
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return runs, b" ".join([words[i] for i in np.flatnonzero(kept)] if runs else words)


def word_runs(text: str | Column, least_length: int = LEAST_LENGTH, least_exponent: int = LEAST_EXPONENT) -> Column:
    """The runs of repeating words in a text, and the text with each run cut down to its first period.

    A struct of ``runs`` (``start`` and ``length`` in words, and ``period``; by start, then
    period) and ``collapsed`` (the words left, joined by one space). Words are separated by
    ASCII white space and compared exactly. A null or empty text has no runs and collapses to
    an empty one. Whole texts are searched, each on its own, however long.
    """

    @F.arrow_udf(_FOUND)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            texts = batch.cast(pa.large_binary()).to_pylist()
            found = [_search(text or b"", least_length, least_exponent) for text in texts]
            runs = [[dict(zip(("start", "length", "period"), run, strict=True)) for run in runs] for runs, _ in found]
            collapsed = pa.array([text for _, text in found], pa.large_binary()).cast(pa.string())
            yield pa.StructArray.from_arrays([pa.array(runs, pa.list_(_RUN)), collapsed], ["runs", "collapsed"])

    return search(text)


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the longest one, and digests of all runs and of the collapsed text.

    ``documents`` has ``doc_id`` and ``text``. Of runs equally long, the first by start and
    period is shown; a text without one has nulls there. ``exponent_milli`` tells how often
    the longest run holds its period, in thousandths.
    """
    found = documents.select("doc_id", word_runs("text").alias("found")).select("doc_id", "found.runs", "found.collapsed")
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), -r.start, -r.period, r.alias("run")))).run
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "longest.start",
        "longest.length",
        "longest.period",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
