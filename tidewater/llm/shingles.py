"""Sets of word shingles as 64-bit hashes, computed with numpy straight from Arrow text buffers.

A word is a run of bytes other than space and the control characters tab to carriage
return; A-Z count as a-z. A text's set holds the hashes of its distinct runs of
``width`` words. A text with fewer words has one entry, its whole sequence; a null text
and one without words have none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes hashed in one numpy pass; a longer text is still hashed whole, on its own.
PASS_BYTES = 1 << 19

#: Which bytes separate words: white space, or white space and ASCII punctuation.
WHITE_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
PUNCTUATION = WHITE_SPACE | np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (the splitmix64 finaliser)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class _Powers:
    """Powers of the hash base and of its inverse, modulo 2^64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            room = max(size, PASS_BYTES + 1)
            steps = np.full(room, _BASE, np.uint64), np.full(room, _BASE_INVERSE, np.uint64)
            for step in steps:
                step[0] = 1
            self.up, self.down = (np.multiply.accumulate(step) for step in steps)
        return self.up[:size], self.down[:size]


_POWERS = _Powers()


def word_hashes(
    data: np.ndarray, starts_of_texts: np.ndarray, separators: np.ndarray = WHITE_SPACE
) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word in ``data`` (UTF-8 bytes) and the byte at which each word starts.

    ``starts_of_texts`` are the offsets at which texts begin; no word crosses one.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    blank = separators[data]
    lower = data + ((data >= 65) & (data <= 90)).astype(np.uint8) * np.uint8(32)
    fresh = np.ones(len(data) + 1, bool)
    fresh[1:-1] = blank[:-1]
    fresh[starts_of_texts] = True
    starts = np.flatnonzero(fresh[:-1] & ~blank)
    last = np.ones(len(data), bool)
    last[:-1] = blank[1:] | fresh[1:-1]
    ends = np.flatnonzero(last & ~blank) + 1
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((lower.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts]), starts


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of each run of ``width`` consecutive words; all of them as one run if they are fewer."""
    width = min(width, len(words))
    if not width:
        return words
    total = np.full(len(words) - width + 1, width, np.uint64)
    for k in range(width):
        total = mixed(total + words[k : len(words) - width + 1 + k])
    return total


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into blocks of about PASS_BYTES: first row, bytes, offsets of its texts."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    values = column.buffers()[2]
    data = np.frombuffer(values, np.uint8) if values else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + PASS_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text, in row order."""
    for _, data, offsets in text_blocks(column):
        words, starts = word_hashes(data, offsets[:-1])
        edges = np.searchsorted(starts, offsets)
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            yield np.unique(run_hashes(words[a:b], width))


def set_signature(members: np.ndarray) -> int:
    """One signed 64-bit value for a sorted set of hashes; equal sets have equal values."""
    with np.errstate(over="ignore"):
        total = np.add.reduce(mixed(members + np.uint64(_BASE)), dtype=np.uint64) + np.uint64(len(members))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])
