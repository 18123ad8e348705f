"""Byte-pair encoding of whole texts with a given vocabulary file, and decoding.

Merging keeps a segment tree over the ranks of adjacent pairs. Its root is the leftmost
pair of the lowest rank; a merge then updates the pairs around it, each in logarithmic
time, until no pair can merge.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import os
import re
import unicodedata
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import send_small_batches

#: Characters of words whose codes a Python worker remembers at most; it starts afresh beyond them.
REMEMBERED_CHARS = 5_000_000

#: Documents coded together, and symbols up to which words are merged side by side with others of like length.
TEXTS_TOGETHER = 256
SHORT_WORDS = (5, 9, 17)

_NEVER = 1 << 62


def merge_pairs(symbols: list[int], ranks: dict[int, int], merged: list[int]) -> list[int]:
    """Merge adjacent symbols, always the leftmost pair of the lowest rank.

    ``ranks`` maps a pair, as ``left << 32 | right``, to its rank, and ``merged`` a rank to
    the symbol that replaces the pair.
    """
    n = len(symbols) - 1
    if n < 1:
        return symbols
    get = ranks.get
    # A leaf holds rank << 32 | position, so that the smallest value names the leftmost pair.
    leaves = []
    for i in range(n):
        rank = get(symbols[i] << 32 | symbols[i + 1])
        leaves.append(_NEVER if rank is None else rank << 32 | i)
    size = 1 << (n - 1).bit_length()
    tree = leaves + [_NEVER] * (size - n)
    level = tree
    while len(level) > 1:
        level = list(map(min, level[::2], level[1::2]))
        tree = level + tree
    # The root is tree[0]; node i has the children 2i + 1 and 2i + 2.
    base = size - 1
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))
    symbols = symbols[:]
    while (least := tree[0]) != _NEVER:
        i = least & 0xFFFFFFFF
        j = after[i]
        symbols[i] = merged[least >> 32]
        symbols[j] = -1
        k = after[i] = after[j]
        before[k] = i
        changed = [(i, _NEVER)]
        if j < n:
            changed.append((j, _NEVER))
        if k <= n:
            rank = get(symbols[i] << 32 | symbols[k])
            if rank is not None:
                changed[0] = (i, rank << 32 | i)
        h = before[i]
        if h >= 0:
            rank = get(symbols[h] << 32 | symbols[i])
            changed.append((h, _NEVER if rank is None else rank << 32 | h))
        for leaf, value in changed:
            node = base + leaf
            if tree[node] == value:
                continue
            tree[node] = value
            while node:
                other = tree[node + 1 if node & 1 else node - 1]
                node = (node - 1) >> 1
                if other < value:
                    value = other
                if tree[node] == value:
                    break
                tree[node] = value
    return [s for s in symbols if s >= 0]


class PairRanks:
    """Ranks of mergeable pairs for many pairs at once."""

    def __init__(self, ranks: dict[int, int], merged: list[int]) -> None:
        self.pairs = np.array(sorted(ranks), np.int64)
        self.ranks = np.array([ranks[pair] for pair in self.pairs.tolist()], np.int64)
        self.merged = np.array(merged, np.int64)

    def leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """rank << 32 | place for pairs that can merge, and a larger value for the others."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.ranks[at] << 32 | place, _NEVER)


def merge_short_words(words: list[list[int]], pairs: PairRanks) -> list[list[int]]:
    """:func:`merge_pairs` for many short words, one segment tree per row."""
    longest = max(map(len, words), default=2)
    size = max(2, 1 << (longest - 2).bit_length())
    end = [(1 << 31) - 1]  # what follows a word never merges
    symbols = np.array([word + end * (size + 3 - len(word)) for word in words], np.int64).reshape(-1, size + 3)
    places = np.arange(size + 3)
    after, before = np.tile(places + 1, (len(words), 1)), np.tile(places - 1, (len(words), 1))
    tree = np.full((len(words), 2 * size), _NEVER)
    tree[:, size:] = pairs.leaves(symbols[:, :size], symbols[:, 1 : size + 1], places[:size])
    for node in range(size - 1, 0, -1):
        tree[:, node] = np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1])
    rows = np.arange(len(words))
    changed = tree[:, 1] != _NEVER
    while len(rows := rows[tree[rows, 1] != _NEVER]):
        root = tree[rows, 1]
        i = root & 0xFFFFFFFF
        j = after[rows, i]
        k = after[rows, j]
        h = before[rows, i]
        symbols[rows, i] = pairs.merged[root >> 32]
        symbols[rows, j] = -1
        after[rows, i], before[rows, k] = k, i
        first = h < 0
        h = np.where(first, i, h)
        own = pairs.leaves(symbols[rows, i], symbols[rows, k], i)
        ahead = np.where(first, own, pairs.leaves(symbols[rows, h], symbols[rows, i], h))
        for leaf, value in ((np.minimum(j, size - 1), None), (i, own), (h, ahead)):
            node = size + leaf
            tree[rows, node] = np.where(j < size, _NEVER, tree[rows, node]) if value is None else value
            while node[0] > 1:
                node >>= 1
                tree[rows, node] = np.minimum(tree[rows, 2 * node], tree[rows, 2 * node + 1])
    return [
        word[: len(old)] if not changed else [s for s in word[: len(old)] if s >= 0]
        for word, old, changed in zip(symbols.tolist(), words, changed.tolist(), strict=True)
    ]


def _byte_letters() -> list[str]:
    """The printable character that stands for each byte: itself, or one from 256 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in plain else next(spare)) for b in range(256)]


class WordCodec:
    """Codes of a byte-level BPE vocabulary with word ends, read from the text of a tokenizer file.

    Special tokens in a text keep their own ids. The rest is composed (NFC), lower-cased and
    cut into contractions, runs of letters, single digits and runs of other characters.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        spec = json.loads(definition)
        vocabulary = spec["model"]["vocab"]
        self.suffix = spec["model"]["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.names = {i: piece for piece, i in (vocabulary | self.special).items()}
        self.digits = {i: str(i) for i in self.names}
        merges = spec["model"]["merges"]
        self.ranks = {vocabulary[a] << 32 | vocabulary[b]: rank for rank, (a, b) in enumerate(merges)}
        self.merged = [vocabulary[a + b] for a, b in merges]
        letters = _byte_letters()
        self.inner = [vocabulary[letter] for letter in letters]
        self.final = [vocabulary[letter + self.suffix] for letter in letters]
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.words = regex.compile(pattern.replace(r"\s", r"\p{White_Space}"))
        spec["model"] |= {"vocab": {}, "merges": []}
        self.normalise = Tokenizer.from_str(json.dumps(spec)).normalizer.normalize_str
        self.pairs = PairRanks(self.ranks, self.merged)
        self.known: dict[str, tuple[str, str]] | dict[str, bytes] = {}
        self.packed = False
        self.held = REMEMBERED_CHARS

    def _folded(self, text: str) -> str:
        """As the file's normaliser does; Python's own functions agree with it but for sigma."""
        if text.isascii() or ("Σ" not in text and unicodedata.is_normalized("NFC", text)):
            return text.lower()
        return self.normalise(text)

    def _stretches(self, text: str) -> list[str]:
        """The folded text between white space, which no word crosses; special tokens have a space before them."""
        found = []
        for part in self.split_special.split(text) if "<|" in text else [text]:
            if part in self.special:
                found.append(" " + part)
            else:
                folded = self._folded(part)
                found += [folded] if _SEPARATORS.search(folded) else folded.split()
        return found

    def _value(self, codes: list[int]) -> tuple[str, str] | bytes:
        """What is remembered of a word: its codes as 32-bit numbers, or these as decimals and its pieces."""
        if self.packed:
            return array("i", codes).tobytes()
        return " ".join([self.digits[s] for s in codes]), " ".join([self.names[s] for s in codes])

    def _learn(self, chunks: set[str]) -> None:
        """Code stretches that are not known yet, each distinct word once."""
        words = {chunk: self.words.findall(chunk) for chunk in chunks}
        fresh = list({word for parts in words.values() for word in parts if word not in self.known})
        symbols = []
        for word in fresh:
            data = word.encode()
            symbols.append([*(self.inner[b] for b in data[:-1]), self.final[data[-1]]])
        alike = defaultdict(list)
        for i, word in enumerate(symbols):
            alike[bisect.bisect_left(SHORT_WORDS, len(word))].append(i)
        for kind, places in alike.items():
            some = [symbols[i] for i in places]
            if kind < len(SHORT_WORDS):
                some = merge_short_words(some, self.pairs)
            else:
                some = [merge_pairs(word, self.ranks, self.merged) for word in some]
            for i, codes in zip(places, some, strict=True):
                self.known[fresh[i]] = self._value(codes)
        for chunk, parts in words.items():
            if parts != [chunk]:
                known = [self.known[word] for word in parts]
                self.known[chunk] = b"".join(known) if self.packed else tuple(map(" ".join, zip(*known))) or ("", "")
        self.held += sum(map(len, fresh)) + sum(map(len, words))

    def _known_stretches(self, texts: list[str], packed: bool) -> list[list[str]]:
        """The stretches of each text, all of them in ``known`` from now on."""
        if self.held >= REMEMBERED_CHARS or self.packed != packed:
            self.packed = packed
            self.known = {" " + token: self._value([i]) for token, i in self.special.items()}
            self.held = 0
        stretches = [self._stretches(text) for text in texts]
        self._learn({chunk for chunks in stretches for chunk in chunks if chunk not in self.known})
        return stretches

    def recode(self, texts: list[str]) -> list[tuple[str, str]]:
        """For each whole text its ids, as decimals joined by one space, and the text they decode to."""
        coded = []
        for chunks in self._known_stretches(texts, packed=False):
            pairs = [pair for chunk in chunks if (pair := self.known[chunk])[0]]
            coded.append((" ".join([ids for ids, _ in pairs]), " ".join([pieces for _, pieces in pairs])))
        return coded

    def codes(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each whole text as an array of 32-bit numbers."""
        stretches = self._known_stretches(texts, packed=True)
        return [np.frombuffer(b"".join([self.known[chunk] for chunk in chunks]), np.int32) for chunks in stretches]

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each whole text."""
        return [ids.tolist() for ids in self.codes(texts)]

    def decode(self, ids: list[int]) -> str:
        """The pieces of the ids, joined by one space; word ends stay marked."""
        return " ".join([self.names[i] for i in ids])


#: Characters that str.split() takes for white space while the vocabulary's words may hold them.
_SEPARATORS = re.compile("[\x1c-\x1f]")

_CODECS: dict[str, WordCodec] = {}


def codec_for(definition: str) -> WordCodec:
    """The codec of a definition, kept by the Python worker between tasks."""
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = WordCodec(definition)
    return _CODECS[key]


def _mapped(documents: DataFrame, definition: str, schema: str, make) -> DataFrame:
    """Put the values of ``make(codec, texts)`` for each text after the document's other columns."""
    send_small_batches(documents.sparkSession)
    held = documents.sparkSession.sparkContext.broadcast(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(held.value)
        for batch in batches:
            for start in range(0, len(batch), TEXTS_TOGETHER):
                part = batch.slice(start, TEXTS_TOGETHER)
                texts = part.column(part.schema.get_field_index("text")).to_pylist()
                made = make(codec, [text or "" for text in texts])
                columns = [part.column(i) for i, name in enumerate(part.schema.names) if name in kept]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *map(pa.array, zip(*made, strict=True), kinds)],
                    [*(n for n in part.schema.names if n in kept), *names],
                )

    names = [field.split()[0] for field in schema.split(", ")]
    types = {"long": pa.int64(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}
    kinds = [types[field.split()[1]] for field in schema.split(", ")]
    taken = {name.lower() for name in names}
    kept = {name for name in documents.columns if name.lower() not in taken}
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in documents.schema.fields if f.name in kept]
    return documents.mapInArrow(run, ", ".join([*fields, schema]))


def vocabulary_text(path: str) -> str:
    """The tokenizer file at ``path``, which the driver reads once and hands to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``documents`` with ``ids`` (array of int), the codes of each whole text.

    ``vocabulary`` is the path of a tokenizer file. A null text counts as empty and has no
    ids; a column already named ``ids`` is replaced, all others stay.
    """
    return _mapped(
        documents, vocabulary_text(vocabulary), "ids array<int>", lambda codec, texts: [(ids,) for ids in codec.codes(texts)]
    )


def decode_documents(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``encoded`` with ``text`` decoded from its ``ids``; null ids give an empty text."""
    held = encoded.sparkSession.sparkContext.broadcast(vocabulary_text(vocabulary))

    @F.pandas_udf("string")
    def decoded(ids):
        codec = codec_for(held.value)
        return ids.map(lambda x: codec.decode(x) if x is not None else "")

    return encoded.withColumn("text", decoded("ids"))


def _digests(codec: WordCodec, texts: list[str]) -> list[tuple[int, str, str]]:
    sha = lambda value: hashlib.sha256(value.encode()).hexdigest()
    return [(ids.count(" ") + bool(ids), sha(ids), sha(decoded)) for ids, decoded in codec.recode(texts)]


def encoding_digests(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and the SHA-256 of the ids and of the text decoded from them, for each document."""
    return _mapped(
        documents.select("doc_id", "text"),
        vocabulary_text(vocabulary),
        "n_tokens long, ids_sha256 string, decoded_sha256 string",
        _digests,
    ).drop("text")


def word_vocabulary() -> str:
    """The file of the 49k vocabulary with word ends, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of all ``documents``, encoded whole and decoded again."""
    return encoding_digests(spark.read.parquet(f"{data_dir}/documents.parquet"), word_vocabulary())
