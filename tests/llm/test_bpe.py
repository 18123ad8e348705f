"""Encoding equals that of the tokenizers library; decoding gives its text."""

import hashlib
import random
import tracemalloc

import pytest
from tokenizers import Tokenizer

from tidewater.llm.bpe import (
    SHORT_WORDS,
    PairRanks,
    WordCodec,
    decode_documents,
    encode_documents,
    encoding_digests,
    merge_pairs,
    merge_short_words,
    vocabulary_text,
    word_vocabulary,
)

#: Made-up texts with characters that are rare or treated specially.
ODD = [
    "", " ", "Hello, World!", "it's WE'LL they'd 'S", "a1b22 ³ ½ Ⅷ", "ΑΣ ΣΑΣ ΟΔΟΣ", "İstanbul ß ẞ", "é é ́x",
    "<|endoftext|>x<|startoftext|>", "<|ENDOFTEXT|> <|end", "a\x1cb\x1f c\x85d\xa0e​f g", "日本語のテキスト 😀👩‍👩‍👧",
    "x" * 5000, "ab" * 3000 + "!" * 999, "tab\tnew\nline\r\x0b\x0c", "naïve ÀÉÎ ñ ﬁ ǅ", "\x00\x01 ﻿", "क्षि नमस्ते",
]


def random_texts(n):
    pick = random.Random(9)
    letters = "abcdeéßΣσΩ'’.,!? \t\n0123ABĆ漢字\x1c\x85-_/€𝔘"
    return ["".join(pick.choices(letters, k=pick.randrange(1, 60))) for _ in range(n)]


def test_codes_equal_the_library():
    library = Tokenizer.from_file(word_vocabulary())
    codec = WordCodec(vocabulary_text(word_vocabulary()))
    texts = ODD + random_texts(3000)
    for text, ids, (_, decoded) in zip(texts, codec.encode(texts), codec.recode(texts), strict=True):
        want = library.encode(text, add_special_tokens=False).ids
        assert ids == want, repr(text)
        assert decoded == codec.decode(ids) == library.decode(want, skip_special_tokens=False)


def test_encoding_remembers_little_of_each_word():
    codec = WordCodec(vocabulary_text(word_vocabulary()))
    pick = random.Random(4)
    words = {"".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(20000)}
    text = " ".join(words)
    tracemalloc.start()
    try:
        codec.encode([text])
        assert tracemalloc.get_traced_memory()[0] < 180 * len(words)
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("n", [1, 2, 3, 7, 16, 17, 64, 300])
def test_merges_take_the_leftmost_lowest_rank(n):
    pick = random.Random(n)
    pairs = [(a, b) for a in range(12) for b in range(12)]
    pick.shuffle(pairs)
    ranks = {a << 32 | b: rank for rank, (a, b) in enumerate(pairs[:60])}
    merged = [3 + rank % 9 for rank in range(60)]
    symbols = [pick.randrange(3) for _ in range(n)]
    plain = list(symbols)
    while found := [(ranks[a << 32 | b], i) for i, (a, b) in enumerate(zip(plain, plain[1:])) if a << 32 | b in ranks]:
        rank, i = min(found)
        plain[i : i + 2] = [merged[rank]]
    assert merge_pairs(symbols, ranks, merged) == plain
    if n <= SHORT_WORDS[-1]:
        assert merge_short_words([symbols, symbols[:1], symbols], PairRanks(ranks, merged)) == [plain, symbols[:1], plain]


def test_documents(spark):
    rows = [(i, t, f"n{i}") for i, t in enumerate([*ODD, None])]
    table = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    library = Tokenizer.from_file(word_vocabulary())
    ids = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, _ in rows}
    encoded = encode_documents(table, word_vocabulary())
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == ids
    decoded = {r["doc_id"]: r["text"] for r in decode_documents(encoded, word_vocabulary()).collect()}
    assert decoded == {i: library.decode(x, skip_special_tokens=False) for i, x in ids.items()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = {(i, len(x), sha(" ".join(map(str, x))), sha(decoded[i])) for i, x in ids.items()}
    assert {tuple(r) for r in encoding_digests(table, word_vocabulary()).collect()} == want
    assert encode_documents(table.limit(0), word_vocabulary()).collect() == []
