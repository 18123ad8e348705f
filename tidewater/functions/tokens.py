"""Tokenizers for free text, as column expressions (no Python per row).

Two conventions exist in the text jobs:

* *delimited* tokens: cut at every single delimiter character, keeping case,
  leading and inner empty tokens (trailing delimiters are removed first);
* *normalized* words: cut at whitespace runs, drop any piece holding a period,
  a comma or a typographic possessive, trim control characters, lower-case
  everything except the pronoun ``I``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The delimiter characters of delimited tokens: comma, colon, plus, both
# parentheses, and the six Java whitespace characters (space, tab, newline,
# vertical tab, form feed, carriage return).
DELIMITER_CLASS = r"[,:+() \t\n\x0B\f\r]"

# The whitespace characters that separate words and split pieces.
WHITESPACE_CLASS = r"[ \t\n\x0B\f\r]"

# A piece holding any of these is dropped whole by the normalized tokenizer:
# a period, a comma, or a right single quotation mark followed by "s".
PUNCTUATED = "[.,]|’s"

# Characters U+0000 to U+0020, removed from both ends of a normalized word.
CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def delimited_tokens(value: Column) -> Column:
    """Array of delimited tokens of ``value``.

    A non-empty line made only of delimiters gives no token; an empty line
    gives one empty token.
    """
    trimmed = F.regexp_replace(value, DELIMITER_CLASS + r"+\z", "")
    return F.when(
        (value != "") & (trimmed == ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, DELIMITER_CLASS, -1))


def whitespace_pieces(value: Column) -> Column:
    """``value`` cut at whitespace runs with Java ``String.split`` rules.

    A leading empty piece is kept, trailing empty pieces are dropped, an empty
    string gives one empty piece and a whitespace-only string none.
    """
    trimmed = F.regexp_replace(value, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, WHITESPACE_CLASS + "+", -1))
    )


# With ``punctuation="strip"`` these are removed from a piece instead: every
# period, every comma, and a right single quotation mark followed by "s".
STRIPPED = "[.,]|’s"


def normalized_words(value: Column, punctuation: str = "drop") -> Column:
    """Array of normalized words of ``value`` (see the module docstring).

    ``punctuation="drop"`` drops a punctuated piece whole; ``"strip"`` keeps
    the piece without its periods, commas and typographic possessives.
    """
    pieces = F.split(value, WHITESPACE_CLASS + "+", -1)
    if punctuation == "strip":
        pieces = F.transform(pieces, lambda p: F.regexp_replace(p, STRIPPED, ""))
    elif punctuation != "drop":
        raise ValueError("punctuation must be 'drop' or 'strip'")
    kept = F.filter(pieces, lambda p: (p != "") & ~p.rlike(PUNCTUATED))
    trimmed = F.transform(kept, lambda p: F.regexp_replace(p, CONTROL_EDGES, ""))
    nonempty = F.filter(trimmed, lambda p: p != "")
    return F.transform(nonempty, lambda p: F.when(p == "I", p).otherwise(F.lower(p)))


def explode_tokens(lines: DataFrame, tokens: Column, keep: list[str], token_name: str = "token") -> DataFrame:
    """One row per token with its 0-based position ``pos``; ``keep`` columns carried along."""
    return lines.select(*keep, F.posexplode(tokens).alias("pos", token_name)).withColumn(
        "pos", F.col("pos").cast("int")
    )
