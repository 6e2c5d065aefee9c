"""Text tokenization helpers.

Jobs define word boundaries differently, so each tokenization rule has its own function. None of them strips
punctuation.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(text: Column) -> Column:
    """Split text on each space. Leading, trailing and consecutive spaces produce empty strings."""
    return F.split(text, " ")


def line_pieces(text: Column) -> Column:
    """Like `pieces`, but treat line feeds and carriage returns as spaces."""
    # Byte replacement followed by a single-character split is faster than splitting on a regex character class.
    space = F.lit(" ")
    return pieces(F.replace(F.replace(text, F.lit("\n"), space), F.lit("\r"), space))


def terms(text: Column) -> Column:
    """Lowercase text and split it on ASCII whitespace, dropping empty tokens."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\S+"), 0)


def tokens(text: Column) -> Column:
    """Lowercase text and split it on each ASCII whitespace character, dropping trailing empty tokens.

    An empty string produces one empty token. This matches `pyspark.ml.feature.Tokenizer`, but is independent of the
    JVM locale and supports code generation.
    """
    stripped = F.rtrim(F.lower(text), F.lit(" \t\n\v\f\r"))
    return F.when(text.rlike(r"\A\s+\z"), F.array().cast("array<string>")).otherwise(
        F.split(stripped, r"\s")
    )


def initial(word: Column) -> Column:
    """Return the first code point of a word."""
    return F.substring(word, 1, 1)


def starts_with_letter(word: Column) -> Column:
    """Return whether the first code point is a Unicode letter."""
    return word.rlike(r"\A\p{L}")


def matches_ignoring_case(text: Column, pattern: str) -> Column:
    """Return whether the text contains a match for a Java regex, using Unicode-aware case-insensitive matching."""
    return text.rlike(f"(?iu){pattern}")
