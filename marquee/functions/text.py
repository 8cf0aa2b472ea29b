"""Tokenization and normalization of free text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# English words too common to be informative.
STOP_WORDS = (
    "the",
    "a",
    "an",
    "and",
    "or",
    "in",
    "on",
    "at",
    "to",
    "for",
    "with",
    "is",
    "of",
    "it",
)


def tokenize(text: Column) -> Column:
    """Lowercase text and split it on ASCII whitespace, keeping only the letters a-z.

    ``Sci-Fi`` becomes ``scifi``. The array may contain empty tokens; see :func:`is_word`.
    """
    return F.split(F.regexp_replace(F.lower(text), r"[^a-z\s]+", ""), r"\s+")


def is_word(token: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return whether a token is neither empty nor a stop word."""
    return ~token.isin("", *stop_words)


def extract_distinct_words(
    text: Column, stop_words: Sequence[str] = STOP_WORDS
) -> Column:
    """Return an array of the distinct words in ``text``, excluding stop words."""
    return F.array_except(
        tokenize(text), F.split(F.lit(" ".join(["", *stop_words])), " ")
    )


def normalize_text(text: Column) -> Column:
    """Lowercase text, collapse whitespace to single spaces and trim both ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\s\xA0]+", " "))
