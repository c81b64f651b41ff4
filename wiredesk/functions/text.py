"""Headline tokenization and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    lit,
    lower,
    regexp_extract_all,
)

WORD_PATTERN = r"[\p{L}\p{N}]++"


def words(text: Column | str) -> Column:
    """Split text into lowercase Unicode alphanumeric tokens, preserving order and duplicates."""
    return regexp_extract_all(lower(text), lit(WORD_PATTERN), 0)


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words in the text."""
    return array_distinct(words(text))


def headline(title: Column | str) -> Column:
    """Normalize a title's case, punctuation and whitespace so that duplicates compare equal."""
    return array_join(words(title), " ")
