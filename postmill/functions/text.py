"""Column expressions for tag parsing and word tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    split,
    transform,
    trim,
)

WORD_CHARACTERS = r"\p{L}\p{N}"


def parse_tags(tag_list: Column) -> Column:
    """Split a comma-separated list into distinct, lowercase, trimmed tags; empty array for null."""
    lowered = lower(coalesce(tag_list, lit("")))
    return array_distinct(array_remove(transform(split(lowered, ","), _trim_tag), ""))


def words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, keeping duplicates; empty array for null."""
    lowered = lower(coalesce(text, lit("")))
    return regexp_extract_all(lowered, lit(f"[{WORD_CHARACTERS}]+"), 0)


def is_non_empty(text: Column) -> Column:
    """Return whether the text is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def _trim_tag(piece: Column) -> Column:
    return trim(piece)
