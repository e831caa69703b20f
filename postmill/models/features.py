"""Holdout split and feature extraction shared by the models."""

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    md5,
    substring,
    transform,
)

from postmill.functions.text import parse_tags, words

# Terms are hashed into this many features, which bounds model size as the vocabulary grows.
TERM_FEATURES = 2**15


def is_holdout() -> Column:
    """Flag 3/16 of posts as holdout by hashing the id, so the split is stable across runs."""
    return substring(md5("unique_id"), 1, 1).isin("0", "1", "2")


def text_words() -> Column:
    """Return the distinct words in the title and description."""
    return array_distinct(words(concat_ws(" ", "title", "description")))


def post_terms() -> Column:
    """Return the distinct words and tags of a post. Tags are prefixed with '#'."""
    prefixed_tags = transform(
        parse_tags(col("tag_list")), lambda tag: concat(lit("#"), tag)
    )
    return concat(text_words(), prefixed_tags)


def categorical_term(name: str, value: Column | None = None) -> Column:
    """Encode a column value as a term, like 'category=travel', that cannot collide with a word."""
    value = col(name) if value is None else value
    return concat(lit(f"{name}="), coalesce(value.cast("string"), lit("")))


def build_hashing_tf(
    n_features: int = TERM_FEATURES, output_col: str = "features"
) -> HashingTF:
    """Build the first stage of every pipeline, which hashes ``terms`` into a sparse vector."""
    return HashingTF(
        inputCol="terms", outputCol=output_col, numFeatures=n_features, binary=True
    )
