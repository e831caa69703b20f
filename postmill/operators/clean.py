"""Cleaning and completeness checks for parsed posts. Works on batch and streaming DataFrames."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from postmill.functions import cleaning
from postmill.functions.columns import all_of, concat_matching_names
from postmill.schema import JSON_NAMES, RAW_POST_SCHEMA


def clean(posts: DataFrame) -> DataFrame:
    """Apply each of the four cleaning rules if its column is present. Other columns pass through.

    Cleaning the media type also adds ``is_video``.
    """
    return posts.withColumns(
        _cleaned_columns(frozenset(cleaning.CLEANING_RULES.keys() & posts.columns))
    )


@cache
def is_complete() -> Column:
    """Return whether all eleven raw fields are non-null."""
    return all_of(col(name).isNotNull() for name in RAW_POST_SCHEMA)


@cache
def missing_fields() -> Column:
    """Return the JSON names of the null fields, comma-separated in record order."""
    return concat_matching_names(
        {name: col(column).isNull() for column, name in JSON_NAMES.items()}
    )


@cache
def _cleaned_columns(fields: frozenset[str]) -> dict[str, Column]:
    cleaned = {name: cleaning.CLEANING_RULES[name](col(name)) for name in fields}
    if "is_image_or_video" in fields:
        cleaned["is_video"] = cleaning.is_video(col("is_image_or_video"))
    return cleaned
