"""Keyword search over the keyed table in a single scan."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, regexp_count, regexp_like

from postmill.functions.columns import all_of, any_of
from postmill.functions.text import WORD_CHARACTERS

FIELD_WEIGHTS = {"title": 3, "tag_list": 2, "description": 1}


def search(store: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Return the posts that contain every keyword as a whole word, ignoring ASCII case.

    ``score`` is the number of occurrences, weighted by field.
    """
    if not keywords or not all(keyword.isalnum() for keyword in keywords):
        raise ValueError("give at least one keyword, each made of letters and digits")
    matches_all_keywords = all_of(
        any_of(
            regexp_like(field, _whole_word_pattern([keyword]))
            for field in FIELD_WEIGHTS
        )
        for keyword in keywords
    )
    score = sum(
        weight
        * coalesce(regexp_count(field, _whole_word_pattern(keywords)), lit(0)).cast(
            "bigint"
        )
        for field, weight in FIELD_WEIGHTS.items()
    )
    return store.where(matches_all_keywords).select(
        "unique_id", "category", "title", score.alias("score")
    )


def _whole_word_pattern(keywords: Sequence[str]) -> Column:
    alternation = "|".join(map(re.escape, keywords))
    return lit(f"(?:^|[^{WORD_CHARACTERS}])(?i:{alternation})(?![{WORD_CHARACTERS}])")
