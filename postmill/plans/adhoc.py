"""Ad hoc SQL over the post tables."""

from collections.abc import Mapping, Sequence
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

MAX_PREVIEW_ROWS = 10_000

CATEGORY_FOLLOWER_COUNTS_SQL = """
SELECT unique_id, follower_count AS travel_flw_count
FROM keyed_posts
WHERE category = :category
"""


def run_sql(
    spark: SparkSession,
    query: str,
    views: Mapping[str, DataFrame],
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Register temp views and run any Spark SQL. ``:name`` is bound, never interpolated."""
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, dict(parameters or {}))


def query_follower_counts(
    keyed_posts: DataFrame, category: str = "travel"
) -> DataFrame:
    """Return the follower count of every post whose category exactly matches ``category``."""
    return run_sql(
        keyed_posts.sparkSession,
        CATEGORY_FOLLOWER_COUNTS_SQL,
        {"keyed_posts": keyed_posts},
        {"category": category},
    )


def preview(
    df: DataFrame, n_rows: int = 20, names: Sequence[str] | None = None
) -> pd.DataFrame:
    """Collect the first ``n_rows`` rows to pandas, optionally renaming the columns to ``names``."""
    if not 0 <= n_rows <= MAX_PREVIEW_ROWS:
        raise ValueError(
            f"a preview has 0 to {MAX_PREVIEW_ROWS} rows; write larger results"
        )
    return (df.toDF(*names) if names else df).limit(n_rows).toPandas()
