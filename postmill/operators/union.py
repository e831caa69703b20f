"""Union tables with different schemas."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postmill.schema import Schema, conform_to_schema


def union_tables(
    tables: Mapping[str, DataFrame], schema: Schema, source_column: str = "feed"
) -> DataFrame:
    """Union all tables, recording each row's source table name in ``source_column``.

    Columns are matched by name and cast to ``schema``; missing columns are filled with null.
    """
    labelled_dfs = (
        conform_to_schema(table, schema).select(lit(name).alias(source_column), "*")
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled_dfs)
