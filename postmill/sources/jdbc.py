"""Parallel JDBC reads with skew-aware range partitioning.

Spark's ``partitionColumn`` splits the key range into equal strides. Post indexes have large gaps,
so one partition would hold nearly the whole table. This module derives the bounds from row counts.
"""

import math
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, Row, SparkSession

from postmill.sources.connectors import Connector


def get_identifier_quoter(spark: SparkSession, url: str) -> Callable[[str], str]:
    """Return the identifier quoting function of Spark's JDBC dialect for ``url``."""
    return spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(url).quoteIdentifier


def read_jdbc_partitioned(
    spark: SparkSession, source: Connector, key: str, max_connections: int
) -> DataFrame:
    """Read a table with up to ``max_connections`` tasks, partitioned on an indexed integer key.

    The first and last ranges are unbounded and the first includes null keys, so no rows are missed.
    """
    url = source.options["url"]
    table = source.options["dbtable"]
    key = get_identifier_quoter(spark, url)(key)
    bounds = _compute_partition_bounds(spark, source, key, max_connections)
    if not bounds:
        return source.read_as_stored(spark)
    predicates = [
        f"{key} < {bounds[0]} OR {key} IS NULL",
        *(f"{key} >= {start} AND {key} < {end}" for start, end in pairwise(bounds)),
        f"{key} >= {bounds[-1]}",
    ]
    df = spark.read.jdbc(
        url, table, predicates=predicates, properties=dict(source.options)
    )
    return df.coalesce(max_connections)


def _compute_partition_bounds(
    spark: SparkSession, source: Connector, key: str, n_partitions: int
) -> list[int]:
    """Bisect ranges that exceed the target partition size, pushing counts down to the database."""

    def query_range_stats(condition: str) -> Row:
        subquery = (
            f"(SELECT count(*) AS n_rows, min({key}) AS lowest, max({key}) AS highest "
            f"FROM {source.options['dbtable']} WHERE {key} {condition}) summary"
        )
        reader = (
            spark.read.format("jdbc")
            .options(**source.options)
            .option("dbtable", subquery)
        )
        return reader.load().toDF("n_rows", "lowest", "highest").first()

    def split_range(stats: Row, max_rows: int) -> list[int]:
        if stats.n_rows <= max_rows or stats.lowest == stats.highest:
            return []
        midpoint = (int(stats.lowest) + int(stats.highest)) // 2
        lower = query_range_stats(f"BETWEEN {stats.lowest} AND {midpoint}")
        upper = query_range_stats(f"BETWEEN {midpoint + 1} AND {stats.highest}")
        return [
            *split_range(lower, max_rows),
            upper.lowest,
            *split_range(upper, max_rows),
        ]

    table_stats = query_range_stats("IS NOT NULL")
    return split_range(table_stats, math.ceil(table_stats.n_rows / n_partitions))
