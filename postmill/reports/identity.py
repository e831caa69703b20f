"""Entity resolution for post ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    lit,
    when,
)

from postmill.functions.text import is_non_empty
from postmill.intermediate import materialized, measured
from postmill.operators.components import connected_components
from postmill.operators.feed import filter_events_with_post_id
from postmill.operators.skew import lookup_by_size


def resolve_identity_groups(events: DataFrame) -> DataFrame:
    """Group post ids that are transitively connected by a shared source index or image.

    Each id is linked only to the minimum id that shares its index or image, so even a placeholder
    image on a third of all posts adds just one edge per post.
    """
    events_with_id = filter_events_with_post_id(events)
    image = col("image_src")
    match_keys = array(
        concat(lit("index "), col("post_index").cast("string")),
        when(is_non_empty(image), concat(lit("image "), image)),
    )
    id_key_pairs = materialized(
        events_with_id.select("unique_id", explode(match_keys).alias("trait"))
        .dropna()
        .distinct()
    )
    shared_keys = measured(
        _summarize_groups(id_key_pairs, "trait").where(col("group_size") > 1)
    )
    edges = lookup_by_size(id_key_pairs, shared_keys, ["trait"], "inner").select(
        "unique_id", "group_id"
    )

    members = connected_components(edges).withColumnRenamed("node", "unique_id")
    groups = measured(_summarize_groups(members, "component"))
    group_assignments = lookup_by_size(members, groups, ["component"], "inner")
    return (
        events_with_id.select("unique_id")
        .distinct()
        .join(group_assignments, "unique_id", "left")
        .select(
            "unique_id",
            coalesce("group_id", "unique_id").alias("group_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _summarize_groups(df: DataFrame, group_column: str) -> DataFrame:
    return df.groupBy(group_column).agg(
        F.min("unique_id").alias("group_id"), count("*").alias("group_size")
    )
