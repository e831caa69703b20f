"""Flatten nested structs and JSON into dot-separated field paths."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    concat_ws,
    flatten,
    inline,
    lit,
    octet_length,
    replace,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from postmill.functions import json_text
from postmill.functions.columns import let


def flatten_structs(df: DataFrame) -> DataFrame:
    """Flatten a known schema into one column per leaf field, named like 'client.app.name'."""

    def iter_leaves(column: Column, path: str, data_type: DataType) -> Iterator[Column]:
        if isinstance(data_type, StructType):
            for field in data_type:
                yield from iter_leaves(
                    column[field.name], f"{path}.{field.name}", field.dataType
                )
        else:
            yield column.alias(path)

    row = struct("*")
    field_leaves = (
        iter_leaves(row[field.name], field.name, field.dataType) for field in df.schema
    )
    return df.select(*(leaf for leaves in field_leaves for leaf in leaves))


def flatten_json(df: DataFrame, key: str, json_col: str) -> DataFrame:
    """Flatten JSON objects of unknown schema into one row per leaf, with its path, type and value.

    Arrays are treated as leaves, and values that are not a single JSON object produce no rows.
    Objects are expanded to any depth in a single scan, without a shuffle.
    """
    value = col("value")
    json_type = col("json_type")
    return (
        df.select(key, inline(_extract_leaves(col(json_col))))
        .withColumn("json_type", json_text.json_type(value))
        .withColumns(
            {
                "text_value": when(json_type == "boolean", value).otherwise(
                    json_text.unmark_string(value)
                ),
                "number_value": when(json_type == "number", json_text.number(value)),
                "n_items": when(
                    json_type == "array", size(json_text.parse_array_items(value))
                ),
            }
        )
        .drop("value")
    )


def _extract_leaves(body: Column) -> Column:
    """Collect leaves breadth-first, using the count of opening braces as a bound on the depth."""

    def is_nested(node: Column) -> Column:
        return json_text.is_object(node["value"]).eqNullSafe(True)

    def expand_level(acc: Column, _: Column) -> Column:
        def split_nodes(nodes: Column) -> Column:
            leaves = concat(
                acc["leaves"], F.filter(nodes, lambda node: ~is_nested(node))
            )
            return struct(
                leaves.alias("leaves"), F.filter(nodes, is_nested).alias("objects")
            )

        children = flatten(transform(acc["objects"], _child_nodes))
        return when(size(acc["objects"]) > 0, let(children, split_nodes)).otherwise(acc)

    root = array(_make_node(lit(None).cast("string"), json_text.mark_strings(body)))
    empty_leaves = array().cast("array<struct<field_path: string, value: string>>")
    initial_state = struct(empty_leaves.alias("leaves"), root.alias("objects"))
    n_braces = octet_length(body) - octet_length(replace(body, lit("{")))
    return aggregate(array_repeat(lit(0), n_braces), initial_state, expand_level)[
        "leaves"
    ]


def _child_nodes(parent: Column) -> Column:
    def make_child(entry: Column) -> Column:
        return _make_node(
            concat_ws(".", parent["field_path"], entry["name"]), entry["value"]
        )

    return transform(json_text.parse_object_entries(parent["value"]), make_child)


def _make_node(path: Column, value: Column) -> Column:
    return struct(path.alias("field_path"), value.alias("value"))
