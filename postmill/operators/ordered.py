"""Lag, lead and running aggregates for keys that are too large for one task.

A window sends all rows of a key to one task. Here the rows are range-partitioned by key and
order into evenly sized blocks, so a hot key, or a table without a key, spans many blocks.
Windows run within each block. A block only needs one summary row from the others for each key
that crosses its boundaries: at most two per block, regardless of data size.

    numbered = order_within_keys(messages, ["partition"], ["offset"]).with_running(
        position=sum_before(F.lit(1)), before=lag(F.col("offset"))
    ).df
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    xxhash64,
)

from postmill.intermediate import checkpoint_to_storage
from postmill.operators.skew import find_hot_keys, has_key_hash
from postmill.session import shuffle_partitions

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class _RunningAggregate:
    """An aggregate over all rows preceding, or following, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    after: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        direction = desc if self.after else asc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def of_block(self, order: Sequence[str]) -> Column:
        return self.aggregate(self.value)


@dataclass(frozen=True)
class _AdjacentValue:
    """A lag or lead value, wrapped in a struct to distinguish a null value from a missing row."""

    value: Column
    after: bool = False

    def over(
        self, value: Column, partition_by: Sequence[str], order: Sequence[str]
    ) -> Column:
        shift = F.lead if self.after else F.lag
        return shift(value).over(Window.partitionBy(*partition_by).orderBy(*order))

    def of_block(self, order: Sequence[str]) -> Column:
        return (min_by if self.after else max_by)(self.value, struct(*order))

    def combine(self, inside: Column, outside: Column) -> Column:
        return coalesce(inside, outside)["boxed"]


# ``over`` applies the window to rows or block summaries, ``of_block`` computes a block summary,
# and ``combine`` merges a row's within-block result with the result from the other blocks.
WindowExpression = _RunningAggregate | _AdjacentValue


def lag(value: Column) -> WindowExpression:
    """Return the previous row's value, or null for a key's first row."""
    return _AdjacentValue(struct(value.alias("boxed")))


def lead(value: Column) -> WindowExpression:
    """Return the next row's value, or null for a key's last row."""
    return _AdjacentValue(struct(value.alias("boxed")), after=True)


def sum_before(value: Column) -> WindowExpression:
    """Return the sum over all preceding rows, or 0 if there are none."""
    return _RunningAggregate(value, F.sum, _null_safe_add)


def sum_after(value: Column) -> WindowExpression:
    """Return the sum over all following rows, or 0 if there are none."""
    return _RunningAggregate(value, F.sum, _null_safe_add, after=True)


def max_before(value: Column) -> WindowExpression:
    """Return the maximum over all preceding rows, or null if there are none."""
    return _RunningAggregate(value, F.max, greatest)


def min_after(value: Column) -> WindowExpression:
    """Return the minimum over all following rows, or null if there are none."""
    return _RunningAggregate(value, F.min, least, after=True)


def _null_safe_add(inside: Column, outside: Column) -> Column:
    return coalesce(inside, lit(0)) + coalesce(outside, lit(0))


@dataclass(frozen=True)
class OrderedRows:
    """Rows ordered within each key, where every key fits in a single task."""

    rows: DataFrame
    key: Sequence[str]
    order: Sequence[str]

    @property
    def df(self) -> DataFrame:
        """The rows as a plain DataFrame."""
        return self.rows.drop(_BLOCK_COLUMN)

    def where(self, condition: Column) -> "OrderedRows":
        """Filter the rows. Subsequent window expressions use only the matching rows."""
        return replace(self, rows=self.rows.where(condition))

    def with_running(self, **columns: WindowExpression) -> "OrderedRows":
        """Add window columns computed over rows with the same key, excluding the current row."""
        window_columns = {
            name: spec.combine(spec.over(spec.value, self.key, self.order), lit(None))
            for name, spec in columns.items()
        }
        return replace(self, rows=self.rows.withColumns(window_columns))


@dataclass(frozen=True)
class _BlockOrderedRows(OrderedRows):
    """Ordered rows that are range-partitioned into numbered blocks."""

    crosses_blocks: Column
    is_partitioned_by_block: bool = False

    def with_running(self, **columns: WindowExpression) -> OrderedRows:
        group_key = [_BLOCK_COLUMN, *self.key]
        within_block = {
            name: spec.over(spec.value, group_key, self.order)
            for name, spec in columns.items()
        }
        combined = {
            name: spec.combine(col(name), col("_outside")[name])
            for name, spec in columns.items()
        }
        rows = (
            self._partitioned_by_block()
            .withColumns(within_block)
            .join(
                broadcast(self._outside(columns)),
                struct(*group_key) == col("_group"),
                "left",
            )
            .withColumns(combined)
            .drop("_group", "_outside")
        )
        return replace(self, rows=rows, is_partitioned_by_block=True)

    def _outside(self, columns: dict[str, WindowExpression]) -> DataFrame:
        """For each block and boundary-crossing key, aggregate over the key's other blocks."""
        group_key = [_BLOCK_COLUMN, *self.key]
        summaries = (
            spec.of_block(self.order).alias(name) for name, spec in columns.items()
        )
        across_blocks = (
            spec.over(col(name), self.key, [_BLOCK_COLUMN]).alias(name)
            for name, spec in columns.items()
        )
        return (
            self.rows.where(self.crosses_blocks)
            .groupBy(*group_key)
            .agg(*summaries)
            .select(
                struct(*group_key).alias("_group"),
                struct(*across_blocks).alias("_outside"),
            )
        )

    def _partitioned_by_block(self) -> DataFrame:
        if self.is_partitioned_by_block:
            return self.rows
        return self.rows.repartitionById(
            shuffle_partitions(self.rows.sparkSession), col(_BLOCK_COLUMN)
        )


def order_within_keys(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> OrderedRows:
    """Order each key's rows by ``order``, which must be unique per key. Null keys are allowed."""
    blocks = _assign_range_blocks(df, key, order)
    crosses_blocks = lit(True)
    if key:
        # A key that continues from an earlier block must be the first key of the current block.
        first_key_hashes = blocks.groupBy(_BLOCK_COLUMN).agg(
            min_by(xxhash64(*key), struct(*key))
        )
        crosses_blocks = has_key_hash(
            key, (key_hash for _, key_hash in first_key_hashes.collect())
        )
    return _BlockOrderedRows(blocks, key, order, crosses_blocks)


def apply_ordered_by_key(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    transform: Callable[[OrderedRows], DataFrame],
) -> DataFrame:
    """Deduplicate the rows, order them within each key and apply ``transform``.

    Equivalent to ``transform(order_within_keys(df.distinct(), key, order))``, but cheaper when most
    keys are small: those need one shuffle and a plain window. Only hot keys are split into blocks.
    """
    hot_keys = find_hot_keys(df, key)
    is_hot = has_key_hash(key, hot_keys.hashes)
    result = transform(
        OrderedRows(df.where(~is_hot).repartition(*key).distinct(), key, order)
    )
    if hot_keys.hashes:
        # There are few hot keys, so assume they all cross block boundaries instead of checking.
        blocks = _assign_range_blocks(df.where(is_hot).distinct(), key, order)
        result = result.unionByName(
            transform(_BlockOrderedRows(blocks, key, order, lit(True)))
        )
    return result


def _assign_range_blocks(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition by key and order, and tag each row with its block ID.

    Range bounds come from a sample, so the blocks are checkpointed: every later pass and every
    retried task must see the same assignment.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *key, *order
    )
    return checkpoint_to_storage(
        partitioned.withColumn(_BLOCK_COLUMN, spark_partition_id())
    )
