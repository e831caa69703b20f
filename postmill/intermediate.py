"""Cache, checkpoint or materialize intermediate results for reuse. All tolerate executor loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit
from pyspark.sql.types import BooleanType, DatetimeType, NumericType

from postmill.folders import Folder
from postmill.session import session_settings, shared_folder

_ROW_OVERHEAD_BYTES = 32
_FIELD_BYTES = 8
_MIN_ROWS_PER_TASK = 20_000


@contextmanager
def cached(df: DataFrame, compressed: bool = True) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of the context. Lost partitions are recomputed.

    For a micro-batch, compression takes longer than the few reads the cache serves.
    """
    settings = {
        "spark.sql.inMemoryColumnarStorage.compressed": str(compressed).lower(),
        # Let AQE coalesce small shuffle partitions before they are cached.
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    }
    with session_settings(df.sparkSession, settings):
        df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def resize_partitions(df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce ``df`` based on its approximate row count to avoid tiny tasks and small files."""
    return df.coalesce(n_rows // _MIN_ROWS_PER_TASK + 1)


def checkpoint_to_storage(df: DataFrame) -> DataFrame:
    """Checkpoint each partition of ``df`` to the shared folder. In loops, use ``materialized``."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialized(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the shared folder, which is kept until the application ends.

    Use this in iterative jobs. A checkpoint retains the optimizer's size estimate, which every join
    multiplies until planning takes longer than execution. A Parquet table reports its actual size.
    """
    spark = df.sparkSession
    with Folder(spark, shared_folder(spark)).temporary() as folder:
        df.write.parquet(folder.path)
    return spark.read.schema(df.schema).parquet(folder.pattern)


@dataclass(frozen=True)
class Measured:
    """A DataFrame with upper bounds on its row count and in-memory size."""

    df: DataFrame
    n_rows: int
    n_bytes: int

    def renamed(self, *names: str) -> "Measured":
        """Return a copy with the columns renamed."""
        return replace(self, df=self.df.toDF(*names))


def measured(df: DataFrame) -> Measured:
    """Materialize ``df``, collecting its row count and estimated size during the write."""
    observation = Observation()
    n_bytes = coalesce(F.sum(_estimate_row_bytes(df)), lit(0))
    materialized_df = materialized(
        df.observe(observation, count("*").alias("n_rows"), n_bytes.alias("n_bytes"))
    )
    return Measured(materialized_df, **observation.get)


def _estimate_row_bytes(df: DataFrame) -> Column:
    length_exprs = (
        f"coalesce(octet_length(CAST(`{field.name}` AS string)), 0)"
        for field in df.schema
        if not isinstance(field.dataType, NumericType | BooleanType | DatetimeType)
    )
    return expr(
        " + ".join(
            [f"{_ROW_OVERHEAD_BYTES + _FIELD_BYTES * len(df.columns)}L", *length_exprs]
        )
    )
