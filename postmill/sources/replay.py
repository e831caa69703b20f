"""Replay a stored table through a streaming job, for backfills and testing."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.functions.clock import time_bucket_index
from postmill.functions.columns import integer_divide
from postmill.operators.ordered import order_within_keys, sum_after, sum_before
from postmill.schema import Schema, schema_of
from postmill.sinks.tables import MAX_BATCH_BYTES, PARQUET, FileFormat

_UNLIMITED_BYTES = 2**63 - 1


@dataclass(frozen=True)
class Replay:
    """Replays a table's rows unchanged, moving one wave (partition) at a time to a watched folder."""

    folder: Folder
    schema: Schema
    waves: int
    format: FileFormat
    batch_bytes: int = MAX_BATCH_BYTES

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        folder: Folder,
        order_by: str,
        columns: Sequence[str] = (),
        num_waves: int = 3,
        format: FileFormat = PARQUET,
    ) -> "Replay":
        """Range-partition the rows into waves of roughly equal size and stage them for replay.

        ``order_by`` names a timestamp or numeric column. If ``columns`` is given, only those
        columns are copied.
        """
        arrival = arrival_number(rows, order_by)
        probabilities = [wave / num_waves for wave in range(1, num_waves)]
        bounds = rows.select(arrival.alias("arrival")).approxQuantile(
            "arrival", probabilities, 0.01
        )
        wave = sum(((arrival > bound).cast("int") for bound in bounds), lit(0))
        staged_df = rows.select(*(columns or rows.columns), wave.alias("wave"))
        format.writer(staged_df).partitionBy("wave").save((folder / "waiting").path)
        return cls(folder, schema_of(staged_df.drop("wave")), num_waves, format)

    @classmethod
    def exact(
        cls,
        rows: DataFrame,
        folder: Folder,
        order_by: str,
        columns: Sequence[str] = (),
        num_waves: int = 3,
    ) -> "Replay":
        """Like ``of``, but with deterministic batches that do not depend on the storage layout.

        Boundaries use exact counts because approximate quantiles vary with row order. Each wave is
        read as a single micro-batch because its files are unordered. Rows with a null ``order_by``
        value go into the first wave.
        """
        arrival = arrival_number(rows, order_by)
        bounds = _compute_wave_boundaries(
            rows.select(arrival.alias("arrival")), num_waves
        )
        wave = sum((when(arrival > bound, 1).otherwise(0) for bound in bounds), lit(0))
        staged_df = rows.select(*(columns or rows.columns), wave.alias("wave"))
        PARQUET.writer(staged_df).partitionBy("wave").save((folder / "waiting").path)
        return cls(
            folder,
            schema_of(staged_df.drop("wave")),
            num_waves,
            PARQUET,
            _UNLIMITED_BYTES,
        )

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame over the released waves."""
        return self.format.read_stream(
            self.folder / "arrived", self.schema, self.batch_bytes
        )

    def release(self, wave: int) -> None:
        """Move a staged wave into the watched folder. Waves can be released in any order."""
        staged_dir = self.folder / "waiting" / f"wave={wave}"
        if staged_dir.exists():
            staged_dir.rename_to(self.folder / "arrived" / str(wave))


@dataclass(frozen=True)
class InPlaceReplay:
    """Replays a table whose files already span several micro-batches, without staging a copy."""

    rows: DataFrame
    waves: int = 1

    def stream(self) -> DataFrame:
        """Return a streaming DataFrame that reads all rows over several micro-batches."""
        return self.rows

    def release(self, wave: int) -> None:
        """Do nothing, since all files are already visible to the stream."""


def arrival_number(rows: DataFrame, order_by: str) -> Column:
    """Return a numeric sort key that increases with the ``order_by`` column."""
    return (
        time_bucket_index(col(order_by), 1)
        if schema_of(rows)[order_by] == "timestamp_ntz"
        else col(order_by)
    )


def run_in_waves(
    start: Callable[[], StreamingQuery], *replays: Replay | InPlaceReplay
) -> None:
    """Release each wave, restart the query from its checkpoint and wait for it to finish."""
    for wave in range(max(replay.waves for replay in replays)):
        for replay in replays:
            replay.release(wave)
        start().awaitTermination()


def _compute_wave_boundaries(arrivals_df: DataFrame, num_waves: int) -> list[int]:
    """Return the maximum ``arrival`` in each of ``num_waves`` quantile buckets, keeping ties together."""
    count = col("count")
    rows_before = col("before")
    rows_after = col("after")
    ordered_counts = order_within_keys(
        arrivals_df.dropna().groupBy("arrival").count(), [], ["arrival"]
    )
    cumulative_df = ordered_counts.with_running(
        before=sum_before(count), after=sum_after(count)
    ).df
    bucket = integer_divide(rows_before * num_waves, rows_before + count + rows_after)
    return [
        bound
        for _, bound in cumulative_df.groupBy(bucket).agg(F.max("arrival")).collect()
    ]
