"""Merge-on-read upserts by primary key on plain Parquet.

A table consists of a snapshot and the change batches written since. Reads deduplicate them to the
latest version of each key, so the cost of an upsert scales with the batch size, not the table size.
Precedence comes from the rows' version columns, never from write order, so late, duplicate and
replayed batches are safe.

Batches are compacted into a new snapshot as soon as they have too many keys to broadcast. Readers
therefore shuffle only the changed rows, and filters are pushed down to the scan of all others.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from postmill.folders import Folder
from postmill.operators.keyed import DataQualityError, check_primary_key, first_per_key
from postmill.operators.skew import can_broadcast_hashes
from postmill.schema import Schema, conform_to_schema
from postmill.sinks.tables import AppendTable, SnapshotTable

IS_DELETED = "is_deleted"

# Fixed overhead of opening a batch, expressed as the equivalent number of bytes scanned.
_BATCH_OPEN_BYTES = 4 * 1024**2


class Upsertable(Protocol):
    """A table that keeps the latest version of each row by primary key."""

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Merge a batch into the table, keeping the latest version of each key."""

    def load(self, df: DataFrame) -> None:
        """Bulk upsert a dataset comparable in size to the table."""

    def keys(self) -> DataFrame:
        """Return all written keys, possibly with duplicates."""

    def count(self) -> int:
        """Return the number of rows in the table."""


@dataclass(frozen=True)
class KeyedTable:
    """A table deduplicated by ``key``, keeping the first row in ``precedence`` order.

    If the schema has an ``is_deleted`` column, a latest version with it set acts as a tombstone.
    ``nullable_key`` is for aggregate tables, where null is a valid grouping key.
    Snapshot files are sorted by ``sort_by`` to enable data skipping on those columns.
    ``origin`` is an existing immutable table with the same key. It is read in place as the initial
    snapshot, which gives a job a zero-copy clone to work on.
    """

    folder: Folder
    schema: Schema
    key: Sequence[str]
    precedence: Sequence[Column]
    nullable_key: bool = False
    sort_by: Sequence[str] = ()
    compact_every: int = 32
    origin: DataFrame | None = None

    def read(self) -> DataFrame:
        """Read the current state of the table. The result remains valid after later writes."""
        generation = self._snapshots.generation()
        changelog = self._changes(generation)
        if not changelog.folder.exists():
            return self._snapshot(generation)
        return self._merged(generation, changelog.read())

    def read_part(self, filter_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """Return ``filter_fn(self.read())``, filtering before the merge to reduce the shuffle.

        If ``filter_fn`` keeps any version of a key, it must also keep the latest version.
        """
        return self._live(self._winners(filter_fn(self._versions())))

    def keys(self) -> DataFrame:
        """Return the key of every stored row version, without the cost of a merge."""
        return self._versions().select(*self.key)

    def count(self) -> int:
        """Count the rows returned by ``read``."""
        return self.read().count()

    def upsert(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert the rows atomically and idempotently."""
        if self._is_blank():
            self.load(df)
        else:
            self.put(self._winners(conform_to_schema(df, self.schema)), batch_id)

    def put(self, df: DataFrame, batch_id: str | None = None) -> None:
        """Upsert without the deduplication shuffle, for batches with few duplicate keys.

        A replay of the last batch is skipped, so ``df`` may be derived from the table itself.
        """
        if not (batch_id and self.has(batch_id)):
            self._changes().append(df, batch_id)
        if self._needs_compaction():
            self.compact()

    def load(self, df: DataFrame) -> None:
        """Bulk upsert by writing a new snapshot, so that later reads need no merge."""
        base_state = generation, _ = self._contents()
        changes_df = (
            self._changes(generation).read().union(conform_to_schema(df, self.schema))
        )
        self._publish(self._merged(generation, changes_df), base_state)

    def compact(self) -> None:
        """Compact the change batches into a new snapshot."""
        base_state = self._contents()
        self._publish(self.read(), base_state)

    def create(self, df: DataFrame) -> None:
        """Create the table from rows that are already unique by primary key."""
        if not self._is_blank():
            raise FileExistsError(f"table {self.folder.path} already exists")
        self.publish(df)

    def publish(self, df: DataFrame) -> None:
        """Overwrite the table with rows that are already unique by primary key."""
        self._publish(df, self._contents())

    def version(self) -> str:
        """Return a version identifier that changes with every write."""
        generation, batch_ids = self._contents()
        return f"{generation}.{len(batch_ids)}"

    def has(self, batch_id: str) -> bool:
        """Return whether the batch was written in the current or previous generation."""
        current = self._snapshots.generation()
        return self._changes(current).has(batch_id) or self._changes(current - 1).has(
            batch_id
        )

    @property
    def _snapshots(self) -> SnapshotTable:
        return SnapshotTable(self.folder / "snapshots", self.schema)

    def _changes(self, generation: int | None = None) -> AppendTable:
        generation = self._snapshots.generation() if generation is None else generation
        return AppendTable(self.folder / "changes" / f"after={generation}", self.schema)

    def _contents(self) -> tuple[int, list[str]]:
        """Return the current snapshot generation and the IDs of the batches written since."""
        generation = self._snapshots.generation()
        return generation, self._changes(generation).batches()

    def _versions(self) -> DataFrame:
        """Return all stored row versions, including any that are superseded."""
        generation = self._snapshots.generation()
        return self._snapshot(generation).union(self._changes(generation).read())

    def _snapshot(self, generation: int) -> DataFrame:
        if generation == 0 and self.origin is not None:
            return conform_to_schema(self.origin, self.schema)
        return self._snapshots.read(generation)

    def _has_snapshot(self, generation: int) -> bool:
        return generation > 0 or self.origin is not None

    def _is_blank(self) -> bool:
        return not (
            self._has_snapshot(self._snapshots.generation())
            or self._changes().batches()
        )

    def _merged(self, generation: int, changes_df: DataFrame) -> DataFrame:
        snapshot_df = self._snapshot(generation)
        if self._has_snapshot(generation) and can_broadcast_hashes(changes_df.count()):
            return self._live(self._patched(snapshot_df, changes_df))
        return self._live(self._winners(snapshot_df.union(changes_df)))

    def _needs_compaction(self) -> bool:
        """Check if the changes are too large to broadcast or cost a quarter of a snapshot scan."""
        generation = self._snapshots.generation()
        changelog = self._changes(generation)
        n_batches = changelog.folder.n_entries()
        n_bytes = changelog.folder.size()
        # Each distinct key takes more than one byte, so small batches can skip the row count.
        if not can_broadcast_hashes(n_bytes) and not can_broadcast_hashes(
            changelog.read().count()
        ):
            return True
        if n_batches == 0 or n_batches % self.compact_every:
            return False
        snapshot_bytes = self._snapshots.folder.generation(generation).size()
        return 4 * (n_bytes + n_batches * _BATCH_OPEN_BYTES) >= snapshot_bytes

    def _winners(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.key, self.precedence)

    def _live(self, latest_df: DataFrame) -> DataFrame:
        return (
            latest_df.where(~col(IS_DELETED))
            if IS_DELETED in self.schema
            else latest_df
        )

    def _publish(self, df: DataFrame, base_state: tuple[int, list[str]]) -> None:
        """Publish a snapshot once it is fully written and passes primary key validation.

        Fails if the table has changed since ``base_state``, since those updates would be lost.
        This optimistic check detects most concurrent writes, but it is not a lock.
        """

        def validate_snapshot(staged_df: DataFrame) -> None:
            check_primary_key(staged_df, self.key, self.nullable_key)
            if self._contents() != base_state:
                raise DataQualityError(
                    f"another job wrote to {self.folder.path} in the meantime"
                )

        if self.sort_by:
            df = df.sortWithinPartitions(*self.sort_by)
        self._snapshots.publish(df, validate_snapshot)

    def _patched(self, snapshot_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        """Merge a small change set without shuffling the unchanged snapshot rows."""
        key_hash = xxhash64(*self.key)
        hashes_df = broadcast(changes_df.select(key_hash.alias("_changed")).distinct())
        join_cond = key_hash == col("_changed")
        affected_df = snapshot_df.join(hashes_df, join_cond, "left_semi").union(
            changes_df
        )
        return snapshot_df.join(hashes_df, join_cond, "left_anti").union(
            self._winners(affected_df)
        )
