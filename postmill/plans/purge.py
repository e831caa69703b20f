"""Propagate deletes from the source table to the stores and archive the deleted rows."""

from pyspark.sql import DataFrame

from postmill.intermediate import measured
from postmill.operators.feed import filter_events_with_post_id
from postmill.operators.skew import lookup_by_size
from postmill.sinks.keyed_table import KeyedTable
from postmill.sinks.tables import AppendTable, SnapshotTable


def purge_deleted(
    source_posts: DataFrame, table: KeyedTable | SnapshotTable, archive: AppendTable
) -> None:
    """Archive and delete the rows whose ``unique_id`` no longer exists in the source.

    Rows without an id are retained. A source with no ids is treated as a failed export and skipped.

    The archive batch is named after the table version, and only the posts in that batch are then
    deleted, atomically. A retry therefore never archives a row twice or deletes an unarchived row,
    even if the source has changed between attempts.
    """
    source_ids = filter_events_with_post_id(source_posts).select("unique_id").distinct()
    if source_ids.isEmpty():
        return
    stored_posts = table.read()
    batch = f"version-{table.version()}"
    if not archive.has(batch):
        stored_ids = (
            filter_events_with_post_id(stored_posts).select("unique_id").distinct()
        )
        deleted_ids = measured(stored_ids.join(source_ids, "unique_id", "left_anti"))
        if not deleted_ids.n_rows:
            return
        archive.append(
            lookup_by_size(stored_posts, deleted_ids, ["unique_id"], "left_semi"), batch
        )
    archived_ids = measured(archive.read(batch).select("unique_id").distinct())
    table.publish(
        lookup_by_size(stored_posts, archived_ids, ["unique_id"], "left_anti")
    )
