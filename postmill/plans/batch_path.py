"""End-to-end batch pipeline: requests -> topic -> landing table -> keyed table -> query."""

from pyspark.sql import DataFrame

from postmill.folders import Folder
from postmill.functions.clock import is_on_days
from postmill.operators.deliveries import deduplicate_messages
from postmill.plans.adhoc import query_follower_counts
from postmill.plans.ingest import publish_requests
from postmill.plans.post_store import load_objects, post_store
from postmill.schema import (
    MESSAGE_ID_SCHEMA,
    REJECTED_OBJECT_SCHEMA,
    REJECTED_REQUEST_SCHEMA,
)
from postmill.sinks.tables import AppendTable
from postmill.sources.landing import landing_table, to_landing_records
from postmill.sources.topic import FolderTopic, Topic


def run_batch_pipeline(
    requests: DataFrame,
    folder: Folder,
    batch: str,
    category: str = "travel",
    topic: Topic | None = None,
) -> DataFrame:
    """Run every stage in order under ``folder`` and return the category's follower counts.

    ``batch`` identifies this set of requests. Rerunning a batch, for example after a failure in
    any stage, is idempotent. Only the days covered by the requests are landed and loaded.
    """
    topic = topic or FolderTopic(folder / "topic")
    landing = landing_table(folder / "landing")
    store = post_store(folder / "store")

    publish_requests(
        requests, topic, AppendTable(folder / "refused", REJECTED_REQUEST_SCHEMA), batch
    )
    if isinstance(topic, FolderTopic):
        days = landing.append(to_landing_records(topic.read(batch)), batch)
    else:
        # A broker does not track batch IDs, so filter messages by day and deduplicate by offset.
        days = landing.days_of(requests.withColumnRenamed("received_at", "landed_at"))
        messages = deduplicate_messages(topic.read().where(is_on_days("msg_ts", days)))
        landing.append_missing(
            to_landing_records(messages), list(MESSAGE_ID_SCHEMA), days
        )
    load_objects(
        landing.read(days),
        store,
        AppendTable(folder / "quarantine", REJECTED_OBJECT_SCHEMA),
    )
    return query_follower_counts(store.read(), category)
