"""Message topic between producers and consumers, backed by Kafka or by Parquet files.

Producers supply ``origin_id``, ``msg_ts`` and ``msg_value``. Consumers also receive
``msg_partition`` and ``msg_offset``. Messages have no key. ``origin_id`` identifies the request
or source row that produced a message; it is sent as metadata, never in the payload.
"""

import zlib
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from postmill.folders import Folder
from postmill.functions.clock import ntz_to_instant, instant_to_ntz
from postmill.schema import MESSAGE_SCHEMA
from postmill.sinks.tables import MAX_BATCH_BYTES, AppendTable

PUBLISHED_MESSAGE = MESSAGE_SCHEMA | {"origin_id": "bigint"}


class Topic(Protocol):
    """Interface for publishing and consuming messages."""

    def publish(
        self, messages: DataFrame, batch_name: str | None = None, series: str = ""
    ) -> None:
        """Publish messages at least once. Consumers must handle duplicates after a retry.

        Within one ``series``, messages with the same ``origin_id`` must be duplicates.
        """

    def read(self) -> DataFrame:
        """Read all messages published so far."""

    def read_stream(self) -> DataFrame:
        """Stream all messages from the earliest offset, in micro-batches of bounded size."""


@dataclass(frozen=True)
class FolderTopic:
    """Topic that stores messages as Parquet files.

    A message's partition is derived from its series and its ``origin_id`` is used as its offset,
    so a message published twice is recognised as a redelivery.
    """

    folder: Folder
    max_batch_bytes: int = MAX_BATCH_BYTES

    def publish(
        self, messages: DataFrame, batch_name: str | None = None, series: str = ""
    ) -> None:
        partition = zlib.crc32(series.encode())
        position_cols = {
            "msg_partition": lit(partition),
            "msg_offset": col("origin_id"),
        }
        self._table.append(messages.withColumns(position_cols), batch_name)

    def read(self, batch_name: str | None = None) -> DataFrame:
        """Read all messages, or only those published under ``batch_name``."""
        return self._table.read(batch_name)

    def read_stream(self) -> DataFrame:
        return self._table.read_stream(self.max_batch_bytes)

    @property
    def _table(self) -> AppendTable:
        return AppendTable(self.folder, PUBLISHED_MESSAGE)


@dataclass(frozen=True)
class KafkaTopic:
    """Needs the ``spark-sql-kafka`` package and ``kafka.bootstrap.servers`` among ``options``."""

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)
    max_batch_messages: int = 100_000_000
    format: str = "kafka"

    def publish(
        self, messages: DataFrame, batch_name: str | None = None, series: str = ""
    ) -> None:
        writer = to_kafka_records(messages).write.format(self.format).mode("append")
        writer.options(**self.options).option("topic", self.name).save()

    def read(self) -> DataFrame:
        reader = self.spark.read.format(self.format)
        return from_kafka_records(reader.options(**self._consumer_options()).load())

    def read_stream(self) -> DataFrame:
        reader = self.spark.readStream.format(self.format)
        reader = reader.option("maxOffsetsPerTrigger", self.max_batch_messages)
        return from_kafka_records(reader.options(**self._consumer_options()).load())

    def _consumer_options(self) -> dict[str, str]:
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return {**defaults, **self.options}


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, with ``origin_id`` in a header.

    Spark's Kafka writer cannot set the record timestamp, so it is sent as a header too.
    """
    sent_at = unix_micros(ntz_to_instant(col("msg_ts")))
    header_values = {"origin_id": col("origin_id"), "sent_at": sent_at}
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return messages.select(
        col("msg_value").alias("value"), array(*headers).alias("headers")
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages.

    Records from external producers have no ``origin_id`` and fall back to the broker timestamp.
    """

    def parse_header(name: str) -> Column:
        matches = F.filter("headers", lambda header: header["key"] == name)
        return get(matches, 0)["value"].cast("string").try_cast("bigint")

    sent_at = coalesce(timestamp_micros(parse_header("sent_at")), col("timestamp"))
    return records.select(
        col("partition").cast("bigint").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        instant_to_ntz(sent_at).alias("msg_ts"),
        col("value").alias("msg_value"),
        parse_header("origin_id").alias("origin_id"),
    )
