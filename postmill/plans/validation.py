"""Validate every record in the topic and quarantine the rejected ones."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count, count_if

from postmill.intermediate import cached
from postmill.operators.deliveries import deduplicate_messages
from postmill.operators.keyed import DataQualityError
from postmill.operators.records import decode_messages, is_object, is_rejected, is_valid
from postmill.schema import RAW_POST_SCHEMA, RECORD_ID_SCHEMA
from postmill.sinks.tables import AppendTable

VALIDATION_RESULT_SCHEMA = RECORD_ID_SCHEMA | {
    "is_valid": "boolean",
    "errors": "string",
}


def decode_topic_records(messages: DataFrame) -> DataFrame:
    """Deduplicate messages and decode them into records with parsed fields and ``errors``."""
    return decode_messages(deduplicate_messages(messages), "msg_value")


def get_parseable_records(messages: DataFrame) -> DataFrame:
    """Return every JSON object in the topic as raw columns, with invalid fields set to null."""
    return (
        decode_topic_records(messages)
        .where(is_object())
        .select(*RECORD_ID_SCHEMA, *RAW_POST_SCHEMA)
    )


def validate_topic(
    messages: DataFrame, results: AppendTable, quarantine: AppendTable, batch: str
) -> None:
    """Write a validation result per record, quarantine the rejects and reconcile the row counts."""
    observation = Observation()
    with cached(decode_topic_records(messages)) as records:
        quarantine.append(records.where(is_rejected()), batch)
        if results.has(batch):
            return
        observed_records = records.observe(
            observation,
            count("*").alias("records"),
            count_if(is_valid()).alias("valid"),
        )
        results.append(observed_records.withColumn("is_valid", is_valid()), batch)
    n_quarantined = quarantine.read(batch).count()
    if observation.get["valid"] + n_quarantined != observation.get["records"]:
        raise DataQualityError(
            f"{n_quarantined} quarantined records do not account for {observation.get}"
        )
