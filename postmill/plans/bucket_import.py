"""Import a bucket that holds one message per file into the landing table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count_if, regexp_extract, when

from postmill.folders import Folder
from postmill.functions.clock import format_timestamp
from postmill.operators.records import is_rejected, is_valid
from postmill.plans.post_store import decode_object_records
from postmill.sinks.tables import DayTable
from postmill.sources.bucket import list_files, with_contents
from postmill.sources.landing import body_columns

_FILENAME_TIMESTAMP_PATTERN = (
    r"(?:^|/)((?!0000)[0-9]{4}(?:-[0-9]{2}){2} [0-9]{2}(?::[0-9]{2}){2})\.json\z"
)


def parse_filename_timestamp(object_key: Column) -> Column:
    """The time in a file name like '2024-01-05 17:49:11.json'; null unless it is a real one."""
    text = regexp_extract(object_key, _FILENAME_TIMESTAMP_PATTERN, 1)
    timestamp = text.try_cast("timestamp_ntz")
    return when(format_timestamp(timestamp) == text, timestamp)


def import_bucket(
    root: Folder,
    landing: DayTable,
    path_to_key: Callable[[Column], Column] = lambda path: path,
) -> None:
    """Ingest every file under ``root`` whose key is new. Other files are never opened.

    The key is the path relative to ``root``, so reimporting the same files from another root is a
    no-op. ``path_to_key`` can unescape keys encoded in paths. ``landed_at`` is the timestamp in the
    filename, falling back to the file's modification time. The source bucket is not modified.
    """
    files = list_files(root).withColumn("object_key", path_to_key(col("path")))
    new_files = files.join(
        landing.read().select("object_key"), "object_key", "left_anti"
    )
    landed_at = coalesce(parse_filename_timestamp(col("object_key")), "modified_at")
    columns = {"landed_at": landed_at, **body_columns(col("content"))}
    landing.append(with_contents(new_files, root).withColumns(columns))


def describe_objects(objects: DataFrame) -> DataFrame:
    """Return each landed object with its filename timestamp and valid/rejected record counts."""
    counts = (
        decode_object_records(objects, keep_empty=True)
        .groupBy("object_key")
        .agg(
            count_if(is_valid()).alias("n_valid"),
            count_if(is_rejected()).alias("n_rejected"),
        )
    )
    filename_timestamp = parse_filename_timestamp(col("object_key")).alias("named_at")
    return objects.select("object_key", "body", filename_timestamp).join(
        counts, "object_key"
    )
