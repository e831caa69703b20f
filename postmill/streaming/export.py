"""Stream cleaned posts to CSV files or the console."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postmill.folders import Folder
from postmill.operators.clean import clean
from postmill.schema import STORED_POST_SCHEMA
from postmill.sinks.csv_files import LOSSLESS_CSV
from postmill.streaming.run import StreamRun

EXPORTED_POST = {"event_id": "bigint"} | STORED_POST_SCHEMA
DEFAULT_INTERVAL = "10 seconds"


def start_csv_export(
    events: DataFrame, folder: Folder, run: StreamRun
) -> StreamingQuery:
    """Append cleaned events as CSV. The file sink's metadata log prevents duplicates on restart."""
    writer = _prepare_export(events).writeStream.format(LOSSLESS_CSV.name)
    writer = writer.options(**LOSSLESS_CSV.options, path=folder.path)
    return replace(run, every=run.every or DEFAULT_INTERVAL).start(
        events.sparkSession, writer
    )


def start_console_preview(
    events: DataFrame, run: StreamRun, n_rows: int = 20
) -> StreamingQuery:
    """Print the first ``n_rows`` cleaned rows of each micro-batch."""
    writer = (
        _prepare_export(events).writeStream.format("console").option("numRows", n_rows)
    )
    return run.start(events.sparkSession, writer)


def _prepare_export(events: DataFrame) -> DataFrame:
    return clean(events).select(*EXPORTED_POST)
