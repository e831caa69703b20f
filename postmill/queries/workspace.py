"""Input tables and output folder for a single query run."""

from pyspark.sql import DataFrame, SparkSession

from postmill.folders import Folder
from postmill.plans.post_store import post_store
from postmill.schema import Schema
from postmill.session import new_work_folder, shuffle_partitions
from postmill.sinks.keyed_table import KeyedTable
from postmill.sinks.tables import JSON_LINES, PARQUET, AppendTable, DayTable
from postmill.sources.landing import landing_table
from postmill.sources.replay import InPlaceReplay, Replay
from postmill.sources.tables import (
    read_for_parsing,
    read_table,
    stream_table,
    table_size,
)
from postmill.streaming.run import StreamRun

# Maps each replayable table to the column that defines its arrival order.
_ARRIVAL_ORDER_COLUMNS = {
    "topic_messages": "msg_offset",
    "landed_objects": "landed_at",
    "post_events": "arrived_at",
}
_N_ARRIVAL_BATCHES = 3
_INPUT_BYTES_PER_PARTITION = 64 * 1024**2


class Workspace:
    """Reads from the data folder and writes to a new folder below ``spark.checkpoint.dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, run_name: str) -> None:
        self._spark = spark
        self._data_dir = data_dir
        self.folder = Folder(spark, new_work_folder(spark, run_name))

    def run(self, table: str) -> StreamRun:
        """Configure a run that stops once caught up, with shuffle partitions sized to the table."""
        size_bytes = table_size(self._spark, self._data_dir, table)
        parallelism = self._spark.sparkContext.defaultParallelism
        target_partitions = max(size_bytes // _INPUT_BYTES_PER_PARTITION, parallelism)
        return StreamRun(
            (self.folder / "progress").path,
            until_caught_up=True,
            state_partitions=min(target_partitions, shuffle_partitions(self._spark)),
        )

    def read(self, table: str) -> DataFrame:
        """Read a table from the data folder."""
        return read_table(self._spark, self._data_dir, table)

    def read_for_parsing(self, table: str) -> DataFrame:
        """Read a table, partitioned across all cores even if it is small."""
        return read_for_parsing(self._spark, self._data_dir, table)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream with bounded micro-batch size."""
        return stream_table(self._spark, self._data_dir, table)

    def replay(self, table: str, *columns: str) -> Replay | InPlaceReplay:
        """Replay a table in at least three batches, for jobs that do not depend on batch order.

        The table is copied only if it has fewer than three files.
        """
        if len(self.read(table).inputFiles()) < _N_ARRIVAL_BATCHES:
            return self.waves(table, *columns)
        bytes_per_batch = (
            table_size(self._spark, self._data_dir, table) // _N_ARRIVAL_BATCHES
        )
        stream = stream_table(self._spark, self._data_dir, table, bytes_per_batch)
        return InPlaceReplay(stream.select(*(columns or stream.columns)))

    def waves(self, table: str, *columns: str) -> Replay:
        """Replay a table, or only the given columns, in three waves in arrival order."""
        file_format = JSON_LINES if table == "landed_objects" else PARQUET
        df = self.read(table)
        order_column = _ARRIVAL_ORDER_COLUMNS[table]
        return Replay.of(
            df,
            self.folder / table,
            order_column,
            columns,
            _N_ARRIVAL_BATCHES,
            file_format,
        )

    def exact_waves(self, table: str, *columns: str) -> Replay:
        """Replay like ``waves``, with exact batch boundaries for jobs that depend on them."""
        df = self.read(table)
        order_column = _ARRIVAL_ORDER_COLUMNS[table]
        return Replay.exact(
            df, self.folder / table, order_column, columns, _N_ARRIVAL_BATCHES
        )

    def append_table(self, name: str, schema: Schema) -> AppendTable:
        """Return an append table in this run's output folder."""
        return AppendTable(self.folder / name, schema)

    def landing(self) -> DayTable:
        """Copy ``landed_objects`` into a landing folder of JSON files."""
        landing = landing_table(self.folder / "landing")
        landing.append(self.read("landed_objects"))
        return landing

    def store_copy(self) -> KeyedTable:
        """Return a keyed table seeded from ``post_store``, leaving the source unmodified."""
        return post_store(self.folder / "store", origin=self.read("post_store"))
