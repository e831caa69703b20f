"""Distributed listing and reading of a store with one message per file.

Spark's built-in readers skip files that are empty or whose names start with a dot or an
underscore, and they collect the listing in one process. This module builds the listing as a
DataFrame, one directory level at a time. The root is a path shared by all executors, or any URI
supported by Arrow's file systems, such as s3://, gs:// or hdfs://.

Neither mounted file systems nor Arrow support listing by name prefix, so one task lists each
directory. For a mounted directory, names are streamed and stat calls are distributed across tasks.
For a URI, Arrow returns all of a directory's entries at once, so they must fit in task memory.
"""

import os
import sys
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from postmill.folders import Folder
from postmill.intermediate import materialized
from postmill.session import shuffle_partitions

# Pickle the task functions by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BATCH_BYTES = 32 * 1024**2
BATCH_ENTRIES = 10_000

# Fetching small objects is latency-bound, so each task issues concurrent requests.
_OPEN_FILES = 8

_ENTRY = "path string, is_folder boolean, n_bytes long, modified_at timestamp_ntz"


def list_files(root: Folder) -> DataFrame:
    """Recursively list files as (path, n_bytes, modified_at), with paths relative to ``root``."""
    folders_df = root.spark.range(1).select(lit("").alias("path"))
    level_dfs = []
    while not folders_df.isEmpty():
        level_dfs.append(materialized(_list_entries(folders_df, root)))
        folders_df = level_dfs[-1].where("is_folder")
    return reduce(DataFrame.union, level_dfs).where("NOT is_folder").drop("is_folder")


def with_contents(files_df: DataFrame, root: Folder) -> DataFrame:
    """Add a ``content`` column with each file's bytes to the output of ``list_files``.

    Each task buffers at most ``BATCH_BYTES`` plus one file, regardless of file size.
    """
    read_fn = partial(_read, root=root.absolute_path(), batch_bytes=BATCH_BYTES)
    schema = files_df.withColumn("content", lit(None).cast("binary")).schema
    return _repartition_by_path(files_df).mapInArrow(read_fn, schema)


def open_store(root: str) -> tuple[FileSystem, str]:
    """Return the file system and path prefix for ``root``. Intended for use inside a task."""
    if root.startswith("/"):
        fs, path = LocalFileSystem(), root
    else:
        fs, path = FileSystem.from_uri(root.replace("s3a://", "s3://", 1))
    return fs, path.rstrip("/") + "/"


def _repartition_by_path(df: DataFrame) -> DataFrame:
    return df.repartition(shuffle_partitions(df.sparkSession), "path")


def _list_entries(df: DataFrame, root: Folder) -> DataFrame:
    path = root.absolute_path()
    if not root.is_local():
        # Remote listings include size and mtime. A separate stat would cost a request per object.
        return _repartition_by_path(df).mapInArrow(
            partial(_list_folders, root=path), _ENTRY
        )
    paths_df = _repartition_by_path(df).mapInArrow(
        partial(_list_paths, root=path), "path string"
    )
    return _repartition_by_path(paths_df).mapInArrow(
        partial(_stat_paths, root=path), _ENTRY
    )


def _list_folders(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    fs, prefix = open_store(root)
    for folder in _iter_paths(batches, prefix):
        for entries in _chunked(fs.get_file_info(FileSelector(folder))):
            yield _to_record_batch(entries, prefix)


def _list_paths(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    _, prefix = open_store(root)
    for folder in _iter_paths(batches, prefix):
        with os.scandir(folder) as entries:
            for paths in _chunked(e.path.removeprefix(prefix) for e in entries):
                yield pa.record_batch({"path": pa.array(paths, pa.string())})


def _stat_paths(
    batches: Iterator[pa.RecordBatch], root: str
) -> Iterator[pa.RecordBatch]:
    """Fetch metadata for each path, skipping missing files such as dangling symlinks."""
    fs, prefix = open_store(root)
    for paths in _chunked(_iter_paths(batches, prefix)):
        entries = [e for e in fs.get_file_info(paths) if e.type != FileType.NotFound]
        yield _to_record_batch(entries, prefix)


def _iter_paths(batches: Iterator[pa.RecordBatch], prefix: str) -> Iterator[str]:
    return (prefix + path for batch in batches for path in batch["path"].to_pylist())


def _chunked(items: Iterable) -> Iterator[list]:
    iterator = iter(items)
    while chunk := list(islice(iterator, BATCH_ENTRIES)):
        yield chunk


def _to_record_batch(entries: list[FileInfo], prefix: str) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "path": pa.array(
                [e.path.removeprefix(prefix) for e in entries], pa.string()
            ),
            "is_folder": pa.array(
                [e.type == FileType.Directory for e in entries], pa.bool_()
            ),
            "n_bytes": pa.array([e.size or 0 for e in entries], pa.int64()),
            "modified_at": pa.array([e.mtime for e in entries], pa.timestamp("us")),
        }
    )


def _read(
    batches: Iterator[pa.RecordBatch], root: str, batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, prefix = open_store(root)

    def read_file(path: str) -> bytes:
        with fs.open_input_stream(prefix + path, compression=None) as file:
            return file.read()

    with ThreadPoolExecutor(_OPEN_FILES) as pool:
        for batch in batches:
            chunk_ids = np.cumsum(batch["n_bytes"].to_numpy()) // batch_bytes
            chunk_starts = np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist()
            for start, end in pairwise([*chunk_starts, len(batch)]):
                chunk = batch[start:end]
                contents = list(pool.map(read_file, chunk["path"].to_pylist()))
                yield chunk.append_column("content", pa.array(contents, pa.binary()))
