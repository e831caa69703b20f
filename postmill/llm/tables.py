"""Readers for the corpus tables, each a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from postmill.folders import escape_glob
from postmill.sources.tables import table_path, table_size

# Spark's minimum file split size.
_MIN_SPLIT_BYTES = 4 * 1024**2
# Amount of compressed text that justifies a separate task.
_TASK_BYTES = 1024**2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``documents``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(escape_glob(table_path(data_dir, name)))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table if that at least doubles parallelism."""
    documents = read_corpus_table(spark, data_dir, "documents")
    size_bytes = table_size(spark, data_dir, "documents")
    n_tasks = min(size_bytes // _TASK_BYTES, spark.sparkContext.defaultParallelism)
    n_splits = size_bytes // _MIN_SPLIT_BYTES + 1
    return (
        documents.repartition(n_tasks, "doc_id")
        if 2 * n_splits <= n_tasks
        else documents
    )
