"""Predefined queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

A query runs a job or report against the folder's tables (see ``postmill.sources.tables``). The
data folder is never modified. Jobs write to a new folder under ``spark.checkpoint.dir``, and the
query returns their output.
"""
