"""Runnable jobs over a folder of raw input tables (one ``<name>.parquet`` per table).

Each job is a function of ``(spark, tables_dir)`` returning the job's result as a DataFrame:
the written table read back for loads, the transformed rows otherwise.  Jobs that write do so
into a fresh schema or folder under the session's checkpoint root, so runs never collide.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One raw input table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
