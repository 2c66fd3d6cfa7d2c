"""Table and folder writes with explicit save modes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeline.session import work_dir
from lakeline.sources.files import split_name

SAVE_MODES = ("overwrite", "append", "ignore", "error", "errorifexists")


def table_name(catalog: str, schema: str, name: str, suffix: str | None = None) -> str:
    """``catalog.schema.name`` with an optional ``_<suffix>`` (``_bronze``) on the table."""
    table = f"{name}_{suffix}" if suffix else name
    return f"{catalog}.{schema}.{table}"


def ensure_schema(spark: SparkSession, full_name: str) -> None:
    """Create the schema (database) of a qualified table name when it is missing."""
    parts = split_name(full_name)
    if len(parts) >= 2:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {'.'.join(parts[:-1])}")


def write_table(
    df: DataFrame,
    name: str,
    mode: str | None = None,
    format: str = "parquet",
    partition_by: Sequence[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> None:
    """Save ``df`` as catalog table ``name``.

    ``mode`` is overwrite, append, ignore or error; without one an existing table is an error
    and is left unchanged.  The format defaults to Parquet; any table format whose connector
    is installed can be named instead.  ``bucket_by``, a number and a column, deals the files out
    by that column, so that joins on it need not shuffle the table.
    """
    if mode is not None and mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    ensure_schema(df.sparkSession, name)
    writer = df.write.format(format)
    if mode is not None:
        writer = writer.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(*bucket_by)
    writer.saveAsTable(name)


def write_path(df: DataFrame, path: str, mode: str = "overwrite", format: str = "parquet") -> None:
    """Write ``df`` to a folder.  Overwrite replaces the folder's previous files."""
    if mode.lower() not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}")
    df.write.format(format).mode(mode).save(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under ``spark.checkpoint.dir`` and read it back.

    Later steps then start from shared files instead of recomputing (or losing) what an executor
    held.  The files stay until the checkpoint folder is expired.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
