"""File and catalog-table scans."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakeline.session import sql_conf


def read_files(
    spark: SparkSession,
    path: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read any Spark file format from a path or glob as one table.

    Without ``options`` or ``schema`` the reader's defaults apply (so a CSV header arrives as
    data).  Files whose names start with ``_`` or ``.`` are not data and are skipped by Spark.
    Filters and projections applied later reach the scan, so only needed columns and row groups
    are read.
    """
    reader = spark.read.format(format)
    if schema is not None:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**{k: str(v) for k, v in options.items()})
    return reader.load(path)


def split_name(name: str) -> tuple[str, ...]:
    """``catalog.schema.table`` (or a shorter name) as its parts, backticks removed."""
    parts = tuple(p.strip("`") for p in name.split("."))
    if not 1 <= len(parts) <= 3 or not all(parts):
        raise ValueError(f"not a table name: {name!r}")
    return parts


def read_table(spark: SparkSession, name: str, char_padding: bool = False) -> DataFrame:
    """Read a catalog table by its (up to three-part) name.

    CHAR(n) columns come back as stored, not space-padded, unless ``char_padding`` is set: the
    lengths are kept as metadata only throughout this library.
    """
    split_name(name)
    with sql_conf(spark, spark__sql__readSideCharPadding=str(char_padding).lower()):
        return spark.read.table(name)
