"""Row operators: filter, limit and count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_rows(df: DataFrame, condition: str | Column) -> DataFrame:
    """Keep rows whose predicate is true; false and NULL both remove the row.

    A SQL string reaches the Parquet scan as a pushed filter when it only names scan columns.
    """
    return df.filter(condition)


def limit_rows(df: DataFrame, n: int) -> DataFrame:
    """Any ``n`` rows, unordered (a preview).  Spark stops scanning once ``n`` rows are found."""
    if n < 0:
        raise ValueError("limit must be non-negative")
    return df.limit(n)


def row_count(df: DataFrame, minimum: int = 5) -> DataFrame:
    """One row: ``row_count`` and ``passed`` (more than ``minimum`` rows).

    Counting is a partial aggregate per partition followed by one tiny merge, so it never
    moves rows.
    """
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        "row_count", (F.col("row_count") > F.lit(minimum)).alias("passed")
    )
