"""The trips sample table: preview rows and a row-count smoke check, read by catalog name."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lakeline.operators.rows import limit_rows, row_count
from lakeline.sources.files import read_table


def get_taxis(spark: SparkSession, name: str) -> DataFrame:
    """The trips table by its qualified name."""
    return read_table(spark, name)


def preview(spark: SparkSession, name: str, n: int = 5) -> DataFrame:
    """Any ``n`` rows of the trips table (all of them when it has fewer)."""
    return limit_rows(get_taxis(spark, name), n)


def row_check(spark: SparkSession, name: str, minimum: int = 5) -> DataFrame:
    """``row_count`` and ``passed`` (more than ``minimum`` rows)."""
    return row_count(get_taxis(spark, name), minimum)


def get_spark() -> SparkSession:
    """The active session, or a new one."""
    return SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()


def main(argv: Sequence[str] | None = None) -> None:
    """Command line: show ``--rows`` rows of ``--table``."""
    parser = argparse.ArgumentParser(description="Preview the trips sample table")
    parser.add_argument("--table", required=True)
    parser.add_argument("--rows", type=int, default=5)
    args = parser.parse_args(argv)
    preview(get_spark(), args.table, args.rows).show()


if __name__ == "__main__":
    main()
