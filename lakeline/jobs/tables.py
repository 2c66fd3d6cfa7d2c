"""Table and folder write jobs: save modes and overwrite semantics."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from lakeline.jobs import read_input
from lakeline.session import fresh_schema, work_dir
from lakeline.sinks.tables import write_path, write_table
from lakeline.sources.files import read_table


def write_in_every_mode(df: DataFrame, name: str) -> DataFrame:
    """Overwrite, append, ignore, then a default-mode write that must fail; the final table.

    The failed write leaves the table as it was, so the result holds every row twice.
    """
    write_table(df, name, "overwrite")
    write_table(df, name, "append")
    write_table(df, name, "ignore")
    try:
        write_table(df, name)
    except AnalysisException:
        pass
    else:
        raise RuntimeError(f"a default-mode write to existing table {name} did not fail")
    return read_table(df.sparkSession, name)


def write_table_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Item versions written in each save mode in turn to a new table."""
    name = f"{fresh_schema(spark, 'modes')}.product_versions"
    return write_in_every_mode(read_input(spark, tables_dir, "product_versions"), name)


def write_path_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines written twice to one folder with overwrite, then read back."""
    folder = work_dir(spark, "overwrite")
    lines = read_input(spark, tables_dir, "catalog_lines")
    write_path(lines, folder, "overwrite")
    write_path(lines, folder, "overwrite")
    return spark.read.parquet(folder)


PRODUCT_VERSIONS_TWICE_SQL = (
    "SELECT * FROM product_versions UNION ALL SELECT * FROM product_versions"
)
CATALOG_LINES_SQL = "SELECT * FROM catalog_lines"
