import pytest
from pyspark.errors import AnalysisException

from lakeline.jobs import tables
from lakeline.session import fresh_schema
from lakeline.operators.conform import conform, schema_from_ddl
from lakeline.sinks.tables import table_name, write_path, write_table
from lakeline.sources.files import read_files, read_table


def test_table_name_suffix():
    assert table_name("c", "s", "customer", "bronze") == "c.s.customer_bronze"
    assert table_name("c", "s", "sales", None) == "c.s.sales"


def test_modes_end_with_every_row_twice(spark, sf_small):
    out = tables.write_table_modes(spark, sf_small)
    src = spark.read.parquet(f"{sf_small}/product_versions.parquet")
    assert out.count() == 2 * src.count()
    assert out.exceptAll(src.unionAll(src)).count() == 0
    assert out.dtypes == src.dtypes


def test_default_mode_fails_and_changes_nothing(spark, sf_small):
    name = f"{fresh_schema(spark, 't')}.v"
    df = spark.read.parquet(f"{sf_small}/nation.parquet")
    write_table(df, name)
    with pytest.raises(AnalysisException):
        write_table(df, name)
    assert read_table(spark, name).count() == df.count()
    with pytest.raises(ValueError):
        write_table(df, name, "sideways")


def test_path_overwrite_and_glob_read(spark, sf_small, tmp_path):
    df = spark.read.parquet(f"{sf_small}/catalog_lines.parquet")
    folder = str(tmp_path / "lines")
    write_path(df.repartition(3), folder)
    write_path(df.repartition(3), folder)
    back = read_files(spark, f"{folder}/*", "parquet")
    assert back.count() == df.count() and back.exceptAll(df).count() == 0


def test_csv_without_options_reads_header_as_data(spark, tmp_path):
    path = tmp_path / "x.csv"
    path.write_text("a,b\n1,2\n")
    df = read_files(spark, str(path), "csv")
    assert df.columns == ["_c0", "_c1"] and df.count() == 2
    with_header = read_files(spark, str(path), "csv", {"header": "true"})
    assert with_header.columns == ["a", "b"]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv", "xml"])
def test_every_file_format_reads_by_glob(spark, sf_small, tmp_path, fmt):
    df = spark.read.parquet(f"{sf_small}/nation.parquet")
    folder = str(tmp_path / fmt)
    options = {"header": "true"} if fmt == "csv" else {"rowTag": "row"} if fmt == "xml" else {}
    df.repartition(3).write.format(fmt).options(**options).save(folder)
    back = read_files(spark, f"{folder}/*", fmt, options, schema=df.schema)
    assert back.count() == df.count()
    assert back.exceptAll(df).count() == 0


def test_text_of_declared_length_is_stored_unpadded(spark):
    name = f"{fresh_schema(spark, 'plain')}.codes"
    write_table(conform(spark.createDataFrame([("ab",)], "code STRING"), schema_from_ddl("code CHAR(8)")), name)
    assert spark.read.table(name).first().code == "ab"
    assert spark.read.table(name).schema["code"].metadata["declared_type"] == "char(8)"
