import pytest
from pyspark.sql import functions as F

from lakeline.jobs import sales
from tests.sql_check import assert_same


def test_sales_input_matches_join(spark, sf_mid):
    assert_same(sales.sales_input(spark, sf_mid), sales.SALES_JOIN_SQL, sf_mid)


def test_latest_sales_matches_rank(spark, sf_mid):
    assert_same(sales.latest_sales_per_item_day(spark, sf_mid), sales.LATEST_SALES_SQL, sf_mid)


def test_composed_load_matches_sql(spark, sf_mid):
    assert_same(sales.sales_composed_load(spark, sf_mid), sales.SALES_COMPOSED_SQL, sf_mid)


def test_bronze_load_matches_sql(spark, sf_mid):
    out = sales.sales_bronze_load(spark, sf_mid)
    assert len(out.columns) == 56
    meta = {f.name: f.metadata for f in out.schema.fields}
    assert meta["i_item_id"].get("declared_type") == "char(16)"
    assert_same(out, sales.sales_bronze_sql(), sf_mid)


def test_conform_sales_keeps_long_descriptions(spark, sf_mid):
    out = sales.conform_sales_schema(spark, sf_mid)
    assert dict(out.dtypes)["i_item_sk"] == "int"
    assert_same(out, sales.conform_sales_sql(), sf_mid)
    assert out.filter(F.length("i_item_desc") > 200).count() > 0


def test_source_export_overwrites(spark, sf_mid, tmp_path):
    folder = str(tmp_path / "export")
    sales.export_sales_source(spark, sf_mid, folder)
    sales.export_sales_source(spark, sf_mid, folder)
    assert_same(spark.read.parquet(folder), sales.SALES_JOIN_SQL, sf_mid)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (sales.catalog_line_columns, sales.CATALOG_LINE_COLUMNS_SQL),
        (sales.catalog_lines_without_tax, sales.CATALOG_LINES_WITHOUT_TAX_SQL),
        (sales.large_quantity_lines, sales.LARGE_QUANTITY_LINES_SQL),
    ],
)
def test_projections_and_filter(spark, sf_mid, fn, sql):
    assert_same(fn(spark, sf_mid), sql, sf_mid)


def test_part_latest_shipments(spark, sf_mid):
    out = sales.part_latest_shipments(spark, sf_mid)
    assert_same(out, sales.PART_LATEST_SHIPMENTS_SQL, sf_mid)
    assert out.count() == 6950


def test_rejects_complete_the_composed_rows(spark, sf_mid):
    rejects = sales.sales_load_rejects(spark, sf_mid)
    assert_same(rejects, sales.SALES_LOAD_REJECTS_SQL, sf_mid)
    kept = sales.sales_pipeline_rows(spark, sf_mid)
    ranked = sales.latest_sales_per_item_day(spark, sf_mid)
    assert kept.count() + rejects.count() == ranked.count()


def test_item_day_summary(spark, sf_mid):
    assert_same(sales.sales_item_day_summary(spark, sf_mid), sales.sales_item_day_summary_sql(), sf_mid)


def test_item_price_changes(spark, sf_mid):
    assert_same(sales.item_price_changes(spark, sf_mid), sales.ITEM_PRICE_CHANGES_SQL, sf_mid)
