"""Sales jobs: catalog order lines joined to item versions, then the latest lines per day.

The sales input is the inner join of ``catalog_lines`` and ``product_versions`` on the item
surrogate key.  The load keeps, per item id and sold date, the lines with the latest sold date
and time (ties kept), drops four columns and keeps quantities over 50, in that order.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.jobs import read_input
from lakeline.operators.columns import select_columns, select_except
from lakeline.operators.conform import conform, load_schema
from lakeline.operators.dedupe import latest_per_key
from lakeline.operators.join import join_dimension
from lakeline.operators.rows import filter_rows
from lakeline.plans.spec import SPEC_DIR, Spec, run_spec, transform, write_spec
from lakeline.session import fresh_schema, work_dir
from lakeline.sinks.tables import write_path
from lakeline.sources.files import read_table

SALES_KEYS = ["i_item_id", "cs_sold_date_sk"]
SALES_ORDER = ["cs_sold_date_sk", "cs_sold_time_sk"]
SALES_DROPPED = ["cs_item_sk", "i_rec_start_date", "i_item_desc", "i_formulation"]
SALES_CONDITION = "cs_quantity > 50"


def sales_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines joined to their item version: 34 catalog columns, then 22 item columns."""
    lines = read_input(spark, tables_dir, "catalog_lines")
    items = read_input(spark, tables_dir, "product_versions")
    return join_dimension(lines, items, "cs_item_sk", "i_item_sk")


def export_sales_source(spark: SparkSession, tables_dir: str, folder: str) -> str:
    """Overwrite ``folder`` with the joined sales input as Parquet; returns the folder."""
    write_path(sales_input(spark, tables_dir), folder, mode="overwrite")
    return folder


def sales_source_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exported sales input, read back from its Parquet folder."""
    folder = export_sales_source(spark, tables_dir, work_dir(spark, "sales-source"))
    return spark.read.parquet(folder)


def latest_sales_lines(df: DataFrame) -> DataFrame:
    """Lines ranked first per (item id, sold date) by sold date and time, descending."""
    return latest_per_key(df, SALES_KEYS, SALES_ORDER, strategy="narrow")


def latest_sales_per_item_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ranking step alone over the joined input; all 56 columns unchanged."""
    return latest_sales_lines(sales_input(spark, tables_dir))


def sales_schema():
    """The 56-column sales target schema (CHAR/VARCHAR lengths as metadata)."""
    return load_schema(SPEC_DIR / "sales.schema.ddl")


def conform_sales_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The joined input conformed to the sales schema: keys to INT, lengths as metadata."""
    return conform(sales_input(spark, tables_dir), sales_schema())


def sales_bronze_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the sales input, run the sales spec over it, and read ``sales_r_bronze`` back."""
    landing = export_sales_source(spark, tables_dir, work_dir(spark, "sales-source"))
    catalog, schema = fresh_schema(spark, "sales").split(".")
    table = run_spec(spark, "sales", catalog, schema, {"source_root": landing})
    return read_table(spark, table)


# The sales load with its steps as functions; it neither conforms nor renames.
SALES_PIPELINE = Spec(
    "sales",
    steps=[
        latest_sales_lines,
        lambda df: select_except(df, SALES_DROPPED),
        lambda df: filter_rows(df, SALES_CONDITION),
    ],
)


def sales_composed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the sales pipeline over the joined input and read its table ``sales`` back."""
    catalog, schema = fresh_schema(spark, "sales").split(".")
    return read_table(spark, write_spec(spark, SALES_PIPELINE, catalog, schema, rows=sales_input(spark, tables_dir)))


def sales_pipeline_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the sales pipeline without writing them."""
    return transform(sales_input(spark, tables_dir), SALES_PIPELINE)


def catalog_line_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order number, item, quantity and net paid of every catalog line."""
    cols = ["cs_order_number", "cs_item_sk", "cs_quantity", "cs_net_paid"]
    return select_columns(read_input(spark, tables_dir, "catalog_lines"), cols)


def catalog_lines_without_tax(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every catalog-line column except the item key and tax (an unknown name is ignored)."""
    df = read_input(spark, tables_dir, "catalog_lines")
    return select_except(df, ["cs_item_sk", "cs_ext_tax", "no_such_column"])


def large_quantity_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog lines with a quantity over 50 (NULL quantity fails)."""
    return filter_rows(read_input(spark, tables_dir, "catalog_lines"), SALES_CONDITION)


_JOIN_SQL = "catalog_lines c JOIN product_versions p ON c.cs_item_sk = p.i_item_sk"

SALES_JOIN_SQL = f"SELECT c.*, p.* FROM {_JOIN_SQL}"

LATEST_SALES_SQL = f"""
SELECT * EXCLUDE (r) FROM (
  SELECT c.*, p.*, rank() OVER (
    PARTITION BY p.i_item_id, c.cs_sold_date_sk
    ORDER BY c.cs_sold_date_sk DESC NULLS LAST, c.cs_sold_time_sk DESC NULLS LAST) AS r
  FROM {_JOIN_SQL}) WHERE r = 1
"""

SALES_COMPOSED_SQL = f"""
SELECT * EXCLUDE (cs_item_sk, i_rec_start_date, i_item_desc, i_formulation)
FROM ({LATEST_SALES_SQL}) WHERE cs_quantity > 50
"""

_SALES_INT_KEYS = ("cs_item_sk", "i_item_sk")


def _schema_columns(path) -> list[tuple[str, str]]:
    """(name, SQL type) pairs of a DDL schema file, CHAR/VARCHAR read as VARCHAR."""
    text = path.read_text(encoding="utf-8")
    pairs = re.findall(r"(\w+)\s+([A-Z]+(?:\(\d+(?:,\d+)?\))?)", text)
    return [(n, "VARCHAR" if t.startswith(("CHAR", "VARCHAR")) else t) for n, t in pairs]


def _sales_conformed_select(source: str, nulls: tuple[str, ...]) -> str:
    cols = []
    for name, sql_type in _schema_columns(SPEC_DIR / "sales.schema.ddl"):
        if name in nulls:
            cols.append(f"CAST(NULL AS {sql_type}) AS {name}")
        elif name in _SALES_INT_KEYS:
            cols.append(f"CAST({name} AS INTEGER) AS {name}")
        else:
            cols.append(name)
    return f"SELECT {', '.join(cols)} FROM ({source})"


def conform_sales_sql() -> str:
    """Expected-result SQL: the joined input with both item keys as INT."""
    return _sales_conformed_select(SALES_JOIN_SQL, ())


def sales_bronze_sql() -> str:
    """Expected-result SQL: the composed result conformed back to 56 columns."""
    composed_rows = f"SELECT * FROM ({LATEST_SALES_SQL}) WHERE cs_quantity > 50"
    return _sales_conformed_select(composed_rows, tuple(SALES_DROPPED))


CATALOG_LINE_COLUMNS_SQL = (
    "SELECT cs_order_number, cs_item_sk, cs_quantity, cs_net_paid FROM catalog_lines"
)
CATALOG_LINES_WITHOUT_TAX_SQL = "SELECT * EXCLUDE (cs_item_sk, cs_ext_tax) FROM catalog_lines"
LARGE_QUANTITY_LINES_SQL = "SELECT * FROM catalog_lines WHERE cs_quantity > 50"


def part_latest_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each part's latest shipment lines of each year, kept when the quantity exceeds 25.

    The sales steps on order lines: join lines to parts, rank per (part, ship year) by ship date
    (ties kept), then filter, in that order.
    """
    lines = read_input(spark, tables_dir, "lineitem").withColumn(
        "ship_year", F.year("l_shipdate")
    )
    joined = join_dimension(lines, read_input(spark, tables_dir, "part"), "l_partkey", "p_partkey")
    latest = latest_per_key(joined, ["p_partkey", "ship_year"], ["l_shipdate"])
    kept = filter_rows(latest, "l_quantity > 25")
    return kept.select("p_partkey", "p_brand", "ship_year", "l_orderkey", "l_linenumber", "l_quantity")


PART_LATEST_SHIPMENTS_SQL = """
SELECT p_partkey, p_brand, ship_year, l_orderkey, l_linenumber, l_quantity
FROM (SELECT *, year(l_shipdate) AS ship_year,
             rank() OVER (PARTITION BY p_partkey, year(l_shipdate)
                          ORDER BY l_shipdate DESC NULLS LAST) AS r
      FROM lineitem JOIN part ON l_partkey = p_partkey)
WHERE r = 1 AND l_quantity > 25
"""


def sales_load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest lines per item and sold date that the quantity filter removes (NULL included).

    Together with the composed load's rows these are exactly the ranked lines, so a load can
    report what it dropped.
    """
    ranked = select_except(latest_sales_lines(sales_input(spark, tables_dir)), SALES_DROPPED)
    return ranked.filter(~F.coalesce(F.expr(SALES_CONDITION), F.lit(False)))


SALES_LOAD_REJECTS_SQL = f"""
SELECT * EXCLUDE (cs_item_sk, i_rec_start_date, i_item_desc, i_formulation)
FROM ({LATEST_SALES_SQL}) WHERE NOT coalesce(cs_quantity > 50, false)
"""


def sales_item_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item id and sold date of ``sales_r_bronze``: lines, total quantity and net paid.

    The next layer over the bronze load: one partial-then-final aggregate over the table.
    """
    bronze = sales_bronze_load(spark, tables_dir)
    return bronze.groupBy("i_item_id", "cs_sold_date_sk").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("cs_quantity").alias("quantity"),
        F.sum("cs_net_paid").alias("net_paid"),
    )


def sales_item_day_summary_sql() -> str:
    return f"""
SELECT i_item_id, cs_sold_date_sk, count(*) AS lines, sum(cs_quantity) AS quantity,
       sum(cs_net_paid) AS net_paid
FROM ({sales_bronze_sql()}) GROUP BY 1, 2
"""


def item_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consecutive priced versions of an item id (by record start date) whose price changed.

    A version without a price says nothing about it and is passed over, so the versions around it
    are compared.  Versions that share a start date are ordered by price.
    """
    items = read_input(spark, tables_dir, "product_versions").where(
        "i_item_id IS NOT NULL AND i_rec_start_date IS NOT NULL AND i_current_price IS NOT NULL"
    )
    versions = Window.partitionBy("i_item_id").orderBy("i_rec_start_date", "i_current_price")
    return items.select(
        "i_item_id",
        F.col("i_rec_start_date").alias("from_start_date"),
        F.lead("i_rec_start_date").over(versions).alias("to_start_date"),
        F.col("i_current_price").alias("old_price"),
        F.lead("i_current_price").over(versions).alias("new_price"),
    ).where("old_price != new_price")


ITEM_PRICE_CHANGES_SQL = """
SELECT * FROM (
    SELECT i_item_id, i_rec_start_date AS from_start_date, lead(i_rec_start_date) OVER v AS to_start_date,
           i_current_price AS old_price, lead(i_current_price) OVER v AS new_price
    FROM product_versions
    WHERE i_item_id IS NOT NULL AND i_rec_start_date IS NOT NULL AND i_current_price IS NOT NULL
    WINDOW v AS (PARTITION BY i_item_id ORDER BY i_rec_start_date, i_current_price))
WHERE old_price <> new_price
"""
