"""Sales reports over catalog order lines and item versions: months, valid versions, baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeline.jobs import read_input
from lakeline.operators.totals import totals_above
from lakeline.session import work_dir

# Sold dates are numbered days; this one is 1970-01-01.
EPOCH_DAY = 2_440_588
# The first and last day of the years 1 to 9999, counted from 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896


def sold_date(day: str = "cs_sold_date_sk") -> Column:
    """The calendar date of a numbered day; NULL outside the years 1 to 9999."""
    days = F.col(day).cast("bigint") - EPOCH_DAY
    return F.when(days.between(FIRST_DAY, LAST_DAY), F.date_from_unix_date(days.cast("int")))


def sales_category_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, quantity, net paid and profit per sold month and item category, with the change in
    net paid against the same month a year earlier.

    Lines equal in all columns were loaded twice and count once.  Lines without a date, item or
    category fall under NULL.
    """
    lines = read_input(spark, tables_dir, "catalog_lines").distinct()
    items = read_input(spark, tables_dir, "product_versions").select("i_item_sk", "i_category")
    monthly = (
        lines.join(items, F.col("cs_item_sk") == F.col("i_item_sk"), "left")
        .groupBy(F.trunc(sold_date(), "month").alias("month"), F.col("i_category").alias("category"))
        .agg(
            F.countDistinct("cs_order_number").alias("orders"),
            F.sum("cs_quantity").alias("quantity"),
            F.sum("cs_net_paid").alias("net_paid"),
            F.sum("cs_net_profit").alias("net_profit"),
        )
    )
    # A category has one row per month here, so its window stays small.
    month_number = F.year("month") * 12 + F.month("month")
    year_ago = Window.partitionBy("category").orderBy(month_number).rangeBetween(-12, -12)
    return monthly.withColumn(
        "net_paid_year_ago", F.when(F.col("month").isNotNull(), F.first("net_paid").over(year_ago))
    ).withColumn("net_paid_change", F.col("net_paid") - F.col("net_paid_year_ago"))


def sales_version_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each catalog line with the item version valid on its sold date, beside the recorded one.

    Of several valid versions the latest start counts, then the greatest key.  The valid version
    is looked up once per distinct (recorded item, sold date), so a best-selling item costs as many
    lookups as it has selling days, not as many as it has lines.
    """
    lines = read_input(spark, tables_dir, "catalog_lines").select(
        "cs_order_number", "cs_item_sk", sold_date().alias("sold_date")
    )
    versions = read_input(spark, tables_dir, "product_versions")
    recorded = versions.select("i_item_sk", "i_item_id", F.col("i_current_price").alias("recorded_price"))
    candidates = versions.select(
        F.col("i_item_id").alias("id"),
        "i_rec_start_date",
        "i_rec_end_date",
        F.struct("i_rec_start_date", "i_item_sk", "i_current_price").alias("version"),
    )
    fits = (
        (F.col("i_item_id") == F.col("id"))
        & (F.col("i_rec_start_date") <= F.col("day"))
        & (F.col("i_rec_end_date").isNull() | (F.col("i_rec_end_date") >= F.col("day")))
    )
    sold = lines.select(F.col("cs_item_sk").alias("item"), F.col("sold_date").alias("day")).distinct()
    valid = (
        sold.join(recorded, F.col("item") == F.col("i_item_sk"))
        .join(candidates, fits, "left")
        .groupBy("item", "day", "i_item_id", "recorded_price")
        .agg(F.max("version").alias("version"))
    )
    valid_sk = F.col("version.i_item_sk")
    return lines.join(
        valid, (F.col("cs_item_sk") == F.col("item")) & F.col("sold_date").eqNullSafe(F.col("day"))
    ).select(
        "cs_order_number",
        "cs_item_sk",
        "sold_date",
        "i_item_id",
        "recorded_price",
        valid_sk.alias("valid_item_sk"),
        F.col("version.i_current_price").alias("valid_price"),
        (valid_sk != F.col("cs_item_sk")).alias("version_differs"),
    )


def item_pairs(baskets: DataFrame) -> DataFrame:
    """Support, confidence and lift of every pair of items that shares an order.

    ``baskets`` has distinct ``(order, item)`` rows.  It is read several times, so it should be a
    table.  Pairs are counted on each task before they are shuffled.
    """
    per_item = baskets.groupBy("item").agg(F.count("*").alias("orders"))
    total = baskets.select("order").distinct().count()
    first = baskets.select("order", F.col("item").alias("item_a"))
    second = baskets.select("order", F.col("item").alias("item_b"))
    pairs = (
        first.join(second, "order")
        .where("item_a < item_b")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("orders_together"))
    )
    together, a, b = (F.col(c).cast("double") for c in ("orders_together", "orders_a", "orders_b"))
    return (
        pairs.join(per_item.select(F.col("item").alias("item_a"), F.col("orders").alias("orders_a")), "item_a")
        .join(per_item.select(F.col("item").alias("item_b"), F.col("orders").alias("orders_b")), "item_b")
        .select(
            "item_a",
            "item_b",
            "orders_together",
            "orders_a",
            "orders_b",
            (together / a).alias("confidence_ab"),
            (together / b).alias("confidence_ba"),
            (together * F.lit(float(total)) / (a * b)).alias("lift"),
        )
    )


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every pair of item ids that shares catalog orders; versions of an item count as one item."""
    lines = read_input(spark, tables_dir, "catalog_lines").select("cs_order_number", "cs_item_sk")
    items = read_input(spark, tables_dir, "product_versions").select("i_item_sk", "i_item_id")
    folder = work_dir(spark, "baskets")
    lines.join(items, F.col("cs_item_sk") == F.col("i_item_sk")).select(
        F.col("cs_order_number").alias("order"), F.col("i_item_id").alias("item")
    ).distinct().write.parquet(folder)
    return item_pairs(spark.read.parquet(folder))


_SOLD_DATE_SQL = f"""CASE WHEN cs_sold_date_sk - {EPOCH_DAY} BETWEEN {FIRST_DAY} AND {LAST_DAY}
     THEN DATE '1970-01-01' + CAST(cs_sold_date_sk - {EPOCH_DAY} AS INTEGER) END"""

SALES_CATEGORY_MONTHLY_SQL = f"""
WITH monthly AS (
  SELECT CAST(date_trunc('month', {_SOLD_DATE_SQL}) AS DATE) AS month, i_category AS category,
         count(DISTINCT cs_order_number) AS orders, sum(cs_quantity) AS quantity,
         sum(cs_net_paid) AS net_paid, sum(cs_net_profit) AS net_profit
  FROM (SELECT DISTINCT * FROM catalog_lines) LEFT JOIN product_versions ON cs_item_sk = i_item_sk
  GROUP BY 1, 2)
SELECT m.*, e.net_paid AS net_paid_year_ago, m.net_paid - e.net_paid AS net_paid_change
FROM monthly m LEFT JOIN monthly e
  ON e.month = m.month - INTERVAL 12 MONTH AND e.category IS NOT DISTINCT FROM m.category
"""

SALES_VERSION_AS_OF_SQL = f"""
SELECT cs_order_number, cs_item_sk, sold_date, i_item_id, recorded_price, v.i_item_sk AS valid_item_sk,
       v.i_current_price AS valid_price, v.i_item_sk <> cs_item_sk AS version_differs
FROM (SELECT cs_order_number, cs_item_sk, {_SOLD_DATE_SQL} AS sold_date, i_item_id,
             i_current_price AS recorded_price
      FROM catalog_lines JOIN product_versions ON cs_item_sk = i_item_sk) l
LEFT JOIN LATERAL (
  SELECT p.i_item_sk, p.i_current_price FROM product_versions p
  WHERE p.i_item_id = l.i_item_id AND p.i_rec_start_date <= l.sold_date
    AND (p.i_rec_end_date IS NULL OR p.i_rec_end_date >= l.sold_date)
  ORDER BY p.i_rec_start_date DESC, p.i_item_sk DESC LIMIT 1) v ON true
"""

ITEMS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT cs_order_number AS o, i_item_id AS i
                 FROM catalog_lines JOIN product_versions ON cs_item_sk = i_item_sk),
items AS (SELECT i, count(*) AS n FROM baskets GROUP BY i),
pairs AS (SELECT a.i AS item_a, b.i AS item_b, count(*) AS orders_together
          FROM baskets a JOIN baskets b ON a.o = b.o AND a.i < b.i GROUP BY 1, 2)
SELECT item_a, item_b, orders_together, a.n AS orders_a, b.n AS orders_b,
       orders_together / a.n AS confidence_ab, orders_together / b.n AS confidence_ba,
       CAST(orders_together AS DOUBLE) * (SELECT count(DISTINCT o) FROM baskets) / (a.n * b.n) AS lift
FROM pairs JOIN items a ON a.i = item_a JOIN items b ON b.i = item_b
"""


# Items that bring in the first 80% of revenue are class A, those up to 95% class B.
CLASS_A, CLASS_B = 80, 95


def item_revenue_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, rank and class of each item with a catalog line, all its versions together.

    Lines equal in all columns were loaded twice and count once.  Items with equal revenue share
    their rank and class, and those without revenue are class C.
    """
    lines = read_input(spark, tables_dir, "catalog_lines").distinct()
    versions = read_input(spark, tables_dir, "product_versions").select("i_item_sk", "i_item_id")
    revenue = F.coalesce(F.sum("cs_net_paid"), F.lit(0)).cast("decimal(17,2)")
    items = lines.join(versions, F.col("cs_item_sk") == F.col("i_item_sk")).groupBy("i_item_id").agg(revenue.alias("revenue"))

    earned = F.greatest("revenue", F.lit(0)).cast("decimal(30,2)")
    levels = items.groupBy("revenue").agg(F.count("*").alias("items"), F.sum(earned).alias("earned"))
    above = totals_above(levels, "revenue", ["items", "earned"])
    total = items.agg(F.sum(earned)).scalar()

    def within(percent: int) -> Column:
        return (F.col("revenue") > 0) & (F.col("earned_above") * 100 < total * percent)

    classes = above.select(
        "revenue",
        (F.col("items_above") + 1).cast("bigint").alias("revenue_rank"),
        F.when(within(CLASS_A), "A").when(within(CLASS_B), "B").otherwise("C").alias("class"),
    )
    return items.join(classes, "revenue").select("i_item_id", "revenue", "revenue_rank", "class")


ITEM_REVENUE_CLASSES_SQL = f"""
WITH items AS (
    SELECT i_item_id, CAST(coalesce(sum(cs_net_paid), 0) AS DECIMAL(17,2)) AS revenue
    FROM (SELECT DISTINCT * FROM catalog_lines) JOIN product_versions ON cs_item_sk = i_item_sk GROUP BY i_item_id
), summed AS (
    SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank, sum(greatest(revenue, 0)) OVER () AS total,
           sum(greatest(revenue, 0)) OVER (ORDER BY revenue DESC RANGE UNBOUNDED PRECEDING)
           - sum(greatest(revenue, 0)) OVER (PARTITION BY revenue) AS above
    FROM items
)
SELECT i_item_id, revenue, revenue_rank,
       CASE WHEN revenue <= 0 THEN 'C' WHEN above * 100 < total * {CLASS_A} THEN 'A'
            WHEN above * 100 < total * {CLASS_B} THEN 'B' ELSE 'C' END AS class
FROM summed
"""
