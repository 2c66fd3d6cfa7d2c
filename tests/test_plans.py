import contextlib
import io

from lakeline.jobs import customers, sales, telemetry


def _plan(df) -> str:
    """The physical plan as ``DataFrame.explain`` prints it (the final one once executed)."""
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_rank_filter_becomes_a_group_limit(spark, sf_small):
    text = _plan(sales.latest_sales_per_item_day(spark, sf_small))
    assert text.count("WindowGroupLimit") >= 1


def test_sales_lines_are_not_sorted_whole_to_rank_them(spark, sf_small):
    for df in (sales.latest_sales_per_item_day(spark, sf_small), sales.sales_pipeline_rows(spark, sf_small)):
        text = _plan(df)
        assert "LeftSemi" in text
        below = text[text.index("WindowGroupLimit") :]
        assert "cs_quantity" not in below and "cs_sold_time_sk" in below


def test_filter_and_projection_reach_the_scan(spark, sf_small):
    text = _plan(sales.large_quantity_lines(spark, sf_small))
    assert "PushedFilters: [IsNotNull(cs_quantity), GreaterThan(cs_quantity,50)]" in text
    narrow = _plan(sales.catalog_line_columns(spark, sf_small))
    assert "ReadSchema: struct<cs_item_sk:bigint,cs_order_number:bigint,cs_quantity:int,cs_net_paid:decimal(7,2)>" in narrow


def test_no_python_in_sql_paths(spark, sf_small):
    for df in [
        sales.sales_pipeline_rows(spark, sf_small),
        customers.dedupe_customer_rows(spark, sf_small),
        telemetry.parse_device_envelope(spark, sf_small),
        telemetry.device_latest_reading(spark, sf_small),
    ]:
        text = _plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_dedupe_aggregates_before_the_shuffle(spark, sf_small):
    text = _plan(customers.dedupe_customer_rows(spark, sf_small))
    assert text.count("HashAggregate") == 2


def test_hot_tied_key_is_split_by_adaptive_execution(spark):
    from pyspark.sql import functions as F

    from lakeline.operators.dedupe import latest_per_key
    from lakeline.session import sql_conf

    # A third of the rows share the NULL key and a NULL order value: one tie kept whole.
    hot = F.col("id") % 3 == 0
    df = spark.range(300_000).select(
        F.when(hot, F.lit(None)).otherwise(F.col("id") % 5000).cast("bigint").alias("k"),
        F.when(hot, F.lit(None)).otherwise(F.col("id")).alias("o"),
        F.sha2(F.col("id").cast("string"), 256).alias("pad"),
    )
    settings = dict(
        spark__sql__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__autoBroadcastJoinThreshold="-1",
        spark__sql__adaptive__skewJoin__skewedPartitionThresholdInBytes="64k",
        spark__sql__adaptive__advisoryPartitionSizeInBytes="64k",
        spark__sql__adaptive__coalescePartitions__enabled="false",
        spark__sql__shuffle__partitions="16",
    )
    with sql_conf(spark, **settings):
        out = latest_per_key(df, ["k"], ["o"], strategy="aggregate")
        rows = out.collect()
        assert "SortMergeJoin(skew=true)" in _plan(out)
    # the whole NULL tie, plus the single latest row of each of the 5000 other keys
    assert sum(r.k is None for r in rows) == 100_000
    assert sum(r.k is not None for r in rows) == 5000


def test_best_time_per_device_is_a_hash_aggregate(spark, sf_small):
    text = _plan(telemetry.device_latest_reading(spark, sf_small))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_price_changes_take_one_shuffle(spark, sf_small):
    assert _plan(sales.item_price_changes(spark, sf_small)).count("Exchange") == 1
