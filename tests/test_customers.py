from lakeline.jobs import customers
from tests.sql_check import assert_same


def test_conform(spark, sf_mid):
    assert_same(customers.conform_customer_schema(spark, sf_mid), customers.CONFORM_CUSTOMER_SQL, sf_mid)


def test_exact_repeats_removed(spark, sf_mid):
    out = customers.dedupe_customer_rows(spark, sf_mid)
    assert_same(out, customers.DEDUPE_CUSTOMER_SQL, sf_mid)
    assert out.distinct().count() == out.count()


def test_latest_version_and_history(spark, sf_mid):
    assert_same(customers.latest_customer_version(spark, sf_mid), customers.LATEST_CUSTOMER_SQL, sf_mid)
    assert_same(
        customers.customer_version_history(spark, sf_mid), customers.CUSTOMER_VERSION_HISTORY_SQL, sf_mid
    )


def test_export_expectations(spark, sf_mid):
    out = customers.customer_export_expectations(spark, sf_mid)
    assert_same(out, customers.customer_expectations_sql(), sf_mid)
    total = spark.read.parquet(f"{sf_mid}/crm_customers.parquet").count()
    assert all(r.passed + r.failed == total for r in out.collect())


def test_segment_mix(spark, sf_mid, data_root):
    for folder in [sf_mid, str(data_root / "odd")]:
        assert_same(customers.customer_segment_mix(spark, folder), customers.CUSTOMER_SEGMENT_MIX_SQL, folder)


def test_validity_ranges(spark, sf_mid):
    assert_same(customers.customer_validity_ranges(spark, sf_mid), customers.CUSTOMER_VALIDITY_SQL, sf_mid)
