import pytest
from pyspark.sql import functions as F

from lakeline.jobs import payload_sql, telemetry
from tests.sql_check import assert_same

AUDIT = ["etl_processed_timestamp", "etl_rec_uuid"]

CASES = [
    (telemetry.parse_device_envelope, payload_sql.DEVICE_ENVELOPE_SQL),
    (telemetry.parse_weather_envelope, payload_sql.WEATHER_ENVELOPE_SQL),
    (telemetry.device_stream_view, payload_sql.DEVICE_ENVELOPE_SQL),
    (telemetry.iot_raw_table, payload_sql.WEATHER_ENVELOPE_SQL),
    (telemetry.device_raw_table, payload_sql.DEVICE_ENVELOPE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_bronze_rows(spark, sf_mid, fn, sql):
    df = fn(spark, sf_mid)
    assert df.columns[-2:] == AUDIT
    stats = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.countDistinct("etl_rec_uuid").alias("ids"),
        F.count_if(F.col("etl_processed_timestamp").isNull()).alias("no_time"),
    ).first()
    assert stats.ids == stats.n and stats.no_time == 0
    assert_same(df.drop(*AUDIT), sql, sf_mid)


def test_processing_time_is_one_value_per_run(spark, sf_mid):
    out = telemetry.device_processed_times(spark, sf_mid)
    agg = out.agg(F.countDistinct("etl_processed_timestamp"), F.count_if(F.col("etl_processed_timestamp").isNull())).first()
    assert tuple(agg) == (1, 0)


def test_record_ids_are_distinct(spark, sf_mid):
    out = telemetry.device_record_ids(spark, sf_mid)
    n = out.count()
    assert n > 0 and out.select("etl_rec_uuid").distinct().count() == n
