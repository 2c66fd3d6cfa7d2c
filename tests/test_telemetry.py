import pytest

from lakeline.jobs import payload_sql, telemetry
from tests.sql_check import assert_same


def test_stream_counts_equal_sql(spark, sf_mid):
    assert_same(telemetry.iot_raw_expectations(spark, sf_mid), payload_sql.WEATHER_EXPECTATIONS_SQL, sf_mid)


def test_flattened_envelope_columns(spark, sf_small):
    df = telemetry.parse_weather_envelope(spark, sf_small)
    assert "parsed_records_Wind_Speed" in df.columns and "parsed_records_is_null" in df.columns
    assert df.filter("iot_event_timestamp IS NOT NULL").count() == 0
    assert df.columns[:5] == ["topic", "partition", "offset", "timestamp", "timestampType"]
    assert df.columns[-5:] == telemetry.AUDIT_TAIL


def test_daily_quality(spark, sf_mid):
    assert_same(telemetry.device_daily_quality(spark, sf_mid), payload_sql.DEVICE_DAILY_QUALITY_SQL, sf_mid)


@pytest.mark.parametrize(
    "fn,sql",
    [
        (telemetry.late_arrivals, payload_sql.LATE_ARRIVALS_SQL),
        (telemetry.device_daily_quality, payload_sql.DEVICE_DAILY_QUALITY_SQL),
        (telemetry.device_enqueue_times, telemetry.ENQUEUE_TIMES_SQL),
    ],
    ids=["late_arrivals", "device_daily_quality", "enqueue_times"],
)
def test_dates_do_not_depend_on_the_session_zone(spark, sf_mid, fn, sql):
    from lakeline.session import sql_conf

    with sql_conf(spark, spark__sql__session__timeZone="America/Los_Angeles"):
        assert_same(fn(spark, sf_mid), sql, sf_mid)


def test_weather_daily_quality(spark, sf_mid, data_root):
    for folder in [sf_mid, str(data_root / "odd")]:
        assert_same(telemetry.weather_daily_quality(spark, folder), payload_sql.WEATHER_DAILY_QUALITY_SQL, folder)


def test_lag_profile_within_rank_error(spark, sf_mid):
    import math

    from tests.sql_check import duck

    got = {r.eh_enqueued_date: r for r in telemetry.late_arrival_lag_profile(spark, sf_mid).collect()}
    _, lags = duck(f"SELECT eh_enqueued_date, lag_seconds FROM ({payload_sql.LATE_ARRIVALS_SQL})", sf_mid)
    by_date: dict = {}
    for d, lag in lags:
        by_date.setdefault(d, []).append(lag)
    assert set(got) == set(by_date)
    for d, values in by_date.items():
        values.sort()
        row = got[d]
        assert row.late_records == len(values) and row.max_lag_seconds == values[-1]
        slack = max(1, math.ceil(len(values) / telemetry.LAG_ACCURACY))
        for q, v in [(0.5, row.p50_lag_seconds), (0.9, row.p90_lag_seconds), (0.99, row.p99_lag_seconds)]:
            rank = math.ceil(q * len(values))
            lo, hi = values[max(0, rank - 1 - slack)], values[min(len(values) - 1, rank - 1 + slack)]
            assert lo <= v <= hi


@pytest.mark.parametrize(
    "fn,sql",
    [
        (telemetry.device_battery_watch, payload_sql.DEVICE_BATTERY_WATCH_SQL),
        (telemetry.weather_city_daily, payload_sql.WEATHER_CITY_DAILY_SQL),
    ],
    ids=["battery", "city_daily"],
)
def test_monitoring_reports(spark, sf_mid, data_root, fn, sql):
    for folder in [sf_mid, str(data_root / "odd")]:
        assert_same(fn(spark, folder), sql, folder)


def test_reading_gaps(spark, sf_mid, data_root):
    for folder in [sf_mid, str(data_root / "odd")]:
        assert_same(telemetry.device_reading_gaps(spark, folder), payload_sql.DEVICE_READING_GAPS_SQL, folder)


def test_uptime_daily(spark, sf_mid):
    assert_same(telemetry.device_uptime_daily(spark, sf_mid), payload_sql.DEVICE_UPTIME_DAILY_SQL, sf_mid)
