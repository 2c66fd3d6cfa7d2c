import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeline.functions.payload import (
    enqueue_date,
    event_time,
    parse_json,
    processed_time,
    record_id,
)
from lakeline.session import sql_conf
from lakeline.streaming.expectations import BRONZE_EXPECTATIONS, Expectation, expectation_report

SCHEMA = "a BIGINT, timestamp BIGINT"

# Payload text, expected struct (None for a NULL struct), expected corrupt flag.
JSON_CASES = [
    ('{"a":1,"timestamp":1999}', (1, 1999), False),
    (None, None, False),
    ("", None, False),
    ("   ", None, False),
    ("\n", None, False),
    (" \t\r\n ", None, False),
    ('\n{"a":1,"timestamp":1999}\n', (1, 1999), False),
    ('{"a":1,"x":{"y":{}}}', (1, None), False),
    ('{"a":1,"x":"}"} ', (1, None), False),
    ('{"a":1} {"a":2}', (None, None), True),
    ('{"a":1}x', (None, None), True),
    ("[]", (None, None), True),
    ("3", (None, None), True),
    ("{}", (None, None), False),
    ('{"A":1,"x":2}', (None, None), False),
    ("not json", (None, None), True),
    ("null", (None, None), True),
    ('[{"a":1}]', (None, None), True),
    ('{"a":1,"timestamp":', (None, None), True),
    ('{"a":1.5,"timestamp":7}', (None, 7), True),
    ('{"a":"3","timestamp":7}', (None, 7), True),
]


@pytest.fixture()
def payloads(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(JSON_CASES)], "i INT, s STRING")


def test_permissive_parse(payloads):
    out = payloads.select("i", parse_json("s", SCHEMA).alias("p")).orderBy("i").collect()
    for row, (_, expected, _) in zip(out, JSON_CASES):
        got = None if row.p is None else (row.p.a, row.p.timestamp)
        assert got == expected, row


def test_corrupt_field_flags_unclean_records(payloads):
    p = parse_json("s", SCHEMA, corrupt_field="_bad")
    out = payloads.select("i", "s", p.alias("p")).orderBy("i").collect()
    for row, (_, _, corrupt) in zip(out, JSON_CASES):
        raw = None if row.p is None else row.p._bad
        assert (raw is not None) == corrupt, row
        if corrupt:
            assert raw == row.s


def test_expectations_count_null_as_failed(spark, payloads):
    df = payloads.select(F.lit(None).cast("string").alias("topic"), parse_json("s", SCHEMA).alias("parsed_records"))
    rows = {r.rule: (r.passed, r.failed) for r in expectation_report(df, BRONZE_EXPECTATIONS).collect()}
    missing = sum(expected is None for _, expected, _ in JSON_CASES)
    assert rows == {"valid_topic": (0, len(JSON_CASES)), "valid records": (len(JSON_CASES) - missing, missing)}
    custom = expectation_report(df, [Expectation("positive", "parsed_records.a > 0")]).first()
    held = sum(expected is not None and (expected[0] or 0) > 0 for _, expected, _ in JSON_CASES)
    assert (custom.passed, custom.failed) == (held, len(JSON_CASES) - held)


def test_event_time_truncates_toward_zero(spark):
    df = spark.createDataFrame([(1999,), (-1500,), (1458444054093,), (None,)], "ms BIGINT")
    with sql_conf(spark, spark__sql__session__timeZone="UTC"):
        got = [r.t for r in df.select(event_time(F.col("ms")).alias("t")).collect()]
    assert got[:3] == [
        dt.datetime(1970, 1, 1, 0, 0, 1),
        dt.datetime(1969, 12, 31, 23, 59, 59),
        dt.datetime(2016, 3, 20, 3, 20, 54),
    ]
    assert got[3] is None


def test_event_time_keeps_the_instant_across_daylight_saving(spark):
    df = spark.createDataFrame([(1730615400000,)], "ms BIGINT")
    with sql_conf(spark, spark__sql__session__timeZone="America/New_York"):
        secs = df.select(F.unix_seconds(event_time(F.col("ms")))).first()[0]
    assert secs == 1730615400


def test_enqueue_date_is_the_utc_date_in_any_zone(spark):
    df = spark.createDataFrame([("2026-06-03 23:59:59.999",), ("1969-12-31 23:00:00",)], "s STRING")
    with sql_conf(spark, spark__sql__session__timeZone="UTC"):
        ts = df.select(F.to_timestamp("s").alias("ts")).collect()
    with sql_conf(spark, spark__sql__session__timeZone="Asia/Tokyo"):
        back = spark.createDataFrame(ts, "ts TIMESTAMP")
        dates = [r.d for r in back.select(enqueue_date(F.col("ts")).alias("d")).collect()]
    assert dates == [dt.date(2026, 6, 3), dt.date(1969, 12, 31)]


def test_processed_time_and_record_ids(spark):
    df = spark.range(0, 5000, numPartitions=8)
    out = df.select(processed_time().alias("t"), record_id().alias("u"))
    agg = out.agg(
        F.countDistinct("t").alias("times"),
        F.countDistinct("u").alias("ids"),
        F.min(F.length("u")).alias("len"),
        F.count_if(~F.col("u").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")).alias("bad"),
    ).first()
    assert (agg.times, agg.ids, agg.len, agg.bad) == (1, 5000, 36, 0)
