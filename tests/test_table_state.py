"""What a streaming table, a payload and a file listing must survive; all rows are made up."""

import json

from pyspark.sql import functions as F

from lakeline.functions.payload import event_time, parse_json
from lakeline.jobs import telemetry
from lakeline.session import fresh_schema, work_dir
from lakeline.streaming.table import StreamingTable


def weather(spark, folder):
    return telemetry.parse_weather(telemetry.topic_stream(spark, folder, "weather_envelope.parquet"))


def test_another_process_respects_protection_and_continues(spark, sf_small):
    name, root = f"{fresh_schema(spark, 't')}.w", work_dir(spark, "tbl")
    first = telemetry.bronze_table(name, root)
    first.run(weather(spark, sf_small))
    rows = first.read(spark).count()
    assert StreamingTable(name, root).full_refresh(spark) is False
    assert spark.read.table(name).count() == rows
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('pipelines.reset.allowed' = 'true')")
    assert StreamingTable(name, root).full_refresh(spark) is True
    later = StreamingTable(name, root)
    later.run(weather(spark, sf_small))
    assert later.generation == 2 and later.read(spark).count() == spark.read.table(name).count() == rows


def test_counts_cover_more_batches_than_the_session_keeps(spark, sf_small):
    from lakeline.sources.topic import read_topic_files

    landing = work_dir(spark, "landing")
    records = spark.read.parquet(f"{sf_small}/{telemetry.DEVICE_TOPIC}.parquet")
    records.repartition(6).write.parquet(f"{landing}/a")
    spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", "2")
    try:
        table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.d", work_dir(spark, "tbl"))
        assert table.run(telemetry.parse_device(read_topic_files(spark, f"{landing}/*", max_files_per_trigger=1))) == 6
    finally:
        spark.conf.unset("spark.sql.streaming.numRecentProgressUpdates")
    assert {r.passed + r.failed for r in table.expectation_report(spark).collect()} == {records.count()}


def test_report_of_a_table_that_has_received_nothing(spark, sf_small):
    table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.e", work_dir(spark, "tbl"))
    table.create(spark, weather(spark, sf_small).schema)
    assert {(r.passed, r.failed) for r in table.expectation_report(spark).collect()} == {(0, 0)}


def test_instants_outside_timestamp_are_null(spark):
    values = [1_780_000_000_000_000_000, -(1 << 63), 253_402_300_800_000, 1999, None]
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    assert [r[0] for r in df.select(F.unix_seconds(event_time(F.col("ms")))).collect()] == [None, None, None, 1, None]


def test_text_after_an_object_is_corrupt(spark):
    texts = ['{"a":1} more', '{"a":1}{"a":2}', '{"a":1},', '{"a":1},{"a":2}', ' {"a":1} ', '{"a":"x","b":2}', "", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    rows = df.select(parse_json("t", "a int, b int").alias("p"), parse_json("t", "a int, b int", "bad").alias("q")).collect()
    assert [r.p and tuple(r.p) for r in rows] == [(None, None)] * 4 + [(1, None), (None, 2), None, None]
    assert [r.q and r.q.bad for r in rows] == [*texts[:4], None, texts[5], None, None]
