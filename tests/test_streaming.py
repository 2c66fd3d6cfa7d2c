from pyspark.sql import functions as F

from lakeline.jobs import telemetry
from lakeline.session import fresh_schema, work_dir
from lakeline.streaming.table import describe

DETERMINISTIC = [
    c for c in telemetry.ENVELOPE_HEAD + ["parsed_records", "iot_event_timestamp", "eh_enqueued_timestamp", "eh_enqueued_date"]
]


def _landing(spark, sf, cut):
    landing = work_dir(spark, "landing")
    records = spark.read.parquet(f"{sf}/{telemetry.DEVICE_TOPIC}.parquet")
    ts = F.lit(cut).cast("timestamp")
    records.filter(F.col("timestamp") < ts).write.parquet(f"{landing}/a1")
    return landing, records.filter(F.col("timestamp") >= ts)


def test_stream_equals_batch_and_restart_adds_nothing(spark, sf_small):
    landing, rest = _landing(spark, sf_small, "2026-06-16 00:00:00+00:00")
    table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.device_raw", work_dir(spark, "tbl"))
    stream = lambda: telemetry.parse_device(telemetry.topic_stream(spark, f"{landing}/*", None))
    table.run(stream())
    first = table.read(spark).count()
    table.run(stream())
    assert table.read(spark).count() == first
    rest.write.parquet(f"{landing}/a2")
    table.run(stream())
    stored = table.read(spark)
    batch = telemetry.parse_device(spark.read.parquet(f"{sf_small}/{telemetry.DEVICE_TOPIC}.parquet"))
    assert stored.columns == batch.columns
    assert stored.select(DETERMINISTIC).exceptAll(batch.select(DETERMINISTIC)).count() == 0
    assert batch.select(DETERMINISTIC).exceptAll(stored.select(DETERMINISTIC)).count() == 0
    assert stored.select("etl_rec_uuid").distinct().count() == stored.count()
    report = {r.rule: (r.passed, r.failed) for r in table.expectation_report(spark).collect()}
    from lakeline.streaming.expectations import BRONZE_EXPECTATIONS, expectation_report

    expected = {r.rule: (r.passed, r.failed) for r in expectation_report(batch, BRONZE_EXPECTATIONS).collect()}
    assert report == expected


def test_table_metadata_and_protected_refresh(spark, sf_small):
    table = telemetry.iot_raw_stream(spark, sf_small)
    info = describe(spark, table.name)
    assert info["comment"] == "Raw IOT Events"
    assert info["properties"]["quality"] == "bronze"
    assert info["properties"]["pipelines.reset.allowed"] == "false"
    assert info["partition_cols"] == ["eh_enqueued_date"]
    before = table.read(spark).count()
    assert table.full_refresh(spark) is False
    table.run(telemetry.parse_weather(telemetry.topic_stream(spark, sf_small, "weather_envelope.parquet")))
    assert table.read(spark).count() == before
    # late records sit under their enqueue date
    paths = table.read(spark).select(F.input_file_name().alias("f"), "eh_enqueued_date").collect()
    assert all(f"eh_enqueued_date={r.eh_enqueued_date}" in r.f for r in paths)


def test_allowed_refresh_resets_table_and_checkpoint_together(spark, sf_small):
    table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.w", work_dir(spark, "tbl"))
    table.properties["pipelines.reset.allowed"] = "true"
    stream = lambda: telemetry.parse_weather(telemetry.topic_stream(spark, sf_small, "weather_envelope.parquet"))
    table.run(stream())
    n = table.read(spark).count()
    old_checkpoint = table.checkpoint
    assert table.full_refresh(spark) is True
    assert table.checkpoint != old_checkpoint
    table.run(stream())
    assert table.read(spark).count() == n
    assert spark.read.table(table.name).count() == n
    assert describe(spark, table.name)["partition_cols"] == ["eh_enqueued_date"]


def test_counts_summed_over_many_batches(spark, sf_small):
    from lakeline.sources.topic import read_topic_files
    from lakeline.streaming.expectations import BRONZE_EXPECTATIONS, expectation_report

    landing = work_dir(spark, "landing")
    records = spark.read.parquet(f"{sf_small}/{telemetry.DEVICE_TOPIC}.parquet")
    records.repartition(5).write.parquet(f"{landing}/a1")
    table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.d", work_dir(spark, "tbl"))
    batches = table.run(
        telemetry.parse_device(read_topic_files(spark, f"{landing}/*", max_files_per_trigger=1))
    )
    assert batches == 5
    got = {r.rule: (r.passed, r.failed) for r in table.expectation_report(spark).collect()}
    expected = expectation_report(telemetry.parse_device(records), BRONZE_EXPECTATIONS)
    assert got == {r.rule: (r.passed, r.failed) for r in expected.collect()}


def test_console_view_shows_batches(spark, sf_small):
    from lakeline.sources.topic import show_stream

    query = show_stream(telemetry.parse_device(telemetry.topic_stream(spark, sf_small, "sensor_envelope.parquet")), rows=2)
    try:
        query.processAllAvailable()
        assert query.lastProgress["numInputRows"] > 0
    finally:
        query.stop()


def test_date_bounds_prune_partitions(spark, sf_small):
    import datetime as dt

    table = telemetry.iot_raw_stream(spark, sf_small)
    day = dt.date(2026, 6, 10)
    bounded = telemetry.rows_by_hour(table, spark, day, day)
    from tests.test_plans import _plan

    plan = _plan(bounded)
    assert "PartitionFilters: [isnotnull(eh_enqueued_date" in plan
    total = bounded.agg(F.sum("row_count")).first()[0] or 0
    expected = table.read(spark).filter(F.col("eh_enqueued_date") == F.lit(day)).count()
    assert total == expected


def test_continuous_mode_counts_each_batch_once(spark, sf_small):
    from lakeline.streaming.expectations import BRONZE_EXPECTATIONS, expectation_report

    table = telemetry.bronze_table(f"{fresh_schema(spark, 't')}.c", work_dir(spark, "tbl"))
    stream = telemetry.parse_weather(telemetry.topic_table_stream(spark, sf_small, telemetry.WEATHER_TOPIC))
    query = table.start(stream, "1 second")
    try:
        query.processAllAvailable()
        table.refresh_partitions(spark)
        table.refresh_partitions(spark)
    finally:
        query.stop()
    batch = telemetry.parse_weather(spark.read.parquet(f"{sf_small}/{telemetry.WEATHER_TOPIC}.parquet"))
    expected = {r.rule: (r.passed, r.failed) for r in expectation_report(batch, BRONZE_EXPECTATIONS).collect()}
    assert {r.rule: (r.passed, r.failed) for r in table.expectation_report(spark).collect()} == expected
    assert table.read(spark).count() == batch.count()
