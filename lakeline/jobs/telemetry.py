"""Telemetry jobs over the device and weather topics.

The envelopes hold Kafka-shaped records (``key, value, topic, partition, offset, timestamp,
timestampType``).  Batch jobs read the envelope tables directly; the streaming jobs read the same
records as a file stream (the offline stand-in for the broker) into bronze streaming tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.payload import (
    DEVICE_PAYLOAD_DDL,
    WEATHER_PAYLOAD_DDL,
    decode_payload,
    enqueue_date,
    event_time,
    flat_struct_columns,
    parse_json,
    payload_schema,
    processed_time,
    record_id,
)
from lakeline.jobs import read_input
from lakeline.operators.dedupe import dedupe_keys, latest_per_key, next_value_per_key
from lakeline.session import fresh_schema, work_dir
from lakeline.sources.topic import read_topic_files
from lakeline.streaming.envelope import parse_envelope
from lakeline.streaming.expectations import BRONZE_EXPECTATIONS, expectation_report
from lakeline.streaming.table import StreamingTable

DEVICE_TOPIC = "sensor_envelope"
WEATHER_TOPIC = "weather_envelope"
ENVELOPE_HEAD = ["topic", "partition", "offset", "timestamp", "timestampType"]
AUDIT_TAIL = [
    "iot_event_timestamp",
    "eh_enqueued_timestamp",
    "eh_enqueued_date",
    "etl_processed_timestamp",
    "etl_rec_uuid",
]


def parse_device(df: DataFrame) -> DataFrame:
    """Device records in the bronze shape; event time from the payload's epoch milliseconds."""
    return parse_envelope(df, DEVICE_PAYLOAD_DDL, event_time_field="timestamp")


def parse_weather(df: DataFrame) -> DataFrame:
    """Weather records in the bronze shape; the payload has no event time, so it is NULL."""
    return parse_envelope(df, WEATHER_PAYLOAD_DDL, event_time_field=None)


def flatten_bronze(df: DataFrame, ddl: str) -> DataFrame:
    """Bronze rows with ``parsed_records`` spread into ``parsed_records_<field>`` columns."""
    fields = flat_struct_columns("parsed_records", payload_schema(ddl), "parsed_records_")
    return df.select(*ENVELOPE_HEAD, *fields, *AUDIT_TAIL)


def parse_device_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every device record parsed, payload flattened."""
    return flatten_bronze(parse_device(read_input(spark, tables_dir, DEVICE_TOPIC)), DEVICE_PAYLOAD_DDL)


def parse_weather_envelope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every weather record parsed, payload flattened."""
    df = parse_weather(read_input(spark, tables_dir, WEATHER_TOPIC))
    return flatten_bronze(df, WEATHER_PAYLOAD_DDL)


def decoded_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Partition, offset and the payload as text."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    return df.select("partition", "offset", decode_payload("value").alias("records"))


def _parsed_fields(spark: SparkSession, tables_dir: str, topic: str, ddl: str) -> DataFrame:
    df = read_input(spark, tables_dir, topic)
    parsed = df.select(
        "partition", "offset", parse_json(decode_payload("value"), ddl).alias("parsed")
    )
    return parsed.select("partition", "offset", *flat_struct_columns("parsed", payload_schema(ddl), "parsed_"))


def _drop_prefix(df: DataFrame, prefix: str, keep: str) -> DataFrame:
    return df.toDF(*[c if c == keep else c[len(prefix):] if c.startswith(prefix) else c for c in df.columns])


def device_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 15 device fields parsed permissively from each payload."""
    df = _parsed_fields(spark, tables_dir, DEVICE_TOPIC, DEVICE_PAYLOAD_DDL)
    return _drop_prefix(df, "parsed_", "parsed_is_null")


def weather_json_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 weather fields parsed permissively, spaces in names made underscores."""
    df = _parsed_fields(spark, tables_dir, WEATHER_TOPIC, WEATHER_PAYLOAD_DDL)
    return _drop_prefix(df, "parsed_", "parsed_is_null")


def device_event_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload's epoch milliseconds and the event time truncated to whole seconds."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    ms = parse_json(decode_payload("value"), DEVICE_PAYLOAD_DDL).getField("timestamp")
    with_ms = df.select("partition", "offset", ms.alias("event_ms"))
    return with_ms.select("*", event_time(F.col("event_ms")).alias("iot_event_timestamp"))


def device_enqueue_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broker's enqueue time and its UTC date."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    return df.select(
        "partition",
        "offset",
        F.col("timestamp").alias("eh_enqueued_timestamp"),
        enqueue_date(F.col("timestamp")).alias("eh_enqueued_date"),
    )


def device_processed_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record stamped with the run's processing time."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    return df.select("partition", "offset", processed_time().alias("etl_processed_timestamp"))


def device_record_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each record given a fresh random UUID."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    return df.select("partition", "offset", record_id().alias("etl_rec_uuid"))


def corrupt_device_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag payloads that are present but did not parse cleanly, keeping their raw text."""
    df = read_input(spark, tables_dir, DEVICE_TOPIC)
    parsed = parse_json(decode_payload("value"), DEVICE_PAYLOAD_DDL, corrupt_field="_corrupt")
    out = df.select("partition", "offset", parsed.alias("p"))
    raw = F.col("p").getField("_corrupt")
    return out.select(
        "partition",
        "offset",
        F.col("p").isNull().alias("parsed_is_null"),
        F.coalesce(raw.isNotNull(), F.lit(False)).alias("corrupt"),
        raw.alias("corrupt_text"),
    )


def weather_latest_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city's most recently enqueued weather records, ties kept; NULL city is one group."""
    bronze = parse_weather(read_input(spark, tables_dir, WEATHER_TOPIC))
    p = F.col("parsed_records")
    df = bronze.select(
        p.getField("City").alias("city"),
        "eh_enqueued_timestamp",
        "partition",
        "offset",
        p.getField("Date").alias("obs_date"),
        p.getField("Temperature").alias("temperature"),
        p.getField("Conditions").alias("conditions"),
    )
    return latest_per_key(df, ["city"], ["eh_enqueued_timestamp"])


def device_latest_reading(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per payload device id, the records with the greatest event time, ties kept.

    Broken payloads all fall in the NULL device group with NULL event times, so that group is
    one large tie kept whole; the aggregate strategy lets its rows spread over many tasks.
    """
    bronze = parse_device(read_input(spark, tables_dir, DEVICE_TOPIC))
    p = F.col("parsed_records")
    df = bronze.select(
        p.getField("device_id").alias("device_id"),
        "iot_event_timestamp",
        "partition",
        "offset",
        p.getField("temp").alias("temp"),
        p.getField("humidity").alias("humidity"),
        p.getField("battery_level").alias("battery_level"),
    )
    return latest_per_key(df, ["device_id"], ["iot_event_timestamp"], strategy="aggregate")


LOW_BATTERY = 2


def device_battery_watch(spark: SparkSession, tables_dir: str, below: int = LOW_BATTERY) -> DataFrame:
    """Devices whose latest readings report a battery level under ``below`` (ties kept)."""
    latest = device_latest_reading(spark, tables_dir)
    return latest.filter(F.col("battery_level") < F.lit(below)).select(
        "device_id", "iot_event_timestamp", "battery_level", "partition", "offset"
    )


def weather_city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city and observation date in ``iot_raw``: readings and the temperature range."""
    stored = iot_raw_stream(spark, tables_dir).read(spark)
    p = F.col("parsed_records")
    return stored.groupBy(p.getField("City").alias("city"), p.getField("Date").alias("obs_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(p.getField("Temperature")).alias("min_temperature"),
        F.max(p.getField("Temperature")).alias("max_temperature"),
    )


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Device records whose enqueue date differs from their event date, with the lag."""
    bronze = parse_device(read_input(spark, tables_dir, DEVICE_TOPIC))
    late = bronze.filter(
        F.col("iot_event_timestamp").isNotNull()
        & (enqueue_date(F.col("iot_event_timestamp")) != F.col("eh_enqueued_date"))
    )
    enq_s = F.unix_micros("eh_enqueued_timestamp")
    enq_s = (enq_s - enq_s % F.lit(1_000_000)) / F.lit(1_000_000)
    lag = enq_s.cast("bigint") - F.unix_seconds("iot_event_timestamp")
    return late.select(
        "partition",
        "offset",
        F.col("parsed_records").getField("device_id").alias("device_id"),
        "iot_event_timestamp",
        "eh_enqueued_timestamp",
        "eh_enqueued_date",
        lag.alias("lag_seconds"),
    )


LAG_ACCURACY = 10_000


def late_arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per enqueue date: late device records, their longest lag, and lag percentiles.

    The percentiles are approximate with a rank error of at most 1/10,000 of the group (a
    mergeable sketch per partition, so no group is gathered in one place); the maximum is exact.
    """
    late = late_arrivals(spark, tables_dir)
    pct = F.percentile_approx("lag_seconds", [0.5, 0.9, 0.99], LAG_ACCURACY)
    out = late.groupBy("eh_enqueued_date").agg(
        F.count(F.lit(1)).alias("late_records"),
        F.max("lag_seconds").alias("max_lag_seconds"),
        pct.alias("p"),
    )
    return out.select(
        "eh_enqueued_date",
        "late_records",
        "max_lag_seconds",
        F.col("p")[0].alias("p50_lag_seconds"),
        F.col("p")[1].alias("p90_lag_seconds"),
        F.col("p")[2].alias("p99_lag_seconds"),
    )


def redelivery_dedupe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One record per (partition, offset); redelivered copies are identical, so any will do."""
    return dedupe_keys(read_input(spark, tables_dir, DEVICE_TOPIC), ["partition", "offset"])


def device_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch count of the two bronze expectations over every device record."""
    bronze = parse_device(read_input(spark, tables_dir, DEVICE_TOPIC))
    return expectation_report(bronze, BRONZE_EXPECTATIONS)


# --- streaming ---------------------------------------------------------------------------

BRONZE_PROPERTIES = {"quality": "bronze", "pipelines.reset.allowed": "false"}


def bronze_table(name: str, root: str) -> StreamingTable:
    """A reset-protected bronze table partitioned by enqueue date, with both expectations."""
    return StreamingTable(
        name=name,
        root=root,
        comment="Raw IOT Events",
        properties=dict(BRONZE_PROPERTIES),
        partition_cols=["eh_enqueued_date"],
        expectations=BRONZE_EXPECTATIONS,
    )


def topic_stream(spark: SparkSession, path: str, pattern: str | None) -> DataFrame:
    """The topic's records as a stream from the earliest file."""
    return read_topic_files(spark, path, pattern)


def topic_table_stream(spark: SparkSession, tables_dir: str, topic: str) -> DataFrame:
    """Stream the records of input table ``<tables_dir>/<topic>.parquet``.

    The table may be one Parquet file (streamed from its folder with a file-name filter) or a
    folder of part files (streamed as that folder); the batch reader's file listing tells which.
    """
    base = tables_dir.rstrip("/")
    table = f"{base}/{topic}.parquet"
    files = spark.read.parquet(table).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{topic}.parquet"):
        return topic_stream(spark, base, f"{topic}.parquet")
    return topic_stream(spark, table, None)


def run_bronze_stream(table: StreamingTable, records: DataFrame, parse) -> StreamingTable:
    """Parse the record stream and append it to ``table`` (everything available now)."""
    table.run(parse(records))
    return table


def _new_bronze(spark: SparkSession, table: str) -> StreamingTable:
    ns = fresh_schema(spark, "iot")
    return bronze_table(f"{ns}.{table}", work_dir(spark, f"stream-{table}"))


def iot_raw_stream(spark: SparkSession, tables_dir: str) -> StreamingTable:
    """Stream every weather record into a new ``iot_raw`` table and return the table."""
    table = _new_bronze(spark, "iot_raw")
    records = topic_table_stream(spark, tables_dir, WEATHER_TOPIC)
    return run_bronze_stream(table, records, parse_weather)


def device_raw_stream(spark: SparkSession, tables_dir: str) -> StreamingTable:
    """Stream every device record into a new ``device_raw`` table and return the table."""
    table = _new_bronze(spark, "device_raw")
    records = topic_table_stream(spark, tables_dir, DEVICE_TOPIC)
    return run_bronze_stream(table, records, parse_device)


def iot_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of ``iot_raw`` after the weather topic is consumed, payload flattened."""
    table = iot_raw_stream(spark, tables_dir)
    return flatten_bronze(table.read(spark), WEATHER_PAYLOAD_DDL)


def iot_raw_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule pass/fail counts observed while streaming the weather topic."""
    return iot_raw_stream(spark, tables_dir).expectation_report(spark)


def device_raw_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final content of the device bronze table after the device topic is consumed."""
    table = device_raw_stream(spark, tables_dir)
    return flatten_bronze(table.read(spark), DEVICE_PAYLOAD_DDL)


def device_stream_expectations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-rule pass/fail counts observed while streaming the device topic."""
    return device_raw_stream(spark, tables_dir).expectation_report(spark)


MICROS_PER_HOUR = 3_600_000_000


def rows_by_hour(table: StreamingTable, spark: SparkSession, start=None, end=None) -> DataFrame:
    """Stored rows per UTC enqueue hour and topic partition.

    ``start`` / ``end`` (dates, inclusive) filter on the partition column, so only those date
    folders are read.
    """
    df = table.read(spark)
    if start is not None:
        df = df.filter(F.col("eh_enqueued_date") >= F.lit(start))
    if end is not None:
        df = df.filter(F.col("eh_enqueued_date") <= F.lit(end))
    micros = F.unix_micros("eh_enqueued_timestamp")
    hour = F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
    return df.groupBy(hour.alias("enqueue_hour"), "partition").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def iot_raw_rows_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the weather topic into ``iot_raw`` and count its rows per enqueue hour and
    topic partition."""
    return rows_by_hour(iot_raw_stream(spark, tables_dir), spark)


def rows_per_enqueue_date(df: DataFrame) -> DataFrame:
    """Stored rows per ``eh_enqueued_date``."""
    return df.groupBy("eh_enqueued_date").agg(F.count(F.lit(1)).alias("row_count"))


def iot_raw_full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the weather topic, request a full refresh, run again; rows per enqueue date."""
    table = iot_raw_stream(spark, tables_dir)
    table.full_refresh(spark)
    records = topic_table_stream(spark, tables_dir, WEATHER_TOPIC)
    run_bronze_stream(table, records, parse_weather)
    return rows_per_enqueue_date(table.read(spark))


def topic_stream_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic read as a stream from the earliest record, stored unchanged."""
    out = work_dir(spark, "topic-scan")
    records = topic_table_stream(spark, tables_dir, DEVICE_TOPIC)
    query = (
        records.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.parquet(f"{out}/data")


def device_stream_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The device topic streamed through the bronze parse, as the ingest view shows it."""
    out = work_dir(spark, "device-view")
    stream = parse_device(topic_table_stream(spark, tables_dir, DEVICE_TOPIC))
    query = (
        stream.writeStream.format("parquet")
        .option("path", f"{out}/data")
        .option("checkpointLocation", f"{out}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return flatten_bronze(spark.read.parquet(f"{out}/data").select(*stream.columns), DEVICE_PAYLOAD_DDL)


ROWS_PER_WEATHER_DATE_SQL = """
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS eh_enqueued_date,
       CAST(count(*) AS BIGINT) AS row_count
FROM weather_envelope GROUP BY 1
"""

DECODED_PAYLOADS_SQL = 'SELECT "partition", "offset", decode(value) AS records FROM sensor_envelope'

ENQUEUE_TIMES_SQL = """
SELECT "partition", "offset", "timestamp" AS eh_enqueued_timestamp,
       CAST(timezone('UTC', "timestamp") AS DATE) AS eh_enqueued_date
FROM sensor_envelope
"""

REDELIVERY_DEDUPE_SQL = "SELECT DISTINCT * FROM sensor_envelope"

DEVICE_RECORDS_SQL = "SELECT * FROM sensor_envelope"


def topic_daily_quality(
    records: DataFrame, ddl: str, event_field: str | None, group_field: str | None = None
) -> DataFrame:
    """Ingest health of one topic per enqueue date.

    Records received, distinct records and redelivered copies, payloads that are missing
    (NULL or blank) or corrupt, late records (event date differs from enqueue date; only with an
    event-time field), parsed records whose ``group_field`` is NULL, and records without a
    topic.  One aggregate pass keyed by date; the distinct count only moves record keys.
    """
    parsed = parse_json(decode_payload("value"), ddl, corrupt_field="_corrupt")
    enq = enqueue_date(F.col("timestamp"))
    if event_field is None:
        late = F.lit(False)
    else:
        event = event_time(parsed.getField(event_field))
        late = event.isNotNull() & (enqueue_date(event) != enq)
    ungrouped = F.lit(False) if group_field is None else (
        parsed.isNotNull() & parsed.getField(group_field).isNull()
    )
    rows = records.select(
        enq.alias("eh_enqueued_date"),
        "partition",
        "offset",
        F.col("topic").isNull().alias("no_topic"),
        parsed.isNull().alias("missing"),
        F.coalesce(parsed.getField("_corrupt").isNotNull(), F.lit(False)).alias("corrupt"),
        late.alias("late"),
        ungrouped.alias("ungrouped"),
    )
    out = rows.groupBy("eh_enqueued_date").agg(
        F.count(F.lit(1)).alias("records"),
        F.countDistinct("partition", "offset").alias("distinct_records"),
        F.count_if("missing").alias("missing_payloads"),
        F.count_if("corrupt").alias("corrupt_payloads"),
        F.count_if("late").alias("late_records"),
        F.count_if("no_topic").alias("missing_topic"),
        F.count_if("ungrouped").alias("missing_group"),
    )
    out = out.withColumn("redelivered", F.col("records") - F.col("distinct_records"))
    return out if group_field else out.drop("missing_group")


def device_daily_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest health of the device topic per enqueue date."""
    return topic_daily_quality(read_input(spark, tables_dir, DEVICE_TOPIC), DEVICE_PAYLOAD_DDL, "timestamp")


def weather_daily_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest health of the weather topic per enqueue date, with parsed records lacking a City
    (``missing_group``); the payload has no event time, so ``late_records`` is 0."""
    return topic_daily_quality(read_input(spark, tables_dir, WEATHER_TOPIC), WEATHER_PAYLOAD_DDL, None, "City")

WEATHER_ROWS_BY_HOUR_SQL = """
SELECT to_timestamp((epoch_us("timestamp") - epoch_us("timestamp") % 3600000000) // 1000000)
         AS enqueue_hour,
       "partition", count(*) AS row_count
FROM weather_envelope GROUP BY 1, 2
"""


GAP_SECONDS = 3600


def device_reading_gaps(spark: SparkSession, tables_dir: str, longer_than: int = GAP_SECONDS) -> DataFrame:
    """Per device, silences between consecutive distinct event times longer than
    ``longer_than`` seconds: ``gap_start``, ``gap_end`` and ``gap_seconds``.

    The successor search is bucketed by event day, so a chatty device is never ordered whole in
    one task.  Records without an event time or device id are left out.
    """
    bronze = parse_device(read_input(spark, tables_dir, DEVICE_TOPIC))
    events = bronze.select(
        F.col("parsed_records").getField("device_id").alias("device_id"), "iot_event_timestamp"
    ).filter(F.col("device_id").isNotNull() & F.col("iot_event_timestamp").isNotNull())
    day = enqueue_date(F.col("iot_event_timestamp"))
    nxt = next_value_per_key(events, "device_id", "iot_event_timestamp", day, "gap_end")
    gaps = nxt.select(
        "device_id",
        F.col("iot_event_timestamp").alias("gap_start"),
        "gap_end",
        (F.unix_seconds("gap_end") - F.unix_seconds("iot_event_timestamp")).alias("gap_seconds"),
    )
    return gaps.filter(F.col("gap_seconds") > F.lit(longer_than))


def device_uptime_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC event date, the hours with at least one reading and the readings.

    A record that the topic delivered again is one reading.
    """
    bronze = parse_device(read_input(spark, tables_dir, DEVICE_TOPIC))
    ts = F.col("iot_event_timestamp")
    micros = F.unix_micros(ts)
    hour = (micros - F.pmod(micros, F.lit(MICROS_PER_HOUR))) / F.lit(MICROS_PER_HOUR)
    events = bronze.select(
        F.col("parsed_records").getField("device_id").alias("device_id"),
        enqueue_date(ts).alias("event_date"),
        hour.cast("bigint").alias("hour"),
        "partition",
        "offset",
    ).filter(F.col("event_date").isNotNull())
    return events.groupBy("device_id", "event_date").agg(
        F.countDistinct("hour").alias("hours_with_readings"),
        F.countDistinct("partition", "offset").alias("readings"),
    )
