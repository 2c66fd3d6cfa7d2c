"""When devices are active: sessions, silences with alerts, and active devices of any date range.

All three follow the table of clean readings as a stream and keep small results instead of reading
the raw topic again: spans of time in which a device never paused, and one summary per day.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lakeline.functions.payload import enqueue_date
from lakeline.jobs.payload_sql import DEVICE_READINGS_SQL
from lakeline.jobs.readings import load_readings
from lakeline.jobs.telemetry import DEVICE_TOPIC, MICROS_PER_HOUR, topic_table_stream
from lakeline.session import fresh_schema, work_dir
from lakeline.sinks.tables import write_table
from lakeline.streaming.running import RunningTable

SESSION_PAUSE_HOURS = 1
SILENCE_HOURS = 24
# Sketches of 2**14 bytes count devices with a standard error of 0.8%.
SKETCH_BITS = 14
RANGES = (1, 7, 28)


def follow_table(spark: SparkSession, table: str, checkpoint: str, take: Callable[[DataFrame, int], None]) -> None:
    """Hand all rows added to ``table`` since the last call to ``take``, with their batch number."""
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    added = spark.readStream.schema(spark.read.table(table).schema).parquet(location)
    query = added.writeStream.foreachBatch(take).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


# --- Spans without a pause -----------------------------------------------------------------------


def short_spans(readings: DataFrame, at: str, pause_hours: int) -> DataFrame:
    """Readings as spans ``(device_id, started_at, ended_at, readings)`` that hold no pause.

    Time is cut into pieces as long as the pause, so readings of one piece always belong together.
    They are counted before the shuffle, and a device that sends most readings is no burden.
    """
    micros = F.unix_micros(at)
    piece = micros - F.pmod(micros, F.lit(pause_hours * MICROS_PER_HOUR))
    return (
        readings.groupBy("device_id", piece.alias("piece"))
        .agg(F.min(at).alias("started_at"), F.max(at).alias("ended_at"), F.count("*").alias("readings"))
        .drop("piece")
    )


def joined_spans(spans: DataFrame, pause_hours: int) -> DataFrame:
    """Join the spans of a device that lie no more than the pause apart."""
    in_order = Window.partitionBy("device_id").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("started_at") - F.unix_micros("before")
    opens = F.when(pause <= pause_hours * MICROS_PER_HOUR, 0).otherwise(1)
    return (
        spans.withColumn("before", before)
        .withColumn("span", F.sum(opens).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("device_id", "span")
        .agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("readings").alias("readings"))
        .drop("span")
    )


def spans_table(name: str, pause_hours: int) -> RunningTable:
    """Spans without a pause, kept up to date by a stream; late readings join what they connect."""
    return RunningTable(name, lambda spans: joined_spans(spans, pause_hours))


def silences(spans: DataFrame, hours: int = SILENCE_HOURS) -> DataFrame:
    """Times longer than ``hours`` in which a device sent nothing, from its spans.

    ``back_at`` is NULL while a silence lasts.  The present is the last time any device was heard.
    """
    limit = hours * MICROS_PER_HOUR
    present = spans.agg(F.max(F.unix_micros("ended_at"))).first()[0]
    last_seen = F.unix_micros("ended_at")
    back_at = F.lead("started_at").over(Window.partitionBy("device_id").orderBy("started_at"))
    return (
        spans.select("device_id", F.col("ended_at").alias("last_seen"), F.timestamp_micros(last_seen + limit).alias("alert_at"), back_at.alias("back_at"))
        .where(F.col("back_at").isNotNull() | (F.unix_micros("alert_at") < F.lit(present)))
    )


def raise_alerts(spans: DataFrame, alerts: str, hours: int = SILENCE_HOURS) -> None:
    """Add the silences that last now to table ``alerts``, each only once.

    An alert stays even if readings that arrive late show that the device was not silent.
    """
    lasting = silences(spans, hours).where("back_at IS NULL").drop("back_at")
    if spans.sparkSession.catalog.tableExists(alerts):
        spans.sparkSession.catalog.refreshTable(alerts)
        lasting = lasting.join(spans.sparkSession.read.table(alerts), ["device_id", "last_seen"], "left_anti")
    write_table(lasting, alerts, mode="append")


def watch_silences(spark: SparkSession, clean: str, heard: RunningTable, alerts: str, checkpoint: str) -> None:
    """Take the new readings of table ``clean`` into ``heard`` and alert for devices silent since."""

    def take(batch: DataFrame, number: int) -> None:
        heard.add(short_spans(batch, "enqueued_at", SILENCE_HOURS), number)
        raise_alerts(heard.read(batch.sparkSession), alerts)

    follow_table(spark, clean, checkpoint, take)


def _loaded_readings(spark: SparkSession, tables_dir: str) -> str:
    """A new schema whose table ``readings`` holds the clean readings of the device topic."""
    schema = fresh_schema(spark, "iot")
    records = topic_table_stream(spark, tables_dir, DEVICE_TOPIC)
    load_readings(records, f"{schema}.readings", f"{schema}.unusable_records", work_dir(spark, "readings"))
    return schema


def device_silence_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every silence of more than a day, by the time readings reached the topic."""
    schema = _loaded_readings(spark, tables_dir)
    heard = spans_table(f"{schema}.heard", SILENCE_HOURS)
    watch_silences(spark, f"{schema}.readings", heard, f"{schema}.silence_alerts", work_dir(spark, "silences"))
    return silences(heard.read(spark))


def device_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each device's readings in sessions that end when it measures nothing for over an hour."""
    schema = _loaded_readings(spark, tables_dir)
    sessions = spans_table(f"{schema}.sessions", SESSION_PAUSE_HOURS)
    follow_table(
        spark, f"{schema}.readings", work_dir(spark, "sessions"),
        lambda batch, number: sessions.add(short_spans(batch, "event_time", SESSION_PAUSE_HOURS), number),
    )
    return sessions.read(spark)


# --- Active devices ------------------------------------------------------------------------------


def daily_summaries(readings: DataFrame) -> DataFrame:
    """Per UTC day of event time: the number of readings and a sketch of the devices, which takes
    at most 16 kB however many devices there are."""
    return readings.groupBy(enqueue_date(F.col("event_time")).alias("day")).agg(
        F.count("*").alias("readings"), F.hll_sketch_agg("device_id", SKETCH_BITS).alias("devices")
    )


def joined_summaries(summaries: DataFrame) -> DataFrame:
    """One summary per day from those of several loads."""
    return summaries.groupBy("day").agg(F.sum("readings").alias("readings"), F.hll_union_agg("devices").alias("devices"))


def active_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row with ``active``: about how many devices sent readings from ``first`` to ``last``."""
    days = summaries.where(F.col("day").between(F.lit(first), F.lit(last)))
    return days.agg(F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("devices")), F.lit(0)).alias("active"))


def active_by_day(summaries: DataFrame, ranges: tuple[int, ...] = RANGES) -> DataFrame:
    """Per day with readings: about how many devices were active in the last 1, 7 and 28 days."""
    later = F.explode(F.sequence(F.lit(0), F.lit(max(ranges) - 1))).alias("later")
    counted = summaries.select("day", "readings", "devices", later)
    own_day = F.col("later") == 0
    active = [
        F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("later") < days, F.col("devices")))).alias(f"active_{days}d")
        for days in ranges
    ]
    return (
        counted.groupBy(F.date_add("day", F.col("later")).alias("day"))
        .agg(F.sum(F.when(own_day, F.col("readings"))).alias("readings"), *active)
        .where("readings IS NOT NULL")
    )


def active_devices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active devices per day, week and four weeks, from stored daily summaries."""
    schema = _loaded_readings(spark, tables_dir)
    summaries = RunningTable(f"{schema}.daily_devices", joined_summaries)
    follow_table(
        spark, f"{schema}.readings", work_dir(spark, "daily-devices"),
        lambda batch, number: summaries.add(daily_summaries(batch), number),
    )
    return active_by_day(summaries.read(spark))


DEVICE_SILENCES_SQL = f"""
WITH heard AS (
    SELECT device_id, enqueued_at AS last_seen, max(enqueued_at) OVER () AS present,
           lead(enqueued_at) OVER (PARTITION BY device_id ORDER BY enqueued_at) AS back_at
    FROM ({DEVICE_READINGS_SQL})
)
SELECT device_id, last_seen, last_seen + INTERVAL {SILENCE_HOURS} HOUR AS alert_at, back_at
FROM heard WHERE coalesce(back_at, present) > last_seen + INTERVAL {SILENCE_HOURS} HOUR
"""

DEVICE_SESSIONS_SQL = f"""
WITH measured AS (
    SELECT device_id, event_time, lag(event_time) OVER (PARTITION BY device_id ORDER BY event_time) AS before
    FROM ({DEVICE_READINGS_SQL})
), numbered AS (
    SELECT device_id, event_time, count(*) FILTER (before IS NULL OR event_time > before + INTERVAL {SESSION_PAUSE_HOURS} HOUR)
           OVER (PARTITION BY device_id ORDER BY event_time) AS session
    FROM measured
)
SELECT device_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS readings
FROM numbered GROUP BY device_id, session
"""

# Exact counts, which the sketches come close to.
ACTIVE_DEVICES_SQL = f"""
WITH readings AS (SELECT device_id, CAST(event_time AS DATE) AS day FROM ({DEVICE_READINGS_SQL})),
days AS (SELECT day, count(*) AS readings FROM readings GROUP BY day),
seen AS (SELECT DISTINCT device_id, day FROM readings)
SELECT days.day, any_value(days.readings) AS readings, {", ".join(
    f"count(DISTINCT device_id) FILTER (seen.day > days.day - {n}) AS active_{n}d" for n in RANGES
)}
FROM days JOIN seen ON seen.day BETWEEN days.day - {max(RANGES) - 1} AND days.day GROUP BY days.day
"""
