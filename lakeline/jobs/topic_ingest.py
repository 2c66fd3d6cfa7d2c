"""Topic ingest from configuration: one command feeds a bronze table for every configured topic.

The configuration is a YAML file; ``${NAME}`` is filled from the environment, so keys need not
stand in the file::

    schema: spark_catalog.iot
    root: s3a://landing/iot          # data and checkpoints, one folder per feed
    feeds:
      device: {namespace: ns.example.net, topic: sensors, key_name: reader, key_value: ${DEVICE_KEY}}

A feed may also set ``records_per_batch``, which splits a large backlog into several batches.

Run it with ``spark-submit`` (and Spark's Kafka connector), or::

    python -m lakeline.jobs.topic_ingest --config ingest.yaml

Each run appends what has arrived since the last one and prints what every table holds.  With
``--follow`` the job keeps running and takes in records as they arrive, until it is interrupted or
terminated.
"""

from __future__ import annotations

import argparse
import os
import signal
import string
import threading
from collections.abc import Callable, Mapping
from functools import partial, reduce
from pathlib import Path

import yaml
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.jobs.telemetry import (
    DEVICE_TOPIC,
    WEATHER_TOPIC,
    bronze_table,
    parse_device,
    parse_weather,
    topic_table_stream,
)
from lakeline.session import fresh_schema, work_dir, with_recommended_conf
from lakeline.sources.topic import connection_string, kafka_options, read_topic
from lakeline.streaming.feeds import Feed, FeedGroup

# How the records of each known feed are parsed.
FEEDS = {"device": parse_device, "weather": parse_weather}
FEED_SETTINGS = ("namespace", "topic", "key_name", "key_value")


def load_config(path: str | Path, environment: Mapping[str, str] = os.environ) -> dict:
    """Read and check an ingest configuration; every missing setting is named, no value is shown."""
    raw = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
    missing = [key for key in ("schema", "root", "feeds") if not raw.get(key)]
    feeds = {}
    for feed, settings in (raw.get("feeds") or {}).items():
        if feed not in FEEDS:
            raise ValueError(f"unknown feed {feed!r}, expected one of {sorted(FEEDS)}")
        feeds[feed] = {"records_per_batch": (settings or {}).get("records_per_batch")}
        for key in FEED_SETTINGS:
            template = string.Template(str((settings or {}).get(key) or ""))
            # A variable that is not set leaves its setting missing.
            known = all(environment.get(name) for name in template.get_identifiers())
            feeds[feed][key] = template.safe_substitute(environment) if known else ""
            if not feeds[feed][key]:
                missing.append(f"feeds.{feed}.{key}")
    if missing:
        raise ValueError(f"missing settings: {', '.join(missing)}")
    return {"schema": raw["schema"], "root": str(raw["root"]).rstrip("/"), "feeds": feeds}


def feed_options(settings: Mapping) -> dict[str, str]:
    """Broker options of one feed's settings."""
    connection = connection_string(settings["namespace"], settings["key_name"], settings["key_value"])
    return kafka_options(
        settings["namespace"], settings["topic"], connection, records_per_batch=settings.get("records_per_batch")
    )


def table_summary(feed: str, rows: DataFrame) -> DataFrame:
    """One row on a feed's stored records, also when there are none."""
    return rows.agg(
        F.lit(feed).alias("feed"),
        F.count("*").alias("records"),
        F.count_if(F.col("topic").isNull()).alias("topic_missing"),
        F.count_if(F.col("parsed_records").isNull()).alias("payload_missing"),
        F.min("eh_enqueued_date").alias("first_date"),
        F.max("eh_enqueued_date").alias("last_date"),
    )


def feed_group(spark: SparkSession, streams: Mapping[str, Callable[[], DataFrame]], schema: str, root: str) -> FeedGroup:
    """A group with one feed per topic stream, stored in ``<schema>.<feed>_bronze``.

    A feed keeps its data and its checkpoint under ``<root>/<feed>``, so a later run, also in a
    new process, goes on where the last one ended.  Feeds without a parser of their own are taken
    for device topics.
    """

    def feed(name: str, records: Callable[[], DataFrame]) -> Feed:
        parse = FEEDS.get(name, parse_device)
        return Feed(name, bronze_table(f"{schema}.{name}_bronze", f"{root}/{name}"), lambda: parse(records()))

    return FeedGroup(spark, [feed(name, records) for name, records in streams.items()])


def ingest(spark: SparkSession, streams: Mapping[str, Callable[[], DataFrame]], schema: str, root: str) -> DataFrame:
    """Append all new records of every feed, side by side; summarise the tables.

    Feeds that cannot read their topic are named in an error after the others are done.
    """
    group = feed_group(spark, streams, schema, root)
    group.run_available()
    if failed := [feed.name for feed in group.feeds if feed.failed]:
        raise RuntimeError(f"no records from feeds: {', '.join(failed)}")
    return reduce(DataFrame.unionByName, [table_summary(feed.name, feed.table.read(spark)) for feed in group.feeds])


def configured_topic_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both topics, streamed from their envelope tables, into new bronze tables."""
    streams = {
        "device": lambda: topic_table_stream(spark, tables_dir, DEVICE_TOPIC),
        "weather": lambda: topic_table_stream(spark, tables_dir, WEATHER_TOPIC),
    }
    return ingest(spark, streams, fresh_schema(spark, "ingest"), work_dir(spark, "topic-ingest"))


# A payload is missing if its value is NULL, empty or blank.
TOPIC_INGEST_SQL = """
SELECT feed, count(*) AS records, count(*) FILTER (topic IS NULL) AS topic_missing,
       count(*) FILTER ("value" IS NULL OR regexp_full_match(decode("value"), '\\s*')) AS payload_missing,
       min(CAST(timezone('UTC', "timestamp") AS DATE)) AS first_date,
       max(CAST(timezone('UTC', "timestamp") AS DATE)) AS last_date
FROM (SELECT 'device' AS feed, * FROM sensor_envelope UNION ALL SELECT 'weather', * FROM weather_envelope)
GROUP BY feed
"""


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Append new topic records to their bronze tables")
    parser.add_argument("--config", required=True, help="YAML file with schema, root and feeds")
    parser.add_argument("--follow", action="store_true", help="keep running and take in records as they arrive")
    parser.add_argument("--every", default="1 minute", help="time between batches while following")
    args = parser.parse_args(argv)
    config = load_config(args.config)
    spark = with_recommended_conf(SparkSession.builder.appName("topic-ingest")).getOrCreate()
    streams = {feed: partial(read_topic, spark, feed_options(s)) for feed, s in config["feeds"].items()}
    if not args.follow:
        ingest(spark, streams, config["schema"], config["root"]).show(truncate=False)
        return
    stop = threading.Event()
    for number in (signal.SIGINT, signal.SIGTERM):
        signal.signal(number, lambda *_: stop.set())
    group = feed_group(spark, streams, config["schema"], config["root"])
    group.follow(stop, args.every)
    group.report().show(truncate=False)


if __name__ == "__main__":
    main()
