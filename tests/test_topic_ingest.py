import threading
import time
from functools import partial
from pathlib import Path

import pytest

from lakeline.jobs import topic_ingest
from lakeline.jobs.telemetry import bronze_table, parse_device
from lakeline.session import fresh_schema, work_dir
from lakeline.sources.topic import KAFKA_RECORD_SCHEMA, read_topic_files
from tests.sql_check import assert_same

# Made-up settings for the test.
CONFIG = """
schema: spark_catalog.iot
root: /landing/iot/
feeds:
  device: {namespace: ns.example.net, topic: sensors, key_name: reader, key_value: "${DEVICE_KEY}"}
"""


def test_summary_matches_sql(spark, sf_mid):
    assert_same(topic_ingest.configured_topic_ingest(spark, sf_mid), topic_ingest.TOPIC_INGEST_SQL, sf_mid)


def test_runs_add_only_new_records(spark, tmp_path):
    schema, root = fresh_schema(spark, "ingest"), work_dir(spark, "ingest")
    folder = str(tmp_path / "topic")

    def run():
        streams = {"weather": lambda: read_topic_files(spark, folder)}
        return topic_ingest.ingest(spark, streams, schema, root).first()

    spark.createDataFrame([], KAFKA_RECORD_SCHEMA).write.parquet(folder)
    empty = run()
    assert (empty.feed, empty.records, empty.first_date) == ("weather", 0, None)
    value = bytearray(b" ")
    for batch in (1, 2):
        rows = spark.createDataFrame([(None, value, None, 0, batch, None, 0)], KAFKA_RECORD_SCHEMA)
        rows.write.mode("append").parquet(folder)
        for _ in range(2):
            got = run()
            assert (got.records, got.topic_missing, got.payload_missing) == (batch, batch, batch)


def test_configuration_names_missing_settings_and_hides_the_key(tmp_path):
    path = tmp_path / "ingest.yaml"
    path.write_text(CONFIG)
    with pytest.raises(ValueError, match="feeds.device.key_value"):
        topic_ingest.load_config(path, {})
    config = topic_ingest.load_config(path, {"DEVICE_KEY": "made-up"})
    options = topic_ingest.feed_options(config["feeds"]["device"])
    assert options["kafka.bootstrap.servers"] == "ns.example.net:9093" and options["subscribe"] == "sensors"
    assert "maxOffsetsPerTrigger" not in options
    path.write_text(CONFIG.replace("topic: sensors", "topic: sensors, records_per_batch: 500000"))
    limited = topic_ingest.load_config(path, {"DEVICE_KEY": "made-up"})["feeds"]["device"]
    assert topic_ingest.feed_options(limited)["maxOffsetsPerTrigger"] == "500000"
    path.write_text(CONFIG.replace("topic: sensors, ", ""))
    with pytest.raises(ValueError, match="feeds.device.topic") as error:
        topic_ingest.load_config(path, {"DEVICE_KEY": "made-up"})
    assert "made-up" not in str(error.value)


def records(spark, folder, topics):
    """One made-up device record for each given topic name."""
    rows = [(None, bytearray(b"{}" if t else b"\n"), t, 0, i, None, 0) for i, t in enumerate(topics)]
    spark.createDataFrame(rows, KAFKA_RECORD_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def counts(group):
    return {(r.feed, r.rule): (r.status, r.passed, r.failed) for r in group.report().collect()}


def test_feeds_follow_their_topics_and_a_failing_one_stops_no_other(spark, tmp_path):
    schema, root = fresh_schema(spark, "feeds"), work_dir(spark, "feeds")
    folders = {feed: str(tmp_path / feed) for feed in ("device", "late")}
    records(spark, folders["device"], ["t", "t", None])
    streams = {feed: partial(read_topic_files, spark, folder) for feed, folder in folders.items()}
    group = topic_ingest.feed_group(spark, streams, schema, root)
    group.start("1 second")
    group.catch_up()
    assert counts(group) == {
        ("device", "valid_topic"): ("ok", 2, 1), ("device", "valid records"): ("ok", 2, 1),
        ("late", "valid_topic"): ("error", None, None), ("late", "valid records"): ("error", None, None),
    }
    records(spark, folders["device"], ["t"])
    records(spark, folders["late"], [None])
    group.start("1 second")  # the topic exists now
    group.catch_up()
    group.stop()
    assert counts(group)["device", "valid_topic"] == ("ok", 3, 1) and counts(group)["late", "valid_topic"] == ("ok", 0, 1)
    # A new process goes on where this one ended.
    records(spark, folders["device"], [None, "t"])
    again, stop = topic_ingest.feed_group(spark, streams, schema, root), threading.Event()
    thread = threading.Thread(target=again.follow, args=(stop, "1 second", 0.5))
    thread.start()
    while again.feeds[0].query is None:
        time.sleep(0.1)
    again.catch_up()
    stop.set()
    thread.join()
    assert counts(again)["device", "valid_topic"] == ("ok", 4, 2)
    assert sum(counts(again)["device", "valid records"][1:]) == again.feeds[0].table.read(spark).count() == 6


def test_counts_survive_a_crash_between_batches(spark, tmp_path):
    """The progress of the counting is lost after its totals are kept, so its batch comes again."""
    folder, table = str(tmp_path / "topic"), bronze_table(f"{fresh_schema(spark, 'feeds')}.d", work_dir(spark, "feeds"))
    for topics in (["t", None], ["t"]):
        records(spark, folder, topics)
        table.run(parse_device(read_topic_files(spark, folder)))
        assert table.count_new_rows(spark)["valid_topic"] == ((1, 1) if None in topics else (2, 1))
        for commit in Path(table.root).glob("g1/counts-*/commits/*"):
            if commit.name.lstrip(".").split(".")[0] == str(len(topics) % 2):
                commit.unlink()
        assert table.count_new_rows(spark)["valid_topic"] == ((1, 1) if None in topics else (2, 1))


def test_one_failing_feed_is_named_after_the_others_are_stored(spark, tmp_path):
    records(spark, str(tmp_path / "device"), ["t"])
    streams = {feed: partial(read_topic_files, spark, str(tmp_path / feed)) for feed in ("weather", "device")}
    schema = fresh_schema(spark, "feeds")
    with pytest.raises(RuntimeError, match="weather$"):
        topic_ingest.ingest(spark, streams, schema, work_dir(spark, "feeds"))
    assert spark.read.table(f"{schema}.device_bronze").count() == 1
