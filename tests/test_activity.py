import datetime as dt

import pytest
from pyspark.sql import functions as F

from lakeline.jobs import activity
from lakeline.session import fresh_schema
from lakeline.streaming.running import RunningTable
from tests.sql_check import assert_same, duck

HOUR = dt.timedelta(hours=1)
START = dt.datetime(2026, 6, 1)


def heard(spark, *rows):
    """Readings (device, hours after the start), made up for the test."""
    return spark.createDataFrame([(d, START + h * HOUR) for d, h in rows], "device_id long, at timestamp")


def hours(rows, *columns):
    return sorted(tuple((r[c] - START) / HOUR if isinstance(r[c], dt.datetime) else r[c] for c in columns) for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (activity.device_silence_alerts, activity.DEVICE_SILENCES_SQL),
        (activity.device_activity_sessions, activity.DEVICE_SESSIONS_SQL),
    ],
)
def test_spans_match_sql(spark, data_root, folder, job, sql):
    assert_same(job(spark, str(data_root / folder)), sql, str(data_root / folder))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_active_devices_are_close_to_exact_counts(spark, data_root, folder):
    got = activity.active_devices(spark, str(data_root / folder))
    names, exact = duck(activity.ACTIVE_DEVICES_SQL, str(data_root / folder))
    assert got.columns == names
    got = {r.day: tuple(r)[1:] for r in got.collect()}
    assert set(got) == {day for day, *_ in exact}
    for day, count, *active in exact:
        assert got[day][0] == count
        assert all(abs(a - b) <= max(1, 0.05 * b) for a, b in zip(got[day][1:], active, strict=True))


def test_silence_is_longer_than_a_day(spark):
    spans = activity.short_spans(heard(spark, (1, 0), (1, 24), (1, 48.001), (2, 24.001), (3, 25)), "at", 24)
    found = activity.silences(activity.joined_spans(spans, 24)).collect()
    assert hours(found, "device_id", "last_seen", "alert_at") == [(1, 24, 48)]
    assert activity.silences(spans.limit(0)).count() == 0


def test_each_silence_alerts_once_while_it_lasts(spark):
    schema = fresh_schema(spark, "iot")
    spans, alerts = activity.spans_table(f"{schema}.heard", 24), f"{schema}.alerts"
    # Device 1 falls silent, is reported in the second batch and comes back in the fourth; then a
    # late reading shows that device 2 was silent twice.
    arrivals = [[(1, 0), (2, 1)], [(2, 30)], [(2, 31)], [(1, 50), (2, 50)], [(2, 3)]]
    raised = []
    for number, rows in enumerate(arrivals):
        for _ in range(2):  # every batch comes again, as after a failure
            spans.add(activity.short_spans(heard(spark, *rows), "at", 24), number)
            activity.raise_alerts(spans.read(spark), alerts)
        spark.catalog.refreshTable(alerts)
        raised.append(hours(spark.read.table(alerts).collect(), "device_id", "last_seen"))
    assert raised == [[], *[[(1, 0)]] * 4]
    found = activity.silences(spans.read(spark)).collect()
    assert hours(found, "device_id", "last_seen", "back_at") == [(1, 0, 50), (2, 3, 30)]


def test_running_table_refuses_another_checkpoint(spark):
    table = RunningTable(f"{fresh_schema(spark, 'run')}.total", lambda rows: rows.agg(F.sum("n").alias("n")))
    one = spark.createDataFrame([(1,)], "n long")
    for batch in (0, 0, 1, 2, 2):
        table.add(one, batch)
    assert table.read(spark).first().n == 3
    with pytest.raises(ValueError, match="another checkpoint"):
        table.add(one, 0)
