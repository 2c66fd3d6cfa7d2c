import datetime as dt

from lakeline.jobs.taxi import get_spark, preview, row_check
from lakeline.session import fresh_schema


def _trips(spark, n):
    # Made-up trips for the test.
    rows = [
        (dt.datetime(2026, 6, 1, 8, i), dt.datetime(2026, 6, 1, 9, i), 1.5 + i, 7.0, 10001, None)
        for i in range(n)
    ]
    name = f"{fresh_schema(spark, 'trips')}.trips"
    schema = (
        "tpep_pickup_datetime TIMESTAMP, tpep_dropoff_datetime TIMESTAMP, trip_distance DOUBLE, "
        "fare_amount DOUBLE, pickup_zip INT, dropoff_zip INT"
    )
    spark.createDataFrame(rows, schema).write.saveAsTable(name)
    return name


def test_preview_and_row_check(spark):
    assert get_spark() is spark
    big, small = _trips(spark, 12), _trips(spark, 3)
    assert preview(spark, big, 5).count() == 5
    assert preview(spark, small, 10).count() == 3
    assert tuple(row_check(spark, big).first()) == (12, True)
    assert tuple(row_check(spark, small).first()) == (3, False)
