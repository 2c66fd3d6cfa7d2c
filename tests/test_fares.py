import numpy as np
import pytest
from pyspark.ml import PipelineModel

from lakeline.ml.fares import train_fares, usable_trips
from lakeline.session import fresh_schema, work_dir


def test_fares_meet_least_squares(spark, sf_mid):
    trips = spark.read.parquet(f"{sf_mid}/cab_trips.parquet")
    namespace = fresh_schema(spark, "fares")
    args = ("fares", *namespace.split("."), "fare", work_dir(spark, "models"), f"{namespace}.fare_runs")
    run = train_fares(trips, *args)
    train_fares(trips.repartition(5), *args)
    runs = spark.read.table(f"{namespace}.fare_runs").collect()
    assert len(runs) == 2 and abs(runs[0].rmse - runs[1].rmse) < 1e-9

    rows = usable_trips(trips).toPandas()
    days = np.array(rows.picked_up, "datetime64[D]")
    test = days > days.max() - 7
    x = np.column_stack([np.ones(len(rows)), rows.trip_distance, rows.minutes])
    y = rows.fare_amount.to_numpy()
    want = np.linalg.lstsq(x[~test], y[~test], rcond=None)[0]
    assert np.allclose([run["intercept"], run["per_mile"], run["per_minute"]], want, rtol=1e-7)
    miss = x[test] @ want - y[test]
    assert (run["n_train"], run["n_test"]) == ((~test).sum(), test.sum())
    assert np.allclose([run["rmse"], run["mae"]], [np.sqrt((miss**2).mean()), np.abs(miss).mean()])
    assert run["baseline_rmse"] == pytest.approx(np.sqrt(((y[~test].mean() - y[test]) ** 2).mean()))
    assert len(PipelineModel.load(run["model_uri"]).stages) == 2


def test_fares_need_trips_before_the_last_week(spark, sf_mid):
    last = spark.read.parquet(f"{sf_mid}/cab_trips.parquet").where("tpep_pickup_datetime > '2026-06-28'")
    with pytest.raises(ValueError, match="no usable trips"):
        train_fares(last, "fares", "spark_catalog", "default", "fare", "unused", "unused")
