"""Train a taxi fare model: hold out the last week, fit, measure the error, record the run.

The model is ordinary least squares of the fare on distance and minutes, solved by MLlib from
sums that one pass over the training trips collects.  A run saves the model under
``<model_root>/<catalog>/<schema>/<model>/<run_id>`` and appends one row to the runs table.
"""

from __future__ import annotations

import argparse
import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.functions.payload import enqueue_date as utc_date
from lakeline.jobs import read_input
from lakeline.session import fresh_schema, work_dir
from lakeline.sinks.tables import write_table

TEST_DAYS = 7
FEATURES = ["trip_distance", "minutes"]
RESULT = ["n_train", "n_test", "intercept", "per_mile", "per_minute", "rmse", "mae", "baseline_rmse"]
RUNS_SCHEMA = (
    "run_id STRING, started_at TIMESTAMP, experiment STRING, registered_model STRING, test_days INT, "
    "n_train BIGINT, n_test BIGINT, intercept DOUBLE, per_mile DOUBLE, per_minute DOUBLE, "
    "rmse DOUBLE, mae DOUBLE, baseline_rmse DOUBLE, model_uri STRING"
)


def usable_trips(trips: DataFrame) -> DataFrame:
    """Trips with a distance, a fare and a positive duration: date, features and fare."""
    micros = F.unix_micros("tpep_dropoff_datetime") - F.unix_micros("tpep_pickup_datetime")
    return trips.where("trip_distance > 0 AND fare_amount > 0").select(
        utc_date(F.col("tpep_pickup_datetime")).alias("picked_up"),
        "trip_distance",
        (micros / F.lit(60_000_000)).alias("minutes"),
        "fare_amount",
    ).where("minutes > 0")


def train_fares(
    trips: DataFrame, experiment: str, catalog: str, schema: str, model_name: str, model_root: str, runs_table: str
) -> dict:
    """Run the job once and return its run record.  Without trips before the last week there is
    nothing to train on, which is an error."""
    spark = trips.sparkSession
    usable = usable_trips(trips)
    last = usable.agg(F.max("picked_up")).first()[0]
    is_test = F.col("picked_up") > F.date_sub(F.lit(last).cast("date"), TEST_DAYS)
    train = usable.where(~is_test)
    n_train, mean_fare = train.agg(F.count("*"), F.avg("fare_amount")).first()
    if not n_train:
        raise ValueError(f"no usable trips before the last {TEST_DAYS} days")
    fit = LinearRegression(
        featuresCol="features", labelCol="fare_amount", predictionCol="fare", solver="normal", regParam=0.0
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), fit]).fit(train)
    miss, baseline = F.col("fare") - F.col("fare_amount"), F.lit(mean_fare) - F.col("fare_amount")
    errors = model.transform(usable.where(is_test)).agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg(miss * miss)).alias("rmse"),
        F.avg(F.abs(miss)).alias("mae"),
        F.sqrt(F.avg(baseline * baseline)).alias("baseline_rmse"),
    )
    line = model.stages[-1]
    run_id = uuid.uuid4().hex
    run = {
        "run_id": run_id,
        "started_at": dt.datetime.now(dt.timezone.utc),
        "experiment": experiment,
        "registered_model": f"{catalog}.{schema}.{model_name}",
        "test_days": TEST_DAYS,
        "n_train": n_train,
        "intercept": float(line.intercept),
        "per_mile": float(line.coefficients[0]),
        "per_minute": float(line.coefficients[1]),
        **errors.first().asDict(),
        "model_uri": f"{model_root.rstrip('/')}/{catalog}/{schema}/{model_name}/{run_id}",
    }
    model.write().save(run["model_uri"])
    write_table(spark.createDataFrame([run], RUNS_SCHEMA), runs_table, mode="append")
    return run


def taxi_fare_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run over the trips table: counts, coefficients and errors from the runs table."""
    namespace = fresh_schema(spark, "mlruns")
    runs = f"{namespace}.fare_runs"
    trips = read_input(spark, tables_dir, "cab_trips")
    train_fares(trips, "fares", *namespace.split("."), "taxi_fare", work_dir(spark, "models"), runs)
    return spark.read.table(runs).select(*RESULT)


def main(argv: Sequence[str] | None = None) -> dict:
    """Command line: ``python -m lakeline.ml.fares --experiment E --catalog C --model M``."""
    parser = argparse.ArgumentParser(description="Train and record a taxi fare model")
    parser.add_argument("--experiment", required=True)
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", default="default")
    parser.add_argument("--model", required=True)
    parser.add_argument("--input", help="table of trips (default: cab_trips of the schema)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    schema = f"{args.catalog}.{args.schema}"
    root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/models"
    trips = spark.read.table(args.input or f"{schema}.cab_trips")
    run = train_fares(trips, args.experiment, args.catalog, args.schema, args.model, root, f"{schema}.fare_runs")
    print({name: run[name] for name in ["model_uri", *RESULT]})
    return run


if __name__ == "__main__":
    main()
