"""The daily training job: split, fit, score, evaluate, save the model and record the run.

Outputs of one run:

* the fitted model, saved with MLlib under ``<model_root>/<catalog>/<schema>/<model>/<run_id>``;
* beside it, ``signature.json`` (input columns and types, output column) and an input example
  of at most five training rows (Parquet);
* one appended row in the runs table with parameters, the accuracy metric and the tag.

The split is seeded and keyed, so reruns on unchanged data train on the same rows.
"""

from __future__ import annotations

import argparse
import datetime as dt
import json
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.ml.logistic import accuracy, fit_logistic, score
from lakeline.ml.split import is_test_row, usable_rows
from lakeline.sinks.tables import write_table

# The model's hyperparameters, recorded with every run.
PARAMS = {"solver": "lbfgs", "max_iter": 100, "random_state": 8888}
TRAINING_INFO = "Basic LR model for iris data"
SPLIT_SEED = 42
TEST_FRACTION = 0.2
INPUT_EXAMPLE_ROWS = 5

RUNS_SCHEMA = (
    "run_id STRING, run_seq INT, started_at TIMESTAMP, experiment STRING, "
    "registered_model STRING, solver STRING, max_iter INT, random_state INT, n_train BIGINT, "
    "n_test BIGINT, accuracy DOUBLE, training_info STRING, params MAP<STRING, STRING>, "
    "metrics MAP<STRING, DOUBLE>, tags MAP<STRING, STRING>, signature_inputs ARRAY<STRING>, "
    "signature_output STRING, input_example_rows INT, model_uri STRING"
)


@dataclass
class Dataset:
    """Where the labelled rows are and how they are keyed."""

    rows: DataFrame
    key: str
    features: Sequence[str]
    label: str


@dataclass
class TrainingResult:
    run: dict
    model: PipelineModel
    test_scored: DataFrame


def split_flags(data: Dataset) -> DataFrame:
    """Usable rows with an ``is_test`` flag."""
    usable = usable_rows(data.rows, data.features, data.label)
    return usable.withColumn("is_test", is_test_row(data.key, SPLIT_SEED, TEST_FRACTION))


def signature(data: Dataset) -> dict:
    types = dict(data.rows.dtypes)
    return {
        "inputs": [f"{f}:{types[f]}" for f in data.features],
        "output": "prediction:int",
    }


def _next_run_seq(spark: SparkSession, runs_table: str) -> int:
    if not spark.catalog.tableExists(runs_table):
        return 1
    last = spark.read.table(runs_table).agg(F.max("run_seq")).first()[0]
    return int(last or 0) + 1


def train_and_load(
    spark: SparkSession,
    data: Dataset,
    experiment: str,
    catalog: str,
    schema: str,
    model_name: str,
    model_root: str,
    runs_table: str,
) -> TrainingResult:
    """Run the job once and return its run record, model and scored test rows."""
    flagged = split_flags(data)
    train = flagged.filter(~F.col("is_test")).drop("is_test")
    test = flagged.filter(F.col("is_test")).drop("is_test")
    n_train = train.count()
    model = fit_logistic(
        train, data.features, data.label, C=1.0, max_iter=PARAMS["max_iter"], n_train=n_train
    )
    scored = score(model, test)
    metrics = accuracy(scored, data.label).first()

    run_id = uuid.uuid4().hex
    registered = f"{catalog}.{schema}.{model_name}"
    model_uri = f"{model_root.rstrip('/')}/{catalog}/{schema}/{model_name}/{run_id}"
    model.write().save(f"{model_uri}/model")
    sig = signature(data)
    spark.createDataFrame([(json.dumps(sig),)], "value STRING").coalesce(1).write.text(
        f"{model_uri}/signature"
    )
    example = train.select(*data.features).limit(INPUT_EXAMPLE_ROWS)
    example.write.parquet(f"{model_uri}/input_example")

    run = {
        "run_id": run_id,
        "run_seq": _next_run_seq(spark, runs_table),
        "started_at": dt.datetime.now(dt.timezone.utc),
        "experiment": experiment,
        "registered_model": registered,
        "solver": PARAMS["solver"],
        "max_iter": PARAMS["max_iter"],
        "random_state": PARAMS["random_state"],
        "n_train": int(n_train),
        "n_test": int(metrics["n_test"]),
        "accuracy": float(metrics["accuracy"]) if metrics["accuracy"] is not None else None,
        "training_info": TRAINING_INFO,
        "params": {k: str(v) for k, v in PARAMS.items()},
        "metrics": {"accuracy": float(metrics["accuracy"] or 0.0)},
        "tags": {"Training Info": TRAINING_INFO},
        "signature_inputs": sig["inputs"],
        "signature_output": sig["output"],
        "input_example_rows": min(INPUT_EXAMPLE_ROWS, int(n_train)),
        "model_uri": model_uri,
    }
    write_table(spark.createDataFrame([run], RUNS_SCHEMA), runs_table, mode="append")
    return TrainingResult(run=run, model=model, test_scored=scored)


def load_model(model_uri: str) -> PipelineModel:
    """The model saved by a run."""
    return PipelineModel.load(f"{model_uri.rstrip('/')}/model")


def main(argv: Sequence[str] | None = None) -> dict:
    """Command line: ``python -m lakeline.ml.training --experiment E --catalog C --model M``."""
    parser = argparse.ArgumentParser(description="Train and record a flower classifier")
    parser.add_argument("--experiment", required=True)
    parser.add_argument("--catalog", required=True)
    parser.add_argument("--schema", default="default")
    parser.add_argument("--model", required=True)
    parser.add_argument("--input", help="table name or Parquet path of the rows (default: flower_measurements)")
    parser.add_argument("--model-root", help="shared folder for saved models (default: models in the warehouse)")
    parser.add_argument("--runs-table", help="catalog table of run records (default: training_runs)")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.getOrCreate()
    schema = f"{args.catalog}.{args.schema}"
    source = args.input or f"{schema}.flower_measurements"
    rows = spark.read.parquet(source) if "/" in source else spark.read.table(source)
    from lakeline.jobs.flowers import flower_dataset

    result = train_and_load(
        spark,
        flower_dataset(rows),
        args.experiment,
        args.catalog,
        args.schema,
        args.model,
        args.model_root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/models",
        args.runs_table or f"{schema}.training_runs",
    )
    print(json.dumps({k: v for k, v in result.run.items() if k != "started_at"}, default=str))
    return result.run


if __name__ == "__main__":
    main()
