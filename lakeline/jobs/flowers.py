"""Flower classifier jobs over ``flower_measurements``.

Usable rows have a label and all four measurements; repeated rows count each time.  The split,
fit, scoring and run record are those of :mod:`lakeline.ml.training`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeline.jobs import read_input
from lakeline.ml.logistic import accuracy, class_report, coefficient_rows, fit_logistic, score
from lakeline.ml.training import Dataset, load_model, split_flags, train_and_load
from lakeline.session import fresh_schema, work_dir

FEATURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]
LABEL = "label"
CLASSES = [0, 1, 2]
KEY = "sample_id"
EXPERIMENT = "flowers"
CATALOG = "main"
MODEL = "flower_lr"


def flower_dataset(rows: DataFrame) -> Dataset:
    return Dataset(rows=rows, key=KEY, features=FEATURES, label=LABEL)


def _data(spark: SparkSession, tables_dir: str) -> Dataset:
    return flower_dataset(read_input(spark, tables_dir, "flower_measurements"))


def flower_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable rows with their side of the seeded 80/20 split."""
    return split_flags(_data(spark, tables_dir))


def _fit(spark: SparkSession, tables_dir: str):
    flagged = flower_split(spark, tables_dir)
    train = flagged.filter(~F.col("is_test")).drop("is_test")
    test = flagged.filter(F.col("is_test")).drop("is_test")
    return fit_logistic(train, FEATURES, LABEL), test


def flower_fit_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Centred coefficients and intercepts per class of the fitted model."""
    model, _ = _fit(spark, tables_dir)
    return spark.createDataFrame(
        coefficient_rows(model, FEATURES), "label INT, feature STRING, value DOUBLE"
    )


def flower_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows with predicted class and class probabilities."""
    model, test = _fit(spark, tables_dir)
    return score(model, test).select(KEY, LABEL, "prediction", "probability")


def flower_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of held-out rows predicted correctly."""
    model, test = _fit(spark, tables_dir)
    return accuracy(score(model, test), LABEL)


def flower_class_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 of each flower class over the held-out rows."""
    model, test = _fit(spark, tables_dir)
    return class_report(score(model, test), LABEL, CLASSES)


def _run_job(spark: SparkSession, tables_dir: str, runs: int = 1):
    ns = fresh_schema(spark, "mlruns")
    catalog, schema = ns.split(".")
    model_root = work_dir(spark, "models")
    runs_table = f"{ns}.training_runs"
    results = [
        train_and_load(
            spark, _data(spark, tables_dir), EXPERIMENT, CATALOG, "default", MODEL, model_root, runs_table
        )
        for _ in range(runs)
    ]
    return results, runs_table


def flower_training_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One run of the daily job: its summary row."""
    (result,), runs_table = _run_job(spark, tables_dir)
    cols = [
        "experiment", "registered_model", "solver", "max_iter", "random_state",
        "n_train", "n_test", "accuracy", "training_info",
    ]
    return spark.read.table(runs_table).filter(F.col("run_id") == result.run["run_id"]).select(*cols)


def flower_model_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The run record stored for one run of the job."""
    (result,), runs_table = _run_job(spark, tables_dir)
    cols = [
        "run_id", "params", "metrics", "tags", "signature_inputs", "signature_output",
        "input_example_rows", "model_uri",
    ]
    return spark.read.table(runs_table).filter(F.col("run_id") == result.run["run_id"]).select(*cols)


def flower_batch_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the saved model and score every row with all four measurements."""
    (result,), _ = _run_job(spark, tables_dir)
    model = load_model(result.run["model_uri"])
    rows = read_input(spark, tables_dir, "flower_measurements")
    measured = rows.filter(" AND ".join(f"{f} IS NOT NULL" for f in FEATURES))
    return score(model, measured).select(KEY, "prediction", "probability")


def training_runs_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three runs of the daily job on unchanged data: the runs table."""
    _, runs_table = _run_job(spark, tables_dir, runs=3)
    return spark.read.table(runs_table).select(
        "run_seq", "solver", "max_iter", "random_state", "n_train", "n_test", "accuracy"
    )


FLOWER_SPLIT_SQL = """
SELECT *, ('0x' || substr(md5('42:' || CAST(sample_id AS VARCHAR)), 1, 8))::BIGINT < 858993459
       AS is_test
FROM flower_measurements
WHERE label IS NOT NULL AND sepal_length IS NOT NULL AND sepal_width IS NOT NULL
  AND petal_length IS NOT NULL AND petal_width IS NOT NULL
"""
