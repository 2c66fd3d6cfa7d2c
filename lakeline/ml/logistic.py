"""Multinomial logistic regression with the classic L2 objective, fitted by MLlib.

The objective is ``sum of per-row log losses + 1/(2C) * sum(w**2)`` over the coefficients, on
unscaled features, with unpenalised intercepts.  MLlib minimises ``mean log loss + regParam/2 *
sum(w**2)``, so ``regParam = 1 / (C * n_train)``, ``standardization=False`` and no elastic net
give the same minimiser.  L-BFGS runs distributed over the training rows: each iteration is one
pass of per-partition gradient sums merged with a tree aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES_COL = "_features"
RAW_PREDICTION = "_prediction"
RAW_PROBABILITY = "_probability"


def fit_logistic(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    C: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
    n_train: int | None = None,
) -> PipelineModel:
    """Fit on ``train`` (rows with NULL features or label must be removed first).

    ``n_train`` (the training row count) is counted when not given.
    """
    n_train = train.count() if n_train is None else n_train
    if n_train == 0:
        raise ValueError("no training rows")
    assembler = VectorAssembler(inputCols=list(features), outputCol=FEATURES_COL)
    lr = LogisticRegression(
        featuresCol=FEATURES_COL,
        labelCol=label,
        predictionCol=RAW_PREDICTION,
        probabilityCol=RAW_PROBABILITY,
        rawPredictionCol="_raw",
        family="multinomial",
        regParam=1.0 / (C * n_train),
        elasticNetParam=0.0,
        standardization=False,
        fitIntercept=True,
        maxIter=max_iter,
        tol=tol,
    )
    return Pipeline(stages=[assembler, lr]).fit(train)


def coefficient_rows(model: PipelineModel, features: Sequence[str]) -> list[tuple[int, str, float]]:
    """``(label, term, value)`` per class and term, each term centred across the classes.

    The softmax is unchanged by adding a constant to one term of every class; centring picks
    the representative whose values sum to zero.
    """
    lr = model.stages[-1]
    matrix = lr.coefficientMatrix.toArray()
    intercepts = lr.interceptVector.toArray()
    k = matrix.shape[0]
    rows = []
    for j, name in enumerate(list(features) + ["intercept"]):
        column = intercepts if name == "intercept" else matrix[:, j]
        mean = float(column.sum()) / k
        for cls in range(k):
            rows.append((cls, name, float(column[cls]) - mean))
    return rows


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """``df`` plus ``prediction`` (INT, ties to the lower label) and ``probability`` (array)."""
    scored = model.transform(df)
    out = scored.withColumn("prediction", F.col(RAW_PREDICTION).cast("int")).withColumn(
        "probability", vector_to_array(F.col(RAW_PROBABILITY), "float64")
    )
    return out.drop(FEATURES_COL, RAW_PREDICTION, RAW_PROBABILITY, "_raw")


def accuracy(scored: DataFrame, label: str) -> DataFrame:
    """``n_test``, ``n_correct`` and ``accuracy`` in one aggregate pass."""
    agg = scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.count_if(F.col("prediction") == F.col(label)).alias("n_correct"),
    )
    return agg.select(
        "n_test",
        "n_correct",
        (F.col("n_correct") / F.col("n_test")).cast("double").alias("accuracy"),
    )


def class_report(scored: DataFrame, label: str, classes: Sequence[int]) -> DataFrame:
    """Support, predictions, precision, recall and F1 of each class, from one aggregate pass.

    A ratio whose denominator is zero is 0.
    """
    actual, predicted = F.col(label), F.col("prediction")
    counts = scored.agg(
        *[
            F.struct(
                F.lit(c).alias("label"),
                F.count_if(actual == c).alias("support"),
                F.count_if(predicted == c).alias("predicted"),
                F.count_if((actual == c) & (predicted == c)).alias("correct"),
            ).alias(f"class_{c}")
            for c in classes
        ]
    )
    ratio = lambda part, whole: F.when(whole > 0, part / whole).otherwise(0.0)
    correct, support = F.col("correct"), F.col("support")
    return counts.select(F.inline(F.array(*counts.columns))).select(
        "*",
        ratio(correct, F.col("predicted")).alias("precision"),
        ratio(correct, support).alias("recall"),
        ratio(2 * correct, F.col("predicted") + support).alias("f1"),
    )


def objective(scored: DataFrame, label: str, model: PipelineModel, C: float = 1.0) -> float:
    """The fitted objective: summed log loss of ``scored`` rows plus the L2 penalty."""
    lr = model.stages[-1]
    w = lr.coefficientMatrix.toArray()
    prob = F.element_at(F.col("probability"), F.col(label) + 1)
    loss = scored.agg(F.sum(-F.log(F.greatest(prob, F.lit(1e-300))))).first()[0]
    return float(loss) + float((w**2).sum()) / (2 * C)
