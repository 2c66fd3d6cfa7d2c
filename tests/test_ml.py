import hashlib

import numpy as np
from pyspark.sql import functions as F

from lakeline.jobs import flowers
from lakeline.ml.logistic import coefficient_rows, fit_logistic, objective, score
from lakeline.ml.split import is_test_row, split_threshold
from lakeline.ml.training import load_model


def test_split_matches_python_md5_and_ignores_partitioning(spark, sf_mid):
    rows = spark.read.parquet(f"{sf_mid}/flower_measurements.parquet")
    a = rows.select("sample_id", is_test_row("sample_id").alias("t"))
    b = rows.repartition(7).select("sample_id", is_test_row("sample_id").alias("t"))
    assert a.exceptAll(b).count() == 0
    for r in a.limit(200).collect():
        head = int(hashlib.md5(f"42:{r.sample_id}".encode()).hexdigest()[:8], 16)
        assert r.t == (head < split_threshold(0.2))
    flagged = flowers.flower_split(spark, sf_mid)
    share = flagged.agg(F.avg(F.col("is_test").cast("double"))).first()[0]
    assert 0.15 < share < 0.25


def _numpy_gradient(x, y, w, b):
    z = x @ w.T + b
    z -= z.max(axis=1, keepdims=True)
    p = np.exp(z)
    p /= p.sum(axis=1, keepdims=True)
    onehot = np.eye(w.shape[0])[y]
    return (p - onehot).T @ x + w, (p - onehot).sum(axis=0)


def test_fit_reaches_the_l2_optimum(spark, sf_mid):
    flagged = flowers.flower_split(spark, sf_mid)
    train = flagged.filter(~F.col("is_test"))
    model = fit_logistic(train, flowers.FEATURES, "label")
    lr = model.stages[-1]
    pdf = train.select(*flowers.FEATURES, "label").toPandas()
    x, y = pdf[flowers.FEATURES].to_numpy(), pdf["label"].to_numpy()
    w, b = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    gw, gb = _numpy_gradient(x, y, w, b)
    scale = np.abs(x).sum()
    assert np.abs(gw).max() / scale < 1e-3 and np.abs(gb).max() / len(y) < 1e-3
    rows = coefficient_rows(model, flowers.FEATURES)
    for term in flowers.FEATURES + ["intercept"]:
        assert abs(sum(v for _, t, v in rows if t == term)) < 1e-9
    assert objective(score(model, train), "label", model) > 0


def test_saved_model_predicts_like_the_fitted_one(spark, sf_small):
    (result,), runs = flowers._run_job(spark, sf_small)
    reloaded = load_model(result.run["model_uri"])
    rows = spark.read.parquet(f"{sf_small}/flower_measurements.parquet").dropna(subset=flowers.FEATURES)
    a = score(result.model, rows).select("sample_id", "prediction", "probability")
    b = score(reloaded, rows).select("sample_id", "prediction", "probability")
    assert a.exceptAll(b).count() == 0
    record = spark.read.table(runs).first()
    assert record.params == {"solver": "lbfgs", "max_iter": "100", "random_state": "8888"}
    assert record.tags == {"Training Info": "Basic LR model for iris data"}
    assert record.input_example_rows == 5 and record.signature_output == "prediction:int"
    assert record.registered_model == "main.default.flower_lr"


def test_accuracy_on_separable_rows(spark, sf_mid):
    acc = flowers.flower_accuracy(spark, sf_mid).first()
    assert acc.n_test > 0 and acc.accuracy >= 0.9
    assert acc.accuracy == acc.n_correct / acc.n_test


def test_training_command_line(spark, sf_small, tmp_path):
    from lakeline.ml.training import main
    from lakeline.session import fresh_schema

    runs = f"{fresh_schema(spark, 'cli')}.runs"
    run = main([
        "--experiment", "flowers", "--catalog", "main", "--model", "flower_lr",
        "--input", f"{sf_small}/flower_measurements.parquet",
        "--model-root", str(tmp_path / "models"), "--runs-table", runs,
    ])
    assert run["registered_model"] == "main.default.flower_lr"
    assert spark.read.table(runs).count() == 1


def _objective(theta, x, y, k):
    d = x.shape[1]
    w = theta[: k * d].reshape(k, d)
    b = np.concatenate([[0.0], theta[k * d :]])
    z = x @ w.T + b
    zmax = z.max(axis=1, keepdims=True)
    logp = z - zmax - np.log(np.exp(z - zmax).sum(axis=1, keepdims=True))
    return -logp[np.arange(len(y)), y].sum() + 0.5 * (w**2).sum(), w, b, np.exp(logp)


def _exact_minimiser(x, y, k=3, steps=60):
    """Damped Newton on the C=1 objective; intercept of class 0 fixed at 0 (shift-invariant)."""
    d = x.shape[1]
    theta = np.zeros(k * d + k - 1)
    for _ in range(steps):
        f, w, b, p = _objective(theta, x, y, k)
        onehot = np.eye(k)[y]
        r = p - onehot
        gw = r.T @ x + w
        gb = r.sum(axis=0)[1:]
        g = np.concatenate([gw.ravel(), gb])
        xa = np.hstack([x, np.ones((len(x), 1))])
        h = np.zeros((k * (d + 1), k * (d + 1)))
        for i in range(k):
            for j in range(k):
                coef = p[:, i] * ((i == j) - p[:, j])
                h[i * (d + 1) : (i + 1) * (d + 1), j * (d + 1) : (j + 1) * (d + 1)] = (xa * coef[:, None]).T @ xa
        for i in range(k):
            h[i * (d + 1) : i * (d + 1) + d, i * (d + 1) : i * (d + 1) + d] += np.eye(d)
        order = [i * (d + 1) + j for i in range(k) for j in range(d)] + [i * (d + 1) + d for i in range(1, k)]
        h = h[np.ix_(order, order)]
        step = np.linalg.solve(h + 1e-9 * np.eye(len(g)), g)
        t = 1.0
        while _objective(theta - t * step, x, y, k)[0] > f - 1e-4 * t * g @ step and t > 1e-8:
            t /= 2
        theta = theta - t * step
        if np.abs(g).max() < 1e-9:
            break
    return theta


def test_fit_meets_the_exact_minimiser(spark, sf_mid):
    flagged = flowers.flower_split(spark, sf_mid)
    train = flagged.filter(~F.col("is_test"))
    test = flagged.filter(F.col("is_test"))
    model = fit_logistic(train, flowers.FEATURES, "label")
    pdf = train.select(*flowers.FEATURES, "label").toPandas()
    x, y = pdf[flowers.FEATURES].to_numpy(), pdf["label"].to_numpy()
    theta = _exact_minimiser(x, y)
    best, w, b, _ = _objective(theta, x, y, 3)
    lr = model.stages[-1]
    mw, mb = lr.coefficientMatrix.toArray(), lr.interceptVector.toArray()
    ours = _objective(np.concatenate([mw.ravel(), mb[1:] - mb[0]]), x, y, 3)[0]
    assert ours <= best * 1.10 + 1e-9
    tdf = test.select(*flowers.FEATURES).toPandas()[flowers.FEATURES].to_numpy()
    exact_pred = np.argmax(tdf @ w.T + b, axis=1)
    got = score(model, test).select("prediction").toPandas()["prediction"].to_numpy()
    assert (exact_pred == got).mean() >= 0.99


def test_class_report_counts_each_class(spark):
    from lakeline.ml.logistic import class_report

    scored = spark.createDataFrame([(0, 0), (0, 1), (1, 1), (1, 1)], "label INT, prediction INT")
    got = [tuple(r) for r in class_report(scored, "label", [0, 1, 2]).collect()]
    assert got == [(0, 2, 1, 1, 1.0, 0.5, 2 / 3), (1, 2, 3, 2, 2 / 3, 1.0, 0.8), (2, 0, 0, 0, 0.0, 0.0, 0.0)]
