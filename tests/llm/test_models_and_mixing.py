"""Mixing, exact search, the quality classifier and the pipeline.  All rows are made up."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeline.llm import quality
from lakeline.llm.mixing import mix_counts, mixed_documents
from lakeline.llm.quality import fit_quality
from lakeline.llm.tables import text_bytes
from lakeline.llm.top_k import integer_vector, top_k


def filled(sizes, weights, share, most):
    """Share by weight and hand on what is above the cap until nothing is."""
    target, open_, rest = dict.fromkeys(sizes, 0.0), list(sizes), share * sum(sizes.values())
    while open_:
        total = sum(weights[s] for s in open_)
        over = [s for s in open_ if rest * weights[s] / total > most * sizes[s]]
        if not over:
            return target | {s: rest * weights[s] / total for s in open_}
        for s in over:
            target[s] = most * sizes[s]
            rest -= target[s]
            open_.remove(s)
    return target


def test_mix_reaches_targets_and_repeats_itself(spark):
    rng = random.Random(1)
    rows = [(i, "w " * rng.randint(0, 20), rng.choice(["a", "b", "B", "é", "tiny", None])) for i in range(4000)]
    rows = [r for r in rows if r[2] != "tiny" or r[0] % 50 == 0] + [(None, None, "empty"), (1, "", "empty")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mix_counts(docs).collect()
    order = sorted({r[2] for r in rows}, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in order}
    want = filled(sizes, weights, 1.5, 2.0)
    for source in order:
        mine = [r for r in found if r["source"] == source]
        assert [r["target"] for r in mine] == pytest.approx([want[source]] * len(mine))
        assert sum(r["size"] * r["copies"] for r in mine) == pytest.approx(want[source], rel=0.1, abs=1)
    assert max(r["copies"] for r in found) <= 2
    assert sorted(map(str, found)) == sorted(map(str, mix_counts(docs).collect()))
    assert mixed_documents(docs).count() == sum(r["copies"] for r in found)
    assert mix_counts(docs.limit(0)).count() == 0


@pytest.fixture(params=["true", "false"])
def small_partitions_merged(spark, request):
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


@pytest.mark.parametrize("parts", [4096, 3])
def test_search_equals_brute_force(spark, small_partitions_merged, parts):
    rng = np.random.default_rng(1)
    values = np.round(rng.normal(0, 0.2, (300, 6)), 1)
    rows = [(i, v.tolist()) for i, v in enumerate(values)]
    odd = [(900, None), (950, [1.0, None]), (1000, [float("nan")] * 6), (1050, [float("inf")] * 6), (None, [1.0] * 6)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    vectors = table.select("vec_id", integer_vector(table["embedding"]).alias("vector"))
    found = top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, parts, parts * 40).collect()
    whole = np.floor(values.astype(np.float32).astype(float) * 256).astype(int)
    want = set()
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [i for i in sorted(range(300), key=lambda i: (-scores[i], i)) if i != q][:5]
        want |= {(q, rank, i, int(scores[i])) for rank, i in enumerate(best, 1)}
    assert {tuple(r) for r in found} == want


def test_components_on_a_whole_number_keep_it(spark):
    values = [x / 256 for x in (-3, -2.5, -1, -0.5, 0, 0.5, 1, 1.5, 2, 3, 2**40 + 1)]
    odd = [float("nan"), float("inf"), None]
    got = spark.createDataFrame([(values + odd,)], "v array<double>").select(integer_vector(F.col("v"))).first()[0]
    assert got[:-3] == [-3, -3, -1, -1, 0, 0, 1, 1, 2, 3, 2**40 + 1]
    assert np.isnan(got[-3]) and got[-2:] == [float("inf"), None]


def test_classifier_separates_held_out_texts(spark):
    rng = random.Random(2)
    prose = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(60))
    texts = [(i, prose() if i % 2 else " ".join(w + "$$$" for w in prose().split()), i % 2) for i in range(600)]
    docs = spark.createDataFrame([*texts, (999, None, 1), (998, "", None)], "doc_id long, text string, label int")
    model = fit_quality(docs.drop("label"), docs.where("doc_id < 400").select("doc_id", "label"))
    rows = docs.where("doc_id >= 400").select("doc_id", "label", model.scores(text_bytes()).alias("score")).collect()
    right = [(r["score"] >= 0.5) == (r["label"] == 1) for r in rows if r["doc_id"] < 600]
    assert sum(right) / len(right) > 0.95
    assert all(0 <= r["score"] <= 1 for r in rows)
    untrained = fit_quality(docs.drop("label"), docs.limit(0).select("doc_id", "label"))
    assert docs.limit(0).select(untrained.scores(text_bytes())).count() == 0
    assert {r[0] for r in docs.select(untrained.scores(text_bytes())).limit(3).collect()} == {0.5}


def test_rows_that_repeat_an_id_are_one_example(spark, monkeypatch):
    taken = []
    monkeypatch.setattr(quality, "train", lambda buckets, shares, labels, *rest: taken.append((buckets, labels)))
    docs = spark.createDataFrame([(i % 500 // 499, f"text {i}") for i in range(1000)], "doc_id long, text string")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, label int")
    for table in (docs, docs.orderBy(F.desc("text"))):
        fit_quality(table, labels)
    (buckets, found), (again, _) = taken
    assert sorted(found) == [0, 1]
    assert [b.tolist() for b in buckets] == [b.tolist() for b in again]


def test_pipeline_keeps_columns_and_whole_documents(spark, sf_small):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    mixed = corpus_pipeline.run(spark, sf_small)
    assert mixed.dtypes == docs.dtypes
    ids = {r[0] for r in mixed.select("doc_id").collect()}
    assert ids and ids <= {r[0] for r in docs.select("doc_id").collect()}
