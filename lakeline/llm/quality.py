"""Text quality classifier: averaged vectors of hashed words and character n-grams, softmax output."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeline.llm.tables import stored, text_bytes
from lakeline.llm.text import RunHash, Words, by_slice, byte_class

BUCKETS = 1 << 17
GRAMS = (3, 5)
# The bucket of every word that repeats the word before it.
REPEATED = 0
NOT_SPACE = ~byte_class((0x20, 0x20), (0x09, 0x0D))


def features(data: np.ndarray, offsets: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Buckets of a slice's words and of its n-grams of each length, each with the bounds of the
    texts; n-grams are runs of bytes that may cross word ends but not texts.  A word that repeats
    the one before it counts as the same feature whatever the word."""
    hashed = RunHash(data)
    words = Words(data, offsets, NOT_SPACE)
    named = hashed.of(words.starts, words.ends)
    buckets = named % np.uint64(BUCKETS)
    buckets[1:][named[1:] == named[:-1]] = REPEATED
    found = [(buckets, words.bounds)]
    for length in GRAMS:
        values = hashed.rolling(length) % np.uint64(BUCKETS)
        if len(offsets) > 2:
            inside = np.ones(len(values), bool)
            for back in range(1, length):
                crossing = offsets[1:-1] - back
                inside[crossing[(crossing >= 0) & (crossing < len(values))]] = False
            places = np.flatnonzero(inside)
            found.append((values[places], np.searchsorted(places, offsets)))
        else:
            found.append((values, np.array([0, len(values)])))
    return found


@dataclass(frozen=True)
class QualityModel:
    """A trained model with its last two layers multiplied out.

    The mean of the feature vectors times the output layer equals the mean of each feature's own
    product with it, so a score needs one number per bucket.
    """

    weights: np.ndarray
    bias: float

    def scores(self, text: Column) -> Column:
        """Probability of the positive class for texts given as bytes."""

        def scan(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
            total, count = np.zeros(len(offsets) - 1), np.zeros(len(offsets) - 1)
            for buckets, bounds in features(data, offsets):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[buckets], dtype=np.float64)])
                total += sums[bounds[1:]] - sums[bounds[:-1]]
                count += np.diff(bounds)
            odds = total / np.maximum(count, 1) + self.bias
            return pa.array(1 / (1 + np.exp(-np.clip(odds, -50, 50))))

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            return by_slice(texts, scan, pa.float64())

        return score(text)


@F.arrow_udf(
    T.StructType().add("buckets", T.ArrayType(T.IntegerType())).add("counts", T.ArrayType(T.IntegerType()))
)
def _counted(texts: pa.Array) -> pa.Array:
    """Distinct buckets of each whole text, with their counts."""

    def scan(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
        groups = features(data, offsets)
        out = []
        for i in range(len(offsets) - 1):
            values = np.concatenate([buckets[bounds[i] : bounds[i + 1]] for buckets, bounds in groups])
            buckets, counts = np.unique(values, return_counts=True)
            out.append({"buckets": buckets.astype(np.int32), "counts": counts.astype(np.int32)})
        return pa.array(out, kind)

    kind = pa.struct([("buckets", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])
    return by_slice(texts, scan, kind)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    most_examples: int = 2000,
    size: int = 8,
    epochs: int = 3,
    rate: float = 0.5,
    seed: int = 42,
) -> QualityModel:
    """Train on the whole texts of at most ``most_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1).  The sample is the labels with the smallest
    hash of ``doc_id``, so it does not depend on how the table is stored.  Of rows that repeat a
    ``doc_id``, the text with the smallest hash is learned from.  Rows with a NULL id or label are
    left out; without any example every text scores one half.
    """
    known = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label")
    chosen = known.orderBy(F.xxhash64(F.lit(seed), "doc_id"), "doc_id", "label").limit(most_examples)
    # Stored, so that the planner sees how small the sample is and does not shuffle the texts.
    texts = docs.select("doc_id", "text").join(stored(chosen.distinct(), "labelled-sample"), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    rows = texts.select(_counted(text_bytes()).alias("f"), "label", "doc_id").orderBy(F.xxhash64("doc_id"), "label")
    table = rows.select("f.buckets", "f.counts", "label").toArrow()
    buckets = [x.values.to_numpy() for x in table["buckets"]]
    counts = [x.values.to_numpy().astype(np.float32) for x in table["counts"]]
    shares = [x / max(1, x.sum()) for x in counts]
    return train(buckets, shares, table["label"].to_numpy(), size, epochs, rate, seed)


def train(
    buckets: list[np.ndarray], shares: list[np.ndarray], labels: np.ndarray, size: int, epochs: int, rate: float, seed: int
) -> QualityModel:
    """Stochastic gradient descent on the cross-entropy of the softmax output.

    A text's vector is the mean of its feature vectors.  Each step is scaled to the spread of the
    text's features, so long texts move the vectors as far as short ones.
    """
    if not len(labels):
        return QualityModel(np.zeros(BUCKETS, np.float32), 0.0)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (BUCKETS, size)).astype(np.float32)
    output, bias = random.uniform(-1, 1, (size, 2)), np.zeros(2)
    steps = epochs * len(labels)
    for step in range(steps):
        if step % len(labels) == 0:
            order = random.permutation(len(labels))
        i = order[step % len(labels)]
        now = rate * (1 - step / steps)
        mean = shares[i] @ vectors[buckets[i]]
        logits = mean @ output + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[int(labels[i])] -= 1
        back = output @ wrong
        output -= now * np.outer(mean, wrong)
        bias -= now * 0.1 * wrong
        if len(shares[i]):
            vectors[buckets[i]] -= np.outer(shares[i], now / (shares[i] @ shares[i]) ** 0.5 * back).astype(np.float32)
    return QualityModel((vectors @ (output[:, 1] - output[:, 0])).astype(np.float32), float(bias[1] - bias[0]))
