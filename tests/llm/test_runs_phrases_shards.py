"""Runs, phrases and shards against plain Python versions.  All texts are made up for the tests."""

import collections
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeline.llm.periodic_runs import collapse_runs, runs_in, text_runs
from lakeline.llm.phrases import collocations
from lakeline.llm.sharding import assign_shards, differenced, number_slots
from tests.llm.test_text_operators import odd_texts, table


def runs_by_search(words, shortest):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = q
        while i < len(words):
            start = i - q
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - start
            smallest = all(any(words[j] != words[j - d] for j in range(start + d, i)) for d in range(1, q))
            if length >= max(shortest, 2 * q) and smallest:
                found.add((start, length, q))
            i += 1
    return sorted(found)


def stuck_words(rng):
    count, kinds = rng.randint(0, 70), rng.choice([1, 2, 3, 5, 20])
    words = [b"%d" % rng.randrange(kinds) for _ in range(count)]
    for _ in range(rng.randint(0, 3) if count > 4 else 0):
        start, period = rng.randrange(count), rng.randint(1, 12)
        for i in range(start + period, min(count, start + rng.randint(1, 6) * period)):
            words[i] = words[i - period]
    return words


def test_runs_equal_plain_search():
    rng = random.Random(1)
    for _ in range(1500):
        words, shortest = stuck_words(rng), rng.choice([2, 3, 5, 12])
        assert text_runs(words, shortest) == runs_by_search(words, shortest)


def test_one_word_said_over_and_over_is_one_run():
    assert text_runs([b"a"] * 50_000, 12) == [(0, 50_000, 1)]
    assert list(runs_in(np.zeros(0, int))) == []


def test_runs_collapse_to_one_period(spark):
    rng = random.Random(2)
    texts = [*odd_texts(), *[b"  ".join(stuck_words(rng)).decode() for _ in range(100)], "é ü\tñ\n" * 9]
    rows = {r["doc_id"]: r for r in collapse_runs(table(spark, texts), 12).collect()}
    assert len(rows) == len(texts) and rows[0]["row"] == "r" and rows[0]["collapsed"] == ""
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        runs = runs_by_search(words, 12) if len(words) < 1000 else [(0, 30_000, 1)]
        gone = {j for start, length, period in runs for j in range(start + period, start + length)}
        assert [tuple(r) for r in rows[i]["runs"]] == runs
        assert rows[i]["collapsed"].encode() == b" ".join(w for j, w in enumerate(words) if j not in gone)


def collocations_by_search(rows, min_count, most):
    f, n, longer = collections.Counter(), collections.Counter(), collections.Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = re.findall(rb"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, tuple(words[i : i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    found = {(lang, p): a for (lang, p), a in f.items() if a >= min_count and len(p) > 1}
    for (lang, p), a in found.items():
        for inner in (p[i:j] for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)):
            longer[lang, inner] = max(longer[lang, inner], a)
    scored = collections.defaultdict(list)
    for (lang, p), a in found.items():
        if longer[lang, p] < a:
            score, k = min((1000 * a * n[lang] // (f[lang, p[:k]] * f[lang, p[k:]]), k) for k in range(1, len(p)))
            scored[lang].append((-score, -a, b" ".join(p), f[lang, p[:k]], f[lang, p[k:]]))
    return sorted(
        (lang, rank, p.decode(), -a, left, right, n[lang], -score)
        for lang, best in scored.items()
        for rank, (score, a, p, left, right) in enumerate(sorted(best)[:most], 1)
    )


@pytest.mark.parametrize("min_count", [1, 4, 30])
def test_collocations_equal_plain_counts(spark, min_count):
    """With few rows the sample proposes little, so most phrases come from the border."""
    rng = random.Random(3)
    parts = ["New York", "new  york City", "in spite of", "a", "é", "B", ",", ".\n", "\x0b", "\t", "the", "the the the", "to be or not to be"]
    rows = [(rng.choice(["en", "fr", None]), " ".join(rng.choices(parts, k=rng.randint(0, 25)))) for _ in range(120)]
    rows += [("en", t) for t in odd_texts()]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, phrase int")
    found = collocations(docs, min_count, most=40).collect()
    assert sorted(map(tuple, found)) == collocations_by_search(rows, min_count, 40)
    assert collocations(docs.where("false"), min_count).count() == 0


def test_differencing_balances_better_than_filling_in_turn():
    rng = random.Random(4)
    assert differenced([], 3) == [] and sorted(differenced([5, 5, 5], 3)) == [0, 1, 2]
    for _ in range(20):
        sizes = [int(rng.paretovariate(1.2) * 1000) for _ in range(400)]
        sums, filled = [0] * 4, [0] * 4
        for size, part in zip(sizes, differenced(sizes, 4), strict=True):
            sums[part] += size
        for size in sorted(sizes, reverse=True):
            filled[filled.index(min(filled))] += size
        assert sum(sums) == sum(sizes) and max(sums) <= max(filled)


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(5)
    texts = [*odd_texts(), *["".join(rng.choices("abé ", k=rng.randint(1, 400))) for _ in range(900)]] + ["copy" * 20] * 500
    docs = table(spark, texts).withColumn("shard", F.lit(99)).repartition(5)
    rows = number_slots(assign_shards(docs, 4)).collect()
    assert len(rows) == len(texts)
    sizes, slots, shard_of = collections.Counter(), collections.defaultdict(list), {}
    for r in rows:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        assert shard_of.setdefault(r["text"] or "", r["shard"]) == r["shard"]
        sizes[r["shard"]] += r["size"]
        slots[r["shard"]].append(r["slot"])
    # One text alone is larger than an even share.
    even = sorted(sizes.values())[:-1]
    assert max(sizes.values()) == 150_001 and max(even) - min(even) <= 2
    assert all(sorted(places) == list(range(len(places))) for places in slots.values())


def test_shards_of_an_empty_table(spark):
    assert number_slots(assign_shards(table(spark, []))).count() == 0
    assert collapse_runs(table(spark, [])).count() == 0
