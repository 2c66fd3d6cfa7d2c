"""Loads into a table of latest rows against plain Python; all rows are made up."""

import random

import pytest

from lakeline.session import fresh_schema
from lakeline.sinks.upsert import LatestRowTable

SCHEMA = "k long, at int, name string, source string"


def expected(loads):
    """The final rows, and per load inserted, updated, unchanged and rows afterwards."""
    table, counts = {}, []
    low = lambda v: (v is not None, v)
    rank = lambda r: (low(r[1]), *map(low, r))
    for rows in loads:
        best = {}
        for row in (r for r in rows if r[0] is not None):
            best[row[0]] = max(best.get(row[0], row), row, key=rank)
        inserted = updated = 0
        for key, row in best.items():
            old = table.get(key)
            inserted += old is None
            if old is None or rank(row) > rank(old):
                updated += old is not None and row[2] != old[2]
                table[key] = row
        counts.append((len(rows), inserted, updated, len(best) - inserted - updated, len(table)))
    return table, counts


def some_loads(rng):
    one = lambda: (rng.choice([None, *range(12)]), rng.choice([None, *range(5)]), rng.choice([None, "a", "B", "é"]), rng.choice("xy"))
    return [[one() for _ in range(rng.randint(0, 12))] for _ in range(5)]


def test_loads_in_any_order_keep_the_latest_rows(spark):
    loads = some_loads(random.Random(1))
    finals = []
    for order in (range(5), [3, 0, 4, 1, 2]):
        table = LatestRowTable(f"{fresh_schema(spark, 't')}.c", "k", "at", ["source"], buckets=4)
        want, counts = expected([loads[i] for i in order])
        for i, count in zip(order, counts, strict=True):
            for _ in range(2):  # a repeated load changes nothing
                assert tuple(table.load(spark.createDataFrame(loads[i], SCHEMA), i).values()) == count
        rows = {r.k: tuple(r) for r in table.read(spark).collect()}
        assert rows == want and table.loads(spark).count() == 5
        aside = spark.read.table(f"{table.name}_without_key")
        assert aside.count() == sum(r[0] is None for rows in loads for r in rows)
        finals.append(rows)
    assert finals[0] == finals[1]


def test_a_load_that_fails_midway_is_completed(spark, monkeypatch):
    table = LatestRowTable(f"{fresh_schema(spark, 't')}.c", "k", "at", buckets=4)
    rows = lambda *values: spark.createDataFrame([(k, at, name, "s") for k, at, name in values], SCHEMA)
    table.load(rows((1, 1, "a"), (2, 1, "b")), 1)
    with monkeypatch.context() as patch:
        patch.setattr(LatestRowTable, "_apply", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.load(rows((1, 2, "A"), (3, 1, "c")), 2)
    assert table.loads(spark).count() == 1
    assert table.load(rows((3, 2, "c")), 3) == {"rows_read": 1, "inserted": 0, "updated": 0, "unchanged": 1, "rows_after": 3}
    assert {r.k: r.name for r in table.read(spark).collect()} == {1: "A", 2: "b", 3: "c"}
    assert table.load(rows((1, 2, "A"), (3, 1, "c")), 2)["updated"] == 1


def test_parts_without_changes_are_not_written(spark):
    from pyspark.sql import functions as F

    table = LatestRowTable(f"{fresh_schema(spark, 't')}.c", "k", "at", buckets=8)
    table.load(spark.range(100).selectExpr("id AS k", "1 AS at", "'a' AS name", "'s' AS source"), 1)
    files = lambda: {r[0] for r in spark.read.table(table.name).select(F.input_file_name()).distinct().collect()}
    before = files()
    table.load(spark.createDataFrame([(5, 2, "b", "s"), (6, 0, "late", "s")], SCHEMA), 2)
    assert len(files() & before) == len(before) - 1


def test_a_load_shuffles_its_own_rows_and_not_the_table(spark, capsys):
    from pyspark.sql import functions as F

    from lakeline.sinks.upsert import BUCKET

    table = LatestRowTable(f"{fresh_schema(spark, 't')}.c", "k", "at", buckets=4)
    table.load(spark.range(100).selectExpr("id AS k", "1 AS at", "'a' AS name", "'s' AS source"), 1)
    newer = spark.range(3).selectExpr("id AS k", "struct(id AS k, 2 AS at, 'b' AS name, 's' AS source) AS new")
    merged = table._merged(spark.read.table(table.name), newer, F.lit(0).alias(BUCKET))
    merged.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert merged.where("name = 'b'").count() == 3 and merged.count() == 100
