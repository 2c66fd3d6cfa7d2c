import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from pyspark.sql import types as T

from lakeline.operators import (
    clean_column_names,
    conform,
    dedupe_keys,
    latest_per_key,
    row_count,
    schema_from_ddl,
    select_columns,
    select_except,
)

# key k, order o, id; the comment column says whether the latest-rows step keeps the row.
EDGE_ROWS = [
    (1, 5, "a"),  # tie, kept
    (1, 5, "b"),  # tie, kept
    (1, None, "c"),  # NULL sorts last, dropped
    (None, 1, "d"),  # NULL keys form one group, dropped
    (None, 2, "e"),  # latest of the NULL group, kept
    (2, None, "f"),  # all-NULL tie, kept
    (2, None, "g"),  # all-NULL tie, kept
]


@pytest.fixture()
def edge(spark):
    return spark.createDataFrame(EDGE_ROWS, "k INT, o INT, id STRING")


@pytest.mark.parametrize("strategy", ["window", "aggregate", "narrow"])
def test_latest_keeps_ties_and_null_groups(edge, strategy):
    kept = sorted(r.id for r in latest_per_key(edge, ["k"], ["o"], strategy).collect())
    assert kept == ["a", "b", "e", "f", "g"]


def test_latest_keeps_a_user_rank_column(edge):
    df = edge.withColumn("Rank", edge.o * 10)
    out = latest_per_key(df, ["k"], ["o"])
    assert out.columns == ["k", "o", "id", "Rank"]
    assert sorted(r.Rank for r in out.collect() if r.Rank is not None) == [20, 50, 50]


def test_latest_rejects_empty_lists(edge):
    with pytest.raises(ValueError):
        latest_per_key(edge, [], ["o"])
    with pytest.raises(ValueError):
        latest_per_key(edge, ["k"], [])


def test_dedupe_one_row_per_key_null_included(edge):
    out = dedupe_keys(edge, ["k"]).collect()
    assert sorted((r.k is None, r.k) for r in out) == [(False, 1), (False, 2), (True, None)]
    by_key = {r.k: r.id for r in out}
    assert by_key[1] in "abc" and by_key[None] in "de" and by_key[2] in "fg"
    with pytest.raises(ValueError):
        dedupe_keys(edge, [])


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(
            st.one_of(st.none(), st.integers(0, 3)),
            st.one_of(st.none(), st.integers(0, 3)),
            st.integers(0, 1000),
        ),
        max_size=25,
    )
)
def test_latest_matches_brute_force_and_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "k INT, o INT, v INT")
    got = [tuple(r) for r in latest_per_key(df, ["k"], ["o"]).collect()]
    expected = []
    for k in {r[0] for r in rows}:
        group = [r for r in rows if r[0] == k]
        orders = [r[1] for r in group if r[1] is not None]
        best = max(orders) if orders else None
        expected += [r for r in group if r[1] == best]
    key = lambda r: tuple((x is None, x or 0) for x in r)
    assert sorted(got, key=key) == sorted(expected, key=key)
    again = latest_per_key(latest_per_key(df, ["k"], ["o"]), ["k"], ["o"])
    assert sorted(map(tuple, again.collect()), key=key) == sorted(got, key=key)
    joined = latest_per_key(df, ["k"], ["o"], strategy="aggregate")
    assert sorted(map(tuple, joined.collect()), key=key) == sorted(got, key=key)


def test_select_keeps_order_and_rejects_expressions(edge):
    assert select_columns(edge, ["id", "k"]).columns == ["id", "k"]
    assert select_columns(edge, None).columns == ["k", "o", "id"]
    with pytest.raises(AnalysisException):
        select_columns(edge, ["k+1"]).collect()


def test_select_except_ignores_unknown(edge):
    assert select_except(edge, ["o", "nope"]).columns == ["k", "id"]


def test_clean_names_and_collisions(spark):
    df = spark.createDataFrame([(1, 2)], "`Full Name` INT, `Bonus %` INT")
    assert clean_column_names(df).columns == ["FullName", "Bonus"]
    clash = spark.createDataFrame([(1, 2)], "`A B` INT, `AB%` INT")
    with pytest.raises(ValueError):
        clean_column_names(clash)


def test_row_count_flag(spark, edge):
    row = row_count(edge, 5).first()
    assert (row.row_count, row.passed) == (7, True)
    assert row_count(edge.limit(5), 5).first().passed is False


def test_conform_casts_adds_removes_and_attaches_metadata(spark):
    target = schema_from_ddl(
        "id INT COMMENT 'key', amount DECIMAL(15,2), code CHAR(4), note STRING"
    )
    df = spark.createDataFrame(
        [(2.9, 1.005, "toolong", "x"), (1.0, -5.995, "ab", "y")],
        "ID DOUBLE, amount DOUBLE, code STRING, extra STRING",
    )
    out = conform(df, target)
    assert out.columns == ["id", "amount", "code", "note"]
    rows = out.collect()
    assert [r.id for r in rows] == [2, 1]
    assert [str(r.amount) for r in rows] == ["1.01", "-6.00"]
    assert [r.code for r in rows] == ["toolong", "ab"]
    assert all(r.note is None for r in rows)
    fields = {f.name: f for f in out.schema.fields}
    assert fields["id"].metadata["comment"] == "key"
    assert fields["code"].metadata["declared_type"] == "char(4)"
    assert isinstance(fields["code"].dataType, T.StringType)


def test_conform_rejects_string_to_int(spark):
    target = schema_from_ddl("id INT")
    with pytest.raises(AnalysisException):
        conform(spark.createDataFrame([("1",)], "id STRING"), target)


def test_aggregate_strategy_matches_on_many_order_columns(spark, sf_mid):
    from lakeline.jobs import sales

    df = sales.sales_input(spark, sf_mid)
    a = latest_per_key(df, ["i_item_id", "cs_sold_date_sk"], ["cs_sold_date_sk", "cs_sold_time_sk"])
    b = latest_per_key(
        df, ["i_item_id", "cs_sold_date_sk"], ["cs_sold_date_sk", "cs_sold_time_sk"], "aggregate"
    )
    assert a.columns == b.columns
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_dedupe_is_idempotent_and_returns_input_rows(spark, sf_mid):
    df = spark.read.parquet(f"{sf_mid}/crm_customers.parquet")
    once = dedupe_keys(df, ["c_custkey"])
    twice = dedupe_keys(once, ["c_custkey"])
    assert twice.count() == once.count() == df.select("c_custkey").distinct().count()
    # Compared in Python: exceptAll over a dropDuplicates result trips an internal error in
    # Spark 4.1's optimizer.
    source = {tuple(r) for r in df.collect()}
    assert all(tuple(r) in source for r in once.collect())


def test_limit_rows(edge):
    from lakeline.operators import limit_rows

    assert limit_rows(edge, 3).count() == 3
    assert limit_rows(edge, 100).count() == 7
    with pytest.raises(ValueError):
        limit_rows(edge, -1)


@settings(max_examples=6, deadline=None)
@given(
    st.lists(
        st.tuples(st.one_of(st.none(), st.integers(0, 2)), st.integers(0, 40)),
        max_size=40,
    )
)
def test_next_value_matches_brute_force(spark, rows):
    from pyspark.sql import functions as F

    from lakeline.operators.dedupe import next_value_per_key

    df = spark.createDataFrame(rows, "k INT, v INT")
    got = {(r.k, r.v): r.nxt for r in next_value_per_key(df, "k", "v", F.floor(F.col("v") / 7), "nxt").collect()}
    expected = {}
    for k, v in set(rows):
        later = [w for kk, w in set(rows) if kk == k and w > v]
        expected[(k, v)] = min(later) if later else None
    assert got == expected


def test_totals_above_cover_all_ranges(spark):
    from lakeline.operators.totals import totals_above

    values = [(v, v % 7) for v in range(-500, 500)]
    found = totals_above(spark.createDataFrame(values, "level int, amount bigint").repartition(5), "level", ["amount"])
    assert {r.level: r.amount_above for r in found.collect()} == {v: sum(a for w, a in values if w > v) for v, _ in values}
    assert totals_above(spark.createDataFrame([], "level int, amount bigint"), "level", ["amount"]).count() == 0
