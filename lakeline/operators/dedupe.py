"""Deduplication: one row per key, or the latest rows per key with ties kept."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ways to find the latest rows; see latest_per_key.
STRATEGIES = ("window", "aggregate", "narrow")


def dedupe_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Exactly one (arbitrary) input row per distinct key; NULL keys form one group.

    Planned as an aggregate with a map-side partial step, so a hot key is collapsed on every input
    partition before the shuffle.  It is a hash aggregate where the keys are all the columns, and
    a sort aggregate where a text or binary column is carried along.
    """
    cols = list(columns or [])
    if not cols:
        raise ValueError("dedupe needs at least one key column")
    return df.dropDuplicates(cols)


def _unused_name(df: DataFrame, base: str) -> str:
    taken = {c.lower() for c in df.columns}
    name, i = base, 0
    while name.lower() in taken:
        i += 1
        name = f"{base}_{i}"
    return name


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], strategy: str = "window"
) -> DataFrame:
    """Rows ranked first per key when every ``order`` column sorts descending, NULLs last.

    All ties survive, so keys need not become unique; NULL keys form one group.

    ``strategy="window"`` (default) ranks with a literal ``rank = 1`` filter, which Spark plans
    as a ``WindowGroupLimit`` on both sides of the shuffle: each map task forwards only its
    local leaders, so a hot key ships a handful of rows rather than all of them.

    ``strategy="aggregate"`` suits keys whose tied leaders are themselves a large share of the
    data: each key's best order tuple comes from a hash aggregate with a map-side partial step,
    and the rows are joined back to it null-safely.  That join is an ordinary equi-join, so
    adaptive execution can split a hot key's partition over many tasks.

    ``strategy="narrow"`` suits wide rows most of which are leaders: it ranks only the distinct
    values of keys and order and keeps the rows that have the first ones.  So no task sorts whole
    rows just to pass nearly all of them on.  The input is computed twice.
    """
    keys, order = list(keys or []), list(order or [])
    if not keys:
        raise ValueError("rank needs at least one key column")
    if not order:
        raise ValueError("rank needs at least one order column")
    if strategy not in STRATEGIES:
        raise ValueError(f"unknown strategy {strategy!r}")
    if strategy == "aggregate":
        return _latest_by_aggregate(df, keys, order)
    if strategy == "narrow":
        return _latest_by_narrow_rank(df, keys, order)
    helper = _unused_name(df, "_latest_rank")
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order])
    return df.withColumn(helper, F.rank().over(window)).filter(F.col(helper) == 1).drop(helper)


def _latest_by_aggregate(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    # A struct compares field by field with NULL lowest, so its max is the first row in
    # "descending, NULLs last" order.  A single column's plain max is the same value, and Spark
    # keeps it in a hash aggregate where a struct needs a sort.
    single = len(order) == 1
    leader = F.col(order[0]) if single else F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)])
    best = _unused_name(df, "_latest_best")
    renamed = {k: _unused_name(df, f"_latest_key{i}") for i, k in enumerate(keys)}
    top = (
        df.groupBy(*keys)
        .agg(F.max(leader).alias(best))
        .select(*[F.col(k).alias(renamed[k]) for k in keys], best)
    )
    on = None
    for k in keys:
        cond = df[k].eqNullSafe(top[renamed[k]])
        on = cond if on is None else on & cond
    joined = df.join(top, on, "inner")
    keep = None
    for i, c in enumerate(order):
        cond = df[c].eqNullSafe(F.col(best) if single else F.col(best).getField(f"o{i}"))
        keep = cond if keep is None else keep & cond
    return joined.filter(keep).select(*[df[c] for c in df.columns])


def _latest_by_narrow_rank(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    columns = list(dict.fromkeys([*keys, *order]))
    leaders = latest_per_key(df.select(*columns).distinct(), keys, order)
    leaders = leaders.select(*[F.col(c).alias(f"_leader_{i}") for i, c in enumerate(columns)])
    same = [df[c].eqNullSafe(leaders[f"_leader_{i}"]) for i, c in enumerate(columns)]
    return df.join(leaders, reduce(and_, same), "left_semi")


def next_value_per_key(
    pairs: DataFrame, key: str, value: str, bucket: Column, name: str = "next_value"
) -> DataFrame:
    """For each distinct ``(key, value)``, the key's next greater ``value`` (NULL for the last).

    Values are split into ``bucket`` ranges (a column expression that grows with ``value``, a
    day for timestamps): a lead inside each (key, bucket) finds most successors, and a lead over
    each key's per-bucket minimums (one row per key and bucket) supplies the rest, so no task
    orders all values of a hot key.
    """
    distinct = pairs.select(key, value).distinct().withColumn("_bucket", bucket)
    inner = distinct.withColumn(
        "_inner_next", F.lead(value).over(Window.partitionBy(key, "_bucket").orderBy(value))
    )
    firsts = distinct.groupBy(key, "_bucket").agg(F.min(value).alias("_first"))
    firsts = firsts.withColumn(
        "_following_first", F.lead("_first").over(Window.partitionBy(key).orderBy("_bucket"))
    ).select(F.col(key).alias("_fk"), F.col("_bucket").alias("_fb"), "_following_first")
    joined = inner.join(
        firsts, inner[key].eqNullSafe(firsts["_fk"]) & (inner["_bucket"] == firsts["_fb"]), "inner"
    )
    return joined.select(
        inner[key], inner[value], F.coalesce("_inner_next", "_following_first").alias(name)
    )
