"""Running totals over a whole table, without one task that sorts it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.sinks.tables import stored


def totals_above(levels: DataFrame, order: str, amounts: Sequence[str]) -> DataFrame:
    """``levels`` with ``<amount>_above``: the sum of each amount over all rows with a greater ``order``.

    ``order`` must be unique and not NULL, so aggregate by it first.  The table is dealt out by ranges
    of ``order``.  Each range adds up its own rows, and one row per range carries what lies above.
    """
    ranges = stored(levels.repartitionByRange(F.desc(order)).withColumn("_range", F.spark_partition_id()), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, -1)
    whole = ranges.groupBy("_range").agg(*[F.sum(a).alias(f"_{a}") for a in amounts])
    whole = whole.select("_range", *[F.coalesce(F.sum(f"_{a}").over(before), F.lit(0)).alias(f"_{a}") for a in amounts])
    inside = ranges.select("*", *[F.coalesce(F.sum(a).over(within), F.lit(0)).alias(f"_in_{a}") for a in amounts])
    return inside.join(F.broadcast(whole), "_range").select(
        *levels.columns, *[(F.col(f"_{a}") + F.col(f"_in_{a}")).alias(f"{a}_above") for a in amounts]
    )
