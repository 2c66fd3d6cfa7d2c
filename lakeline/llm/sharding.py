"""Deal documents out to shards of nearly equal size, with all copies of a text in one shard.

Copies must stay together (so that a later pass over one shard sees them all), which makes each
group of equal texts an indivisible item.  Karmarkar-Karp differencing balances such items better
than filling the emptiest shard in turn: it keeps partial partitions, and always joins the two
with the largest spread, the fullest part of one with the emptiest of the other.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import stored, text_bytes, unpacked, whole_row

# Groups of texts smaller than this fraction of the whole are dealt in as many bundles.  The
# bundles are far smaller than a shard, so they cost no balance, and the differencing works on at
# most twice this many items however many documents there are.
BUNDLES = 1 << 14


def differenced(sizes: Sequence[int], parts: int) -> list[int]:
    """The part (from 0) of each item, by Karmarkar-Karp differencing."""
    # A partial partition: its spread (negative, for the heap), a number that settles ties, the
    # parts' sizes less the smallest, largest first, and the parts' items as nested pairs.
    heap = [(-size, i, [size] + [0] * (parts - 1), [i] + [None] * (parts - 1)) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    place = [0] * len(sizes)
    if not heap:
        return place
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, number, others, more = heap[0]
        joined = [
            (a + b, x if y is None else y if x is None else (x, y))
            for a, b, x, y in zip(sums, reversed(others), items, reversed(more), strict=True)
        ]
        joined.sort(key=lambda part: -part[0])
        least = joined[-1][0]
        sums = [size - least for size, _ in joined]
        heapq.heapreplace(heap, (-sums[0], number, sums, [held for _, held in joined]))
    for part, held in enumerate(heap[0][3]):
        pending = [held]
        while pending:
            held = pending.pop()
            if isinstance(held, tuple):
                pending += held
            elif held is not None:
                place[held] = part
    return place


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Give every document a shard; equal texts share one.

    Returns the input columns plus ``size`` (UTF-8 bytes of the text and one more for its end) and
    ``shard`` (from 0).  A NULL text counts as an empty one.  Repeated rows are copies like any
    other.  A group of copies that exceeds an even share fills a shard alone, and the others stay
    even.  The texts are read twice and never shuffled.
    """
    spark = docs.sparkSession
    size = (F.octet_length(text_bytes()) + 1).cast("bigint")
    # Two texts with one hash would merely share a shard.
    group = F.xxhash64(text_bytes())
    groups = stored(docs.groupBy(group.alias("group")).agg(F.sum(size).alias("size")), "text-groups")
    whole = groups.agg(F.sum("size")).first()[0] or 0
    alone = F.col("size") > whole // BUNDLES
    bundle = lambda key: F.pmod(key, F.lit(BUNDLES))
    items = (
        groups.select(alone.alias("alone"), F.when(alone, F.col("group")).otherwise(bundle(F.col("group"))).alias("item"), "size")
        .groupBy("alone", "item")
        .agg(F.sum("size").alias("size"))
        .orderBy(F.desc("size"), "alone", "item")
        .collect()
    )
    parts = differenced([row["size"] for row in items], shards)
    placed = spark.createDataFrame(
        [(row["alone"], row["item"], part) for row, part in zip(items, parts, strict=True)],
        "alone boolean, item bigint, shard int",
    )
    single = F.broadcast(placed.where("alone").select(F.col("item").alias("group"), F.col("shard").alias("own")))
    bundled = F.broadcast(placed.where("NOT alone").select(F.col("item").alias("bundle"), F.col("shard").alias("shared")))
    dealt = (
        docs.select(whole_row(docs).alias("row"), size.alias("size"), group.alias("group"), bundle(group).alias("bundle"))
        .join(single, "group", "left")
        .join(bundled, "bundle", "left")
    )
    return unpacked(dealt, "row", docs.columns, {"size": F.col("size"), "shard": F.coalesce("own", "shared")})


def number_slots(sharded: DataFrame) -> DataFrame:
    """Number the rows of each ``shard`` from 0 without gaps, in a new column ``slot``.

    The rows are written once, each file sorted by shard.  A row's slot follows from its place in
    its file and the number of rows that earlier files hold of its shard, so no task sees a whole
    shard and nothing but those counts is shuffled.
    """
    packed = sharded.select(whole_row(sharded).alias("row"), F.col("shard"))
    rows = stored(packed.sortWithinPartitions("shard"), "shards")
    rows = rows.select("*", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("place"))
    earlier = Window.partitionBy("shard").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy("shard", "file")
        .agg(F.min("place").alias("first"), F.count("*").alias("rows"))
        .select("shard", "file", (F.coalesce(F.sum("rows").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    )
    # Stored, so that the planner knows how small it is.
    starts = stored(starts, "shard-starts").withColumnRenamed("shard", "of")
    numbered = rows.join(starts, (F.col("shard").eqNullSafe(F.col("of"))) & (rows["file"] == starts["file"]))
    return unpacked(numbered, "row", sharded.columns, {"slot": F.col("place") + F.col("shift")})
