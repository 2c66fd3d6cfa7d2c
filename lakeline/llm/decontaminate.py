"""Find documents that hold benchmark passages, also edited or reordered ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.llm.seeds import slot_filter, word_runs
from lakeline.llm.tables import stored, unpacked, whole_row


def tiles(places: np.ndarray, item_places: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy string tiling from shared word runs of length ``least``.

    ``places`` and ``item_places`` say where each shared run begins in the document and in the
    item.  The longest match is marked first (ties: the earliest in the document); marked words
    take no further part.  Returns (place, item place, words) of each tile.
    """
    found = []
    order = np.lexsort((places, places - item_places))
    a, b = places[order], item_places[order]
    while len(a):
        breaks = np.flatnonzero((np.diff(a) != 1) | (np.diff(b) != 1)) + 1
        starts = np.concatenate([[0], breaks])
        sizes = np.diff(np.append(starts, len(a)))
        best = np.lexsort((a[starts], -sizes))[0]
        x, y, words = int(a[starts[best]]), int(b[starts[best]]), int(sizes[best]) + least - 1
        found.append((x, y, words))
        free = ((a + least <= x) | (a >= x + words)) & ((b + least <= y) | (b >= y + words))
        a, b = a[free], b[free]
    return found


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, least_words: int = 5, least_share: float = 0.8, key: str = "doc_id"
) -> DataFrame:
    """Pairs of a document and a benchmark item most of whose words it holds.

    Word runs shared with any item seed the search: a fixed-size filter drops other runs during
    the scan, the rest are joined with the items' runs.  Each pair is then tiled (:func:`tiles`)
    with matches of ``least_words`` words or more, so moved sentences and small edits still
    count.  ``least_share`` of the item's words must be covered.

    Returns ``key``, ``item_id``, ``share`` and ``tiles`` (place, item_place, words), one row per
    row of ``docs`` and matching item.  Items shorter than ``least_words`` words and NULL texts
    match nothing.
    """

    @F.arrow_udf("array<struct<place: bigint, item_place: bigint, words: bigint>>")
    def tiled(seeds: pa.Array) -> pa.Array:
        out = []
        for row in seeds:
            values = row.values.flatten()
            made = tiles(values[0].to_numpy(), values[1].to_numpy(), least_words)
            out.append([{"place": x, "item_place": y, "words": n} for x, y, n in made])
        kind = pa.struct([("place", pa.int64()), ("item_place", pa.int64()), ("words", pa.int64())])
        return pa.array(out, pa.list_(kind))

    items = stored(
        benchmark.select("item_id", word_runs(least_words).alias("found")).select(
            "item_id", F.col("found.n_words").alias("item_words"), F.inline("found.runs").alias("item_place", "run", "slot")
        ),
        "benchmark-runs",
    )
    seeds = (
        docs.select(
            F.monotonically_increasing_id().alias("row_id"), key, word_runs(least_words, slot_filter(items)).alias("found")
        )
        .select("row_id", key, F.inline("found.runs").alias("place", "run", "slot"))
        .join(items.drop("slot"), "run")
    )
    # Tiles of the least length hold one seed for each `least_words` covered words, longer ones more.
    enough = F.count("*") * least_words >= F.col("item_words") * least_share
    pairs = (
        seeds.groupBy("row_id", key, "item_id", "item_words")
        .agg(F.collect_list(F.struct("place", "item_place")).alias("seeds"), enough.alias("enough"))
        .where("enough")
        .withColumn("tiles", tiled("seeds"))
    )
    share = F.aggregate("tiles", F.lit(0), lambda n, t: (n + t["words"]).cast("int")) / F.col("item_words")
    return pairs.select(key, "item_id", share.alias("share"), "tiles").where(F.col("share") >= least_share)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that match no benchmark item, with their input columns."""
    text_id = F.md5(F.coalesce("text", F.lit("")))
    matched = benchmark_matches(docs.select(text_id.alias("text_id"), "text"), benchmark, key="text_id", **options)
    matched = stored(matched.select("text_id").distinct(), "contaminated")
    rows = docs.select(whole_row(docs).alias("row"), text_id.alias("text_id"))
    return unpacked(rows.join(matched, "text_id", "left_anti"), "row", docs.columns, {})
