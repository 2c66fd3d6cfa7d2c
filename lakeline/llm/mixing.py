"""Mix sources to target weights by repeating or thinning whole documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeline.llm.tables import stored, unpacked, whole_row

WORD = r"[^\x20\x09-\x0D]++"


def word_count(column: str = "text") -> Column:
    """Words between ASCII white space; zero for NULL."""
    return F.coalesce(F.regexp_count(F.col(column), F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(
    sizes: DataFrame, weights: Sequence[float], share: float, most_repeats: float
) -> DataFrame:
    """Per source: ``source_size`` and the ``target`` number of words in the mix.

    ``sizes`` has one row per document with ``source`` and ``size``.  Sources ordered by code
    point, NULL last, take the weights in turn.  Their targets share ``share`` times all words in
    proportion to their weights; none may exceed ``most_repeats`` times its source, and what a
    capped source cannot take is shared by the others.  Sources are filled up in the order in
    which they reach their cap, so running sums over the (few) sources give the final level.
    """
    every = Window.partitionBy()
    totals = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn(
            "weight",
            F.element_at(
                F.array(*[F.lit(float(w)) for w in weights]),
                ((F.col("place") - 1) % len(weights) + 1).cast("int"),
            ),
        )
        .withColumn("cap", F.col("source_size") * F.lit(float(most_repeats)))
        .withColumn("whole", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    earlier = Window.orderBy("full_at", "place").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.orderBy("full_at", "place").rowsBetween(0, Window.unboundedFollowing)
    level = (F.col("whole") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    # The first source that the level leaves below its cap sets the level for all after it.
    open_level = F.min(F.when(F.col("level") < F.col("full_at"), F.struct("full_at", "place", "level")))
    return (
        totals.withColumn("level", level)
        .withColumn("open", open_level.over(every))
        .select(
            "source",
            "source_size",
            F.coalesce(F.least(F.col("open.level") * F.col("weight"), F.col("cap")), F.col("cap")).alias("target"),
        )
    )


def mix_counts(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    share: float = 1.5,
    most_repeats: float = 2.0,
    seed: int = 42,
) -> DataFrame:
    """How often each document enters the mix.

    A source's repetition rate is its target over its size.  A document is taken floor(rate)
    times, plus once more when a hash of the seed, its id and its text falls below the fraction,
    so a rerun draws the same mix.

    Returns the input columns plus ``size``, ``source_size``, ``target`` and ``copies``.  NULL
    and empty texts have size zero; a source without words gets target zero and no copies.
    Repeated rows draw alike.
    """
    sized = docs.select(
        whole_row(docs).alias("row"),
        F.col("source"),
        word_count().alias("size"),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 11) / F.lit(float(1 << 53))).alias("draw"),
    )
    sizes = docs.select("source", word_count().alias("size"))
    # Stored, so that the planner knows how small it is before it decides how to join the texts.
    targets = stored(source_targets(sizes, weights, share, most_repeats), "targets").withColumnRenamed("source", "of")
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    copies = F.floor(rate) + (F.col("draw") < rate - F.floor(rate)).cast("bigint")
    mixed = sized.join(targets, F.col("source").eqNullSafe(F.col("of")), "left")
    return unpacked(
        mixed,
        "row",
        docs.columns,
        {"size": F.col("size"), "source_size": F.col("source_size"), "target": F.col("target"), "copies": copies},
    )


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: each document as many times as :func:`mix_counts` says, input columns only."""
    counted = mix_counts(docs.select(whole_row(docs).alias("doc"), "doc_id", "text", "source"), **options)
    repeated = counted.where("copies > 0").select("doc", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
    return repeated.select(*[F.col("doc").getField(c).alias(c) for c in docs.columns])
