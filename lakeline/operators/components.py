"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeline.sinks.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node of its component: ``node``, ``root``.

    ``links`` has two columns ``a`` and ``b`` of one sortable type.  Every step points the larger
    neighbours of a node to its smallest neighbour, then the smaller ones, until each component
    is a star around its smallest node; the number of steps grows with the logarithm of the
    longest chain.  Minima are partial aggregates and each step is stored, so neither a node with
    very many links nor a lost executor holds up the job.  NULLs and self-links are ignored.
    """
    links = stored(_ordered(links), "links")
    seen = None
    while (state := _state(links)) != seen:
        seen = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
        larger = links.join(least, "a").select("least", F.col("b").alias("node"))
        larger = _ordered(larger.select(F.col("least").alias("a"), F.col("node").alias("b")))
        smaller = larger.groupBy("b").agg(F.min("a").alias("least"))
        pulled = larger.join(smaller, "b").select(F.col("least").alias("a"), F.explode(F.array("a", "b")).alias("b"))
        links = stored(_ordered(pulled), "links")
    return links.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(
        links.select(F.col("a").alias("node"), F.col("a").alias("root")).distinct()
    )


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the smaller node first."""
    return (
        links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    )


def _state(links: DataFrame) -> tuple:
    total = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), total).first())
