"""Fact-to-dimension equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame


def join_dimension(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``fact_key = dim_key``, keeping every column of both sides.

    No hint is forced: Catalyst broadcasts the dimension only when its estimated size is under
    ``spark.sql.autoBroadcastJoinThreshold`` (a checked bound), otherwise it sort-merges, and
    AQE may switch to a broadcast at run time or split a hot key's partition
    (``spark.sql.adaptive.skewJoin.enabled``).  NULL keys never match.
    """
    return fact.join(dim, fact[fact_key] == dim[dim_key], how)
