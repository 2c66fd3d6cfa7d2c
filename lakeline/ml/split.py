"""Seeded train/test split that depends only on each row's key.

A row is a test row when the first 8 hex digits of ``md5('<seed>:<key>')``, read as an unsigned
32-bit number, are below ``floor(fraction * 2**32)``.  The decision is a column expression, so
it is the same for any partitioning or row order, rows sharing a key share a side, and no
shuffle or sampling state is involved.  The test share is approximately ``fraction``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_threshold(fraction: float) -> int:
    """``floor(fraction * 2**32)``."""
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    return math.floor(fraction * 2**32)


def is_test_row(key: Column | str, seed: int = 42, fraction: float = 0.2) -> Column:
    """True for rows on the test side."""
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")
    return head < F.lit(split_threshold(fraction))


def usable_rows(df: DataFrame, features: Sequence[str], label: str) -> DataFrame:
    """Rows whose label and every feature are non-NULL."""
    cond = F.col(label).isNotNull()
    for f in features:
        cond = cond & F.col(f).isNotNull()
    return df.filter(cond)


def train_test_split(
    df: DataFrame, key: str, seed: int = 42, fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """(train, test) sides of ``df``: disjoint and together complete."""
    flag = is_test_row(key, seed, fraction)
    return df.filter(~flag), df.filter(flag)
