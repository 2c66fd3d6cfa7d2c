"""Expectations: named SQL predicates whose violations are counted while rows are kept.

The counts take one aggregate pass (partial counts per partition, one tiny merge), over a batch
or over the stored rows of a streaming table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Expectation:
    name: str
    condition: str

    def holds(self) -> Column:
        """True when the predicate is true; false for false and for NULL."""
        return F.coalesce(F.expr(self.condition), F.lit(False))


# The two checks every bronze topic table carries; the second name contains a space.
BRONZE_EXPECTATIONS = (
    Expectation("valid_topic", "topic IS NOT NULL"),
    Expectation("valid records", "parsed_records IS NOT NULL"),
)


def _metric_names(i: int) -> tuple[str, str]:
    return f"passed_{i}", f"failed_{i}"


def _count_columns(expectations: Sequence[Expectation]) -> list[Column]:
    cols = []
    for i, e in enumerate(expectations):
        passed, failed = _metric_names(i)
        ok = e.holds()
        cols.append(F.count_if(ok).alias(passed))
        cols.append(F.count_if(~ok).alias(failed))
    return cols


def expectation_counts(df: DataFrame, expectations: Sequence[Expectation]) -> list[tuple[int, int]]:
    """Passed and failed rows per rule."""
    counts = df.agg(*_count_columns(expectations)).first()
    return [tuple(counts[name] for name in _metric_names(i)) for i in range(len(expectations))]


def expectation_report(df: DataFrame, expectations: Sequence[Expectation]) -> DataFrame:
    """One row per rule: ``rule``, ``passed`` and ``failed`` (false or NULL) counts."""
    if not expectations:
        raise ValueError("no expectations given")
    counts = df.agg(*_count_columns(expectations))
    rows = [
        F.struct(
            F.lit(e.name).alias("rule"),
            F.col(_metric_names(i)[0]).cast("bigint").alias("passed"),
            F.col(_metric_names(i)[1]).cast("bigint").alias("failed"),
        )
        for i, e in enumerate(expectations)
    ]
    return counts.select(F.inline(F.array(*rows)))
