"""Row identity, result columns and stored intermediate tables shared by the operators."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeline.sinks.tables import stored

__all__ = ["stored", "text_bytes", "unpacked", "whole_row"]


def text_bytes(column: str = "text") -> Column:
    """A text column as UTF-8 bytes, NULL as no bytes."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def whole_row(df: DataFrame) -> Column:
    """All columns of a row in one struct, so that helper columns cannot clash with them."""
    return F.struct(*[F.col(f"`{c}`") for c in df.columns])


def unpacked(df: DataFrame, row: str, columns: list[str], results: Mapping[str, Column]) -> DataFrame:
    """The columns of the struct ``row`` followed by ``results``; a result replaces an input
    column of the same name (whatever its case)."""
    taken = {c.lower() for c in results}
    kept = [F.col(row).getField(c).alias(c) for c in columns if c.lower() not in taken]
    return df.select(*kept, *[value.alias(name) for name, value in results.items()])
