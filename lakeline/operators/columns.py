"""Projections: keep columns, drop columns, and clean header names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def select_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the named columns in the given order; no list (or ``['*']``) keeps all of them.

    Entries are column names, never SQL expressions: ``'k+1'`` fails to resolve.
    """
    cols = list(columns) if columns else ["*"]
    return df.select(*cols)


def select_except(
    df: DataFrame, drop: Sequence[str], columns: Sequence[str] | None = None
) -> DataFrame:
    """Select ``columns`` (default all) and then drop ``drop``; unknown names are ignored."""
    out = select_columns(df, columns)
    return out.drop(*drop) if drop else out


def clean_name(header: str) -> str:
    """A spreadsheet header as a column name: every space and every '%' deleted, nothing else."""
    return header.replace(" ", "").replace("%", "")


def clean_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`clean_name`; two names that clean alike are an error."""
    cleaned = [clean_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for original, new in zip(df.columns, cleaned):
        if new.lower() in seen:
            raise ValueError(
                f"headers {seen[new.lower()]!r} and {original!r} both clean to {new!r}"
            )
        seen[new.lower()] = original
    return df.toDF(*cleaned)
