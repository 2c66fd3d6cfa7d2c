"""Conform a DataFrame to a target schema, and load such schemas from files."""

from __future__ import annotations

import json
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import types as T

# Field-metadata key for the declared CHAR(n) / VARCHAR(n) of a column stored as a plain string.
# Spark gives it no meaning, so every reader of a stored table gets the text unpadded.
DECLARED_TYPE_KEY = "declared_type"


def _chars_as_metadata(dtype: T.DataType) -> tuple[T.DataType, str | None]:
    if isinstance(dtype, T.CharType):
        return T.StringType(), f"char({dtype.length})"
    if isinstance(dtype, T.VarcharType):
        return T.StringType(), f"varchar({dtype.length})"
    return dtype, None


def chars_to_metadata(schema: T.StructType) -> T.StructType:
    """Replace top-level CHAR/VARCHAR types by STRING carrying the length as metadata only.

    Values are then neither padded nor length-checked when conformed or written.
    """
    fields = []
    for f in schema.fields:
        dtype, marker = _chars_as_metadata(f.dataType)
        meta = dict(f.metadata or {})
        if marker:
            meta[DECLARED_TYPE_KEY] = marker
        fields.append(T.StructField(f.name, dtype, f.nullable, meta))
    return T.StructType(fields)


def schema_from_ddl(ddl: str) -> T.StructType:
    """Parse ``name TYPE [COMMENT '...'], ...``; comments become field metadata."""
    return chars_to_metadata(T.StructType.fromDDL(ddl))


def load_schema(path: str | Path) -> T.StructType:
    """Load a target schema: Spark's JSON form (``*.json``) or a DDL string (any other file)."""
    text = Path(path).read_text(encoding="utf-8")
    if str(path).endswith(".json"):
        return chars_to_metadata(T.StructType.fromJson(json.loads(text)))
    return schema_from_ddl(" ".join(text.split()))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Reorder, cast, add and remove columns to match ``schema`` exactly (``DataFrame.to``).

    Names match case-insensitively; extra columns go, missing nullable ones arrive as NULL;
    numbers cast with the store-assignment rules (DOUBLE to DECIMAL rounds half up from the
    double's shortest decimal text), and field metadata such as comments is attached.  A string
    bound to a number, or a missing NOT NULL column, is an analysis error.
    """
    return df.to(schema)
