"""Row and column operators: each takes a DataFrame and returns a DataFrame."""

from lakeline.operators.columns import clean_column_names, clean_name, select_columns, select_except
from lakeline.operators.conform import conform, load_schema, schema_from_ddl
from lakeline.operators.dedupe import dedupe_keys, latest_per_key
from lakeline.operators.join import join_dimension
from lakeline.operators.rows import filter_rows, limit_rows, row_count

__all__ = [
    "clean_name",
    "conform",
    "dedupe_keys",
    "filter_rows",
    "join_dimension",
    "latest_per_key",
    "limit_rows",
    "load_schema",
    "row_count",
    "schema_from_ddl",
    "select_columns",
    "select_except",
]
