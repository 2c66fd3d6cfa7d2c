"""Writers: catalog tables and folders."""

from lakeline.sinks.tables import ensure_schema, table_name, write_path, write_table

__all__ = ["ensure_schema", "table_name", "write_path", "write_table"]
