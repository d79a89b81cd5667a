"""Sources and sinks: Parquet tables, export workbooks, stored results."""
from fleetlens.sources.tables import read_table, table_path

__all__ = [
    "read_table",
    "table_path",
]
