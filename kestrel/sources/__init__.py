"""Readers and writers: Parquet tables, JSON lines, CSV (including decimal-comma
locales) and the headed CSV / columnar exports the jobs produce."""

from kestrel.sources.tables import read_table, table_path
from kestrel.sources.files import read_csv, read_csv_locale, read_json
from kestrel.sources.sinks import export_table, write_headed_csv, write_table

__all__ = [
    "read_table",
    "table_path",
    "read_csv",
    "read_csv_locale",
    "read_json",
    "export_table",
    "write_headed_csv",
    "write_table",
]
