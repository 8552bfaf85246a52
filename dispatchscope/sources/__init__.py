"""Readers and writers: Parquet tables, CSV exports and shared storage."""
from dispatchscope.sources.parquet import read_parquet, read_year, write_parquet
from dispatchscope.sources.storage import new_run_dir, shared_dir
from dispatchscope.sources.tables import read_calls, read_incidents, read_refresh, read_table

__all__ = [
    "new_run_dir",
    "read_calls",
    "read_incidents",
    "read_parquet",
    "read_refresh",
    "read_table",
    "read_year",
    "shared_dir",
    "write_parquet",
]
