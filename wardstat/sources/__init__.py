"""Sources and sinks: the survey extract, the warehouse star, Parquet and JDBC."""

from wardstat.sources.extract import (
    as_raw_extract,
    read_extract,
    read_extract_csv,
    read_extract_folder,
    table_path,
)
from wardstat.sources.sinks import child_names, new_run_dir, shared_dir, write_jdbc, write_parquet
from wardstat.sources.warehouse import read_loaded_star, read_star_jdbc, read_star_tables

__all__ = [
    "as_raw_extract",
    "child_names",
    "new_run_dir",
    "read_extract",
    "read_extract_csv",
    "read_extract_folder",
    "read_loaded_star",
    "read_star_jdbc",
    "read_star_tables",
    "shared_dir",
    "table_path",
    "write_jdbc",
    "write_parquet",
]
