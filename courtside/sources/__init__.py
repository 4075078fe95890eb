"""Reading raw files and lake tables, and writing the serving copies."""

from courtside.sources.csv import csv_scan, csv_to_parquet
from courtside.sources.lake import ingest_tables, lake_path, parquet_scan, require_inputs
from courtside.sources.sinks import (
    WAREHOUSE_TABLE_OPTIONS,
    jdbc_sink,
    partitioned_sorted_sink,
    read_published,
    warehouse_connection,
)

__all__ = [
    "WAREHOUSE_TABLE_OPTIONS",
    "csv_scan",
    "csv_to_parquet",
    "ingest_tables",
    "jdbc_sink",
    "lake_path",
    "parquet_scan",
    "partitioned_sorted_sink",
    "read_published",
    "require_inputs",
    "warehouse_connection",
]
