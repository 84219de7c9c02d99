"""Readers and writers for marketplace tables, reports and models."""

from marketlens.sources.tables import (
    DEFAULT_TABLE_NAMES,
    SCHEMAS,
    MarketTables,
    conform,
    read_csv_raw,
    read_csv_typed,
    read_parquet_typed,
)

__all__ = [
    "DEFAULT_TABLE_NAMES",
    "SCHEMAS",
    "MarketTables",
    "conform",
    "read_csv_raw",
    "read_csv_typed",
    "read_parquet_typed",
]
