"""Readers and writers: ledger tables, fixed-schema CSV exports, Parquet and topic messages."""

from ledgerflow.sources.tables import read_table, table_path

__all__ = ["read_table", "table_path"]
