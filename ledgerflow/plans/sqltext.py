"""Helpers for the DuckDB statements that state results independently."""

from __future__ import annotations


def plain_utc(sql: str, *columns: str) -> str:
    """Wraps ``sql`` so that the zoned timestamps DuckDB returns become plain UTC timestamps,
    the form Spark returns for a UTC session."""
    replaced = ", ".join(f"timezone('UTC', \"{c}\") AS \"{c}\"" for c in columns)
    return f"SELECT * REPLACE ({replaced}) FROM ({sql})"
