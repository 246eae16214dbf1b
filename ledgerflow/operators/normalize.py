"""Canonical forms of the raw tables: lower-cased hex, one row per key, typed amounts.

Exports repeat rows (re-exported ranges) and some tools write mixed-case addresses. Rows
equal on a key are copies, so one row per key is the distinct rows of the key and the
columns a job needs: a hash aggregate with no buffers that combines copies map-side, and
that reads only those columns from the scan. (Keeping "any row per key" instead needs
``first`` over strings, which Spark runs as a sort-based aggregate.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import fits_decimal38, to_decimal38

_TXS_HEX = ("hash", "block_hash", "from_address", "to_address")
_TRANSFER_HEX = ("token_address", "from_address", "to_address", "transaction_hash")


def lower_columns(df: DataFrame, *names: str) -> DataFrame:
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: F.lower(F.col(n)) for n in present})


def _one_per_key(df: DataFrame, keys: tuple[str, ...], columns: list[str], dedup: bool) -> DataFrame:
    out = df.select(*keys, *[c for c in columns if c not in keys])
    return out.distinct() if dedup else out


def canonical_txs(txs: DataFrame, columns: list[str], dedup: bool = True) -> DataFrame:
    """``hash`` plus ``columns`` of transactions, hex lower-cased; one row per hash when ``dedup``."""
    return _one_per_key(lower_columns(txs, *_TXS_HEX), ("hash",), columns, dedup)


def canonical_blocks(blocks: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """``key`` (``number`` or ``hash``) plus ``columns`` of blocks, one row per key."""
    return _one_per_key(lower_columns(blocks, "hash", "parent_hash"), (key,), columns, True)


def canonical_transfers(transfers: DataFrame, columns: list[str], dedup: bool = True) -> DataFrame:
    """Token transfers, addresses lower-cased, one row per (transaction_hash, log_index) when
    ``dedup``; adds ``amount`` (decimal, NULL when it does not fit) and ``amount_fits`` when
    ``value`` is among ``columns``."""
    keys = ("transaction_hash", "log_index")
    out = _one_per_key(lower_columns(transfers, *_TRANSFER_HEX), keys, columns, dedup)
    if "value" in columns:
        out = out.withColumns({"amount": to_decimal38(F.col("value")), "amount_fits": fits_decimal38(F.col("value"))})
    return out


def canonical_logs(logs: DataFrame, columns: list[str]) -> DataFrame:
    keys = ("transaction_hash", "log_index")
    return _one_per_key(lower_columns(logs, "transaction_hash", "block_hash", "address"), keys, columns, True)
