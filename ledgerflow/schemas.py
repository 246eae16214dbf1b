"""Fixed schemas of the four exports, the contract table and message envelopes.

Columns are in export order; CSV readers bind them by position.
"""

from __future__ import annotations

from pyspark.sql import types as T

DECIMAL38 = T.DecimalType(38, 0)

S, L, TS, I = T.StringType(), T.LongType(), T.TimestampType(), T.IntegerType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Raw exports: amounts stay decimal text, because they can reach 2^256 - 1.
RAW_BLOCKS = _struct([
    ("number", L), ("hash", S), ("parent_hash", S), ("nonce", S), ("sha3_uncles", S),
    ("logs_bloom", S), ("transactions_root", S), ("state_root", S), ("receipts_root", S),
    ("miner", S), ("difficulty", S), ("total_difficulty", S), ("size", L), ("extra_data", S),
    ("gas_limit", L), ("gas_used", L), ("timestamp", TS), ("transaction_count", L),
    ("base_fee_per_gas", L),
])

RAW_TXS = _struct([
    ("hash", S), ("nonce", L), ("block_hash", S), ("block_number", L), ("transaction_index", L),
    ("from_address", S), ("to_address", S), ("value", S), ("gas", L), ("gas_price", L),
    ("input", S), ("block_timestamp", TS), ("max_fee_per_gas", L),
    ("max_priority_fee_per_gas", L), ("transaction_type", L),
])

RAW_LOGS = _struct([
    ("log_index", L), ("transaction_hash", S), ("transaction_index", L), ("block_hash", S),
    ("block_number", L), ("address", S), ("data", S), ("topics", S),
])

RAW_TOKEN_TRANSFERS = _struct([
    ("token_address", S), ("from_address", S), ("to_address", S), ("value", S),
    ("transaction_hash", S), ("log_index", L), ("block_number", L),
])

CONTRACTS = _struct([("address", S), ("bytecode", S)])

# Messages retained on a topic, as a Kafka source presents them once key and value are text.
TOPIC_MESSAGES = _struct([
    ("topic", S), ("partition", I), ("offset", L), ("key", S), ("value", S), ("publish_time", TS),
])

RAW_SCHEMAS = {
    "blocks": RAW_BLOCKS,
    "txs": RAW_TXS,
    "logs": RAW_LOGS,
    "token_transfers": RAW_TOKEN_TRANSFERS,
    "contracts": CONTRACTS,
    "topic_messages": TOPIC_MESSAGES,
}

# Stored (typed) tables: amounts become decimal(38,0).
_AMOUNTS = {"blocks": ("difficulty", "total_difficulty"), "txs": ("value",), "token_transfers": ("value",)}


def stored_schema(table: str) -> T.StructType:
    amounts = _AMOUNTS.get(table, ())
    return T.StructType([
        T.StructField(f.name, DECIMAL38 if f.name in amounts else f.dataType, True)
        for f in RAW_SCHEMAS[table].fields
    ])


AMOUNT_COLUMNS = _AMOUNTS

# Hex-like columns lower-cased on ingest.
HEX_COLUMNS = {
    "blocks": ("hash", "parent_hash", "nonce", "sha3_uncles", "logs_bloom", "transactions_root",
               "state_root", "receipts_root", "miner", "extra_data"),
    "txs": ("hash", "block_hash", "from_address", "to_address", "input"),
    "logs": ("transaction_hash", "block_hash", "address", "data", "topics"),
    "token_transfers": ("token_address", "from_address", "to_address", "transaction_hash"),
}

KEYS = {
    "blocks": ("hash",),
    "txs": ("hash",),
    "logs": ("transaction_hash", "log_index"),
    "token_transfers": ("transaction_hash", "log_index"),
    "contracts": ("address",),
}
