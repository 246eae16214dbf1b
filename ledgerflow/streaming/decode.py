"""Decoding ledger rows from topic messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.hexwords import HASH_PATTERN
from ledgerflow.schemas import HEX_COLUMNS, stored_schema
from ledgerflow.sources.messages import decode_messages

# Event-time column of each table and the lateness the streams allow.
TIME_FIELDS = {"blocks": "timestamp", "txs": "block_timestamp"}
ALLOWED_LATENESS = "6 hours"


def decoded_rows(messages: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from its topic, with ``_decodable`` and the message offsets.

    Hex columns are lower-cased, amounts become ``decimal(38,0)``, absent fields are NULL.
    """
    schema = stored_schema(table)
    topic = f"ledger.{table}"
    on_topic = messages.where(F.col("topic") == topic)
    decoded = decode_messages(on_topic, schema, "hash", (TIME_FIELDS[table],))
    lowered = decoded.withColumns({c: F.lower(F.col(c)) for c in HEX_COLUMNS[table]})
    return lowered.select(*[f.name for f in schema.fields], "_decodable", "topic", "partition", "offset")


def ledger_stream(messages: DataFrame, table: str, dedup: bool = True, lateness: str = ALLOWED_LATENESS) -> DataFrame:
    """Decodable rows of ``table``; with ``dedup`` each hash once (redeliveries dropped).

    De-duplication keeps state per (hash, event time) until the watermark, ``lateness``
    behind the latest event time, passes it; copies of a message carry the same row, so the
    first decodable copy is kept. Rows further behind than ``lateness`` are dropped.
    """
    schema = stored_schema(table)
    rows = decoded_rows(messages, table).where(F.col("_decodable")).select(*[f.name for f in schema.fields])
    time = TIME_FIELDS[table]
    rows = rows.withWatermark(time, lateness)
    return rows.dropDuplicates(["hash", time]) if dedup else rows


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value is NULL, not a JSON object, or has no hash of 0x plus 64 hex digits."""
    probe = F.from_json(F.col("value"), T.StructType([T.StructField("hash", T.StringType())]))
    is_object = F.coalesce(F.trim(F.col("value")).startswith("{"), F.lit(False))
    good = is_object & F.coalesce(probe.getField("hash").rlike(HASH_PATTERN), F.lit(False))
    return messages.where(~good).select("topic", "partition", "offset", "key")
