"""Tells on the live topics when every transaction of a block has arrived.

Arrivals of blocks and transactions are kept as they come in. Each micro-batch then works
out the blocks that it touched anew from all their arrivals, so redeliveries, late
transactions and the way messages fall into micro-batches make no difference.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.sources.messages import TopicStream, decode_messages
from ledgerflow.streaming.batches import BatchTable
from ledgerflow.streaming.queries import StreamSettings, start_sink
from ledgerflow.streaming.sinks import Changelog, latest_rows

ARRIVALS = "block_hash string, tx_hash string, block_number bigint, declared_count bigint, arrived_at timestamp"
_FIELDS = "hash string, number bigint, transaction_count bigint, block_hash string, block_number bigint"


def arrivals(messages: DataFrame) -> DataFrame:
    """One row per decodable message: its block, its transaction (NULL for a block) and when it came."""
    is_block = F.col("topic") == "ledger.blocks"
    rows = decode_messages(messages.where(F.col("topic").isin("ledger.blocks", "ledger.txs")), T.StructType.fromDDL(_FIELDS), "hash")
    return rows.where("_decodable").select(
        F.lower(F.when(is_block, F.col("hash")).otherwise(F.col("block_hash"))).alias("block_hash"),
        F.when(~is_block, F.lower("hash")).alias("tx_hash"),
        F.when(is_block, F.col("number")).otherwise(F.col("block_number")).alias("block_number"),
        F.when(is_block, F.col("transaction_count")).alias("declared_count"),
        F.col("publish_time").alias("arrived_at"),
    ).where(F.col("block_hash").isNotNull())


def block_completeness(arrived: DataFrame) -> DataFrame:
    """Per block that has arrived: its declared and arrived transactions, and when the last one came."""
    is_block = F.col("tx_hash").isNull()
    once = arrived.groupBy("block_hash", "tx_hash").agg(
        F.min("arrived_at").alias("arrived_at"), F.max("block_number").alias("block_number"), F.max("declared_count").alias("declared_count")
    )
    blocks = once.groupBy("block_hash").agg(
        F.max(F.when(is_block, F.col("block_number"))).alias("block_number"),
        F.max("declared_count").alias("declared_count"),
        F.count("tx_hash").alias("arrived_count"),
        F.max("arrived_at").alias("last"),
        F.count_if(is_block).alias("blocks"),
    )
    complete = F.coalesce(F.col("arrived_count") == F.col("declared_count"), F.lit(False))
    return blocks.where("blocks > 0").select(
        "block_hash", "block_number", "declared_count", "arrived_count",
        complete.alias("complete"), F.when(complete, F.col("last")).alias("completed_at"),
    )


@dataclass
class CompletenessSink:
    """Keeps arrivals and the current state of their blocks under ``path``."""

    path: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        table = BatchTable(f"{self.path.rstrip('/')}/arrivals", ARRIVALS)
        table.write(batch, batch_id)
        every = table.read(spark, batch_id + 1)
        own = every.where(F.col("batch") == batch_id)
        low, high, unnumbered = own.agg(
            F.min("block_number"), F.max("block_number"), F.count_if(F.col("block_number").isNull())
        ).first()
        if not unnumbered:  # files of other ranges of blocks are then not read
            number = F.col("block_number")
            every = every.where(number.between(F.lit(low), F.lit(high)) | number.isNull())
        touched = every.join(own.select("block_hash").distinct(), "block_hash", "left_semi")
        Changelog(f"{self.path.rstrip('/')}/blocks", ("block_hash",))(block_completeness(touched), batch_id)


def start_block_completeness(spark: SparkSession, source: TopicStream, path: str, settings: StreamSettings) -> StreamingQuery:
    return start_sink(arrivals(source.read(spark)), "block_completeness", settings, "append", CompletenessSink(path))


def read_block_completeness(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, f"{path.rstrip('/')}/blocks", ["block_hash"])


STREAM_BLOCK_COMPLETENESS_SQL = plain_utc("""
WITH m AS (
  SELECT topic, publish_time, lower(json_extract_string(value, '$.hash')) AS hash, value AS v FROM topic_messages
  WHERE value IS NOT NULL AND starts_with(trim(value), '{') AND json_valid(value)
    AND regexp_full_match(json_extract_string(value, '$.hash'), '0[xX][0-9a-fA-F]{64}')),
b AS (
  SELECT hash AS block_hash, max(TRY_CAST(json_extract_string(v, '$.number') AS BIGINT)) AS block_number,
         max(TRY_CAST(json_extract_string(v, '$.transaction_count') AS BIGINT)) AS declared_count, min(publish_time) AS at
  FROM m WHERE topic = 'ledger.blocks' GROUP BY 1),
t AS (
  SELECT hash, lower(max(json_extract_string(v, '$.block_hash'))) AS block_hash, min(publish_time) AS at
  FROM m WHERE topic = 'ledger.txs' GROUP BY 1),
n AS (
  SELECT b.block_hash, block_number, declared_count, count(t.hash) AS arrived_count, greatest(min(b.at), max(t.at)) AS last
  FROM b LEFT JOIN t ON t.block_hash = b.block_hash GROUP BY 1, 2, 3)
SELECT block_hash, block_number, declared_count, arrived_count, coalesce(arrived_count = declared_count, false) AS complete,
       CASE WHEN arrived_count = declared_count THEN last END AS completed_at
FROM n
""", "completed_at")
