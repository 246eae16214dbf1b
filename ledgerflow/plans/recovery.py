"""Fills the holes of the blocks export from retained messages and from transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.operators.normalize import canonical_txs
from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.sources.tables import stored
from ledgerflow.streaming.decode import decoded_rows
from ledgerflow.streaming.queries import decoded_sql


def recover_missing_blocks(blocks: DataFrame, txs: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per block that its transactions or a message name but the export lacks.

    A block decoded from its topic keeps its own figures. Any other has those of its
    transactions: their smallest number and time, and how many there are.
    """
    known = blocks.select(F.lower("hash").alias("hash"))
    sent = decoded_rows(messages, "blocks").where("_decodable").groupBy("hash").agg(
        F.min(F.struct("number", "timestamp", "transaction_count")).alias("sent")
    )
    counted = (
        canonical_txs(txs, ["block_hash", "block_number", "block_timestamp"]).where("block_hash is not null")
        .groupBy(F.col("block_hash").alias("hash"))
        .agg(F.struct(
            F.min("block_number").alias("number"), F.min("block_timestamp").alias("timestamp"),
            F.count_distinct("hash").alias("transaction_count"),
        ).alias("counted"))
    )
    missing = sent.join(known, "hash", "left_anti").join(counted.join(known, "hash", "left_anti"), "hash", "full")
    row = F.coalesce("sent", "counted")
    source = F.when(F.col("sent").isNotNull(), "topic").otherwise("txs")
    return missing.select("hash", row["number"].alias("number"), row["timestamp"].alias("timestamp"),
                          row["transaction_count"].alias("transaction_count"), source.alias("source"))


MISSING_BLOCKS_SQL = plain_utc("WITH " + decoded_sql("blocks") + """,
t AS (
  SELECT lower(block_hash) AS hash, min(block_number) AS number, min(block_timestamp) AS "timestamp", count(DISTINCT lower(hash)) AS n
  FROM txs WHERE block_hash IS NOT NULL GROUP BY 1),
found AS (
  SELECT hash, number, "timestamp", transaction_count, 'topic' AS source FROM d_blocks
  UNION ALL
  SELECT hash, number, timezone('UTC', "timestamp"), n, 'txs' FROM t WHERE hash NOT IN (SELECT hash FROM d_blocks))
SELECT * FROM found WHERE hash NOT IN (SELECT lower(hash) FROM blocks)
""", "timestamp")


def add_recovered(spark: SparkSession, path: str, recovered: DataFrame) -> int:
    """Append recovered blocks to the stored blocks at ``path``; returns how many were new.

    Their ``source`` marks them; it is NULL for exported blocks. A repetition adds nothing.
    """
    held = spark.read.option("mergeSchema", True).parquet(path)
    new = stored(recovered.join(held.select(F.lower("hash").alias("hash")), "hash", "left_anti"), "recovered-blocks")
    count = new.count()
    if count:
        new.write.mode("append").parquet(path)
    return count
