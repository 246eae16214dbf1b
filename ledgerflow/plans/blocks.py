"""Per-block results: maxima, moving averages, hourly totals and chain-shape checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.functions.amounts import negate, to_decimal38
from ledgerflow.functions.timefmt import hour_label_from_start, utc_hour_label_12h, utc_hour_start
from ledgerflow.operators.normalize import canonical_blocks, canonical_txs
from ledgerflow.operators.windows import DEFAULT_BUCKET, next_number, range_window_by_number, rounded_mean

MOVING_AVERAGE_PRECEDING = 5  # the frame is the block itself and the five numbers before it


def highest_transaction_per_block(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Per block hash present in both tables: its declared transaction count and the largest
    transaction value (exact integers; NULL and oversized values ignored).

    Both sides are aggregated before the join, so the join sees one row per block.
    """
    counts = (
        blocks.select(F.lower("hash").alias("block_hash"), "transaction_count")
        .groupBy("block_hash")
        .agg(F.max("transaction_count").alias("highest_transaction_count"))
    )
    values = (
        txs.select(F.lower("block_hash").alias("block_hash"), to_decimal38(F.col("value")).alias("value"))
        .groupBy("block_hash")
        .agg(F.max("value").alias("highest_transaction_value"))
    )
    return counts.join(values, "block_hash", "inner").select(
        "block_hash", "highest_transaction_count", "highest_transaction_value"
    )


HIGHEST_TRANSACTION_PER_BLOCK_SQL = """
WITH c AS (
  SELECT lower(hash) AS block_hash, max(transaction_count) AS highest_transaction_count
  FROM blocks GROUP BY 1),
v AS (
  SELECT lower(block_hash) AS block_hash,
         max(CASE WHEN regexp_full_match(value, '0*[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END)
           AS highest_transaction_value
  FROM txs GROUP BY 1)
SELECT v.block_hash, c.highest_transaction_count, v.highest_transaction_value
FROM c JOIN v ON c.block_hash = v.block_hash
"""


def block_moving_average(
    blocks: DataFrame, preceding: int = MOVING_AVERAGE_PRECEDING, bucket_size: int = DEFAULT_BUCKET
) -> DataFrame:
    """Mean ``transaction_count`` of the present blocks numbered ``n - preceding .. n``.

    Missing numbers shorten the frame; NULL counts are ignored; the mean is rounded half
    up to two places. Runs as a bucketed range window, never one global partition.
    """
    b = canonical_blocks(blocks, "number", ["timestamp", "transaction_count"]).select(
        F.col("number").alias("block_number"), "timestamp", "transaction_count"
    )
    framed = range_window_by_number(
        b,
        "block_number",
        preceding,
        {
            "_sum": lambda w: F.sum("transaction_count").over(w),
            "_count": lambda w: F.count("transaction_count").over(w),
        },
        bucket_size,
    )
    return framed.select("block_number", "timestamp", rounded_mean(F.col("_sum"), F.col("_count")).alias("moving_avg"))


BLOCK_MOVING_AVERAGE_SQL = """
WITH b AS (SELECT DISTINCT number, "timestamp", transaction_count FROM blocks),
f AS (
  SELECT number, "timestamp",
         sum(transaction_count) OVER w AS s, count(transaction_count) OVER w AS c
  FROM b
  WINDOW w AS (ORDER BY number RANGE BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT number AS block_number, "timestamp",
       CASE WHEN c > 0 THEN floor((200 * s + c) / (2 * c)) / 100.0 END AS moving_avg
FROM f
"""


def block_moving_average_as_written(blocks: DataFrame, preceding: int = MOVING_AVERAGE_PRECEDING) -> DataFrame:
    """A per-block-number moving ratio: within one block number, a sum over the current and up to
    ``preceding`` earlier rows divided by the whole number's total, as a percentage.

    Rows of one number are copies, so with k copies of count c the j-th row gives
    round(100 * min(j, preceding + 1) / k, 2), and NULL when c is 0 or NULL. The distinct
    values are generated from (k, c) per number instead of sorting the copies.
    """
    g = blocks.groupBy("number").agg(
        F.count(F.lit(1)).alias("k"),
        F.first("timestamp").alias("timestamp"),
        F.first("transaction_count").alias("c"),
    )
    live = F.coalesce(F.col("c") > 0, F.lit(False))
    top = F.when(live, F.least(F.col("k"), F.lit(preceding + 1))).otherwise(F.lit(1))
    rows = g.withColumn("j", F.explode(F.sequence(F.lit(1).cast("long"), top.cast("long"))))
    value = F.when(live, rounded_mean(F.lit(100) * F.col("j"), F.col("k")))
    return rows.select(
        F.col("number").alias("block_number"), "timestamp", value.alias("moving_avg_n_blocks")
    ).distinct()


BLOCK_MOVING_AVERAGE_AS_WRITTEN_SQL = """
WITH w AS (
  SELECT number, "timestamp",
         sum(transaction_count) OVER (PARTITION BY number ORDER BY "timestamp"
                                      ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) AS moving_sum,
         sum(transaction_count) OVER (PARTITION BY number ORDER BY "timestamp") AS block_total
  FROM blocks)
SELECT DISTINCT number AS block_number, "timestamp",
       round(CAST(moving_sum AS DOUBLE) / nullif(block_total, 0) * 100, 2) AS moving_avg_n_blocks
FROM w
"""


def gas_per_hour(txs: DataFrame) -> DataFrame:
    """Sum of transaction gas limits per UTC hour, one row per hour with transactions."""
    t = canonical_txs(txs, ["gas", "block_timestamp"]).where(F.col("block_timestamp").isNotNull())
    hourly = t.groupBy(utc_hour_start(F.col("block_timestamp")).alias("_hour")).agg(
        F.sum("gas").alias("total_gas_used")
    )
    return hourly.select(hour_label_from_start(F.col("_hour")).alias("date_hour"), "total_gas_used")


GAS_PER_HOUR_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, gas, block_timestamp FROM txs)
SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00') AS date_hour,
       CAST(sum(gas) AS BIGINT) AS total_gas_used
FROM t WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def gas_per_hour_as_written(txs: DataFrame) -> DataFrame:
    """Hourly gas sum over every row, labelled on a 12-hour clock (01-12, no marker)."""
    return txs.groupBy(utc_hour_label_12h(F.col("block_timestamp")).alias("date_hour")).agg(
        F.sum("gas").alias("total_gas_used")
    )


GAS_PER_HOUR_AS_WRITTEN_SQL = """
SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %I:00:00') AS date_hour,
       CAST(sum(gas) AS BIGINT) AS total_gas_used
FROM txs GROUP BY 1
"""


def gas_used_per_hour(blocks: DataFrame) -> DataFrame:
    """Blocks and gas actually consumed (``blocks.gas_used``) per UTC hour."""
    b = canonical_blocks(blocks, "hash", ["timestamp", "gas_used"]).where(F.col("timestamp").isNotNull())
    hourly = b.groupBy(utc_hour_start(F.col("timestamp")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("block_count"), F.sum("gas_used").alias("total_gas_used")
    )
    return hourly.select(hour_label_from_start(F.col("_hour")).alias("date_hour"), "block_count", "total_gas_used")


GAS_USED_PER_HOUR_SQL = """
WITH b AS (SELECT DISTINCT lower(hash) AS hash, gas_used, "timestamp" FROM blocks)
SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00:00') AS date_hour,
       count(*) AS block_count, CAST(sum(gas_used) AS BIGINT) AS total_gas_used
FROM b WHERE "timestamp" IS NOT NULL GROUP BY 1
"""


def hourly_block_activity(blocks: DataFrame) -> DataFrame:
    """Blocks, transactions and mean transactions per block (half up, two places) per UTC hour."""
    b = canonical_blocks(blocks, "hash", ["timestamp", "transaction_count"]).where(F.col("timestamp").isNotNull())
    hourly = b.groupBy(utc_hour_start(F.col("timestamp")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("block_count"), F.sum("transaction_count").alias("transaction_total")
    )
    return hourly.select(
        hour_label_from_start(F.col("_hour")).alias("date_hour"),
        "block_count",
        "transaction_total",
        rounded_mean(F.col("transaction_total"), F.col("block_count")).alias("avg_per_block"),
    )


HOURLY_BLOCK_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT lower(hash) AS hash, transaction_count, "timestamp" FROM blocks),
h AS (
  SELECT strftime(timezone('UTC', "timestamp"), '%Y-%m-%d %H:00:00') AS date_hour,
         count(*) AS block_count, CAST(sum(transaction_count) AS BIGINT) AS transaction_total
  FROM b WHERE "timestamp" IS NOT NULL GROUP BY 1)
SELECT date_hour, block_count, transaction_total,
       floor((200 * transaction_total + block_count) / (2 * block_count)) / 100.0 AS avg_per_block
FROM h
"""


def block_top_transaction(txs: DataFrame) -> DataFrame:
    """Per block hash, the transaction with the largest value (NULL lowest), ties going to
    the smallest transaction_index and then the smallest hash.

    A ``min`` over a struct whose fields spell that order picks the row with a partial
    aggregate, so a block with a huge number of transactions never lands in one task.
    """
    t = canonical_txs(txs, ["block_hash", "block_number", "transaction_index", "value"]).withColumn(
        "_value", to_decimal38(F.col("value"))
    )
    choice = F.struct(
        F.col("_value").isNull().alias("no_value"),
        negate(F.col("_value")).alias("neg_value"),
        F.col("transaction_index").alias("transaction_index"),
        F.col("hash").alias("hash"),
        F.col("block_number").alias("block_number"),
        F.col("_value").alias("value"),
    )
    best = t.groupBy("block_hash").agg(F.min(choice).alias("_best"))
    return best.select(
        "block_hash",
        F.col("_best.block_number").alias("block_number"),
        F.col("_best.hash").alias("transaction_hash"),
        F.col("_best.value").alias("value"),
    )


BLOCK_TOP_TRANSACTION_SQL = """
WITH t AS (
  SELECT DISTINCT lower(hash) AS hash, lower(block_hash) AS block_hash, block_number, transaction_index,
         CASE WHEN regexp_full_match(value, '0*[0-9]{1,38}') THEN CAST(value AS DECIMAL(38,0)) END AS value
  FROM txs)
SELECT block_hash, block_number, hash AS transaction_hash, value
FROM t
QUALIFY row_number() OVER (PARTITION BY block_hash
                           ORDER BY value DESC NULLS LAST, transaction_index ASC, hash ASC) = 1
"""


def block_parent_links(blocks: DataFrame) -> DataFrame:
    """Per present block: whether block ``number - 1`` is present and whether its hash is
    this block's ``parent_hash`` (case-insensitive). Equi-join on the number, no ordering."""
    b = canonical_blocks(blocks, "number", ["hash", "parent_hash"])
    parent = b.select((F.col("number") + 1).alias("number"), F.col("hash").alias("_parent_hash_found"))
    joined = b.join(parent, "number", "left")
    return joined.select(
        "number",
        "hash",
        F.col("_parent_hash_found").isNotNull().alias("parent_present"),
        F.coalesce(F.col("_parent_hash_found") == F.col("parent_hash"), F.lit(False)).alias("parent_matches"),
    )


BLOCK_PARENT_LINKS_SQL = """
WITH b AS (SELECT DISTINCT number, lower(hash) AS hash, lower(parent_hash) AS parent_hash FROM blocks)
SELECT b.number, b.hash, p.number IS NOT NULL AS parent_present,
       coalesce(p.hash = b.parent_hash, false) AS parent_matches
FROM b LEFT JOIN b AS p ON p.number = b.number - 1
"""


def block_number_gaps(blocks: DataFrame, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Maximal runs of block numbers absent between the first and last exported block."""
    numbers = blocks.where(F.col("number").isNotNull()).select("number").distinct()
    nxt = next_number(numbers, "number", bucket_size)
    gaps = nxt.where(F.col("next_number") > F.col("number") + 1)
    return gaps.select(
        (F.col("number") + 1).alias("first_missing"),
        (F.col("next_number") - 1).alias("last_missing"),
        (F.col("next_number") - F.col("number") - 1).alias("missing_count"),
    )


BLOCK_NUMBER_GAPS_SQL = """
WITH n AS (SELECT DISTINCT number FROM blocks WHERE number IS NOT NULL),
l AS (SELECT number, lead(number) OVER (ORDER BY number) AS nxt FROM n)
SELECT number + 1 AS first_missing, nxt - 1 AS last_missing, nxt - number - 1 AS missing_count
FROM l WHERE nxt > number + 1
"""


def block_tx_count_check(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Declared ``transaction_count`` against the distinct transactions found per block hash."""
    b = canonical_blocks(blocks, "hash", ["number", "transaction_count"]).select(
        "hash", "number", F.col("transaction_count").alias("declared_count")
    )
    found = (
        txs.select(F.lower("hash").alias("tx"), F.lower("block_hash").alias("hash"))
        .groupBy("hash")
        .agg(F.count_distinct("tx").alias("found_count"))
    )
    joined = b.join(found, "hash", "left").withColumn("found_count", F.coalesce("found_count", F.lit(0)))
    return joined.select(
        "hash", "number", "declared_count", "found_count",
        F.coalesce(F.col("declared_count") == F.col("found_count"), F.lit(False)).alias("matches"),
    )


BLOCK_TX_COUNT_CHECK_SQL = """
WITH b AS (SELECT DISTINCT lower(hash) AS hash, number, transaction_count FROM blocks),
f AS (SELECT lower(block_hash) AS hash, count(DISTINCT lower(hash)) AS found_count FROM txs GROUP BY 1)
SELECT b.hash, b.number, b.transaction_count AS declared_count, coalesce(f.found_count, 0) AS found_count,
       coalesce(b.transaction_count = coalesce(f.found_count, 0), false) AS matches
FROM b LEFT JOIN f ON f.hash = b.hash
"""


def orphan_txs(blocks: DataFrame, txs: DataFrame) -> DataFrame:
    """Distinct transactions whose block hash is absent from the blocks export."""
    known = blocks.select(F.lower("hash").alias("block_hash"))
    t = canonical_txs(txs, ["block_hash", "block_number"])
    return t.join(known, "block_hash", "left_anti").select("hash", "block_hash", "block_number")


ORPHAN_TXS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(block_hash) AS block_hash, block_number FROM txs)
SELECT hash, block_hash, block_number FROM t
WHERE NOT EXISTS (SELECT 1 FROM blocks b WHERE lower(b.hash) = t.block_hash)
"""

# Plain UTC timestamps in the statements' results, as Spark returns them.
BLOCK_MOVING_AVERAGE_SQL = plain_utc(BLOCK_MOVING_AVERAGE_SQL, 'timestamp')
BLOCK_MOVING_AVERAGE_AS_WRITTEN_SQL = plain_utc(BLOCK_MOVING_AVERAGE_AS_WRITTEN_SQL, 'timestamp')


def miner_activity(blocks: DataFrame) -> DataFrame:
    """Per fee recipient (``miner``, lower-case): blocks, gas used, first and last block."""
    b = canonical_blocks(blocks, "hash", ["number", "miner", "gas_used"]).where(F.col("miner").isNotNull())
    return b.groupBy(F.lower("miner").alias("miner")).agg(
        F.count(F.lit(1)).alias("blocks"),
        F.sum("gas_used").alias("total_gas_used"),
        F.min("number").alias("first_block"),
        F.max("number").alias("last_block"),
    )


MINER_ACTIVITY_SQL = """
WITH b AS (SELECT DISTINCT lower(hash) AS hash, number, lower(miner) AS miner, gas_used FROM blocks)
SELECT miner, count(*) AS blocks, CAST(sum(gas_used) AS BIGINT) AS total_gas_used,
       min(number) AS first_block, max(number) AS last_block
FROM b WHERE miner IS NOT NULL GROUP BY miner
"""


def block_intervals(blocks: DataFrame) -> DataFrame:
    """Seconds between each block and the block one height below it, where both are present.

    An equi-join on ``number - 1``: no ordering of the whole chain is needed.
    """
    b = canonical_blocks(blocks, "number", ["timestamp"])
    parent = b.select((F.col("number") + 1).alias("number"), F.col("timestamp").alias("_parent_time"))
    joined = b.join(parent, "number", "inner")
    seconds = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("_parent_time"))
    return joined.select("number", "timestamp", (seconds / F.lit(1_000_000)).alias("seconds_since_parent"))


BLOCK_INTERVALS_SQL = """
WITH b AS (SELECT DISTINCT number, "timestamp" FROM blocks)
SELECT b.number, timezone('UTC', b."timestamp") AS "timestamp",
       CAST(epoch_us(b."timestamp") - epoch_us(p."timestamp") AS DOUBLE) / 1000000.0 AS seconds_since_parent
FROM b JOIN b AS p ON p.number = b.number - 1
"""
