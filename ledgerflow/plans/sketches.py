"""Approximate results from mergeable sketches.

Distinct counts (HyperLogLog) and quantiles (Greenwald-Khanna) are built-in aggregates whose
partial sketches are built map-side and merged after the shuffle: the shuffle carries sketches,
not rows. Frequent senders come from ordinary grouped counts, which are combined map-side too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.timefmt import hour_label_from_start, utc_hour_start
from ledgerflow.operators.endpoints import address_touches
from ledgerflow.operators.normalize import canonical_transfers, canonical_txs

# Logarithm of a sketch's entries: sets of a few thousand are exact, larger ones within about 1%.
DISTINCT_LOG_SIZE = 14
# Greenwald-Khanna accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10000
# Share of all transactions that makes a sender a heavy hitter.
HEAVY_HITTER_SHARE = 0.01


def approx_distinct_addresses_per_hour(txs: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct active addresses (senders or recipients) per UTC hour."""
    # Repeated transactions cannot change a set of addresses, so no de-duplication is needed.
    t = canonical_txs(txs, ["from_address", "to_address", "block_timestamp"], dedup=False).where(
        F.col("block_timestamp").isNotNull()
    )
    touches = address_touches(t, keep=["block_timestamp"])
    hourly = touches.groupBy(utc_hour_start(F.col("block_timestamp")).alias("_hour")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", log_size)).cast("double").alias("active_addresses")
    )
    return hourly.select(hour_label_from_start(F.col("_hour")).alias("date_hour"), "active_addresses")


APPROX_DISTINCT_ADDRESSES_PER_HOUR_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs WHERE block_timestamp IS NOT NULL),
e AS (SELECT f AS address, block_timestamp FROM t UNION ALL SELECT r, block_timestamp FROM t)
SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00') AS date_hour,
       CAST(count(DISTINCT address) AS DOUBLE) AS active_addresses
FROM e GROUP BY 1
"""


def approx_token_holder_count(transfers: DataFrame, log_size: int = DISTINCT_LOG_SIZE) -> DataFrame:
    """Estimated distinct addresses that sent or received each token (every token counts)."""
    t = canonical_transfers(transfers, ["token_address", "from_address", "to_address"], dedup=False)
    ends = t.select("token_address", F.explode(F.array("from_address", "to_address")).alias("address"))
    return ends.groupBy("token_address").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("address", log_size)).cast("double").alias("participants")
    )


APPROX_TOKEN_HOLDER_COUNT_SQL = """
WITH e AS (SELECT lower(token_address) AS token_address, lower(from_address) AS address FROM token_transfers
           UNION ALL SELECT lower(token_address), lower(to_address) FROM token_transfers)
SELECT token_address, CAST(count(DISTINCT address) AS DOUBLE) AS participants FROM e GROUP BY 1
"""


def approx_hourly_gas_quantiles(txs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of the gas limit per UTC hour, values that occur."""
    t = canonical_txs(txs, ["gas", "block_timestamp"]).where(F.col("block_timestamp").isNotNull() & F.col("gas").isNotNull())
    hourly = t.groupBy(utc_hour_start(F.col("block_timestamp")).alias("_hour")).agg(
        F.percentile_approx("gas", [0.5, 0.9], accuracy).alias("_q")
    )
    return hourly.select(
        hour_label_from_start(F.col("_hour")).alias("date_hour"),
        F.col("_q")[0].cast("double").alias("gas_p50"),
        F.col("_q")[1].cast("double").alias("gas_p90"),
    )


def approx_gas_price_quantiles_per_hour(txs: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of gas price and of the priority fee per UTC hour.

    Values are prices that occur; the priority fee is NULL for legacy transactions and
    is taken over the transactions that carry one (NULL when none does).
    """
    t = canonical_txs(txs, ["gas_price", "max_priority_fee_per_gas", "block_timestamp"]).where(
        F.col("block_timestamp").isNotNull()
    )
    hourly = t.groupBy(utc_hour_start(F.col("block_timestamp")).alias("_hour")).agg(
        F.percentile_approx("gas_price", [0.5, 0.9], accuracy).alias("_price"),
        F.percentile_approx("max_priority_fee_per_gas", [0.5, 0.9], accuracy).alias("_tip"),
    )
    return hourly.select(
        hour_label_from_start(F.col("_hour")).alias("date_hour"),
        F.col("_price")[0].cast("double").alias("gas_price_p50"),
        F.col("_price")[1].cast("double").alias("gas_price_p90"),
        F.col("_tip")[0].cast("double").alias("priority_fee_p50"),
        F.col("_tip")[1].cast("double").alias("priority_fee_p90"),
    )


def approx_top_senders(txs: DataFrame, share: float = HEAVY_HITTER_SHARE) -> DataFrame:
    """Senders of at least ``share`` of all distinct transactions with a sender, and their counts."""
    t = canonical_txs(txs, ["from_address"]).where(F.col("from_address").isNotNull())
    counts = t.groupBy(F.col("from_address").alias("address")).agg(F.count(F.lit(1)).alias("sent"))
    total = counts.agg(F.sum("sent")).scalar()
    return counts.where(F.col("sent") >= total * F.lit(share)).select("address", F.col("sent").cast("double").alias("est_sent"))


# Exact per-sender counts of distinct transactions, against which the estimates are checked.
SENDER_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f FROM txs)
SELECT f AS address, count(*) AS sent FROM t WHERE f IS NOT NULL GROUP BY 1
"""
