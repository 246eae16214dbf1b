"""Fee-market and contract-creation activity over transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import exact_sum
from ledgerflow.functions.timefmt import hour_label_from_start, utc_date, utc_hour_start
from ledgerflow.operators.normalize import canonical_txs
from ledgerflow.schemas import DECIMAL38


def hourly_fee_caps(txs: DataFrame) -> DataFrame:
    """Per UTC hour: transactions, the lowest and highest gas price, and the total fee cap
    (gas limit x gas price summed exactly; what senders allowed to be charged at most)."""
    t = canonical_txs(txs, ["gas", "gas_price", "block_timestamp"]).where(F.col("block_timestamp").isNotNull())
    cap = (F.col("gas").cast(DECIMAL38) * F.col("gas_price").cast(DECIMAL38)).cast(DECIMAL38)
    hourly = t.groupBy(utc_hour_start(F.col("block_timestamp")).alias("_hour")).agg(
        F.count(F.lit(1)).alias("tx_count"),
        F.min("gas_price").alias("min_gas_price"),
        F.max("gas_price").alias("max_gas_price"),
        exact_sum(cap, "fee cap").alias("total_fee_cap"),
    )
    return hourly.select(
        hour_label_from_start(F.col("_hour")).alias("date_hour"), "tx_count", "min_gas_price", "max_gas_price",
        "total_fee_cap",
    )


HOURLY_FEE_CAPS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, gas, gas_price, block_timestamp FROM txs)
SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00') AS date_hour, count(*) AS tx_count,
       min(gas_price) AS min_gas_price, max(gas_price) AS max_gas_price,
       CAST(sum(CAST(gas AS DECIMAL(38,0)) * CAST(gas_price AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS total_fee_cap
FROM t WHERE block_timestamp IS NOT NULL GROUP BY 1
"""


def contract_creations_per_day(txs: DataFrame) -> DataFrame:
    """Per UTC day: contract-creation transactions (no recipient) and their distinct creators."""
    t = canonical_txs(txs, ["from_address", "to_address", "block_timestamp"])
    created = t.where(F.col("to_address").isNull() & F.col("block_timestamp").isNotNull())
    return created.groupBy(utc_date(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("creations"), F.count_distinct("from_address").alias("creators")
    )


CONTRACT_CREATIONS_PER_DAY_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, to_address, block_timestamp FROM txs)
SELECT CAST(timezone('UTC', block_timestamp) AS DATE) AS day, count(*) AS creations, count(DISTINCT f) AS creators
FROM t WHERE to_address IS NULL AND block_timestamp IS NOT NULL GROUP BY 1
"""
