"""Results read from raw events and call data: owners of non-fungible tokens, and token
transfers that were asked for but moved nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.hexwords import hex_word_to_decimal38, topic_address
from ledgerflow.operators.normalize import canonical_logs, canonical_txs
from ledgerflow.plans.extract import TRANSFER_TOPIC

_WORD = "0x[0-9a-f]{64}"

# Four topics: the Transfer signature, sender, recipient and token id.
_NFT_TOPICS = rf"^\s*{TRANSFER_TOPIC}\s*,\s*{_WORD}\s*,\s*({_WORD})\s*,\s*({_WORD})\s*$"

# transfer(address,uint256): its selector, a recipient word and an amount word.
_TRANSFER_CALL = r"^0xa9059cbb[0-9a-f]{128}$"


def nft_current_owners(logs: DataFrame) -> DataFrame:
    """Per non-fungible token: the recipient of its last transfer, and how often it moved.

    A token last sent to the zero address, that is burnt, has that address as owner.
    """
    topics = F.lower("topics")
    moves = canonical_logs(logs.where(topics.rlike(_NFT_TOPICS)), ["address", "block_number", "topics"]).select(
        F.col("address").alias("collection_address"),
        F.regexp_extract(topics, _NFT_TOPICS, 2).alias("token_id"),
        F.struct(
            "block_number",
            "log_index",
            "transaction_hash",
            topic_address(F.regexp_extract(topics, _NFT_TOPICS, 1)).alias("recipient"),
        ).alias("move"),
    )
    last = moves.groupBy("collection_address", "token_id").agg(
        F.max("move").alias("last"), F.count(F.lit(1)).alias("transfer_count")
    )
    return last.select(
        "collection_address",
        "token_id",
        F.col("last.recipient").alias("owner_address"),
        F.col("last.block_number").alias("since_block"),
        "transfer_count",
    )


NFT_CURRENT_OWNERS_SQL = f"""
WITH l AS (SELECT DISTINCT lower(transaction_hash) AS transaction_hash, log_index, block_number,
                  lower(address) AS collection_address,
                  list_transform(string_split(lower(topics), ','), lambda x: trim(x)) AS tp FROM logs),
n AS (SELECT *, '0x' || right(tp[3], 40) AS recipient,
             row_number() OVER w AS place, count(*) OVER (PARTITION BY collection_address, tp[4]) AS transfer_count
      FROM l WHERE len(tp) = 4 AND tp[1] = '{TRANSFER_TOPIC}'
        AND len(list_filter(tp, lambda x: regexp_full_match(x, '{_WORD}'))) = 4
      WINDOW w AS (PARTITION BY collection_address, tp[4]
                   ORDER BY block_number DESC, log_index DESC, transaction_hash DESC))
SELECT collection_address, tp[4] AS token_id, recipient AS owner_address, block_number AS since_block, transfer_count
FROM n WHERE place = 1
"""


def failed_token_transfers(txs: DataFrame, logs: DataFrame) -> DataFrame:
    """Transactions that called a token's ``transfer`` without a Transfer event of that token.

    The export has no status column, and a failed transaction leaves no events. Events may
    be exported only in part, so transactions of blocks without any event are left out.
    ``amount`` is NULL beyond 38 digits.
    """
    asked = canonical_txs(
        txs.where(F.col("to_address").isNotNull() & F.lower("input").rlike(_TRANSFER_CALL)),
        ["block_hash", "from_address", "to_address", "input"],
    )
    moved = logs.where(F.lower(F.trim(F.substring_index("topics", ",", 1))) == TRANSFER_TOPIC).select(
        F.lower("transaction_hash").alias("hash"), F.lower("address").alias("to_address")
    )
    covered = logs.select(F.lower("block_hash").alias("block_hash")).distinct()
    failed = asked.join(moved, ["hash", "to_address"], "left_anti").join(covered, "block_hash", "left_semi")
    return failed.select(
        F.col("hash").alias("transaction_hash"),
        F.col("to_address").alias("token_address"),
        "from_address",
        topic_address(F.substring("input", 11, 64)).alias("recipient_address"),
        hex_word_to_decimal38(F.concat(F.lit("0x"), F.substring("input", 75, 64))).alias("amount"),
    )


FAILED_TOKEN_TRANSFERS_SQL = f"""
WITH t AS (SELECT DISTINCT lower(hash) AS transaction_hash, lower(block_hash) AS block_hash,
                  lower(to_address) AS token_address, lower(from_address) AS from_address, lower(input) AS input
           FROM txs WHERE to_address IS NOT NULL),
asked AS (SELECT * FROM t WHERE regexp_full_match(input, '0xa9059cbb[0-9a-f]{{128}}'))
SELECT transaction_hash, token_address, from_address, '0x' || substr(input, 35, 40) AS recipient_address,
       CASE WHEN substr(input, 75, 32) = repeat('0', 32)
            THEN TRY_CAST(CAST(('0x' || substr(input, 107, 32)) AS UHUGEINT) AS DECIMAL(38,0)) END AS amount
FROM asked
WHERE block_hash IN (SELECT lower(block_hash) FROM logs WHERE block_hash IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM logs WHERE lower(logs.transaction_hash) = asked.transaction_hash
                    AND lower(logs.address) = asked.token_address
                    AND lower(trim(string_split(topics, ',')[1])) = '{TRANSFER_TOPIC}')
"""
