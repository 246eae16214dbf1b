"""Token results: valid-token counts, holder balances and their history, holder rankings,
per-token statistics, daily volumes and the transfer graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import exact_sum, negate
from ledgerflow.functions.bigints import AMOUNT_PARTS, carried, parts, to_decimal38
from ledgerflow.functions.timefmt import utc_date
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.endpoints import address_touches, signed_legs
from ledgerflow.operators.normalize import canonical_transfers, canonical_txs
from ledgerflow.operators.ranking import top_n_per_group
from ledgerflow.operators.running import bucketed_running_sum
from ledgerflow.operators.scan import in_ranges, running
from ledgerflow.operators.validity import flag_valid, keep_valid
from ledgerflow.schemas import DECIMAL38

ZERO_ADDRESS = "0x0000000000000000000000000000000000000000"
HISTORY_BUCKET_BLOCKS = 65536  # block range of one running-balance window partition

# Shared DuckDB fragments: transfers as distinct keys with lower-case addresses, and the valid tokens.
_TRANSFERS_SQL = """
tt AS (SELECT DISTINCT lower(token_address) AS token_address, lower(from_address) AS from_address,
              lower(to_address) AS to_address, value, lower(transaction_hash) AS transaction_hash, log_index,
              block_number
       FROM token_transfers),
valid AS (SELECT DISTINCT lower(address) AS token_address FROM contracts WHERE bytecode <> '0x')
"""
_FITS_SQL = "regexp_full_match(value, '0*[0-9]{1,38}')"


def flag_token_transfers(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Every distinct transfer with ``is_erc20_token``: whether its token has contract code."""
    t = canonical_transfers(transfers, ["token_address"])
    return flag_valid(t, contracts).select("transaction_hash", "log_index", "token_address", "is_erc20_token")


FLAG_TOKEN_TRANSFERS_SQL = "WITH " + _TRANSFERS_SQL + """
SELECT transaction_hash, log_index, tt.token_address, valid.token_address IS NOT NULL AS is_erc20_token
FROM tt LEFT JOIN valid ON valid.token_address = tt.token_address
"""


def erc20_token_count(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct transfers of valid tokens and the distinct valid tokens among them (one row)."""
    v = keep_valid(canonical_transfers(transfers, ["token_address"]), contracts)
    return v.agg(
        F.count(F.lit(1)).alias("transfer_count"), F.count_distinct("token_address").alias("distinct_token_count")
    )


ERC20_TOKEN_COUNT_SQL = "WITH " + _TRANSFERS_SQL + """
SELECT count(*) AS transfer_count, count(DISTINCT token_address) AS distinct_token_count
FROM tt WHERE token_address IN (SELECT token_address FROM valid)
"""


def erc20_token_count_as_written(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Transfer rows (copies included) whose token has contract code: a row count, not a token count."""
    v = keep_valid(canonical_transfers(transfers, ["token_address"], dedup=False), contracts)
    return v.agg(F.count(F.lit(1)).alias("erc20_token_count"))


ERC20_TOKEN_COUNT_AS_WRITTEN_SQL = """
SELECT count(*) AS erc20_token_count FROM token_transfers
WHERE lower(token_address) IN (SELECT lower(address) FROM contracts WHERE bytecode <> '0x')
"""


_BALANCE_COLUMNS = ["token_address", "from_address", "to_address", "value", "block_number"]


def counted_transfers(transfers: DataFrame, contracts: DataFrame | None, dedup: bool = True) -> DataFrame:
    t = canonical_transfers(transfers, _BALANCE_COLUMNS, dedup=dedup).where(F.col("amount_fits"))
    return keep_valid(t, contracts) if contracts is not None else t


def transfer_endpoints(transfers: DataFrame) -> DataFrame:
    """Two legs per distinct transfer (every token): the sender debited, the recipient credited."""
    t = counted_transfers(transfers, None)
    return signed_legs(t, keep=["transaction_hash", "log_index", "token_address"]).select(
        "transaction_hash", "log_index", "role", "token_address", "address", "signed_value"
    )


TRANSFER_ENDPOINTS_SQL = "WITH " + _TRANSFERS_SQL + f"""
SELECT transaction_hash, log_index, 'sender' AS role, token_address, from_address AS address,
       CAST(0 - CAST(value AS DECIMAL(38,0)) AS DECIMAL(38,0)) AS signed_value
FROM tt WHERE {_FITS_SQL}
UNION ALL
SELECT transaction_hash, log_index, 'recipient', token_address, to_address, CAST(value AS DECIMAL(38,0))
FROM tt WHERE {_FITS_SQL}
"""


def token_balances(transfers: DataFrame, contracts: DataFrame | None) -> DataFrame:
    """Net balance (credits minus debits, exact) per token and holder over distinct transfers.

    With ``contracts`` only valid tokens count; pass ``None`` to count every token.
    Transfers whose amount does not fit 38 digits are left out.
    """
    legs = signed_legs(counted_transfers(transfers, contracts), keep=["token_address"])
    return (
        legs.where(F.col("address").isNotNull())
        .groupBy("token_address", F.col("address").alias("holder_address"))
        .agg(exact_sum(F.col("signed_value"), "balance").alias("balance"))
    )


def _balances_sql(valid_only: bool) -> str:
    where = " AND token_address IN (SELECT token_address FROM valid)" if valid_only else ""
    return "WITH " + _TRANSFERS_SQL + f""",
c AS (SELECT * FROM tt WHERE {_FITS_SQL}{where}),
legs AS (
  SELECT token_address, from_address AS holder_address, 0 - CAST(value AS DECIMAL(38,0)) AS v FROM c
  UNION ALL
  SELECT token_address, to_address, CAST(value AS DECIMAL(38,0)) FROM c)
SELECT token_address, holder_address, CAST(sum(v) AS DECIMAL(38,0)) AS balance
FROM legs WHERE holder_address IS NOT NULL GROUP BY 1, 2
"""


TOKEN_BALANCES_SQL = _balances_sql(True)
TOKEN_BALANCES_ALL_TOKENS_SQL = _balances_sql(False)


def token_balances_as_written(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """One signed sum per address over all counted rows (copies included), tokens
    mixed; a self-transfer is debited once and never credited; one
    (NULL, NULL) row when a counted row has a NULL endpoint."""
    t = counted_transfers(transfers, contracts, dedup=False)
    touches = address_touches(t, keep=["amount"])
    signed = F.when(F.col("is_sender"), negate(F.col("amount"))).otherwise(F.col("amount"))
    sums = touches.groupBy(F.col("address").alias("token_address")).agg(
        exact_sum(signed, "final_token_value").alias("final_token_value")
    )
    flag = t.agg(F.max(F.when(F.col("from_address").isNull() | F.col("to_address").isNull(), 1)).alias("_any"))
    null_row = flag.where(F.col("_any") == 1).select(
        F.lit(None).cast("string").alias("token_address"), F.lit(None).cast(DECIMAL38).alias("final_token_value")
    )
    return sums.unionByName(null_row)


TOKEN_BALANCES_AS_WRITTEN_SQL = f"""
WITH c AS (
  SELECT lower(from_address) AS f, lower(to_address) AS r, CAST(value AS DECIMAL(38,0)) AS v FROM token_transfers
  WHERE {_FITS_SQL}
    AND lower(token_address) IN (SELECT lower(address) FROM contracts WHERE bytecode <> '0x')),
addrs AS (SELECT f AS a FROM c UNION SELECT r FROM c)
SELECT addrs.a AS token_address,
       CAST(sum(CASE WHEN addrs.a = c.f THEN 0 - c.v ELSE c.v END) AS DECIMAL(38,0)) AS final_token_value
FROM addrs LEFT JOIN c ON addrs.a = c.f OR addrs.a = c.r
GROUP BY addrs.a
"""


def token_holder_counts(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Holders with a positive balance per valid token (0 when none is positive)."""
    return token_balances(transfers, contracts).groupBy("token_address").agg(
        F.count_if(F.col("balance") > 0).alias("holder_count")
    )


TOKEN_HOLDER_COUNTS_SQL = "WITH b AS (" + TOKEN_BALANCES_SQL + """)
SELECT token_address, count(*) FILTER (WHERE balance > 0) AS holder_count FROM b GROUP BY 1
"""

TOP_HOLDERS_PER_TOKEN = 10


def top_token_holders(transfers: DataFrame, contracts: DataFrame, n: int = TOP_HOLDERS_PER_TOKEN) -> DataFrame:
    """The ``n`` largest positive holders of each valid token, ranked from 1 (ties by address)."""
    positive = token_balances(transfers, contracts).where(F.col("balance") > 0)
    ranked = top_n_per_group(
        positive, ["token_address"], [F.desc("balance"), F.asc("holder_address")], n, salt_col="holder_address"
    )
    return ranked.select("token_address", F.col("rank").cast("int").alias("rank"), "holder_address", "balance")


TOP_TOKEN_HOLDERS_SQL = "WITH b AS (" + TOKEN_BALANCES_SQL + """)
SELECT token_address, CAST(rank AS INTEGER) AS rank, holder_address, balance FROM (
  SELECT *, row_number() OVER (PARTITION BY token_address ORDER BY balance DESC, holder_address ASC) AS rank
  FROM b WHERE balance > 0) WHERE rank <= 10
"""


def token_balance_history(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Each holder's running balance of each valid token after every block where it moved.

    Legs are netted per (token, holder, block) first; the running sum is split by block
    ranges so that a very active holder never puts its whole history into one task. Sums are
    kept in parts, so only the balances themselves must fit 38 digits.
    """
    legs = signed_legs(counted_transfers(transfers, contracts), keep=["token_address", "block_number", "amount"])
    amounts = parts(F.col("amount").cast("string"), AMOUNT_PARTS)
    signed = [F.sum(F.when(F.col("role") == "recipient", part).otherwise(-part)).alias(f"part_{i}") for i, part in enumerate(amounts)]
    per_block = (
        legs.where(F.col("address").isNotNull())
        .groupBy("token_address", F.col("address").alias("holder_address"), "block_number").agg(*signed)
    )
    bucket = F.floor(F.col("block_number") / F.lit(HISTORY_BUCKET_BLOCKS))
    names = [f"part_{i}" for i in range(AMOUNT_PARTS)]
    summed = bucketed_running_sum(per_block, ["token_address", "holder_address"], "block_number", bucket, names)
    total = carried([F.col(f"{name}_running") for name in names])
    return summed.select(
        "token_address", "holder_address", "block_number", total.alias("total")
    ).select("token_address", "holder_address", "block_number", to_decimal38(F.col("total"), AMOUNT_PARTS, "balance").alias("balance"))


TOKEN_BALANCE_HISTORY_SQL = "WITH " + _TRANSFERS_SQL + f""",
c AS (SELECT * FROM tt WHERE {_FITS_SQL} AND token_address IN (SELECT token_address FROM valid)),
legs AS (
  SELECT token_address, from_address AS holder_address, block_number, 0 - CAST(value AS DECIMAL(38,0)) AS v FROM c
  UNION ALL
  SELECT token_address, to_address, block_number, CAST(value AS DECIMAL(38,0)) FROM c),
d AS (SELECT token_address, holder_address, block_number, sum(v) AS delta
      FROM legs WHERE holder_address IS NOT NULL GROUP BY 1, 2, 3)
SELECT token_address, holder_address, block_number,
       CAST(sum(delta) OVER (PARTITION BY token_address, holder_address ORDER BY block_number NULLS FIRST
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS balance
FROM d
"""


def token_balance_lookup(transfers: DataFrame, contracts: DataFrame, txs: DataFrame) -> DataFrame:
    """What the sender of each call to a valid token held of it at the end of the block before.

    Balances and calls are put in one order, calls before the balance of their own block, and
    each call takes the last balance before it. ``moved_block`` is the block of that balance;
    without any the balance is 0.
    """
    calls = keep_valid(
        canonical_txs(txs, ["from_address", "to_address", "block_number"]).withColumnRenamed("to_address", "token_address"), contracts
    ).select(
        "token_address", F.coalesce("from_address", F.lit("")).alias("holder_address"), "block_number",
        F.lit(0).alias("after"), F.col("hash").alias("transaction_hash"), F.lit(None).alias("held"),
    )
    held = F.struct("balance", F.col("block_number").alias("moved_block"))
    balances = token_balance_history(transfers, contracts).select(
        "token_address", "holder_address", "block_number",
        F.lit(1).alias("after"), F.lit(None).cast("string").alias("transaction_hash"), held.alias("held"),
    )
    keys, order = ["token_address", "holder_address"], ["block_number", "after"]
    found = running(in_ranges(balances.unionByName(calls), keys, order), keys, order, {"last": ("last", "held")})
    return found.where("after = 0").select(
        "transaction_hash", "token_address", F.nullif("holder_address", F.lit("")).alias("holder_address"), "block_number",
        F.coalesce("last.balance", F.lit(0).cast(DECIMAL38)).alias("balance"), "last.moved_block",
    )


TOKEN_BALANCE_LOOKUP_SQL = "WITH h AS (" + TOKEN_BALANCE_HISTORY_SQL + """),
calls AS (
  SELECT DISTINCT lower(hash) AS transaction_hash, lower(to_address) AS token_address, lower(from_address) AS holder_address, block_number
  FROM txs WHERE lower(to_address) IN (SELECT lower(address) FROM contracts WHERE bytecode <> '0x'))
SELECT transaction_hash, c.token_address, c.holder_address, c.block_number,
       coalesce(arg_max(h.balance, h.block_number), 0) AS balance, max(h.block_number) AS moved_block
FROM calls c LEFT JOIN h ON h.token_address = c.token_address AND h.holder_address = c.holder_address AND h.block_number < c.block_number
GROUP BY 1, 2, 3, 4
"""


def token_transfer_stats(transfers: DataFrame) -> DataFrame:
    """Per token (every token): transfers, distinct senders and recipients, exact total of
    the amounts that fit 38 digits (0 if none) and the number that do not."""
    t = canonical_transfers(transfers, ["token_address", "from_address", "to_address", "value"])
    zero = F.lit(0).cast(DECIMAL38)
    return t.groupBy("token_address").agg(
        F.count(F.lit(1)).alias("transfer_count"),
        F.count_distinct("from_address").alias("sender_count"),
        F.count_distinct("to_address").alias("recipient_count"),
        F.coalesce(exact_sum(F.col("amount"), "total_value"), zero).alias("total_value"),
        F.count_if(~F.col("amount_fits")).alias("oversized_count"),
    )


TOKEN_TRANSFER_STATS_SQL = "WITH " + _TRANSFERS_SQL + f"""
SELECT token_address, count(*) AS transfer_count, count(DISTINCT from_address) AS sender_count,
       count(DISTINCT to_address) AS recipient_count,
       CAST(coalesce(sum(CASE WHEN {_FITS_SQL} THEN CAST(value AS DECIMAL(38,0)) END), 0) AS DECIMAL(38,0))
         AS total_value,
       count(*) FILTER (WHERE NOT coalesce({_FITS_SQL}, false)) AS oversized_count
FROM tt GROUP BY 1
"""


def token_daily_volume(transfers: DataFrame, contracts: DataFrame, txs: DataFrame) -> DataFrame:
    """Transfers and exact amount moved per valid token and UTC day of the transaction."""
    t = counted_transfers(transfers, contracts).select("token_address", "transaction_hash", "amount")
    # One time per hash (copies agree); grouping by the hash leaves the times partitioned by
    # the join key, so the join shuffles only the transfers.
    times = (
        txs.select(F.lower("hash").alias("transaction_hash"), "block_timestamp")
        .groupBy("transaction_hash")
        .agg(F.min("block_timestamp").alias("block_timestamp"))
    )
    dated = t.join(times, "transaction_hash", "inner").where(F.col("block_timestamp").isNotNull())
    return dated.groupBy("token_address", utc_date(F.col("block_timestamp")).alias("day")).agg(
        F.count(F.lit(1)).alias("transfer_count"), exact_sum(F.col("amount"), "volume").alias("volume")
    )


TOKEN_DAILY_VOLUME_SQL = "WITH " + _TRANSFERS_SQL + f""",
c AS (SELECT * FROM tt WHERE {_FITS_SQL} AND token_address IN (SELECT token_address FROM valid)),
x AS (SELECT DISTINCT lower(hash) AS hash, block_timestamp FROM txs)
SELECT c.token_address, CAST(timezone('UTC', x.block_timestamp) AS DATE) AS day, count(*) AS transfer_count,
       CAST(sum(CAST(c.value AS DECIMAL(38,0))) AS DECIMAL(38,0)) AS volume
FROM c JOIN x ON x.hash = c.transaction_hash
WHERE x.block_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def transfer_addresses(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Distinct lower-case addresses that send or receive transfers of valid tokens."""
    ends_cols = ["token_address", "from_address", "to_address"]
    v = keep_valid(canonical_transfers(transfers, ends_cols, dedup=False), contracts)
    ends = v.select(F.explode(F.array("from_address", "to_address")).alias("address"))
    return ends.where(F.col("address").isNotNull()).distinct()


TRANSFER_ADDRESSES_SQL = "WITH " + _TRANSFERS_SQL + """,
v AS (SELECT * FROM tt WHERE token_address IN (SELECT token_address FROM valid))
SELECT from_address AS address FROM v WHERE from_address IS NOT NULL
UNION
SELECT to_address FROM v WHERE to_address IS NOT NULL
"""


def pending_contract_lookups(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Token addresses with no ``contracts`` row: the only ones a code lookup must fetch."""
    tokens = transfers.select(F.lower("token_address").alias("address")).where(F.col("address").isNotNull()).distinct()
    known = contracts.select(F.lower("address").alias("address"))
    return tokens.join(known, "address", "left_anti")


PENDING_CONTRACT_LOOKUPS_SQL = """
SELECT DISTINCT lower(token_address) AS address FROM token_transfers
WHERE token_address IS NOT NULL
  AND lower(token_address) NOT IN (SELECT lower(address) FROM contracts WHERE address IS NOT NULL)
"""


def transfer_graph_components(transfers: DataFrame, contracts: DataFrame) -> DataFrame:
    """Connected components of the undirected valid-token transfer graph.

    Vertices are lower-case addresses except NULL and the zero address (mints and burns
    would otherwise join everything). ``component`` is the smallest address of the component.
    """
    ends_cols = ["token_address", "from_address", "to_address"]
    v = keep_valid(canonical_transfers(transfers, ends_cols, dedup=False), contracts)
    edges = v.select(F.col("from_address").alias("src"), F.col("to_address").alias("dst")).where(
        (F.col("src") != ZERO_ADDRESS) & (F.col("dst") != ZERO_ADDRESS) & (F.col("src") != F.col("dst"))
    )
    return connected_components(edges).select(F.col("vertex").alias("address"), "component")
