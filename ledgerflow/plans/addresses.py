"""Per-address activity over transactions: running and total counts, daily activity,
first and last appearance, native value flows and the busiest senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.functions.amounts import exact_sum, to_decimal38
from ledgerflow.functions.timefmt import utc_date
from ledgerflow.operators.endpoints import address_touches
from ledgerflow.operators.normalize import canonical_txs
from ledgerflow.operators.running import bucketed_running_sum, expand_counts

_DAY = 86400
_ENDS = ["from_address", "to_address"]


def tx_endpoints(txs: DataFrame) -> DataFrame:
    """One row per (transaction, touched address) with its roles; a self-transfer is one row."""
    t = canonical_txs(txs, _ENDS + ["block_timestamp"])
    return address_touches(t, keep=["hash", "block_timestamp"]).select(
        "hash", "address", "block_timestamp", "is_sender", "is_recipient"
    )


TX_ENDPOINTS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs)
SELECT hash, f AS address, block_timestamp, true AS is_sender, coalesce(f = r, false) AS is_recipient
FROM t WHERE f IS NOT NULL
UNION ALL
SELECT hash, r, block_timestamp, false, true FROM t WHERE r IS NOT NULL AND (f IS NULL OR f <> r)
"""


def _running_counts(touches: DataFrame) -> DataFrame:
    # Combine all touches of an address at one instant first: ties share their totals, and
    # a hot address is reduced to one row per timestamp before any window runs.
    per_instant = touches.groupBy("address", "block_timestamp").agg(
        F.count_if("is_sender").alias("sent"),
        F.count_if("is_recipient").alias("received"),
        F.count(F.lit(1)).alias("touches"),
    )
    day = F.floor(F.unix_seconds(F.col("block_timestamp")) / F.lit(_DAY))
    running = bucketed_running_sum(per_instant, ["address"], "block_timestamp", day, ["sent", "received"])
    return expand_counts(running, "touches")


def address_running_counts(txs: DataFrame) -> DataFrame:
    """For every (transaction, touched address): the address's sent and received counts over
    its transactions at or before that time. Tied times count for each other."""
    touches = address_touches(canonical_txs(txs, _ENDS + ["block_timestamp"]), keep=["block_timestamp"])
    return _running_counts(touches).select(
        "address",
        "block_timestamp",
        F.col("sent_running").alias("sent_count"),
        F.col("received_running").alias("received_count"),
    )


_ENDPOINTS_CTE = """
e AS (
  SELECT f AS address, block_timestamp, 1 AS s, CASE WHEN f = r THEN 1 ELSE 0 END AS rc FROM t WHERE f IS NOT NULL
  UNION ALL
  SELECT r, block_timestamp, 0, 1 FROM t WHERE r IS NOT NULL AND (f IS NULL OR f <> r))
"""

ADDRESS_RUNNING_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs),
""" + _ENDPOINTS_CTE + """
SELECT address, block_timestamp,
       CAST(sum(s) OVER w AS BIGINT) AS sent_count, CAST(sum(rc) OVER w AS BIGINT) AS received_count
FROM e
WINDOW w AS (PARTITION BY address ORDER BY block_timestamp ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _null_endpoint_row(txs: DataFrame, columns: dict) -> DataFrame:
    """One row of ``columns`` when some row has a NULL from or to address, else none.

    This is the unmatched NULL address that an outer join of addresses with rows would keep.
    """
    flag = txs.agg(F.max(F.when(F.col("from_address").isNull() | F.col("to_address").isNull(), 1)).alias("_any"))
    return flag.where(F.col("_any") == 1).select([v.alias(k) for k, v in columns.items()])


def address_running_counts_as_written(txs: DataFrame) -> DataFrame:
    """Running counts over every row (copies included) with swapped labels
    (``message_received`` holds the sent count), plus one NULL-address row when any
    endpoint is NULL."""
    t = canonical_txs(txs, _ENDS + ["block_timestamp"], dedup=False)
    counted = _running_counts(address_touches(t, keep=["block_timestamp"])).select(
        "address",
        F.col("sent_running").alias("message_received"),
        F.col("received_running").alias("message_sent"),
        "block_timestamp",
    )
    null_row = _null_endpoint_row(t, {
        "address": F.lit(None).cast("string"),
        "message_received": F.lit(0).cast("long"),
        "message_sent": F.lit(0).cast("long"),
        "block_timestamp": F.lit(None).cast("timestamp"),
    })
    return counted.unionByName(null_row)


ADDRESS_RUNNING_COUNTS_AS_WRITTEN_SQL = """
WITH t AS (SELECT lower(from_address) AS f, lower(to_address) AS r, block_timestamp FROM txs),
""" + _ENDPOINTS_CTE + """
SELECT address, CAST(sum(s) OVER w AS BIGINT) AS message_received, CAST(sum(rc) OVER w AS BIGINT) AS message_sent,
       block_timestamp
FROM e
WINDOW w AS (PARTITION BY address ORDER BY block_timestamp ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
UNION ALL
SELECT NULL, 0, 0, NULL FROM (SELECT 1 FROM t WHERE f IS NULL OR r IS NULL LIMIT 1)
"""


def address_total_counts(txs: DataFrame) -> DataFrame:
    """Transactions each address sent and received; a self-transfer counts once in each."""
    touches = address_touches(canonical_txs(txs, _ENDS), keep=[])
    return touches.groupBy("address").agg(
        F.count_if("is_sender").alias("sent_count"), F.count_if("is_recipient").alias("received_count")
    )


ADDRESS_TOTAL_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs),
""" + _ENDPOINTS_CTE + """
SELECT address, CAST(sum(s) AS BIGINT) AS sent_count, CAST(sum(rc) AS BIGINT) AS received_count
FROM e GROUP BY address
"""


def address_total_counts_as_written(txs: DataFrame) -> DataFrame:
    """Totals over every row with swapped labels, plus one (NULL, 0, 0) row
    when any endpoint is NULL."""
    t = canonical_txs(txs, _ENDS, dedup=False)
    counted = address_touches(t, keep=[]).groupBy("address").agg(
        F.count_if("is_sender").alias("total_messages_received"),
        F.count_if("is_recipient").alias("total_messages_sent"),
    )
    null_row = _null_endpoint_row(t, {
        "address": F.lit(None).cast("string"),
        "total_messages_received": F.lit(0).cast("long"),
        "total_messages_sent": F.lit(0).cast("long"),
    })
    return counted.unionByName(null_row)


ADDRESS_TOTAL_COUNTS_AS_WRITTEN_SQL = """
WITH t AS (SELECT lower(from_address) AS f, lower(to_address) AS r, block_timestamp FROM txs),
""" + _ENDPOINTS_CTE + """
SELECT address, CAST(sum(s) AS BIGINT) AS total_messages_received, CAST(sum(rc) AS BIGINT) AS total_messages_sent
FROM e GROUP BY address
UNION ALL
SELECT NULL, 0, 0 FROM (SELECT 1 FROM t WHERE f IS NULL OR r IS NULL LIMIT 1)
"""


def address_daily_activity(txs: DataFrame) -> DataFrame:
    """Transactions sent and received by each address on each UTC day."""
    t = canonical_txs(txs, _ENDS + ["block_timestamp"]).where(F.col("block_timestamp").isNotNull())
    touches = address_touches(t, keep=["block_timestamp"])
    return touches.groupBy("address", utc_date(F.col("block_timestamp")).alias("day")).agg(
        F.count_if("is_sender").alias("sent_count"), F.count_if("is_recipient").alias("received_count")
    )


ADDRESS_DAILY_ACTIVITY_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs WHERE block_timestamp IS NOT NULL),
""" + _ENDPOINTS_CTE + """
SELECT address, CAST(timezone('UTC', block_timestamp) AS DATE) AS day,
       CAST(sum(s) AS BIGINT) AS sent_count, CAST(sum(rc) AS BIGINT) AS received_count
FROM e GROUP BY 1, 2
"""


def address_first_last_seen(txs: DataFrame) -> DataFrame:
    """First and last block time of each address's transactions and how many there are."""
    touches = address_touches(canonical_txs(txs, _ENDS + ["block_timestamp"]), keep=["block_timestamp"])
    return touches.groupBy("address").agg(
        F.min("block_timestamp").alias("first_seen"),
        F.max("block_timestamp").alias("last_seen"),
        F.count(F.lit(1)).alias("tx_count"),
    )


ADDRESS_FIRST_LAST_SEEN_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r, block_timestamp
           FROM txs),
""" + _ENDPOINTS_CTE + """
SELECT address, min(block_timestamp) AS first_seen, max(block_timestamp) AS last_seen, count(*) AS tx_count
FROM e GROUP BY address
"""


def native_value_flows(txs: DataFrame) -> DataFrame:
    """Native coin received, sent and net per address (exact; fees excluded).

    Transactions whose value does not fit 38 digits are left out.
    """
    t = canonical_txs(txs, _ENDS + ["value"]).withColumn("_amount", to_decimal38(F.col("value"))).where(F.col("_amount").isNotNull())
    touches = address_touches(t, keep=["_amount"])
    zero = F.lit(0).cast("decimal(38,0)")
    flows = touches.groupBy("address").agg(
        F.coalesce(exact_sum(F.when(F.col("is_recipient"), F.col("_amount")), "received"), zero).alias("received"),
        F.coalesce(exact_sum(F.when(F.col("is_sender"), F.col("_amount")), "sent"), zero).alias("sent"),
    )
    return flows.withColumn("net", (F.col("received") - F.col("sent")).cast("decimal(38,0)"))


NATIVE_VALUE_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r,
                  CAST(value AS DECIMAL(38,0)) AS v
           FROM txs WHERE regexp_full_match(value, '0*[0-9]{1,38}')),
e AS (
  SELECT f AS address, v AS sent_v, CASE WHEN f = r THEN v ELSE 0 END AS recv_v FROM t WHERE f IS NOT NULL
  UNION ALL
  SELECT r, 0, v FROM t WHERE r IS NOT NULL AND (f IS NULL OR f <> r))
SELECT address, CAST(sum(recv_v) AS DECIMAL(38,0)) AS received, CAST(sum(sent_v) AS DECIMAL(38,0)) AS sent,
       CAST(sum(recv_v) - sum(sent_v) AS DECIMAL(38,0)) AS net
FROM e GROUP BY address
"""

TOP_SENDERS_LIMIT = 100


def top_senders(txs: DataFrame, limit: int = TOP_SENDERS_LIMIT) -> DataFrame:
    """The ``limit`` addresses that sent the most transactions, ranked from 1 (ties by address).

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a merge of at most
    n rows per partition, so ranking never sorts all senders in one place.
    """
    t = canonical_txs(txs, ["from_address"]).where(F.col("from_address").isNotNull())
    counts = t.groupBy(F.col("from_address").alias("address")).agg(F.count(F.lit(1)).alias("sent_count"))
    top = counts.orderBy(F.desc("sent_count"), F.asc("address")).limit(limit)
    rank = F.row_number().over(Window.orderBy(F.desc("sent_count"), F.asc("address")))
    return top.select(rank.cast("int").alias("rank"), "address", "sent_count")


TOP_SENDERS_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f FROM txs),
c AS (SELECT f AS address, count(*) AS sent_count FROM t WHERE f IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY sent_count DESC, address ASC) AS INTEGER) AS rank, address, sent_count
FROM c ORDER BY sent_count DESC, address ASC LIMIT 100
"""

# Plain UTC timestamps in the statements' results, as Spark returns them.
TX_ENDPOINTS_SQL = plain_utc(TX_ENDPOINTS_SQL, 'block_timestamp')
ADDRESS_RUNNING_COUNTS_SQL = plain_utc(ADDRESS_RUNNING_COUNTS_SQL, 'block_timestamp')
ADDRESS_RUNNING_COUNTS_AS_WRITTEN_SQL = plain_utc(ADDRESS_RUNNING_COUNTS_AS_WRITTEN_SQL, 'block_timestamp')
ADDRESS_FIRST_LAST_SEEN_SQL = plain_utc(ADDRESS_FIRST_LAST_SEEN_SQL, 'first_seen', 'last_seen')


def address_counterparties(txs: DataFrame) -> DataFrame:
    """Per address: the distinct other addresses it sent to and received from.

    Each distinct transaction with both endpoints gives the pair in both directions; a
    self-transfer has no counterparty. Pairs are combined first, so an address with millions
    of counterparties is spread over many tasks.
    """
    t = canonical_txs(txs, _ENDS).where(
        F.col("from_address").isNotNull() & F.col("to_address").isNotNull()
        & (F.col("from_address") != F.col("to_address"))
    )
    pairs = t.select(
        F.inline(F.array(
            F.struct(F.col("from_address").alias("address"), F.col("to_address").alias("counterparty"),
                     F.lit(True).alias("as_sender")),
            F.struct(F.col("to_address").alias("address"), F.col("from_address").alias("counterparty"),
                     F.lit(False).alias("as_sender")),
        ))
    )
    once = pairs.groupBy("address", "counterparty").agg(F.max("as_sender").alias("sent"), F.max(~F.col("as_sender")).alias("received"))
    return once.groupBy("address").agg(
        F.count_if("sent").alias("sent_to"), F.count_if("received").alias("received_from"), F.count(F.lit(1)).alias("counterparties")
    )


ADDRESS_COUNTERPARTIES_SQL = """
WITH t AS (SELECT DISTINCT lower(hash) AS hash, lower(from_address) AS f, lower(to_address) AS r FROM txs
           WHERE from_address IS NOT NULL AND to_address IS NOT NULL AND lower(from_address) <> lower(to_address)),
p AS (SELECT f AS address, r AS cp, true AS s FROM t UNION ALL SELECT r, f, false FROM t)
SELECT address, count(DISTINCT CASE WHEN s THEN cp END) AS sent_to,
       count(DISTINCT CASE WHEN NOT s THEN cp END) AS received_from, count(DISTINCT cp) AS counterparties
FROM p GROUP BY address
"""
