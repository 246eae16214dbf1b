"""Data-quality reports over the raw exports, run before loading."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.functions.amounts import fits_decimal38
from ledgerflow.schemas import KEYS


def duplicate_profile(df: DataFrame, table: str, keys: tuple[str, ...]) -> DataFrame:
    """Rows, NULL-key rows, distinct keys, extra copies and conflicting keys of one table.

    A key conflicts when its rows are not all identical (NULL equal to NULL). Of each row
    only the key and a SHA-256 of all its fields cross the network, once; copies are combined
    before that, and the distinct versions are then counted per key.
    """
    null_key = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    fields = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in df.columns]))  # leaves NULLs out
    digests = df.where(~null_key).select(*keys, F.sha2(fields, 256).alias("_digest")).distinct()
    versions = digests.groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    totals = df.agg(F.count(F.lit(1)).alias("rows"), F.count_if(null_key).alias("null_key_rows"))
    per_key = versions.agg(
        F.count(F.lit(1)).alias("distinct_keys"), F.count_if(F.col("_versions") > 1).alias("conflicting_keys")
    )
    counted = totals.select(F.struct("rows", "null_key_rows")).scalar()
    return per_key.select(
        F.lit(table).alias("table"),
        counted["rows"].alias("rows"),
        counted["null_key_rows"].alias("null_key_rows"),
        "distinct_keys",
        (counted["rows"] - counted["null_key_rows"] - F.col("distinct_keys")).alias("extra_copies"),
        "conflicting_keys",
    )


def duplicate_row_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One profile row per export table (blocks, txs, logs, token_transfers)."""
    parts = [duplicate_profile(df, name, KEYS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def _dup_sql(table: str, keys: list[str]) -> str:
    key_list = ", ".join(keys)
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    return f"""
SELECT '{table}' AS "table", r.rows, r.null_key_rows, k.distinct_keys,
       r.rows - r.null_key_rows - k.distinct_keys AS extra_copies, k.conflicting_keys
FROM (SELECT count(*) AS rows, count(*) FILTER (WHERE {null_key}) AS null_key_rows FROM {table}) r,
     (SELECT count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS conflicting_keys
      FROM (SELECT {key_list}, count(*) AS n FROM (SELECT DISTINCT * FROM {table} WHERE NOT ({null_key}))
            GROUP BY {key_list})) k
"""


DUPLICATE_ROW_REPORT_SQL = " UNION ALL ".join(
    _dup_sql(t, list(KEYS[t])) for t in ("blocks", "txs", "logs", "token_transfers")
)


def amount_overflow_rows(txs: DataFrame, transfers: DataFrame) -> DataFrame:
    """Amounts that do not fit a 38-digit decimal, one row per distinct key, text as given."""
    bad_txs = (
        txs.where(F.col("value").isNotNull() & ~fits_decimal38(F.col("value")))
        .select(
            F.lit("txs").alias("source"),
            F.col("hash").alias("transaction_hash"),
            F.lit(None).cast("long").alias("log_index"),
            "value",
        )
        .dropDuplicates(["transaction_hash"])
    )
    bad_transfers = (
        transfers.where(F.col("value").isNotNull() & ~fits_decimal38(F.col("value")))
        .select(F.lit("token_transfers").alias("source"), "transaction_hash", "log_index", "value")
        .dropDuplicates(["transaction_hash", "log_index"])
    )
    return bad_txs.unionByName(bad_transfers)


AMOUNT_OVERFLOW_ROWS_SQL = """
SELECT DISTINCT 'txs' AS source, hash AS transaction_hash, CAST(NULL AS BIGINT) AS log_index, value
FROM txs WHERE value IS NOT NULL AND NOT regexp_full_match(value, '0*[0-9]{1,38}')
UNION ALL
SELECT DISTINCT 'token_transfers', transaction_hash, log_index, value
FROM token_transfers WHERE value IS NOT NULL AND NOT regexp_full_match(value, '0*[0-9]{1,38}')
"""
