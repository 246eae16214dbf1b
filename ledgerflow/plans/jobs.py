"""Job entry points that run several results and write each to its own folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.plans import blocks, tokens
from ledgerflow.sources.tables import read_table, write_parquet

BATCH_RESULTS = ("erc20_token_counts", "final_token_value", "highest_transaction_details_for_block")


def run_batch_analytics(spark: SparkSession, source_dir: str, output_dir: str) -> DataFrame:
    """Compute the valid-token count, the token balances and the per-block maxima and write
    each to its folder under ``output_dir`` (a rerun replaces the three folders).

    Returns one row per folder with the number of rows written. The three results share
    no state and could run concurrently.
    """
    transfers = read_table(spark, source_dir, "token_transfers")
    contracts = read_table(spark, source_dir, "contracts")
    results = {
        "erc20_token_counts": tokens.erc20_token_count(transfers, contracts),
        "final_token_value": tokens.token_balances(transfers, contracts),
        "highest_transaction_details_for_block": blocks.highest_transaction_per_block(
            read_table(spark, source_dir, "blocks"), read_table(spark, source_dir, "txs")
        ),
    }
    counts = []
    for folder, df in results.items():
        path = f"{output_dir.rstrip('/')}/{folder}"
        write_parquet(df, path)
        counts.append((folder, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "result string, rows bigint")
