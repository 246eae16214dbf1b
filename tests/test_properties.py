"""Invariants that must hold whatever the data: balances net to zero, running counts end at
the totals, hourly sums add up, and neither shuffle width nor bucket size changes a result."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerflow.plans import addresses, blocks, tokens
from ledgerflow.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir, duck


def test_each_token_nets_to_zero(spark):
    folder = data_dir("sf0.01")
    balances = tokens.token_balances(read_table(spark, folder, "token_transfers"), None)
    sums = balances.groupBy("token_address").agg(F.sum("balance").alias("s")).where(F.col("s") != 0)
    assert sums.count() == 0


def test_latest_running_counts_equal_totals(spark):
    txs = read_table(spark, data_dir("odd"), "txs")
    running = addresses.address_running_counts(txs)
    last = running.groupBy("address").agg(
        F.max_by(F.struct("sent_count", "received_count"), "block_timestamp").alias("r"))
    last = last.select("address", "r.sent_count", "r.received_count")
    assert_same_rows(rows_of_spark(last), rows_of_spark(addresses.address_total_counts(txs)), label="last vs total")


def test_hourly_gas_adds_up(spark):
    txs = read_table(spark, data_dir("odd"), "txs")
    total = blocks.gas_per_hour(txs).agg(F.sum("total_gas_used")).first()[0]
    expected = duck("odd").execute(
        "SELECT sum(gas) FROM (SELECT DISTINCT hash, gas, block_timestamp FROM txs) WHERE block_timestamp IS NOT NULL"
    ).fetchall()[0][0]
    assert total == expected


def test_partitioning_never_changes_results(spark):
    folder = data_dir("odd")
    txs, bl = read_table(spark, folder, "txs"), read_table(spark, folder, "blocks")
    tt, c = read_table(spark, folder, "token_transfers"), read_table(spark, folder, "contracts")
    builders = {
        "running": lambda: addresses.address_running_counts(txs),
        "history": lambda: tokens.token_balance_history(tt, c),
        "top": lambda: tokens.top_token_holders(tt, c, 3),
        "gaps": lambda: blocks.block_number_gaps(bl, bucket_size=7),
    }
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = {}
    try:
        for width in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", width)
            results[width] = {k: rows_of_spark(b()) for k, b in builders.items()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    for k in builders:
        assert_same_rows(results["3"][k], results["17"][k], label=k)
    small = rows_of_spark(blocks.block_moving_average(bl, bucket_size=3))
    large = rows_of_spark(blocks.block_moving_average(bl, bucket_size=1 << 20))
    assert_same_rows(small, large, label="moving average buckets")
