"""Physical plans of the batch results: no nested-loop or Cartesian joins, no row-at-a-time
Python, and scans that read only the columns a result needs."""

from __future__ import annotations

import pytest

from ledgerflow.plans import addresses, blocks, quality, sketches, tokens
from ledgerflow.sources.tables import read_table
from tests.conftest import data_dir

FORBIDDEN = ("BroadcastNestedLoopJoin", "CartesianProduct", "BatchEvalPython")


def _plans(spark):
    folder = data_dir("sf0.01")
    t = {n: read_table(spark, folder, n) for n in ["blocks", "txs", "logs", "token_transfers", "contracts"]}
    tt, c, txs, bl = t["token_transfers"], t["contracts"], t["txs"], t["blocks"]
    return {
        "highest_transaction_per_block": blocks.highest_transaction_per_block(bl, txs),
        "block_moving_average": blocks.block_moving_average(bl),
        "gas_per_hour": blocks.gas_per_hour(txs),
        "block_top_transaction": blocks.block_top_transaction(txs),
        "block_number_gaps": blocks.block_number_gaps(bl),
        "address_running_counts": addresses.address_running_counts(txs),
        "address_total_counts": addresses.address_total_counts(txs),
        "native_value_flows": addresses.native_value_flows(txs),
        "token_balances": tokens.token_balances(tt, c),
        "token_balances_as_written": tokens.token_balances_as_written(tt, c),
        "token_balance_history": tokens.token_balance_history(tt, c),
        "top_token_holders": tokens.top_token_holders(tt, c),
        "erc20_token_count": tokens.erc20_token_count(tt, c),
        "duplicate_row_report": quality.duplicate_row_report({"txs": txs, "blocks": bl}),
        "approx_top_senders": sketches.approx_top_senders(txs),
    }


def _plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    return {name: _plan_text(df) for name, df in _plans(spark).items()}


@pytest.mark.parametrize("name", sorted([
    "highest_transaction_per_block", "block_moving_average", "gas_per_hour", "block_top_transaction",
    "block_number_gaps", "address_running_counts", "address_total_counts", "native_value_flows", "token_balances",
    "token_balances_as_written", "token_balance_history", "top_token_holders", "erc20_token_count",
    "duplicate_row_report", "approx_top_senders"]))
def test_no_nested_loops_or_python(plans, name):
    plan = plans[name]
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_scans_are_pruned(plans):
    gas = plans["gas_per_hour"]
    assert "input" not in gas.split("ReadSchema")[1].split("\n")[0]
    running = plans["address_running_counts"]
    read = running.split("ReadSchema: ")[1].split("\n")[0]
    assert read == "struct<hash:string,from_address:string,to_address:string,block_timestamp:timestamp>"


@pytest.mark.parametrize("name", ["block_moving_average", "address_running_counts", "token_balance_history",
                                  "top_token_holders"])
def test_windows_never_gather_into_one_partition(plans, name):
    plan = plans[name]
    assert "Window" in plan
    assert "SinglePartition" not in plan
