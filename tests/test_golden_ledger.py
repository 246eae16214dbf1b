"""A small ledger computed by hand (names are made up; block 107 is deliberately missing).

Covers timestamp ties, amounts beyond 32 and 64 bits, hour boundaries, a self-transfer,
a contract creation (NULL recipient), NULL values, a token without code and a token
unknown to ``contracts``.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ledgerflow.plans import addresses, blocks, tokens
from ledgerflow.schemas import CONTRACTS, RAW_BLOCKS, RAW_TOKEN_TRANSFERS, RAW_TXS


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


BLOCK_TIMES = {100: _t(0, 10), 101: _t(1, 0), 102: _t(1, 59, 59), 103: _t(12, 10), 104: _t(13, 0),
               105: _t(13, 0, 12), 106: _t(13, 0, 24), 108: _t(13, 0, 48)}
BLOCK_COUNTS = {100: 2, 101: 1, 102: 0, 103: 1, 104: 2, 105: 0, 106: 1, 108: 0}
TXS = [("t1", 100, "A", "B", "5", 21000), ("t2", 100, "A", "C", "3000000000000000000", 50000),
       ("t3", 101, "B", "A", "7", 21000), ("t4", 103, "C", "C", "1", 30000), ("t5", 104, "A", None, "0", 100000),
       ("t6", 104, "B", "C", None, 21000), ("t7", 106, "C", "A", None, 40000)]
TRANSFERS = [("tok1", "A", "B", "100", "t1", 0), ("tok2", "A", "C", "5000000000000000000000", "t2", 1),
             ("tok1", "B", "C", "40", "t3", 0), ("tok1", "C", "C", "10", "t4", 0), ("tok1", "A", None, "3", "t5", 0),
             ("tok3", "A", "B", "999", "t6", 1), ("tok4", "B", "A", "1", "t7", 0)]


@pytest.fixture(scope="module")
def ledger(spark):
    def row(schema, **values):
        return tuple(values.get(f.name) for f in schema.fields)

    blk = spark.createDataFrame(
        [row(RAW_BLOCKS, number=n, hash=f"b{n}", timestamp=BLOCK_TIMES[n], transaction_count=BLOCK_COUNTS[n])
         for n in BLOCK_TIMES], RAW_BLOCKS)
    txs = spark.createDataFrame(
        [row(RAW_TXS, hash=h, block_hash=f"b{b}", block_number=b, from_address=f, to_address=t, value=v, gas=g,
             block_timestamp=BLOCK_TIMES[b]) for h, b, f, t, v, g in TXS], RAW_TXS)
    transfers = spark.createDataFrame(
        [row(RAW_TOKEN_TRANSFERS, token_address=tok, from_address=f, to_address=t, value=v, transaction_hash=h,
             log_index=i, block_number=int(h[1]) + 99) for tok, f, t, v, h, i in TRANSFERS], RAW_TOKEN_TRANSFERS)
    contracts = spark.createDataFrame([("tok1", "0x6080"), ("tok2", "0x6060"), ("tok3", "0x")], CONTRACTS)
    return {"blocks": blk, "txs": txs, "transfers": transfers, "contracts": contracts}


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_token_counts(ledger):
    assert _rows(tokens.erc20_token_count(ledger["transfers"], ledger["contracts"])) == [(5, 2)]
    assert _rows(tokens.erc20_token_count_as_written(ledger["transfers"], ledger["contracts"])) == [(5,)]


def test_token_balances(ledger):
    got = _rows(tokens.token_balances(ledger["transfers"], ledger["contracts"]))
    assert got == sorted([
        ("tok1", "a", Decimal(-103)), ("tok1", "b", Decimal(60)), ("tok1", "c", Decimal(40)),
        ("tok2", "a", Decimal(-5000000000000000000000)), ("tok2", "c", Decimal(5000000000000000000000)),
    ], key=repr)


def test_token_balances_as_written(ledger):
    got = _rows(tokens.token_balances_as_written(ledger["transfers"], ledger["contracts"]))
    assert got == sorted([
        ("a", Decimal(-5000000000000000000103)), ("b", Decimal(60)), ("c", Decimal(5000000000000000000030)),
        (None, None),
    ], key=repr)


def test_highest_transaction_per_block(ledger):
    got = _rows(blocks.highest_transaction_per_block(ledger["blocks"], ledger["txs"]))
    assert got == sorted([
        ("b100", 2, Decimal(3000000000000000000)), ("b101", 1, Decimal(7)), ("b103", 1, Decimal(1)),
        ("b104", 2, Decimal(0)), ("b106", 1, None),
    ], key=repr)


def test_moving_average(ledger):
    got = {r.block_number: r.moving_avg for r in blocks.block_moving_average(ledger["blocks"], bucket_size=4).collect()}
    assert got == {100: 2.0, 101: 1.5, 102: 1.0, 103: 1.0, 104: 1.2, 105: 1.0, 106: 0.83, 108: 0.8}


def test_moving_average_as_written(ledger):
    got = {r.block_number: r.moving_avg_n_blocks for r in blocks.block_moving_average_as_written(ledger["blocks"]).collect()}
    assert got == {100: 100.0, 101: 100.0, 102: None, 103: 100.0, 104: 100.0, 105: None, 106: 100.0, 108: None}


def test_gas_per_hour(ledger):
    got = _rows(blocks.gas_per_hour(ledger["txs"]))
    assert got == [("2024-01-01 00:00:00", 71000), ("2024-01-01 01:00:00", 21000),
                   ("2024-01-01 12:00:00", 30000), ("2024-01-01 13:00:00", 161000)]
    got = _rows(blocks.gas_per_hour_as_written(ledger["txs"]))
    assert got == [("2024-01-01 01:00:00", 182000), ("2024-01-01 12:00:00", 101000)]


EXPECTED_RUNNING = {
    "a": [(_t(0, 10), 2, 0), (_t(0, 10), 2, 0), (_t(1, 0), 2, 1), (_t(13, 0), 3, 1), (_t(13, 0, 24), 3, 2)],
    "b": [(_t(0, 10), 0, 1), (_t(1, 0), 1, 1), (_t(13, 0), 2, 1)],
    "c": [(_t(0, 10), 0, 1), (_t(12, 10), 1, 2), (_t(13, 0), 1, 3), (_t(13, 0, 24), 2, 3)],
}


def test_running_counts(ledger):
    got = {}
    for r in addresses.address_running_counts(ledger["txs"]).collect():
        got.setdefault(r.address, []).append((r.block_timestamp, r.sent_count, r.received_count))
    assert {k: sorted(v) for k, v in got.items()} == EXPECTED_RUNNING


def test_running_counts_as_written(ledger):
    got = {}
    for r in addresses.address_running_counts_as_written(ledger["txs"]).collect():
        got.setdefault(r.address, []).append((r.block_timestamp, r.message_received, r.message_sent))
    assert got.pop(None) == [(None, 0, 0)]
    assert {k: sorted(v) for k, v in got.items()} == EXPECTED_RUNNING


def test_total_counts(ledger):
    assert _rows(addresses.address_total_counts(ledger["txs"])) == [("a", 3, 2), ("b", 2, 1), ("c", 2, 3)]
    assert _rows(addresses.address_total_counts_as_written(ledger["txs"])) == sorted(
        [("a", 3, 2), ("b", 2, 1), ("c", 2, 3), (None, 0, 0)], key=repr)


def test_empty_inputs(ledger):
    none = ledger["transfers"].limit(0)
    assert _rows(tokens.erc20_token_count(none, ledger["contracts"])) == [(0, 0)]
    assert _rows(tokens.erc20_token_count_as_written(none, ledger["contracts"])) == [(0,)]
    assert tokens.token_balances(none, ledger["contracts"]).count() == 0
    assert addresses.address_running_counts(ledger["txs"].limit(0)).count() == 0
    assert blocks.block_moving_average(ledger["blocks"].limit(0)).count() == 0
