"""Balances refreshed batch by batch, and streams that start at a position or resume.

All rows are made up for these tests.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pyarrow as pa
import pytest

from ledgerflow.plans import refresh
from ledgerflow.plans.flows import trace_token_flow
from ledgerflow.plans.refresh import refresh_token_balances, stored_balances
from ledgerflow.schemas import RAW_SCHEMAS, TOPIC_MESSAGES
from ledgerflow.session import work_dir
from ledgerflow.sources.folders import folder_names
from ledgerflow.sources.messages import TopicStream
from ledgerflow.streaming.completeness import read_block_completeness, start_block_completeness
from ledgerflow.streaming.queries import StreamSettings, read_gas_per_hour, start_gas_per_hour
from ledgerflow.streaming.state import combine_touches

START = datetime(2024, 3, 1, tzinfo=timezone.utc)
BIG = str(9 * 10**37)


def _transfers(spark, *rows):
    """Rows are (block, sender, recipient, amount), each a transaction of its own."""
    named = [
        {"token_address": "0xT", "from_address": f, "to_address": t, "value": v, "transaction_hash": f"0x{b}{f}{t}",
         "log_index": 0, "block_number": b}
        for b, f, t, v in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in RAW_SCHEMAS["token_transfers"].names) for r in named], RAW_SCHEMAS["token_transfers"])


@pytest.mark.parametrize("snapshot_every", [2, 20])
def test_balances_change_once_per_transfer(spark, monkeypatch, snapshot_every):
    monkeypatch.setattr(refresh, "SNAPSHOT_EVERY", snapshot_every)
    contracts = spark.createDataFrame([("0xt", "0x60")], "address string, bytecode string")
    path = f"{work_dir(spark, 'refresh-test')}/balances"
    load = lambda *rows: {tuple(r)[1:] for r in refresh_token_balances(spark, path, _transfers(spark, *rows), contracts).collect()}
    first = (1, "a", "b", BIG)
    assert load(first, first) == {("a", None, Decimal(f"-{BIG}")), ("b", None, Decimal(BIG))}
    # The amounts of the batch alone would exceed 38 digits for b; its new balance does not.
    batch = [first, (2, "b", "c", BIG), (3, "b", "c", BIG), (4, "d", "d", "5")]
    changed = [("b", Decimal(BIG), Decimal(f"-{BIG}")), ("d", None, Decimal(0))]
    with pytest.raises(Exception, match="exceeds 38 digits"):
        load(*batch)  # c would hold too much
    batch[2] = (3, "b", "e", BIG)
    assert load(*batch) == {*changed, ("c", None, Decimal(BIG)), ("e", None, Decimal(BIG))}
    assert load(*batch) == set()
    assert load() == set()
    assert {(r["holder_address"], int(r["balance"])) for r in stored_balances(spark, path).collect()} == {
        ("a", -int(BIG)), ("b", -int(BIG)), ("c", int(BIG)), ("d", 0), ("e", int(BIG))
    }


def test_tokens_flow_forward_in_time_only(spark):
    rows = [(5, "s", "a", "1"), (4, "a", "early", "1"), (6, "a", "b", "1"), (7, "b", "c", "1"), (9, "s", "c", "1"), (8, "c", "a", "1"), (9, "b", "s", "1")]
    found = trace_token_flow(_transfers(spark, *rows), "S").collect()
    assert {(r["address"], r["first_block"]) for r in found} == {("a", 5), ("b", 6), ("c", 7)}
    assert trace_token_flow(_transfers(spark)).count() == 0


def _hash(n: int) -> str:
    return f"0x{n:064x}"


def _land(spark, folder, *messages):
    """Messages are (topic, offset, minutes after the start, row)."""
    rows = [(topic, 0, offset, row["hash"], json.dumps(row), START + timedelta(minutes=at)) for topic, offset, at, row in messages]
    spark.createDataFrame(rows, TOPIC_MESSAGES).coalesce(1).write.mode("append").parquet(folder)


def test_completeness_follows_late_transactions_across_restarts(spark):
    root = work_dir(spark, "completeness-test")
    source = TopicStream(path=f"{root}/in")
    settings = StreamSettings(checkpoint_root=f"{root}/checkpoints", trigger={"availableNow": True})
    block = lambda n, count: {"hash": _hash(n), "number": n, "transaction_count": count}
    tx = lambda n, of: {"hash": _hash(100 + n), "block_hash": _hash(of).upper().replace("0X", "0x"), "block_number": of}

    def state():
        start_block_completeness(spark, source, f"{root}/out", settings).awaitTermination()
        rows = read_block_completeness(spark, f"{root}/out").collect()
        return {r["block_number"]: (r["arrived_count"], r["complete"], r["completed_at"] is not None) for r in rows}

    _land(spark, f"{root}/in", ("ledger.txs", 0, 0, tx(1, 1)), ("ledger.blocks", 0, 1, block(1, 2)), ("ledger.blocks", 1, 1, block(2, 0)),
          ("ledger.txs", 1, 1, tx(9, 3)))
    assert state() == {1: (1, False, False), 2: (0, True, True)}
    _land(spark, f"{root}/in", ("ledger.txs", 2, 200, tx(2, 1)), ("ledger.txs", 3, 201, tx(1, 1)))
    assert state() == {1: (2, True, True), 2: (0, True, True)}
    assert state() == {1: (2, True, True), 2: (0, True, True)}


@pytest.mark.parametrize("position, expected", [
    ("earliest", [0, 1, 2, 3]), ("latest", [3]), (START + timedelta(minutes=5), [1, 2, 3]), (START + timedelta(days=1), [3]),
])
def test_a_position_counts_only_for_a_fresh_start(spark, position, expected):
    root = work_dir(spark, "position-test")
    row = lambda offset, at: ("ledger.txs", offset, at, {"hash": _hash(offset)})
    _land(spark, f"{root}/in", row(0, 0), row(1, 6), row(2, 1))  # offset 2 was published before offset 1

    def run():
        stream = TopicStream(path=f"{root}/in").starting_at(spark, position, f"{root}/checkpoints/first").read(spark)
        query = stream.writeStream.format("parquet").option("checkpointLocation", f"{root}/checkpoints/copy")
        query.trigger(availableNow=True).start(f"{root}/out").awaitTermination()

    run()
    _land(spark, f"{root}/in", row(3, 10))
    run()  # a message that came while the job was stopped is not missed
    read = spark.read.schema(TOPIC_MESSAGES).parquet(f"{root}/out")
    assert sorted(r["offset"] for r in read.collect()) == expected


@pytest.mark.parametrize("wanted, expected", [(None, 12), (3, 3)])
def test_state_is_not_cut_by_the_width_of_batch_shuffles(spark, wanted, expected):
    root = work_dir(spark, "state-test")
    settings = StreamSettings(f"{root}/checkpoints", {"availableNow": True}, state_partitions=wanted)
    row = lambda n: {"hash": _hash(n), "gas": n, "block_timestamp": START.isoformat()}
    _land(spark, f"{root}/in", *(("ledger.txs", n, 0, row(n)) for n in (1, 2, 3)))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    try:
        start_gas_per_hour(spark, TopicStream(path=f"{root}/in"), f"{root}/out", settings).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    states = settings.checkpoint("gas_per_hour") + "/state/0"
    assert sum(name.isdigit() for name in folder_names(spark, states)) == expected
    assert [r["total_gas_used"] for r in read_gas_per_hour(spark, f"{root}/out").collect()] == [6]


def test_a_busy_address_sends_one_row_per_time_and_task():
    names = ["address", "time_us", "sent", "received", "touches"]
    batch = lambda n: pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (["busy"] * n, [i % 3 for i in range(n)], [1] * n, [0] * n, [1] * n)], names
    )
    rows = [r for b in combine_touches(iter([batch(150_000), batch(150_000), batch(9)])) for r in b.to_pylist()]
    assert sorted(tuple(r.values()) for r in rows) == [("busy", t, 100_003, 0, 100_003) for t in range(3)]
    assert list(combine_touches(iter([]))) == []


def test_placed_rows_stay_where_they_are_in_joins(spark):
    from ledgerflow.operators.skew import placed_by

    rows = placed_by(spark.range(100).selectExpr("cast(id AS string) AS k", "id"), "k")
    joined = rows.join(spark.range(50).selectExpr("cast(id AS string) AS k").hint("merge"), "k")
    assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert joined.count() == 50
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
