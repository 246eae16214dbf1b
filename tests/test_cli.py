"""The command-line entry points, run in-process on the small tables."""

from __future__ import annotations

import os
import tempfile

from ledgerflow.cli import main
from tests.conftest import data_dir


def test_query_writes_a_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "gas")
    assert main(["query", "gas_per_hour", "--source", data_dir("sf0.01"), "--out", out], spark) == 0
    assert spark.read.parquet(out).count() > 0


def test_unknown_query_is_refused(spark):
    assert main(["query", "no_such_result", "--source", data_dir("sf0.01")], spark) == 2


def test_batch_and_ingest_jobs(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    assert main(["batch", "--source", data_dir("sf0.01"), "--out", os.path.join(root, "batch")], spark) == 0
    assert sorted(os.listdir(os.path.join(root, "batch"))) == [
        "erc20_token_counts", "final_token_value", "highest_transaction_details_for_block"]
    assert main(["ingest", "--exports", data_dir("sf0.01"), "--out", os.path.join(root, "stored"),
                 "--topics-folder", os.path.join(root, "topics")], spark) == 0
    assert spark.read.parquet(os.path.join(root, "stored", "txs")).count() > 0
    assert sorted(os.listdir(os.path.join(root, "topics"))) == [
        "ledger.blocks", "ledger.logs", "ledger.token_transfers", "ledger.txs"]


def test_stream_drain(spark):
    root = tempfile.mkdtemp(prefix="cli-")
    args = ["stream", "--messages", os.path.join(data_dir("sf0.01"), "topic_messages.parquet*"),
            "--out", os.path.join(root, "out"), "--checkpoints", os.path.join(root, "cp"), "--available-now", "--start", "earliest",
            "--topics-folder", os.path.join(root, "topics")]
    assert main(args, spark) == 0
    assert sorted(os.listdir(os.path.join(root, "out"))) == [
        "gas_per_hour", "moving_average", "running_counts", "total_counts"]
