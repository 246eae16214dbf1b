"""Streaming results against DuckDB statements that decode the retained messages on their own."""

from __future__ import annotations

import pytest

from ledgerflow import catalog
from ledgerflow.streaming import completeness, replay
from ledgerflow.streaming import queries as streams
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir, duck

CASES = {
    "stream_ingest_txs": streams.STREAM_INGEST_TXS_SQL,
    "stream_ingest_blocks": streams.STREAM_INGEST_BLOCKS_SQL,
    "stream_gas_per_hour": streams.STREAM_GAS_PER_HOUR_SQL,
    "stream_address_total_counts": streams.STREAM_ADDRESS_TOTAL_COUNTS_SQL,
    "stream_distinct_addresses": streams.STREAM_DISTINCT_ADDRESSES_SQL,
    "stream_address_running_counts": streams.STREAM_ADDRESS_RUNNING_COUNTS_SQL,
    "stream_block_moving_average": streams.STREAM_BLOCK_MOVING_AVERAGE_SQL,
    "stream_dedup_messages": streams.STREAM_DEDUP_MESSAGES_SQL,
    "stream_malformed_messages": streams.STREAM_MALFORMED_MESSAGES_SQL,
    "stream_block_completeness": completeness.STREAM_BLOCK_COMPLETENESS_SQL,
    "replay_stream_job": replay.REPLAY_STREAM_JOB_SQL,
}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_stream_matches_oracle(spark, name, dataset):
    result = getattr(catalog, name)(spark, data_dir(dataset))
    expected = duck(dataset).execute(CASES[name]).fetchall()
    assert_same_rows(rows_of_spark(result), expected, label=f"{name}@{dataset}")
