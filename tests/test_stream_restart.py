"""Streams fed in several micro-batches, stopped half way and resumed from their checkpoints.

The retained messages are cut into arrival-ordered files (redeliveries, malformed values
and late messages included); each trigger takes one file. After a stop at half the files
and a restart, the final results must equal the DuckDB statements over all messages.
"""

from __future__ import annotations

import json
import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from ledgerflow.sources.messages import TopicStream
from ledgerflow.streaming import queries as streams
from tests.compare import assert_same_rows, rows_of_spark
from tests.conftest import data_dir, duck

SLICES = 6


def _land(folder: str, first: int, last: int) -> None:
    table = pq.read_table(os.path.join(data_dir("odd"), "topic_messages.parquet")).sort_by("publish_time")
    size = -(-table.num_rows // SLICES)
    for i in range(first, last):
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


CASES = {
    "running_counts": (streams.start_running_counts, streams.read_running_counts,
                       streams.STREAM_ADDRESS_RUNNING_COUNTS_SQL),
    "moving_average": (streams.start_moving_average, streams.read_moving_average,
                       streams.STREAM_BLOCK_MOVING_AVERAGE_SQL),
    "gas_per_hour": (streams.start_gas_per_hour, streams.read_gas_per_hour, streams.STREAM_GAS_PER_HOUR_SQL),
    "total_counts": (streams.start_total_counts, streams.read_total_counts, streams.STREAM_ADDRESS_TOTAL_COUNTS_SQL),
    "dedup_messages": (streams.start_dedup_messages, streams.read_dedup_messages, streams.STREAM_DEDUP_MESSAGES_SQL),
    "distinct_addresses": (
        streams.start_distinct_addresses,
        lambda spark, path: streams.read_table_or_empty(spark, path, "address string"),
        streams.STREAM_DISTINCT_ADDRESSES_SQL,
    ),
    "malformed": (
        streams.start_malformed,
        lambda spark, path: streams.read_table_or_empty(spark, path, "topic string, partition int, offset bigint, key string"),
        streams.STREAM_MALFORMED_MESSAGES_SQL,
    ),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_restart_gives_same_final_result(spark, name):
    start, read, sql = CASES[name]
    root = tempfile.mkdtemp(prefix=f"restart-{name}-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "checkpoints"),
                                      trigger={"availableNow": True})
    out = os.path.join(root, "result")
    _land(landing, 0, SLICES // 2)
    start(spark, source, out, settings).awaitTermination()
    _land(landing, SLICES // 2, SLICES)
    query = start(spark, source, out, settings)
    query.awaitTermination()
    assert query.lastProgress is not None
    expected = duck("odd").execute(sql).fetchall()
    assert_same_rows(rows_of_spark(read(spark, out)), expected, label=name)


def test_ingest_restart_lands_each_hash_once(spark):
    root = tempfile.mkdtemp(prefix="restart-ingest-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "checkpoints"),
                                      trigger={"availableNow": True})
    _land(landing, 0, 2)
    for q in streams.start_ingest(spark, source, "txs", root, settings):
        q.awaitTermination()
    _land(landing, 2, SLICES)
    for q in streams.start_ingest(spark, source, "txs", root, settings):
        q.awaitTermination()
    landed = streams.stored_stream_table(spark, os.path.join(root, "txs"), "txs")
    expected = duck("odd").execute(streams.STREAM_INGEST_TXS_SQL).fetchall()
    assert_same_rows(rows_of_spark(landed), expected, label="ingest")
    rejects = spark.read.parquet(os.path.join(root, "rejects", "txs"))
    bad = duck("odd").execute(
        streams.STREAM_MALFORMED_MESSAGES_SQL.replace("WHERE value IS NULL", "WHERE topic = 'ledger.txs' AND (value IS NULL")
        + ")"
    ).fetchall()
    assert_same_rows(rows_of_spark(rejects), bad, label="rejects")


def test_publish_any_stream_to_a_topic(spark):
    from ledgerflow.sources.messages import Topics
    from ledgerflow.streaming.decode import ledger_stream

    root = tempfile.mkdtemp(prefix="publish-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, 0, SLICES)
    source = TopicStream(path=landing, max_files_per_trigger=2)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "cp"), trigger={"availableNow": True})
    topics = Topics(folder=os.path.join(root, "topics"))
    hourly = streams.gas_per_hour_stream(ledger_stream(source.read(spark), "txs"))
    streams.start_publish(hourly, "gas_topic", ["date_hour"], "rta_gas_value_per_hour", topics, settings).awaitTermination()
    published = topics.read(spark, ["rta_gas_value_per_hour"])
    latest = {}
    for m in published.orderBy("publish_time", "offset").collect():
        latest[m.key] = m.value
    expected = dict(duck("odd").execute(streams.STREAM_GAS_PER_HOUR_SQL).fetchall())
    assert {k: json.loads(v)["total_gas_used"] for k, v in latest.items()} == expected


def test_compacted_changelog_reads_the_same(spark):
    from ledgerflow.streaming.sinks import compact_changelog, latest_rows

    root = tempfile.mkdtemp(prefix="compact-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "cp"), trigger={"availableNow": True})
    out, snap = os.path.join(root, "out"), os.path.join(root, "snapshot")
    _land(landing, 0, 3)
    streams.start_total_counts(spark, source, out, settings).awaitTermination()
    compact_changelog(spark, out, ["address"], snap)
    _land(landing, 3, SLICES)
    streams.start_total_counts(spark, source, out, settings).awaitTermination()
    expected = duck("odd").execute(streams.STREAM_ADDRESS_TOTAL_COUNTS_SQL).fetchall()
    assert_same_rows(rows_of_spark(latest_rows(spark, out, ["address"], snap)), expected, label="compacted")
    # A later compaction starts from the snapshot, so expired batches lose no key.
    kept = os.path.join(root, "kept")
    batches = sorted(os.listdir(out), key=lambda x: int(x.split("=")[1]) if "=" in x else -1)
    shutil.copytree(os.path.join(out, batches[-1]), os.path.join(kept, batches[-1]))
    before = {r.address for r in latest_rows(spark, out, ["address"], snap).collect()}
    compact_changelog(spark, out, ["address"], snap)
    compact_changelog(spark, kept, ["address"], snap)
    assert {r.address for r in latest_rows(spark, kept, ["address"], snap).collect()} == before


@pytest.mark.parametrize("name", ["moving_average", "running_counts"])
def test_topics_get_each_final_row_once(spark, name):
    from ledgerflow.sources.messages import Topics

    start, read, _ = CASES[name]
    root = tempfile.mkdtemp(prefix=f"final-{name}-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    _land(landing, 0, SLICES)
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "cp"), trigger={"availableNow": True})
    topics = Topics(folder=os.path.join(root, "topics"))
    out = os.path.join(root, "out")
    start(spark, source, out, settings, topics).awaitTermination()
    topic = streams.RESULT_TOPICS[name]
    published = [json.loads(m.value) for m in topics.read(spark, [topic]).collect()]
    assert published, "no row became final"
    if name == "moving_average":
        keys = [p["block_number"] for p in published]
        current = {r.block_number: r.moving_avg for r in read(spark, out).collect()}
        assert all(current[p["block_number"]] == p.get("moving_avg") for p in published)
    else:
        keys = [(p["address"], p["block_timestamp"]) for p in published]
        assert all(p["touches"] >= 1 for p in published)
    assert len(keys) == len(set(keys))
