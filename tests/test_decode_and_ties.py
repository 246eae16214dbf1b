"""Token-transfer decoding on made-up logs, and stream running counts when tied
transactions arrive in different micro-batches."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

from pyspark.sql import functions as F
from ledgerflow.schemas import RAW_TXS
from ledgerflow.sources.messages import TopicStream, encode_messages
from ledgerflow.streaming import queries as streams


def _word(n: int) -> str:
    return "0x" + format(n, "064x")


def _addr_topic(a: str) -> str:
    return "0x" + "0" * 24 + a


A, B = "11" * 20, "22" * 20


def _tx(h, block, frm, to, ts):
    values = {"hash": "0x" + h * 64, "block_hash": "0x" + format(block, "064x"), "block_number": block,
              "from_address": frm, "to_address": to, "value": "1", "gas": 21000, "block_timestamp": ts}
    return tuple(values.get(f.name) for f in RAW_TXS.fields)


def test_ties_across_micro_batches_count_for_each_other(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 10, tzinfo=dt.timezone.utc)
    t1 = dt.datetime(2024, 1, 1, 1, 0, tzinfo=dt.timezone.utc)
    a, b, c = "0x" + "a" * 40, "0x" + "b" * 40, "0x" + "c" * 40
    # Made-up transactions: two at the same time for sender a, delivered in different batches.
    batches = [[_tx("1", 100, a, b, t0)], [_tx("2", 100, a, c, t0), _tx("1", 100, a, b, t0)],
               [_tx("3", 101, b, a, t1)]]
    root = tempfile.mkdtemp(prefix="ties-")
    landing = os.path.join(root, "landing")
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, RAW_TXS)
        msgs = encode_messages(df, ["hash"], ("value",)).select(
            F.lit("ledger.txs").alias("topic"), F.lit(0).alias("partition"), F.lit(i).cast("long").alias("offset"),
            "key", "value", F.current_timestamp().alias("publish_time"))
        msgs.coalesce(1).write.parquet(os.path.join(root, f"batch{i}"))
        os.makedirs(landing, exist_ok=True)
        src = [f for f in os.listdir(os.path.join(root, f"batch{i}")) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"part-{i}.parquet")
        os.link(os.path.join(root, f"batch{i}", src), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "cp"), trigger={"availableNow": True})
    out = os.path.join(root, "out")
    query = streams.start_running_counts(spark, source, out, settings)
    query.awaitTermination()
    assert len(query.recentProgress) >= 3
    got = sorted((r.address, r.block_timestamp, r.sent_count, r.received_count)
                 for r in streams.read_running_counts(spark, out).collect())
    naive0, naive1 = t0.replace(tzinfo=None), t1.replace(tzinfo=None)
    assert got == sorted([
        (a, naive0, 2, 0), (a, naive0, 2, 0), (a, naive1, 2, 1),
        (b, naive0, 0, 1), (b, naive1, 1, 1), (c, naive0, 0, 1),
    ])


def test_rows_behind_the_watermark_are_dropped(spark):
    t = dt.datetime(2024, 1, 1, 0, 0, tzinfo=dt.timezone.utc)
    a, b = "0x" + "a" * 40, "0x" + "b" * 40
    # Made-up transactions: the second batch moves event time eight hours on; the last
    # brings one from the first hour, more than six hours behind. Spark filters late rows
    # against the watermark of the micro-batch before, hence the on-time batch in between.
    batches = [[_tx("1", 100, a, b, t)], [_tx("2", 101, a, b, t + dt.timedelta(hours=8))],
               [_tx("4", 103, a, b, t + dt.timedelta(hours=7))],
               [_tx("3", 102, a, b, t + dt.timedelta(hours=1))]]
    root = tempfile.mkdtemp(prefix="late-")
    landing = os.path.join(root, "landing")
    os.makedirs(landing)
    for i, rows in enumerate(batches):
        df = spark.createDataFrame(rows, RAW_TXS)
        msgs = encode_messages(df, ["hash"], ("value",)).select(
            F.lit("ledger.txs").alias("topic"), F.lit(0).alias("partition"), F.lit(i).cast("long").alias("offset"),
            "key", "value", F.current_timestamp().alias("publish_time"))
        folder = os.path.join(root, f"batch{i}")
        msgs.coalesce(1).write.parquet(folder)
        src = [f for f in os.listdir(folder) if f.endswith(".parquet")][0]
        dst = os.path.join(landing, f"part-{i}.parquet")
        os.link(os.path.join(folder, src), dst)
        os.utime(dst, (1_700_000_000 + i, 1_700_000_000 + i))
    source = TopicStream(path=landing, max_files_per_trigger=1)
    settings = streams.StreamSettings(checkpoint_root=os.path.join(root, "cp"), trigger={"availableNow": True},
                                      lateness="6 hours")
    out = os.path.join(root, "out")
    streams.start_gas_per_hour(spark, source, out, settings).awaitTermination()
    hours = sorted(r.date_hour for r in streams.read_gas_per_hour(spark, out).collect())
    assert hours == ["2024-01-01 00:00:00", "2024-01-01 07:00:00", "2024-01-01 08:00:00"]
