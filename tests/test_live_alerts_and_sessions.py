"""Alerts that go out once, and sessions that late transactions join.

Transactions are made up for the test and arrive in random order, some of them twice.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from collections import defaultdict
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row

from ledgerflow.sources.messages import Topics, TopicStream
from ledgerflow.streaming import alerts, sessions
from ledgerflow.streaming.queries import StreamSettings
from tests.conftest import data_dir, duck
from tests.compare import assert_same_rows, rows_of_spark

START = dt.datetime(2024, 3, 1, 10)


def _address(n: int) -> str:
    return f"0x{n:040x}"


def _txs(seed: int, count: int) -> list[dict]:
    draw, found = random.Random(seed), []
    for _ in range(count):
        minute = draw.choice([draw.randint(0, 170), draw.randint(60, 75)])
        found.append({
            "hash": f"0x{draw.getrandbits(200):064x}", "block_timestamp": (START + dt.timedelta(minutes=minute)).isoformat() + "Z",
            "from_address": _address(draw.choice([1, 1, 1, 2, 3])), "to_address": _address(draw.randint(1, 6)), "value": str(draw.randint(0, 100)),
        })
    return found


def _land(folder, txs: list[dict], at: int) -> None:
    rows = [("ledger.txs", 0, 1000 * at + i, tx["hash"], json.dumps(tx), START) for i, tx in enumerate(txs)]
    kinds = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.string(), pa.timestamp("us", tz="UTC")]
    names = ["topic", "partition", "offset", "key", "value", "publish_time"]
    path = os.path.join(folder, f"part-{at}.parquet")
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names), path)
    os.utime(path, (1_700_000_000 + at, 1_700_000_000 + at))


def _feed(tmp_path, txs: list[dict], run) -> None:
    """Six files in random order with redeliveries; the stream stops after three and resumes."""
    draw = random.Random(1)
    sent = txs + draw.sample(txs, len(txs) // 5)
    draw.shuffle(sent)
    (tmp_path / "landing").mkdir()
    for first in (0, 3):
        for at in range(first, first + 3):
            _land(tmp_path / "landing", sent[at::6], at)
        run()


def test_an_alert_goes_out_once_even_after_a_crash(spark, tmp_path, monkeypatch):
    txs, threshold = _txs(2, 240), 900
    source = TopicStream(path=str(tmp_path / "landing"), max_files_per_trigger=1)
    settings, topics = StreamSettings(str(tmp_path / "checkpoints"), {"availableNow": True}), Topics(folder=str(tmp_path / "topics"))
    out, deaths = str(tmp_path / "out"), []
    publish = Topics.publish

    def dies_after_publishing(self, *args, **kwargs):
        publish(self, *args, **kwargs)
        if len(deaths) < 2:
            deaths.append(1)
            raise RuntimeError("died after publishing")

    monkeypatch.setattr(Topics, "publish", dies_after_publishing)

    def run():
        while True:
            try:
                return alerts.start_outflow_alerts(spark, source, out, settings, topics, threshold).awaitTermination()
            except Exception as failure:
                assert "died after publishing" in str(failure)

    _feed(tmp_path, txs, run)
    assert len(deaths) == 2
    sums = defaultdict(int)
    for tx in txs:
        if tx["from_address"] != tx["to_address"]:
            sums[tx["from_address"], f"{tx['block_timestamp'][:10]} {tx['block_timestamp'][11:13]}:00:00"] += int(tx["value"])
    expected = {key: value for key, value in sums.items() if value >= threshold}
    assert 1 < len(expected) < len(sums)
    result = alerts.read_large_outflows(spark, out, threshold).collect()
    assert {(row["address"], row["date_hour"]): int(row["sent_value"]) for row in result} == expected
    published = [json.loads(row["value"]) for row in topics.read(spark, [alerts.ALERT_TOPIC]).collect()]
    assert sorted((alert["address"], alert["date_hour"]) for alert in published) == sorted(expected)


def test_sessions_equal_those_of_all_transactions_in_order(spark, tmp_path):
    txs = _txs(3, 150)
    source = TopicStream(path=str(tmp_path / "landing"), max_files_per_trigger=1)
    settings, out = StreamSettings(str(tmp_path / "checkpoints"), {"availableNow": True}), str(tmp_path / "out")
    _feed(tmp_path, txs, lambda: sessions.start_address_sessions(spark, source, out, settings).awaitTermination())
    times, expected = defaultdict(list), []
    for tx in txs:
        for address in {tx["from_address"], tx["to_address"]}:
            times[address].append(dt.datetime.fromisoformat(tx["block_timestamp"][:-1]))
    for address, found in times.items():
        begin = 0
        found.sort()
        for i in range(1, len(found) + 1):
            if i == len(found) or found[i] - found[i - 1] >= dt.timedelta(minutes=5):
                expected.append((address, found[begin], found[i - 1], i - begin))
                begin = i
    assert sorted(map(tuple, sessions.read_address_sessions(spark, out).collect())) == sorted(expected)


class _ListState:
    def __init__(self):
        self.rows, self.calls = [], []

    def get(self):
        self.calls.append("get")
        return iter(self.rows)

    def put(self, rows):
        self.calls.append("put")
        self.rows = rows

    def clear(self):
        self.calls.append("clear")
        self.rows = []


def test_addresses_of_a_bucket_share_one_read_and_one_write_of_state():
    minute, state, processor = 60_000_000, _ListState(), sessions.Sessions()
    processor.init(SimpleNamespace(getListState=lambda name, schema: state))

    def changes(watermark: int, *touches: tuple[str, int]) -> list[tuple]:
        state.calls.clear()
        rows = (Row(address=address, time_us=at * minute, touches=1) for address, at in touches)
        timers = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark * 60_000)
        return sorted((r.address, r.start_us // minute, r.end_us // minute, r.tx_count) for r in processor.handleInputRows((1,), rows, timers))

    assert changes(0, ("a", 10), ("b", 10), ("a", 18), ("c", 90)) == [("a", 10, 10, 1), ("a", 18, 18, 1), ("b", 10, 10, 1), ("c", 90, 90, 1)]
    assert state.calls == ["get", "put"]
    # A late transaction joins two sessions of one address; those of others stay as they are.
    assert changes(9, ("a", 14)) == [("a", 10, 18, 3), ("a", 18, 18, 0)]
    assert state.calls == ["get", "put"]
    # What the watermark has passed by five minutes leaves the state, whichever address gets rows.
    assert changes(60, ("c", 91)) == [("c", 90, 91, 2)]
    assert state.rows == [("c", 90 * minute, 91 * minute, 2)]
    assert changes(120, ("c", 100)) == [("c", 100, 100, 1)]
    assert state.calls == ["get", "clear"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retained_messages_give_the_rows_of_the_statements(spark, folder):
    from ledgerflow import catalog

    for result, sql in ((catalog.stream_outflow_alerts, alerts.LARGE_OUTFLOWS_SQL), (catalog.stream_address_sessions, sessions.ADDRESS_SESSIONS_SQL)):
        assert_same_rows(rows_of_spark(result(spark, data_dir(folder))), duck(folder).execute(sql).fetchall())
