"""Running counts against a direct computation on random transactions: a hot address,
timestamp ties, self-transfers and contract creations (no recipient)."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict
from types import SimpleNamespace

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ledgerflow.plans.addresses import address_running_counts
from ledgerflow.schemas import RAW_TXS
from ledgerflow.streaming.state import RunningCounts

ADDRESSES = ["0x" + c * 40 for c in "abc"]


def _expected(txs):
    rows = []
    for address in ADDRESSES:
        touching = [(ts, f == address, t == address) for _, f, t, ts in txs if address in (f, t)]
        for ts, _, _ in touching:
            sent = sum(1 for u, s, _ in touching if s and u <= ts)
            received = sum(1 for u, _, r in touching if r and u <= ts)
            rows.append((address, ts, sent, received))
    return Counter(rows)


tx = st.tuples(st.sampled_from(ADDRESSES + [ADDRESSES[0]] * 3),
               st.one_of(st.none(), st.sampled_from(ADDRESSES)),
               st.integers(0, 60))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(tx, min_size=1, max_size=30))
def test_matches_direct_computation(spark, drawn):
    base = dt.datetime(2024, 1, 1)
    # Made-up transactions, six hours apart with several per slot, so ties and day edges occur.
    txs = [(f"0x{i:064x}", f, t, base + dt.timedelta(hours=6 * m)) for i, (f, t, m) in enumerate(drawn)]
    rows = [tuple({"hash": h, "block_number": 1, "block_hash": "0x1", "from_address": f, "to_address": t,
                   "value": "0", "block_timestamp": ts}.get(c.name) for c in RAW_TXS.fields) for h, f, t, ts in txs]
    df = spark.createDataFrame(rows + rows[:3], RAW_TXS)
    got = Counter(tuple(r) for r in address_running_counts(df).collect())
    assert got == _expected(txs)


class CountedState:
    """A value or map state held in memory, which counts the calls to it."""

    def __init__(self, calls: Counter):
        self.calls, self.held = calls, {}

    def _call(self, result=None):
        self.calls["state"] += 1
        return result

    def exists(self):
        return self._call(bool(self.held))

    def get(self):
        return self._call(self.held.get(()))

    def update(self, value):
        self._call(self.held.update({(): value}))

    def clear(self):
        self._call(self.held.clear())

    def getValue(self, key):
        return self._call(self.held.get(key))

    def updateValue(self, key, value):
        self._call(self.held.update({key: value}))


class Handle:
    def __init__(self):
        self.calls, self.timers = Counter(), []

    def getValueState(self, name, schema):
        return CountedState(self.calls)

    def getMapState(self, name, key_schema, value_schema):
        return CountedState(self.calls)

    def registerTimer(self, ms):
        self.timers.append(ms)


def test_state_calls_of_a_bucket_do_not_grow_with_its_addresses():
    # Made-up touches: each address at five times, two of them equal, in an order that mixes addresses and times.
    touches = [(f"0x{a:040x}", 1_000_000 * (7 * t % 4 + 1), (a + t) % 2, 1, 1) for t in range(5) for a in range(2000)]
    columns = ["address", "time_us", "sent", "received", "touches"]
    handle, counts = Handle(), RunningCounts()
    counts.init(handle)
    emitted = []
    for i in range(3):
        rows = iter([pd.DataFrame(touches[i::3], columns=columns)])
        emitted += counts.handleInputRows((0,), rows, SimpleNamespace(getCurrentWatermarkInMs=lambda: 0))
    assert handle.timers[-1] == 1001
    for watermark_ms in (2000, 4000):
        now = SimpleNamespace(getCurrentWatermarkInMs=lambda: watermark_ms)
        emitted += counts.handleExpiredTimer((0,), now, None)
    assert handle.calls["state"] < 200

    final = pd.concat(frame[frame["final"].astype(bool)] for frame in emitted if len(frame))
    got = Counter(final.drop(columns="final").itertuples(index=False, name=None))
    expected = Counter()
    by_address = defaultdict(list)
    for address, *rest in touches:
        by_address[address].append(rest)
    for address, rows in by_address.items():
        for t in {row[0] for row in rows}:
            upto = [row for row in rows if row[0] <= t]
            expected[address, t, sum(r[1] for r in upto), sum(r[2] for r in upto), sum(r[0] == t for r in rows)] += 1
    assert got == expected
