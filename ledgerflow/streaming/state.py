"""Per-key state of the ordered stream results.

Both processors keep only what future rows can still change: rows newer than the watermark
stay pending and are emitted again (as upserts) when something arrives before them; rows at
or behind it are folded or marked final. State is cut into small entries, so a micro-batch
writes those it touches, however many a key has.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from operator import add

import pandas as pd
import pyarrow as pa
from pyspark.sql import types as T
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

RUNNING_OUTPUT = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("time_us", T.LongType()),
    T.StructField("sent_count", T.LongType()),
    T.StructField("received_count", T.LongType()),
    T.StructField("touches", T.LongType()),
    T.StructField("final", T.BooleanType()),
])


#: Rows that a task collects before it combines them.
COMBINED_ROWS = 200_000

_COUNTS = ["sent", "received", "touches"]

#: Parts that hold the folded counts of a bucket of addresses.
FOLDED_PARTS = 16


def combine_touches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the counts of rows that agree in all other columns, within one task.

    A busy address then sends its group one row per time and task instead of one per touch.
    """

    def combined(rows: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        names = rows[0].schema.names
        keys = [n for n in names if n not in _COUNTS]
        sums = pa.Table.from_batches(rows).group_by(keys, use_threads=False).aggregate([(c, "sum") for c in _COUNTS])
        return sums.rename_columns([*keys, *_COUNTS]).select(names).combine_chunks().to_batches()

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) >= COMBINED_ROWS:
            held = combined(held)
            if sum(b.num_rows for b in held) >= COMBINED_ROWS // 2:
                yield from held
                held = []
    if held:
        yield from combined(held)


def _next_timer(wanted_us: int, watermark_us: int) -> int:
    """The first millisecond after both times."""
    return max(wanted_us, watermark_us) // 1000 + 1


class RunningCounts(StatefulProcessor):
    """Running sent and received counts of the addresses of one bucket.

    Input rows: ``sent``, ``received`` and ``touches`` of an ``address`` at ``time_us`` (event
    time in epoch microseconds), as :func:`combine_touches` counts them. Output rows: one per
    changed (address, time) with the counts up to and including that time and ``touches``, the
    number of touches at that time. A row is ``final`` once the watermark has passed its
    time (no touch at or before it can still arrive); each (address, time) is emitted final
    exactly once, after any provisional versions.

    A call to the state costs far more than the rows it carries, so the addresses of a bucket
    share entries: their pending rows are one value, and their folded counts lie in
    ``FOLDED_PARTS`` parts, of which only those with a folded row are written.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        longs = ", ".join(f"{name} array<long>" for name in ("time_us", *_COUNTS))
        self.pending = handle.getValueState("pending", f"address array<string>, {longs}")
        self.folded = handle.getMapState("folded", "part int", "address array<string>, sent array<long>, received array<long>")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new: dict[str, dict[int, tuple[int, ...]]] = {}
        for frame in rows:
            _add_counts(new, zip(frame["address"], *(frame[c].astype("int64").tolist() for c in ("time_us", *_COUNTS))))
        yield self._emit(new, timerValues.getCurrentWatermarkInMs() * 1000)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._emit({}, timerValues.getCurrentWatermarkInMs() * 1000)

    def _emit(self, new: dict[str, dict[int, tuple[int, ...]]], watermark_us: int) -> pd.DataFrame:
        pending: dict[str, dict[int, tuple[int, ...]]] = {}
        if self.pending.exists():
            _add_counts(pending, zip(*self.pending.get()))
        _add_counts(pending, ((address, t, *counts) for address, times in new.items() for t, counts in times.items()))
        parts: dict[int, dict[str, tuple[int, int]]] = {}
        out, written = [], set()
        for address, times in pending.items():
            changed = min(new[address]) if address in new else None
            if changed is None and min(times) > watermark_us:
                continue
            part = zlib.crc32(address.encode()) % FOLDED_PARTS
            if part not in parts:
                held = self.folded.getValue((part,))
                parts[part] = {a: (s, r) for a, s, r in zip(*held)} if held else {}
            sent, received = parts[part].get(address, (0, 0))
            for t in sorted(times):
                s, r, n = times[t]
                sent, received = sent + s, received + r
                final = t <= watermark_us
                if final:
                    parts[part][address] = (sent, received)
                    written.add(part)
                    del times[t]
                if final or (changed is not None and t >= changed):
                    out.append((address, t, sent, received, n, final))
        for part in written:
            self.folded.updateValue((part,), _columns((a, *counts) for a, counts in parts[part].items()))
        waiting = [(address, t, *counts) for address, times in pending.items() for t, counts in times.items()]
        if waiting:
            self.pending.update(_columns(waiting))
            self.handle.registerTimer(_next_timer(min(row[1] for row in waiting), watermark_us))
        else:
            self.pending.clear()
        return pd.DataFrame(out, columns=RUNNING_OUTPUT.names)

    def close(self) -> None:
        pass


def _add_counts(counts: dict[str, dict[int, tuple[int, ...]]], rows: Iterable[tuple]) -> None:
    """Add rows of an address, a time and counts to those held by address and time."""
    for address, t, *more in rows:
        times = counts.setdefault(address, {})
        times[t] = tuple(map(add, times[t], more)) if t in times else tuple(more)


def _columns(rows: Iterable[tuple]) -> tuple[list, ...]:
    return tuple(map(list, zip(*rows)))


MOVING_OUTPUT = T.StructType([
    T.StructField("block_number", T.LongType()),
    T.StructField("time_us", T.LongType()),
    T.StructField("moving_avg", T.DoubleType()),
    T.StructField("final", T.BooleanType()),
])


def _half_up_mean(total: int, count: int) -> float:
    return float((200 * total + count) // (2 * count)) / 100.0


class MovingAverages(StatefulProcessor):
    """The moving averages of one bucket of block numbers.

    Input rows: blocks of the bucket and copies of the last ``preceding`` blocks of the
    bucket before it (``block_number``, ``time_us`` in epoch microseconds, ``transaction_count``).
    Each new block changes its own mean and those of the next ``preceding`` numbers; those
    of the bucket's own blocks are emitted as provisional rows. A block's row is emitted
    ``final``, exactly once, when the watermark passes its time: every lower-numbered block
    is older, so none that could still change it can arrive. The state is dropped once all
    the bucket's blocks are final and the watermark is ``idle_us`` past its newest block.
    """

    def __init__(self, preceding: int, bucket_size: int, idle_us: int):
        self.preceding, self.bucket_size, self.idle_us = preceding, bucket_size, idle_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.blocks = handle.getMapState("blocks", "number long", "time_us long, transaction_count long, final boolean")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        new = {}
        for frame in rows:
            for number, t, count in zip(frame["block_number"], frame["time_us"], frame["transaction_count"]):
                new.setdefault(int(number), (int(t), None if pd.isna(count) else int(count), False))
        yield self._emit(int(key[0]), new, timerValues.getCurrentWatermarkInMs() * 1000, expired=False)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self._emit(int(key[0]), {}, timerValues.getCurrentWatermarkInMs() * 1000, expired=True)

    def _emit(self, bucket: int, new: dict[int, tuple], watermark_us: int, expired: bool) -> pd.DataFrame:
        blocks = {int(number[0]): tuple(value) for number, value in self.blocks.iterator()}
        new = {number: value for number, value in new.items() if number not in blocks}
        blocks |= new
        changed = {n for number in new for n in range(number, number + self.preceding + 1)}
        out, touched, waiting = [], set(new), []
        for n in sorted(blocks):
            t, count, final = blocks[n]
            if final or n // self.bucket_size != bucket:
                continue
            final = t <= watermark_us
            if final or n in changed:
                frame = [blocks[m][1] for m in range(n - self.preceding, n + 1) if m in blocks]
                present = [c for c in frame if c is not None]
                out.append((n, t, _half_up_mean(sum(present), len(present)) if present else None, final))
            if final:
                blocks[n] = (t, count, True)
                touched.add(n)
            else:
                waiting.append(t)
        newest = max((value[0] for value in blocks.values()), default=watermark_us)
        if expired and not waiting and watermark_us > newest + self.idle_us:
            self.blocks.clear()
        else:
            for n in touched:
                self.blocks.updateValue((n,), blocks[n])
            self.handle.registerTimer(_next_timer(min(waiting) if waiting else newest + self.idle_us, watermark_us))
        return pd.DataFrame(out, columns=MOVING_OUTPUT.names)

    def close(self) -> None:
        pass
