"""Groups each address's live transactions into bursts of activity.

A call to the state costs far more than the rows it carries, so addresses are dealt into
buckets, and the open sessions of a bucket are one list. A micro-batch reads and writes the lists
of the buckets it touches, without the sessions that no late transaction can still join.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from ledgerflow.operators.endpoints import address_touches
from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.session import map_state
from ledgerflow.sources.messages import TopicStream
from ledgerflow.streaming.decode import ledger_stream
from ledgerflow.streaming.queries import ADDRESS_BUCKETS, StreamSettings, decoded_sql, start_sink
from ledgerflow.streaming.sinks import Changelog, latest_rows
from ledgerflow.streaming.state import combine_touches

#: A transaction this long after the one before begins a new session.
GAP_US = 5 * 60 * 1_000_000

OUTPUT = T.StructType([
    T.StructField("address", T.StringType()),
    T.StructField("start_us", T.LongType()),
    T.StructField("end_us", T.LongType()),
    T.StructField("tx_count", T.LongType()),
])


def merged_sessions(sessions: list[tuple[int, int, int]], gap_us: int) -> list[tuple[int, int, int]]:
    """``(start, end, count)`` after joining sessions less than ``gap_us`` apart."""
    found: list[tuple[int, int, int]] = []
    for start, end, count in sorted(sessions):
        if found and start - found[-1][1] < gap_us:
            first, last, before = found.pop()
            start, end, count = first, max(last, end), before + count
        found.append((start, end, count))
    return found


class Sessions(StatefulProcessor):
    """The sessions of the addresses of one bucket.

    Emits each new or changed session; one that was joined to an earlier one gets a count of 0.
    A list is cleared of passed sessions when its bucket gets rows, so it needs no timers.
    """

    def __init__(self, gap_us: int = GAP_US):
        self.gap_us = gap_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.open = handle.getListState("sessions", "address string, start_us long, end_us long, tx_count long")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        held, new = defaultdict(list), defaultdict(list)
        for address, *session in self.open.get():
            held[address].append(tuple(session))
        for row in rows:
            new[row["address"]].append((row["time_us"], row["time_us"], row["touches"]))
        for address, times in new.items():
            before, after = set(held[address]), merged_sessions(held[address] + times, self.gap_us)
            joined = {start for start, _, _ in before} - {start for start, _, _ in after}
            changed = [session for session in after if session not in before] + [(start, start, 0) for start in joined]
            yield from (Row(**dict(zip(OUTPUT.names, (address, *session)))) for session in changed)
            held[address] = after
        # Transactions behind the watermark no longer arrive.
        passed = timerValues.getCurrentWatermarkInMs() * 1000 - self.gap_us
        still_open = [(address, *session) for address, sessions in held.items() for session in sessions if session[1] >= passed]
        if still_open:
            self.open.put(still_open)
        else:
            self.open.clear()

    def close(self) -> None:
        pass


def start_address_sessions(spark: SparkSession, source: TopicStream, path: str, settings: StreamSettings) -> StreamingQuery:
    """Keep the sessions of every address up to date."""
    txs = ledger_stream(source.read(spark), "txs", lateness=settings.lateness).where("block_timestamp is not null")
    zero = F.lit(0).cast("long")
    touches = address_touches(txs, keep=["block_timestamp"]).select(
        F.pmod(F.xxhash64("address"), F.lit(ADDRESS_BUCKETS)).alias("bucket"),
        "address", F.unix_micros("block_timestamp").alias("time_us"), "block_timestamp",
        zero.alias("sent"), zero.alias("received"), F.lit(1).cast("long").alias("touches"),
    )
    # A busy address sends its group one row for each time and task.
    combined = touches.mapInArrow(combine_touches, touches.schema).drop("sent", "received")
    sessions = combined.groupBy("bucket").transformWithState(Sessions(), OUTPUT, "Update", "EventTime")
    with map_state(spark):
        return start_sink(sessions, "address_sessions", settings, "update", Changelog(path, ("address", "start_us")))


def read_address_sessions(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, path, ["address", "start_us"]).where("tx_count > 0").select(
        "address", F.timestamp_micros("start_us").alias("session_start"), F.timestamp_micros("end_us").alias("session_end"), "tx_count"
    )


ADDRESS_SESSIONS_SQL = plain_utc("WITH " + decoded_sql("txs") + """,
e AS (
  SELECT hash, from_address AS address, block_timestamp AS t FROM d_txs
  UNION
  SELECT hash, to_address, block_timestamp FROM d_txs),
m AS (
  SELECT *, CASE WHEN t - lag(t) OVER w < INTERVAL 5 MINUTE THEN 0 ELSE 1 END AS begins
  FROM e WHERE address IS NOT NULL AND t IS NOT NULL WINDOW w AS (PARTITION BY address ORDER BY t, hash)),
n AS (SELECT *, sum(begins) OVER (PARTITION BY address ORDER BY t, hash ROWS UNBOUNDED PRECEDING) AS s FROM m)
SELECT address, min(t) AS session_start, max(t) AS session_end, count(*) AS tx_count FROM n GROUP BY address, s
""", "session_start", "session_end")
