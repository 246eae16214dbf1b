"""Streaming queries over the ledger topics: transforms, starters and result readers.

Transforms take streaming DataFrames and return streaming DataFrames; ``start_*`` functions
attach a sink, a checkpoint and a trigger and return the running query. Every query has its
own checkpoint folder, so queries start, stop and resume independently.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.plans.sqltext import plain_utc
from ledgerflow.functions.timefmt import hour_label_from_start
from ledgerflow.operators.endpoints import address_touches
from ledgerflow.operators.running import expand_counts
from ledgerflow.schemas import stored_schema
from ledgerflow.session import map_state, state_partitions
from ledgerflow.sources.messages import Topics, TopicStream, encode_messages
from ledgerflow.streaming.decode import ALLOWED_LATENESS, ledger_stream, malformed_messages
from ledgerflow.streaming.sinks import Changelog, batch_name, latest_rows
from ledgerflow.streaming.state import (
    MOVING_OUTPUT,
    RUNNING_OUTPUT,
    MovingAverages,
    RunningCounts,
    combine_touches,
)

MOVING_AVERAGE_PRECEDING = 5
# Event time of rows without one, in epoch microseconds: sorts before every real time, as
# NULLS FIRST does in the batch results, and is mapped back to NULL on output.
NO_TIME_US = -(1 << 62)
MOVING_AVERAGE_BUCKET = 4096
MOVING_AVERAGE_IDLE_US = 24 * 3600 * 1_000_000
# Python is called once per bucket, not per address. A checkpoint holds for one number of buckets.
ADDRESS_BUCKETS = 4096

RESULT_TOPICS = {
    "moving_average": "rta_moving_average",
    "gas_per_hour": "rta_gas_value_per_hour",
    "running_counts": "rta_running_count_transfers_cummulative",
    "total_counts": "rta_running_count_transfers_grouped",
}


#: Keys of the results whose rows are published once they are final.
ORDERED_KEYS = {"moving_average": ["block_number"], "running_counts": ["address", "block_timestamp"]}


@dataclass(frozen=True)
class StreamSettings:
    """Where a query keeps its checkpoint and how often it runs.

    ``trigger`` is passed to ``DataStreamWriter.trigger``: ``{"processingTime": "10 seconds"}``
    for a continuous job, ``{"availableNow": True}`` to drain what is there and stop
    (backfills and tests).
    """

    checkpoint_root: str
    trigger: dict = field(default_factory=lambda: {"processingTime": "10 seconds"})
    # Event-time lateness the streams accept; older rows are dropped.
    lateness: str = ALLOWED_LATENESS
    # Partitions of each state, by default about one per core; a checkpoint keeps the number it began with.
    state_partitions: int | None = None

    def checkpoint(self, name: str) -> str:
        return f"{self.checkpoint_root.rstrip('/')}/{name}"


# Transforms ------------------------------------------------------------------------------

def gas_per_hour_stream(txs: DataFrame) -> DataFrame:
    """Hourly gas totals over de-duplicated transactions (``ledger_stream(..., 'txs')``)."""
    hourly = txs.groupBy(F.window("block_timestamp", "1 hour").alias("w")).agg(F.sum("gas").alias("total_gas_used"))
    return hourly.select(hour_label_from_start(F.unix_seconds(F.col("w.start"))).alias("date_hour"), "total_gas_used")


def total_counts_stream(txs: DataFrame) -> DataFrame:
    """Lifetime sent and received counts per address; state is kept per address."""
    touches = address_touches(txs, keep=[])
    return touches.groupBy("address").agg(
        F.count_if("is_sender").alias("sent_count"), F.count_if("is_recipient").alias("received_count")
    )


def distinct_addresses_stream(txs: DataFrame) -> DataFrame:
    """Each address once, when first seen as a sender or recipient."""
    return address_touches(txs, keep=[]).select("address").dropDuplicates(["address"])


def running_counts_stream(txs: DataFrame) -> DataFrame:
    """Upserts of (address, time) running counts, state kept per bucket of addresses; see :class:`RunningCounts`."""
    touches = address_touches(txs, keep=["block_timestamp"]).select(
        F.pmod(F.xxhash64("address"), F.lit(ADDRESS_BUCKETS)).alias("bucket"), "address", _time_us("block_timestamp"), "block_timestamp",
        F.col("is_sender").cast("long").alias("sent"), F.col("is_recipient").cast("long").alias("received"),
        F.lit(1).cast("long").alias("touches"),
    )
    # The schema of the touches also carries the watermark of their time.
    combined = touches.mapInArrow(combine_touches, touches.schema)
    counted = combined.groupBy("bucket").transformWithStateInPandas(RunningCounts(), RUNNING_OUTPUT, "Update", "EventTime")
    return counted.select(
        "address", _time_from_us().alias("block_timestamp"), "sent_count", "received_count", "touches", "final"
    )


def _time_us(column: str):
    return F.coalesce(F.unix_micros(column), F.lit(NO_TIME_US)).alias("time_us")


def _time_from_us():
    return F.when(F.col("time_us") != NO_TIME_US, F.timestamp_micros("time_us"))


def moving_average_stream(
    blocks: DataFrame,
    preceding: int = MOVING_AVERAGE_PRECEDING,
    bucket_size: int = MOVING_AVERAGE_BUCKET,
    idle_us: int = MOVING_AVERAGE_IDLE_US,
) -> DataFrame:
    """Upserts of per-block moving averages, state kept per bucket of block numbers.

    Each block is also sent to the next bucket when its number is within ``preceding`` of
    that bucket, so every bucket sees every block its frames need.
    """
    n = F.col("number")
    home = F.floor(n / F.lit(bucket_size))
    reach = F.floor((n + F.lit(preceding)) / F.lit(bucket_size))
    routed = blocks.select(
        F.explode(F.sequence(home, reach)).alias("bucket"),
        n.alias("block_number"),
        _time_us("timestamp"),
        "transaction_count",
        "timestamp",
    ).where(F.col("block_number").isNotNull())
    averages = MovingAverages(preceding, bucket_size, idle_us)
    means = routed.groupBy("bucket").transformWithStateInPandas(averages, MOVING_OUTPUT, "Update", "EventTime")
    return means.select("block_number", _time_from_us().alias("timestamp"), "moving_avg", "final")


# Starters --------------------------------------------------------------------------------

def start_sink(df: DataFrame, name: str, settings: StreamSettings, mode: str, sink) -> StreamingQuery:
    """Run ``df`` into a ``foreachBatch`` function, or into Parquet files under a path."""
    writer = df.writeStream.queryName(name).outputMode(mode).option("checkpointLocation", settings.checkpoint(name))
    writer = writer.trigger(**settings.trigger)
    writer = writer.foreachBatch(sink) if callable(sink) else writer.format("parquet").option("path", sink)
    with state_partitions(df.sparkSession, settings.state_partitions):
        return writer.start()


def start_publish(df: DataFrame, name: str, keys: list[str], topic: str, topics: Topics,
                  settings: StreamSettings, mode: str = "update", amount_columns: tuple[str, ...] = ()) -> StreamingQuery:
    """Publish a streaming result to ``topic`` as keyed JSON messages.

    With Kafka the native Kafka sink is used, which may publish a retried micro-batch again,
    so consumers keep the latest message per key. With a message folder each micro-batch is
    appended through ``foreachBatch``, exactly once even if it is retried.
    """
    messages = encode_messages(df, keys, amount_columns)
    if topics.kafka_servers:
        writer = (
            messages.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", settings.checkpoint(name))
            .trigger(**settings.trigger)
            .format("kafka")
            .option("kafka.bootstrap.servers", topics.kafka_servers)
            .options(**topics.options)
            .option("topic", topic)
        )
        with state_partitions(df.sparkSession, settings.state_partitions):
            return writer.start()
    place = settings.checkpoint(name)
    return start_sink(messages, name, settings, mode, lambda batch, i: topics.publish(batch, topic, once=batch_name(place, i)))


def start_ingest(spark: SparkSession, source: TopicStream, table: str, out_dir: str,
                 settings: StreamSettings) -> list[StreamingQuery]:
    """Land decoded rows of ``table`` (each hash once) and quarantine undecodable messages."""
    messages = source.read(spark)
    rows = ledger_stream(messages, table, lateness=settings.lateness)
    bad = malformed_messages(messages.where(F.col("topic") == f"ledger.{table}"))
    return [
        start_sink(rows, f"ingest_{table}", settings, "append", f"{out_dir}/{table}"),
        start_sink(bad, f"reject_{table}", settings, "append", f"{out_dir}/rejects/{table}"),
    ]


def start_malformed(spark: SparkSession, source: TopicStream, out_path: str, settings: StreamSettings) -> StreamingQuery:
    return start_sink(malformed_messages(source.read(spark)), "malformed_messages", settings, "append", out_path)


def start_dedup_messages(spark: SparkSession, source: TopicStream, out_path: str,
                         settings: StreamSettings) -> StreamingQuery:
    """First offset and number of copies per (topic, key), kept up to date."""
    messages = source.read(spark).where(F.col("key").isNotNull())
    firsts = messages.groupBy("topic", "key").agg(F.min("offset").alias("offset"), F.count(F.lit(1)).alias("copies"))
    return start_sink(firsts, "dedup_messages", settings, "update", Changelog(out_path, ("topic", "key")))


def start_gas_per_hour(spark: SparkSession, source: TopicStream, out_path: str, settings: StreamSettings,
                       topics: Topics | None = None) -> StreamingQuery:
    df = gas_per_hour_stream(ledger_stream(source.read(spark), "txs", lateness=settings.lateness))
    sink = Changelog(out_path, ("date_hour",), topics, RESULT_TOPICS["gas_per_hour"])
    return start_sink(df, "gas_per_hour", settings, "update", sink)


def start_total_counts(spark: SparkSession, source: TopicStream, out_path: str, settings: StreamSettings,
                       topics: Topics | None = None) -> StreamingQuery:
    df = total_counts_stream(ledger_stream(source.read(spark), "txs", lateness=settings.lateness))
    sink = Changelog(out_path, ("address",), topics, RESULT_TOPICS["total_counts"])
    return start_sink(df, "total_counts", settings, "update", sink)


def start_distinct_addresses(spark: SparkSession, source: TopicStream, out_path: str,
                             settings: StreamSettings) -> StreamingQuery:
    df = distinct_addresses_stream(ledger_stream(source.read(spark), "txs", dedup=False, lateness=settings.lateness))
    return start_sink(df, "distinct_addresses", settings, "append", out_path)


def start_running_counts(spark: SparkSession, source: TopicStream, out_path: str, settings: StreamSettings,
                         topics: Topics | None = None) -> StreamingQuery:
    df = running_counts_stream(ledger_stream(source.read(spark), "txs", lateness=settings.lateness))
    sink = Changelog(out_path, ("address", "block_timestamp"), topics, RESULT_TOPICS["running_counts"],
                     final_column="final")
    with map_state(spark):
        return start_sink(df, "running_counts", settings, "update", sink)


def start_moving_average(spark: SparkSession, source: TopicStream, out_path: str, settings: StreamSettings,
                         topics: Topics | None = None) -> StreamingQuery:
    df = moving_average_stream(ledger_stream(source.read(spark), "blocks", lateness=settings.lateness))
    sink = Changelog(out_path, ("block_number",), topics, RESULT_TOPICS["moving_average"],
                     final_column="final")
    with map_state(spark):
        return start_sink(df, "moving_average", settings, "update", sink)


def start_stream_analytics(spark: SparkSession, source: TopicStream, out_dir: str, settings: StreamSettings,
                           topics: Topics | None = None) -> dict[str, StreamingQuery]:
    """Start the four result streams (moving average, gas per hour, running and total counts)."""
    out = out_dir.rstrip("/")
    return {
        "moving_average": start_moving_average(spark, source, f"{out}/moving_average", settings, topics),
        "gas_per_hour": start_gas_per_hour(spark, source, f"{out}/gas_per_hour", settings, topics),
        "running_counts": start_running_counts(spark, source, f"{out}/running_counts", settings, topics),
        "total_counts": start_total_counts(spark, source, f"{out}/total_counts", settings, topics),
    }


def publish_provisional(spark: SparkSession, name: str, path: str, topics: Topics) -> None:
    """Publish the rows of an ordered result that no later message made final.

    For runs that end: the last hours before the end would otherwise stay unpublished. Each
    topic then holds, as the latest message of every key, the row of the result table.
    """
    keys = ORDERED_KEYS[name]
    rows = _latest_or_empty(spark, path, keys, f"{keys[0]} string, final boolean")
    topics.publish(encode_messages(rows.where(~F.col("final")).drop("final"), keys), RESULT_TOPICS[name])


def run_until_stopped(spark: SparkSession) -> None:
    """Block until any active stream stops; a failed query raises here."""
    spark.streams.awaitAnyTermination()


# Current results -------------------------------------------------------------------------

def _latest_or_empty(spark: SparkSession, path: str, keys: list[str], schema: str) -> DataFrame:
    try:
        return latest_rows(spark, path, keys)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def read_gas_per_hour(spark: SparkSession, path: str) -> DataFrame:
    return _latest_or_empty(spark, path, ["date_hour"], "date_hour string, total_gas_used bigint")


def read_total_counts(spark: SparkSession, path: str) -> DataFrame:
    return _latest_or_empty(spark, path, ["address"], "address string, sent_count bigint, received_count bigint")


def read_dedup_messages(spark: SparkSession, path: str) -> DataFrame:
    return _latest_or_empty(spark, path, ["topic", "key"], "topic string, key string, offset bigint, copies bigint")


def read_moving_average(spark: SparkSession, path: str) -> DataFrame:
    current = _latest_or_empty(
        spark, path, ["block_number"], "block_number bigint, timestamp timestamp, moving_avg double, final boolean"
    )
    return current.select("block_number", "timestamp", "moving_avg")


def read_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per (transaction, address): each (address, time) upsert repeated ``touches`` times."""
    current = _latest_or_empty(
        spark, path, ["address", "block_timestamp"],
        "address string, block_timestamp timestamp, sent_count bigint, received_count bigint, touches bigint, "
        "final boolean",
    )
    return expand_counts(current, "touches").select("address", "block_timestamp", "sent_count", "received_count")


def read_table_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            return spark.createDataFrame([], schema)
        raise


def stored_stream_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    return read_table_or_empty(spark, path, stored_schema(table))


# DuckDB statements of the final results, decoding the retained messages independently ------

def decoded_sql(table: str) -> str:
    schema = stored_schema(table)
    from ledgerflow.schemas import HEX_COLUMNS
    from ledgerflow.streaming.decode import TIME_FIELDS

    cols = []
    for f in schema.fields:
        path = f"'$.{f.name}'"
        text = f"json_extract_string(v, {path})"
        if f.name == TIME_FIELDS[table]:
            expr = (f"CASE WHEN json_type(v, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
                    f"THEN to_timestamp(CAST(json_extract(v, {path}) AS DOUBLE)) "
                    f"ELSE TRY_CAST({text} AS TIMESTAMPTZ) END")
        elif f.dataType.simpleString().startswith("decimal"):
            expr = f"CASE WHEN regexp_full_match({text}, '0*[0-9]{{1,38}}') THEN CAST({text} AS DECIMAL(38,0)) END"
        elif f.dataType.simpleString() == "bigint":
            expr = f"TRY_CAST({text} AS BIGINT)"
        elif f.name in HEX_COLUMNS[table]:
            expr = f"lower({text})"
        else:
            expr = text
        cols.append(f"{expr} AS {f.name}")
    return f"""
m_{table} AS (
  SELECT value AS v FROM topic_messages
  WHERE topic = 'ledger.{table}' AND value IS NOT NULL AND starts_with(trim(value), '{{') AND json_valid(value)
    AND regexp_full_match(json_extract_string(value, '$.hash'), '0[xX][0-9a-fA-F]{{64}}')),
d_{table} AS (SELECT DISTINCT ON (hash) * FROM (SELECT {', '.join(cols)} FROM m_{table}))
"""


STREAM_INGEST_TXS_SQL = "WITH " + decoded_sql("txs") + "SELECT * FROM d_txs"
STREAM_INGEST_BLOCKS_SQL = "WITH " + decoded_sql("blocks") + "SELECT * FROM d_blocks"

STREAM_GAS_PER_HOUR_SQL = "WITH " + decoded_sql("txs") + """
SELECT strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00') AS date_hour,
       CAST(sum(gas) AS BIGINT) AS total_gas_used
FROM d_txs WHERE block_timestamp IS NOT NULL GROUP BY 1
"""

_STREAM_TOUCHES_SQL = """,
e AS (
  SELECT from_address AS address, block_timestamp, 1 AS s,
         CASE WHEN from_address = to_address THEN 1 ELSE 0 END AS rc
  FROM d_txs WHERE from_address IS NOT NULL
  UNION ALL
  SELECT to_address, block_timestamp, 0, 1 FROM d_txs
  WHERE to_address IS NOT NULL AND (from_address IS NULL OR from_address <> to_address))
"""

STREAM_ADDRESS_TOTAL_COUNTS_SQL = "WITH " + decoded_sql("txs") + _STREAM_TOUCHES_SQL + """
SELECT address, CAST(sum(s) AS BIGINT) AS sent_count, CAST(sum(rc) AS BIGINT) AS received_count
FROM e GROUP BY address
"""

STREAM_DISTINCT_ADDRESSES_SQL = "WITH " + decoded_sql("txs") + _STREAM_TOUCHES_SQL + """
SELECT DISTINCT address FROM e
"""

STREAM_ADDRESS_RUNNING_COUNTS_SQL = "WITH " + decoded_sql("txs") + _STREAM_TOUCHES_SQL + """
SELECT address, block_timestamp,
       CAST(sum(s) OVER w AS BIGINT) AS sent_count, CAST(sum(rc) OVER w AS BIGINT) AS received_count
FROM e
WINDOW w AS (PARTITION BY address ORDER BY block_timestamp ASC NULLS FIRST
             RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

STREAM_BLOCK_MOVING_AVERAGE_SQL = "WITH " + decoded_sql("blocks") + """,
b AS (SELECT DISTINCT ON (number) number, "timestamp", transaction_count FROM d_blocks),
f AS (
  SELECT number, "timestamp", sum(transaction_count) OVER w AS s, count(transaction_count) OVER w AS c
  FROM b WINDOW w AS (ORDER BY number RANGE BETWEEN 5 PRECEDING AND CURRENT ROW))
SELECT number AS block_number, "timestamp",
       CASE WHEN c > 0 THEN floor((200 * s + c) / (2 * c)) / 100.0 END AS moving_avg
FROM f
"""

STREAM_DEDUP_MESSAGES_SQL = """
SELECT topic, key, min("offset") AS "offset", count(*) AS copies
FROM topic_messages WHERE key IS NOT NULL GROUP BY topic, key
"""

STREAM_MALFORMED_MESSAGES_SQL = """
SELECT topic, "partition", "offset", key FROM topic_messages
WHERE value IS NULL OR NOT starts_with(trim(value), '{') OR NOT json_valid(value)
   OR NOT coalesce(regexp_full_match(json_extract_string(value, '$.hash'), '0[xX][0-9a-fA-F]{64}'), false)
"""

# Plain UTC timestamps in the statements' results, as Spark returns them.
STREAM_INGEST_TXS_SQL = plain_utc(STREAM_INGEST_TXS_SQL, 'block_timestamp')
STREAM_INGEST_BLOCKS_SQL = plain_utc(STREAM_INGEST_BLOCKS_SQL, 'timestamp')
STREAM_ADDRESS_RUNNING_COUNTS_SQL = plain_utc(STREAM_ADDRESS_RUNNING_COUNTS_SQL, 'block_timestamp')
STREAM_BLOCK_MOVING_AVERAGE_SQL = plain_utc(STREAM_BLOCK_MOVING_AVERAGE_SQL, 'timestamp')
