"""Live results that follow the chain when it replaces blocks that were already counted.

One query reads both topics. Each micro-batch works out anew which blocks stay, from the
lowest fork that its blocks can decide. It stores the blocks whose state changed and the
transactions to count or to take back, as rows with a sign. Ordinary streaming aggregations
over those signed rows keep the gas and address results right.

All folders are written whole, once per micro-batch, and each micro-batch looks only at the
ones before it, so a repeated one gives the same rows and nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.timefmt import hour_label_from_start
from ledgerflow.operators.endpoints import address_touches
from ledgerflow.operators.fork_choice import choose_forks
from ledgerflow.operators.running import bucketed_running_sum, expand_counts
from ledgerflow.operators.windows import range_window_by_number, rounded_mean
from ledgerflow.session import checkpoint_root
from ledgerflow.sources.messages import Topics, TopicStream, encode_messages
from ledgerflow.streaming.batches import BatchTable
from ledgerflow.streaming.decode import decoded_rows
from ledgerflow.streaming.queries import MOVING_AVERAGE_PRECEDING, RESULT_TOPICS, StreamSettings, start_sink
from ledgerflow.streaming.sinks import Changelog, batch_name, latest_rows

BLOCKS = (
    "hash string, parent_hash string, number bigint, timestamp timestamp, transaction_count bigint, "
    "replaced_from bigint, moving_avg double"
)
TXS = (
    "hash string, block_hash string, block_number bigint, block_timestamp timestamp, gas bigint, "
    "from_address string, to_address string"
)
CHANGES = TXS + ", sign bigint"

_BLOCK = [part.split()[0] for part in BLOCKS.split(", ")]
_TX = [part.split()[0] for part in TXS.split(", ")]


def _latest(rows: DataFrame) -> DataFrame:
    """The current row of each block."""
    values = F.struct(*_BLOCK)
    return rows.groupBy("hash").agg(F.max_by(values, "batch").alias("row")).select("row.*")


def _moving_averages(staying: DataFrame) -> DataFrame:
    aggregates = {
        "total": lambda w: F.sum("transaction_count").over(w),
        "present": lambda w: F.count("transaction_count").over(w),
    }
    framed = range_window_by_number(staying, "number", MOVING_AVERAGE_PRECEDING, aggregates)
    return framed.select("hash", rounded_mean(F.col("total"), F.col("present")).alias("moving_avg"))


def _range(rows: DataFrame, column: str, margin: int = 0):
    """A filter that lets a scan skip blocks far from those of ``rows``; all pass where some have no number."""
    low, high, without = rows.agg(F.min(column), F.max(column), F.count_if(F.col(column).isNull())).first()
    return lambda name: F.lit(True) if without else F.col(name).between(F.lit(low) - margin, F.lit(high))


class ChainSink:
    """Keeps ``blocks``, ``txs`` and signed ``changes`` under ``path``; publishes corrected averages."""

    def __init__(self, path: str, topics: Topics | None = None):
        self.path, self.topics = path.rstrip("/"), topics
        self.blocks, self.txs = BatchTable(f"{self.path}/blocks", BLOCKS), BatchTable(f"{self.path}/txs", TXS)
        self.changes = BatchTable(f"{self.path}/changes", CHANGES)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        batch = batch.persist()
        self.blocks.write(self.settled(batch, batch_id), batch_id)
        self.correct(batch, batch_id)
        if self.topics is not None:
            self.publish(batch.sparkSession, batch_id)
        batch.unpersist()

    def settled(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The blocks that are new or whose state this micro-batch changes."""
        spark = batch.sparkSession
        known = self.blocks.read(spark, batch_id)
        arrived = decoded_rows(batch, "blocks").where("_decodable and number is not null").select(_BLOCK[:5]).dropDuplicates(["hash"])
        # A parent is numbered one below its child, so only this range can hold parents and copies.
        near = _latest(known.where(_range(arrived, "number", margin=1)("number")))
        new = arrived.join(near, "hash", "left_anti").checkpoint()
        low = new.agg(F.min("number")).first()[0]
        if low is None:
            return spark.createDataFrame([], BLOCKS)
        # A new block can decide no fork below its lowest replaced ancestor: what stays there only gains.
        parents = new.select(F.col("parent_hash").alias("hash")).distinct()
        fork = near.join(parents, "hash", "left_semi").agg(F.min("replaced_from")).first()[0]
        low = low if fork is None else min(low, fork)
        before = _latest(known.where(F.col("number") >= low - MOVING_AVERAGE_PRECEDING)).checkpoint()
        touched = before.where(F.col("number") >= low).select(_BLOCK[:5]).unionByName(new)
        replaced = before.where((F.col("number") == low - 1) & F.col("replaced_from").isNotNull())
        chosen = choose_forks(touched, replaced).checkpoint()
        staying = chosen.unionByName(before.where(F.col("number") < low).select(chosen.columns)).where("replaced_from is null")
        now = chosen.join(_moving_averages(staying), "hash", "left").select(_BLOCK)
        return now.subtract(before)

    def correct(self, batch: DataFrame, batch_id: int) -> None:
        """Stores new transactions, and every transaction that begins or ceases to count."""
        spark = batch.sparkSession
        txs = decoded_rows(batch, "txs").where("_decodable").select(_TX).dropDuplicates(["hash"])
        own_range, held = _range(txs, "block_number"), self.txs.read(spark, batch_id)
        self.txs.write(txs.join(held.where(own_range("block_number")), "hash", "left_anti"), batch_id)
        new = self.txs.read(spark, batch_id + 1).where(F.col("batch") == batch_id)

        blocks = self.blocks.read(spark, batch_id + 1)
        changed = blocks.where(F.col("batch") == batch_id)
        changed_range = _range(changed, "number")
        earlier = _latest(blocks.where((F.col("batch") < batch_id) & changed_range("number")))
        # Transactions count until their block is known to be replaced.
        turned = changed.join(earlier.select("hash", F.col("replaced_from").alias("was_from")), "hash", "left").where(
            F.col("replaced_from").isNotNull() != F.col("was_from").isNotNull()
        )
        sign = F.when(F.col("replaced_from").isNull(), 1).otherwise(-1).cast("long").alias("sign")
        corrected = held.where(changed_range("block_number") | F.col("block_number").isNull()).join(
            turned.select(F.col("hash").alias("block_hash"), sign), "block_hash"
        )
        gone = _latest(blocks.where(own_range("number"))).where("replaced_from is not null")
        counted = new.join(gone.select(F.col("hash").alias("block_hash")), "block_hash", "left_anti")
        counted = counted.withColumn("sign", F.lit(1).cast("long"))
        self.changes.write(counted.select(*_TX, "sign").unionByName(corrected.select(*_TX, "sign")), batch_id)

    def publish(self, spark: SparkSession, batch_id: int) -> None:
        """Changed averages by block number; a number that lost its block gets a message without value."""
        blocks = self.blocks.read(spark, batch_id + 1)
        changed = blocks.where(F.col("batch") == batch_id)
        staying = _latest(blocks.where(_range(changed, "number")("number"))).where("replaced_from is null")
        rows = changed.where("replaced_from is null").select(
            F.col("number").alias("block_number"), F.col("hash").alias("block_hash"), "moving_avg"
        )
        empty = changed.where("replaced_from is not null").select("number").distinct().join(staying, "number", "left_anti")
        removed = empty.select(F.col("number").cast("string").alias("key"), F.lit(None).cast("string").alias("value"))
        messages = encode_messages(rows, ["block_number"]).unionByName(removed)
        self.topics.publish(messages, RESULT_TOPICS["moving_average"], once=batch_name(self.path, batch_id))


def start_chain(spark: SparkSession, source: TopicStream, path: str, settings: StreamSettings,
                topics: Topics | None = None) -> StreamingQuery:
    """Follow the chain on ``ledger.blocks`` and ``ledger.txs``; the other results read what this stores."""
    messages = source.read(spark).where(F.col("topic").isin("ledger.blocks", "ledger.txs"))
    return start_sink(messages, "chain", settings, "append", ChainSink(path, topics))


def _changes(spark: SparkSession, path: str) -> DataFrame:
    return spark.readStream.schema(CHANGES).parquet(f"{path.rstrip('/')}/changes/batch=*")


def start_chain_gas(spark: SparkSession, path: str, settings: StreamSettings, topics: Topics | None = None) -> StreamingQuery:
    """Gas per hour over the transactions of blocks that stay."""
    hour = F.floor(F.unix_seconds("block_timestamp") / 3600) * 3600
    timed = _changes(spark, path).where("block_timestamp is not null")
    gas = timed.groupBy(hour_label_from_start(hour).alias("date_hour")).agg(
        F.sum(F.col("gas") * F.col("sign")).alias("total_gas_used"), F.sum("sign").alias("tx_count")
    )
    sink = Changelog(f"{path.rstrip('/')}/gas_per_hour", ("date_hour",), topics, RESULT_TOPICS["gas_per_hour"])
    return start_sink(gas, "chain_gas", settings, "update", sink)


def start_chain_addresses(spark: SparkSession, path: str, settings: StreamSettings) -> StreamingQuery:
    """Transactions sent and received per address and time, of blocks that stay."""
    touches = address_touches(_changes(spark, path), keep=["block_timestamp", "sign"])
    counts = touches.groupBy("address", "block_timestamp").agg(
        F.sum(F.col("is_sender").cast("long") * F.col("sign")).alias("sent"),
        F.sum(F.col("is_recipient").cast("long") * F.col("sign")).alias("received"),
        F.sum("sign").alias("touches"),
    )
    sink = Changelog(f"{path.rstrip('/')}/address_counts", ("address", "block_timestamp"))
    return start_sink(counts, "chain_addresses", settings, "update", sink)


def read_chain(spark: SparkSession, path: str) -> DataFrame:
    """The blocks that stay, each with the mean transaction count of itself and the five numbers before it."""
    blocks = _latest(BatchTable(f"{path.rstrip('/')}/blocks", BLOCKS).read(spark)).where("replaced_from is null")
    return blocks.select(F.col("number").alias("block_number"), F.col("hash").alias("block_hash"), "moving_avg")


def read_chain_gas(spark: SparkSession, path: str) -> DataFrame:
    hours = latest_rows(spark, f"{path.rstrip('/')}/gas_per_hour", ["date_hour"])
    return hours.where("tx_count > 0").select("date_hour", "total_gas_used")


def _address_counts(spark: SparkSession, path: str) -> DataFrame:
    return latest_rows(spark, f"{path.rstrip('/')}/address_counts", ["address", "block_timestamp"]).where("touches > 0")


def read_chain_totals(spark: SparkSession, path: str) -> DataFrame:
    return _address_counts(spark, path).groupBy("address").agg(
        F.sum("sent").alias("sent_count"), F.sum("received").alias("received_count")
    )


def read_chain_running_counts(spark: SparkSession, path: str) -> DataFrame:
    """One row per transaction and address, with the counts up to and including its time."""
    day = F.floor(F.unix_seconds("block_timestamp") / 86_400)
    running = bucketed_running_sum(_address_counts(spark, path), ["address"], "block_timestamp", day, ["sent", "received"])
    return expand_counts(running, "touches").select(
        "address", "block_timestamp", F.col("sent_running").alias("sent_count"), F.col("received_running").alias("received_count")
    )
