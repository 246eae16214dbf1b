"""Warns once, on a live topic, when an address sends away an unusually large sum within an hour."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.functions.timefmt import hour_label_from_start
from ledgerflow.sources.messages import Topics, TopicStream, encode_messages
from ledgerflow.streaming.batches import BatchTable
from ledgerflow.streaming.decode import ledger_stream
from ledgerflow.streaming.queries import StreamSettings, decoded_sql, start_sink
from ledgerflow.streaming.sinks import Changelog, batch_name, latest_rows

ALERT_TOPIC = "rta_outflow_alerts"

#: A hundred thousand coins, in wei.
LARGE_OUTFLOW = 10**23


def outflows(txs: DataFrame) -> DataFrame:
    """What each address has sent in each UTC hour so far, without transfers to itself."""
    sent = txs.where(F.col("from_address").isNotNull() & ~F.col("from_address").eqNullSafe(F.col("to_address")))
    hourly = sent.groupBy(F.window("block_timestamp", "1 hour").alias("hour"), F.col("from_address").alias("address"))
    return hourly.agg(F.sum("value").cast("decimal(38,0)").alias("sent_value")).select(
        "address", hour_label_from_start(F.unix_seconds("hour.start")).alias("date_hour"), "sent_value"
    )


@dataclass
class AlertSink:
    """Keeps all hourly outflows and publishes each address and hour that first reaches the threshold.

    Whether an alert has gone out is read from the micro-batches before, and each micro-batch
    stores and publishes its alerts whole and once. A repeated one therefore adds none.
    """

    path: str
    topics: Topics
    threshold: int

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        Changelog(f"{self.path}/outflows", ("address", "date_hour"))(batch, batch_id)
        table = BatchTable(f"{self.path}/alerts", "address string, date_hour string")
        earlier = table.read(batch.sparkSession, batch_id)
        large = batch.where(F.col("sent_value") >= F.lit(str(self.threshold)).cast("decimal(38,0)"))
        table.write(large.select("address", "date_hour").join(earlier, ["address", "date_hour"], "left_anti"), batch_id)
        own = table.read(batch.sparkSession, batch_id + 1).where(F.col("batch") == batch_id).drop("batch")
        messages = encode_messages(own, ["address", "date_hour"])
        self.topics.publish(messages, ALERT_TOPIC, once=batch_name(self.path, batch_id))


def start_outflow_alerts(spark: SparkSession, source: TopicStream, path: str, settings: StreamSettings,
                         topics: Topics, threshold: int = LARGE_OUTFLOW) -> StreamingQuery:
    df = outflows(ledger_stream(source.read(spark), "txs", lateness=settings.lateness))
    return start_sink(df, "outflow_alerts", settings, "update", AlertSink(path.rstrip("/"), topics, threshold))


def read_large_outflows(spark: SparkSession, path: str, threshold: int = LARGE_OUTFLOW) -> DataFrame:
    """The addresses and hours at or above the threshold, with the whole hour's outflow."""
    hours = latest_rows(spark, f"{path.rstrip('/')}/outflows", ["address", "date_hour"])
    return hours.where(F.col("sent_value") >= F.lit(str(threshold)).cast("decimal(38,0)"))


LARGE_OUTFLOWS_SQL = "WITH " + decoded_sql("txs") + f"""
SELECT from_address AS address, strftime(timezone('UTC', block_timestamp), '%Y-%m-%d %H:00:00') AS date_hour,
       CAST(sum(value) AS DECIMAL(38,0)) AS sent_value
FROM d_txs WHERE from_address IS NOT NULL AND from_address IS DISTINCT FROM to_address AND block_timestamp IS NOT NULL
GROUP BY 1, 2 HAVING sum(value) >= {LARGE_OUTFLOW}
"""
