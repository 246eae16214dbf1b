"""Streaming sinks.

``Changelog`` is a ``foreachBatch`` sink for results that change over time (update mode):
each micro-batch's changed rows are written to their own ``batch=<id>`` folder, replaced
if the batch is retried, so the sink is idempotent and a restart from the checkpoint never
counts anything twice. The current result is the latest row per key.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.messages import Topics, encode_messages


@dataclass
class Changelog:
    path: str
    keys: tuple[str, ...]
    topics: Topics | None = None
    topic: str | None = None
    amount_columns: tuple[str, ...] = ()
    # When set, only rows with this flag true are published (each once), without the flag.
    final_column: str | None = None

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{self.path.rstrip('/')}/batch={batch_id}")
        if self.topics is not None and self.topic:
            written = batch.sparkSession.read.parquet(f"{self.path.rstrip('/')}/batch={batch_id}")
            if self.final_column:
                written = written.where(F.col(self.final_column)).drop(self.final_column)
            messages = encode_messages(written, list(self.keys), self.amount_columns)
            self.topics.publish(messages, self.topic, once=batch_name(self.path, batch_id))


def batch_name(place: str, batch_id: int) -> str:
    """A name for one micro-batch of the query that writes to ``place`` or has its checkpoint there."""
    return f"{uuid.uuid5(uuid.NAMESPACE_URL, place.rstrip('/')).hex}-{batch_id}"


def _latest(log: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in log.columns if c not in keys and c != "batch"]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch")).alias("_row"), F.max("batch").alias("batch")
    )
    return latest.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values], "batch")


def _current(spark: SparkSession, path: str, keys: list[str], snapshot: str | None) -> DataFrame:
    """The latest row per key, with its batch, from the newest snapshot and the batches after it."""
    log = spark.read.parquet(path)
    upto = _newest_snapshot(spark, snapshot)
    if upto is not None:
        base = spark.read.parquet(f"{snapshot.rstrip('/')}/upto={upto}")
        log = base.unionByName(log.where(F.col("batch") > upto))
    return _latest(log, keys)


def _newest_snapshot(spark: SparkSession, snapshot: str | None) -> int | None:
    """The last batch of the newest complete snapshot folder, if there is one."""
    if snapshot is None:
        return None
    folder = spark._jvm.org.apache.hadoop.fs.Path(snapshot)
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    found = files.listStatus(folder) if files.exists(folder) else []
    done = [x.getPath() for x in found if files.exists(spark._jvm.org.apache.hadoop.fs.Path(x.getPath(), "_SUCCESS"))]
    return max((int(path.getName().removeprefix("upto=")) for path in done), default=None)


def latest_rows(spark: SparkSession, path: str, keys: list[str], snapshot: str | None = None) -> DataFrame:
    """The current result of a changelog: for each key, its row from the latest batch.

    With the ``snapshot`` folder of :func:`compact_changelog`, only the batches after the
    newest snapshot are read (the batch column prunes the older folders).
    """
    return _current(spark, path, keys, snapshot).drop("batch")


def compact_changelog(spark: SparkSession, path: str, keys: list[str], snapshot: str) -> None:
    """Write the latest row per key to a new folder under ``snapshot``.

    It starts from the newest snapshot there, so batch folders up to that one, and older
    snapshots, can be expired. Readers turn to a new snapshot once it is complete. Run this
    between micro-batches or from a separate job.
    """
    upto = spark.read.parquet(path).agg(F.max("batch")).first()[0]
    if upto is not None and upto != _newest_snapshot(spark, snapshot):
        _current(spark, path, keys, snapshot).write.parquet(f"{snapshot.rstrip('/')}/upto={upto}")
