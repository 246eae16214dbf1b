"""Keyed JSON messages and the topics that carry them.

A message is ``(key, value)``: the key is the row's key in lower case (parts joined with
``:``) and the value is the row as a JSON object. Amounts are JSON strings holding the exact
integer (they can exceed any JSON number type), NULL fields are omitted, times are ISO-8601
UTC text.

A topic is reached either through Kafka (``format("kafka")``, which needs the Kafka
connector on the classpath) or through a folder of Parquet message files with the columns
of a Kafka record (topic, partition, offset, key, value, publish_time). The folder form is
what a landing job writes and what tests use; both give the same DataFrame shape.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field, replace
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.functions.hexwords import HASH_PATTERN
from ledgerflow.schemas import TOPIC_MESSAGES
from ledgerflow.sources.folders import folder_names, write_whole

#: More rows than one task publishes at once.
TASK_ROWS = 1 << 33

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def encode_messages(df: DataFrame, keys: list[str], amount_columns: tuple[str, ...] = ()) -> DataFrame:
    """``(key, value)`` messages for the rows of ``df``.

    Amount columns are written as JSON strings; every other column keeps its JSON type.
    """
    fields = [F.col(c).cast("string").alias(c) if c in amount_columns else F.col(c) for c in df.columns]
    key = F.concat_ws(":", *[F.lower(F.col(k).cast("string")) for k in keys])
    return df.select(key.alias("key"), F.to_json(F.struct(*fields), JSON_OPTIONS).alias("value"))


def decode_messages(
    messages: DataFrame,
    schema: T.StructType,
    key_field: str,
    time_fields: tuple[str, ...] = (),
) -> DataFrame:
    """Parses ``value`` into the columns of ``schema`` and adds ``_decodable``.

    Every field is read as text first (numbers included) and then converted: times accept
    ISO-8601 text or epoch seconds, amounts (decimal fields) accept exact integer text,
    other fields are cast. A message is decodable when its value is a JSON object whose
    ``key_field`` is 0x plus 64 hex digits; anything else (truncated text, other JSON,
    a NULL value) is not, and its columns are NULL.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    parsed = F.from_json(F.col("value"), text_schema, {"mode": "PERMISSIVE"})
    decodable = F.coalesce(F.col(f"_json.{key_field}").rlike(HASH_PATTERN), F.lit(False)) & F.coalesce(
        F.trim(F.col("value")).startswith("{"), F.lit(False)
    )
    # The flag is computed before the row's fields replace message columns of the same name.
    out = messages.withColumn("_json", parsed).withColumn("_decodable", decodable)
    columns = {}
    for f in schema.fields:
        raw = F.col(f"_json.{f.name}")
        columns[f.name] = _convert(raw, f.dataType, f.name in time_fields)
    return out.withColumns(columns).drop("_json")


def _convert(raw: Column, dtype: T.DataType, is_time: bool) -> Column:
    if is_time or isinstance(dtype, T.TimestampType):
        seconds = F.timestamp_seconds(raw.try_cast("decimal(20,6)"))
        return F.when(raw.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), seconds).otherwise(F.try_to_timestamp(raw))
    if isinstance(dtype, T.DecimalType):
        return F.when(raw.rlike(r"^0*[0-9]{1,38}$"), raw.cast(dtype))
    if isinstance(dtype, T.StringType):
        return raw
    return raw.try_cast(dtype)


@dataclass(frozen=True)
class Topics:
    """Where topics live: a Kafka cluster or a folder holding one sub-folder per topic.

    ``options`` are passed to the Kafka reader and writer (security settings and so on).
    """

    kafka_servers: str | None = None
    folder: str | None = None
    options: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.kafka_servers is None) == (self.folder is None):
            raise ValueError("give exactly one of kafka_servers or folder")

    def publish(self, messages: DataFrame, topic: str, once: str | None = None) -> None:
        """Append ``(key, value)`` messages to ``topic`` (batch write).

        In a message folder, each call adds one folder, which readers see whole or not at all.
        A call with the same ``once`` as an earlier one adds nothing, so a repeated micro-batch
        leaves no second copy. ``partition`` is the writing task, and a later call has larger
        offsets; a topic has one writer at a time. Kafka assigns partitions and offsets itself,
        and may hold messages twice after a failure; readers keep the latest per key.
        """
        if self.kafka_servers:
            (
                messages.select("key", "value")
                .write.format("kafka")
                .option("kafka.bootstrap.servers", self.kafka_servers)
                .options(**self.options)
                .option("topic", topic)
                .save()
            )
        else:
            spark, folder = messages.sparkSession, f"{self.folder.rstrip('/')}/{topic}"
            earlier = [name.split("-", 1) for name in folder_names(spark, folder) if "-" in name]
            once = once or uuid.uuid4().hex
            if any(name == once for _, name in earlier):
                return
            number = max((int(count) for count, _ in earlier), default=-1) + 1
            landed = messages.select(
                F.lit(topic).alias("topic"),
                F.spark_partition_id().alias("partition"),
                # The lower bits count the rows of a task.
                (F.monotonically_increasing_id().bitwiseAND(TASK_ROWS - 1) + number * TASK_ROWS).alias("offset"),
                "key",
                "value",
                F.current_timestamp().alias("publish_time"),
            )
            write_whole(landed, folder, f"{number}-{once}")

    def read(self, spark: SparkSession, topics: list[str]) -> DataFrame:
        """All retained messages of ``topics`` as a batch DataFrame."""
        if self.kafka_servers:
            raw = (
                spark.read.format("kafka")
                .option("kafka.bootstrap.servers", self.kafka_servers)
                .options(**self.options)
                .option("subscribe", ",".join(topics))
                .option("startingOffsets", "earliest")
                .load()
            )
            return _from_kafka(raw)
        paths = [f"{self.folder.rstrip('/')}/{t}" for t in topics]
        return spark.read.schema(TOPIC_MESSAGES).option("recursiveFileLookup", True).parquet(*paths)


def _from_kafka(raw: DataFrame) -> DataFrame:
    return raw.select(
        "topic",
        "partition",
        "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("publish_time"),
    )


@dataclass(frozen=True)
class TopicStream:
    """A stream of messages: Kafka topics, or message files landing under a path.

    ``path`` may be a folder or a glob of Parquet files with the message columns; new files
    are picked up as they land, ``max_files_per_trigger`` at a time.
    """

    kafka_servers: str | None = None
    topics: tuple[str, ...] = ()
    path: str | None = None
    starting_offsets: str = "earliest"
    max_files_per_trigger: int | None = None
    options: dict = field(default_factory=dict)
    # For message files: a stored table of the first offset to read of each topic and partition.
    first_offsets: str | None = None

    def read(self, spark: SparkSession) -> DataFrame:
        if self.kafka_servers:
            raw = (
                spark.readStream.format("kafka")
                .option("kafka.bootstrap.servers", self.kafka_servers)
                .option("subscribe", ",".join(self.topics))
                .option("startingOffsets", self.starting_offsets)
                .options(**self.options)
                .load()
            )
            return _from_kafka(raw)
        reader = spark.readStream.schema(TOPIC_MESSAGES).option("recursiveFileLookup", True)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(self.path)
        if self.topics:
            stream = stream.where(F.col("topic").isin(list(self.topics)))
        return from_offsets(stream, spark.read.parquet(self.first_offsets)) if self.first_offsets else stream

    def starting_at(self, spark: SparkSession, position: str | datetime, remembered: str) -> TopicStream:
        """The same stream from a position: ``earliest``, ``latest``, or a time of publication.

        A time means, for each partition, its smallest offset published then or later, and
        every offset after that. The position only matters to a job that starts afresh. Kafka
        streams resume from their checkpoint by themselves; for message files the first offsets
        are stored in the folder ``remembered``, which belongs beside the checkpoints, and a
        later start finds them there.
        """
        if self.kafka_servers:
            if isinstance(position, str):
                return replace(self, starting_offsets=position)
            since = {"startingTimestamp": str(int(position.timestamp() * 1000)), "startingOffsetsByTimestampStrategy": "latest"}
            return replace(self, options=self.options | since)
        try:
            spark.read.parquet(remembered)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            held = spark.read.schema(TOPIC_MESSAGES).parquet(self.path)
            first_offsets(held, position).write.parquet(remembered)
        return replace(self, first_offsets=remembered)


def first_offsets(messages: DataFrame, position: str | datetime) -> DataFrame:
    """``(topic, partition, first_offset)`` of a position in the messages held now."""
    if position == "earliest":
        wanted = F.lit(True)
    elif position == "latest":
        wanted = F.lit(False)
    elif isinstance(position, datetime):
        wanted = F.col("publish_time") >= F.lit(position)
    else:
        raise ValueError(f"a position is earliest, latest or a time, not {position}")
    first = F.coalesce(F.min(F.when(wanted, F.col("offset"))), F.max("offset") + 1)
    return messages.groupBy("topic", "partition").agg(first.alias("first_offset"))


def from_offsets(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages from the first offsets on, and all of partitions that came later."""
    placed = messages.join(starts, ["topic", "partition"], "left")
    return placed.where(F.col("first_offset").isNull() | (F.col("offset") >= F.col("first_offset"))).select(messages.columns)
