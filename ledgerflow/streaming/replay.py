"""Starts the real-time job at chosen positions of its topics and tells what each start reads."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.schemas import TOPIC_MESSAGES
from ledgerflow.sources.messages import TopicStream, decode_messages
from ledgerflow.streaming.queries import StreamSettings, start_stream_analytics


def messages_from(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Per topic and partition: the messages from its first offset on, and the distinct rows in them."""
    rows = decode_messages(messages, T.StructType.fromDDL("hash string"), "hash").join(starts, ["topic", "partition"])
    read = F.col("offset") >= F.col("first_offset")
    return rows.groupBy("topic", "partition").agg(
        F.min(F.when(read, F.col("offset"))).alias("first_offset"),
        F.count_if(read).alias("messages_read"),
        F.count_distinct(F.when(read & F.col("_decodable"), F.lower("hash"))).alias("rows_decoded"),
    )


def replay_report(
    spark: SparkSession, source: TopicStream, positions: dict[str, str | datetime], out_dir: str
) -> DataFrame:
    """Run the four result streams from each position over the message files held now.

    Each position has its own results and checkpoints under ``out_dir``; where those exist
    already, the streams resume from them. Returns a row per position, topic and partition.
    """
    reports = []
    for name, position in positions.items():
        folder = f"{out_dir.rstrip('/')}/{name}"
        settings = StreamSettings(checkpoint_root=f"{folder}/checkpoints", trigger={"availableNow": True})
        placed = source.starting_at(spark, position, f"{folder}/checkpoints/first_offsets")
        for query in start_stream_analytics(spark, placed, f"{folder}/results", settings).values():
            query.awaitTermination()
        held = spark.read.schema(TOPIC_MESSAGES).parquet(source.path)
        read = messages_from(held, spark.read.parquet(placed.first_offsets))
        reports.append(read.select(F.lit(name).alias("start_position"), "*"))
    return reduce(DataFrame.unionByName, reports)


REPLAY_STREAM_JOB_SQL = """
WITH p AS (
  SELECT topic, "partition", min("offset") AS earliest, CAST(NULL AS BIGINT) AS latest,
         min("offset") FILTER (WHERE publish_time >= TIMESTAMPTZ '2024-03-15 00:00:00+00') AS "time"
  FROM topic_messages GROUP BY 1, 2),
s AS (SELECT * FROM p UNPIVOT INCLUDE NULLS (first_offset FOR start_position IN (earliest, latest, "time")))
SELECT start_position, s.topic, s."partition", first_offset, count(m.topic) AS messages_read,
       count(DISTINCT CASE WHEN starts_with(trim(value), '{') AND json_valid(value)
         AND regexp_full_match(json_extract_string(value, '$.hash'), '0[xX][0-9a-fA-F]{64}')
         THEN lower(json_extract_string(value, '$.hash')) END) AS rows_decoded
FROM s LEFT JOIN topic_messages m ON m.topic = s.topic AND m."partition" = s."partition" AND m."offset" >= first_offset
GROUP BY 1, 2, 3, 4
"""
