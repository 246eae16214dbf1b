"""Sharding by rendezvous hashing: a record goes to the shard that scores highest for its key.

A shard's score depends on the key and that shard alone, so a new shard takes records only
into itself, and a shard's share of the keys follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import numbered, stored


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, of each key. NULL is a key like any other."""

    def score(shard: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def shard_records(docs: DataFrame, weights: Sequence[float], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per record: its size and checksum, its shard, its gapless ``slot`` in it, and ``grown_shard``.

    ``grown_shard`` is the shard once one more, of average weight, has been added. Records
    that share a key share a shard, in slots of their own. A record's size is that of its
    text in UTF-8 (NULL: none) plus eight bytes for its key.
    """
    grown = [*weights, sum(weights) / len(weights)]
    content = F.coalesce(F.col(text), F.lit(""))
    records = docs.select(
        F.col(key).alias("doc_id"),
        (F.octet_length(content) + 8).cast("long").alias("size"),
        F.crc32(content.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), weights).alias("shard"),
        rendezvous_shard(F.col(key), grown).alias("grown_shard"),
        F.monotonically_increasing_id().alias("row_at"),
    )
    return numbered(stored(records, "shards"), "shard", "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )
