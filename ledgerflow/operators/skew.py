"""Joins that stay spread out when one key holds a large share of the rows, or leave rows in place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot when it holds more than one row in this many; so fewer than this many keys are.
HOT_SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, total: int, size: str = "group_size") -> DataFrame:
    """Give every row the columns of its group, however many rows one group holds.

    ``groups`` has one row per ``key`` with its row count in ``size``. Groups with more than
    1/1000 of the ``total`` rows are fewer than 1000 whatever the input, so those are
    broadcast and their rows stay where they are; only the others are shuffled.
    """
    hot = F.broadcast(groups.where(F.col(size) * HOT_SHARE > total))
    rest = groups.where(F.col(size) * HOT_SHARE <= total)
    return rows.join(hot, key).unionByName(rows.join(hot.select(key), key, "left_anti").join(rest, key))


def placed_by(rows: DataFrame, key: str) -> DataFrame:
    """The rows, checkpointed and distributed by ``key``: joins by it shuffle the other side only.

    Adaptive execution would forget how they are distributed, so it is off while they are written.
    """
    spark, name = rows.sparkSession, "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        return rows.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), key).checkpoint()
    finally:
        spark.conf.set(name, before)
