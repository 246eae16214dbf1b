"""Upserts by key into a stored Parquet table.

A stored table may be partitioned by a coarse, key-stable column (for ledger tables, a
range of block numbers: a transaction never changes block once the chain is final). A
merge then rewrites only the partitions the batch touches: those its rows go to and those
holding stored rows with the same keys. Of other partitions only the keys are read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import work_dir

PARTITION_COLUMN = "_part"


def block_range(block_number: Column, blocks_per_partition: int = 100_000) -> Column:
    """Partition value for ledger rows: the block number divided by ``blocks_per_partition``."""
    return F.floor(block_number / F.lit(blocks_per_partition)).cast("long")


def merge_by_key(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The stored rows after an upsert: batch rows replace stored rows with the same key,
    new keys are inserted, and repeated rows on either side collapse to one per key.

    Both sides are shuffled once by the key; no row is compared with any other key.
    """
    incoming = batch.dropDuplicates(keys)
    kept = stored.join(incoming.select(*keys), keys, "left_anti").dropDuplicates(keys)
    return kept.select(*stored.columns).unionByName(incoming.select(*stored.columns))


def _by_partition(df: DataFrame) -> DataFrame:
    # Group rows of a partition into few files; adaptive execution splits a partition that
    # is too large for one task instead of sending a whole block range to one writer.
    return df.hint("rebalance", PARTITION_COLUMN)


def create_table(df: DataFrame, path: str, keys: list[str], partition: Column | None = None) -> None:
    """Store ``df`` at ``path`` with one row per key, partitioned by ``partition`` when given."""
    df = df.dropDuplicates(keys)
    if partition is None:
        df.write.mode("overwrite").parquet(path)
    else:
        _by_partition(df.withColumn(PARTITION_COLUMN, partition)).write.mode("overwrite").partitionBy(
            PARTITION_COLUMN
        ).parquet(path)


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows without the partition column."""
    df = spark.read.parquet(path)
    return df.drop(PARTITION_COLUMN) if PARTITION_COLUMN in df.columns else df


def _in_partitions(values: set[int | None]) -> Column:
    known = F.col(PARTITION_COLUMN).isin([v for v in values if v is not None])
    return known | F.col(PARTITION_COLUMN).isNull() if None in values else known


def changed_rows(stored: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """One batch row per key, without those that the stored table already holds as they are.

    Rows are compared by hashes, so of the stored table only keys, hashes and partitions are
    shuffled. A key that is stored more than once counts as changed. ``_copies`` is the number
    of stored rows with the key, ``_held_in`` a partition that has one.
    """
    columns = [c for c in stored.columns if c != PARTITION_COLUMN]
    # Hashes skip NULLs, so where they are is hashed too.
    empty = [F.col(c).isNull() for c in columns]
    row = F.struct(F.xxhash64(*columns, *empty), F.xxhash64(*empty, *reversed(columns)))
    held = stored.select(*keys, PARTITION_COLUMN, row.alias("_held")).groupBy(*keys).agg(
        F.min("_held").alias("_held"), F.min(PARTITION_COLUMN).alias("_held_in"), F.count(F.lit(1)).alias("_copies")
    )
    same = F.coalesce((F.col("_held") == row) & (F.col("_copies") == 1), F.lit(False))
    return batch.dropDuplicates(keys).join(held, keys, "left").where(~same).select(*batch.columns, "_held_in", "_copies")


def _touched(stored: DataFrame, incoming: DataFrame, keys: list[str]) -> tuple[set[int | None], set[int | None]]:
    """Partitions that get rows of ``incoming``, and those that hold stored rows with its keys."""
    moves = incoming.select(PARTITION_COLUMN, "_held_in", F.col("_copies") > 1).distinct().collect()
    holding = {held_in for _, held_in, repeated in moves if repeated is not None}
    if any(repeated for _, _, repeated in moves):
        # Copies of a key may lie in several partitions, of which only one is known.
        found = stored.join(incoming.where("_copies > 1").select(*keys), keys, "left_semi")
        holding |= {row[0] for row in found.select(PARTITION_COLUMN).distinct().collect()}
    return {part for part, _, _ in moves}, holding


def upsert_table(
    spark: SparkSession, path: str, batch: DataFrame, keys: list[str], partition: Column | None = None
) -> DataFrame:
    """Merge ``batch`` into the table at ``path`` and return the stored rows.

    For a table made by :func:`create_table` with a partition, ``partition`` must be the same
    expression; only partitions that the batch changes are rewritten (dynamic partition overwrite). A
    partition whose keys all moved elsewhere is overwritten without rows. Spark moves the new files of such
    partitions into place once all are written, so the merge can read the table that it writes to. A table without
    partitions goes through a staging folder in the session's checkpoint root. Merging the same batch twice changes
    nothing.
    """
    stored = spark.read.parquet(path)
    work = work_dir(spark, "upsert-staging")
    if PARTITION_COLUMN not in stored.columns or partition is None:
        staging = f"{work}/rows"
        merge_by_key(stored, batch, keys).write.mode("overwrite").parquet(staging)
        spark.read.parquet(staging).write.mode("overwrite").parquet(path)
        return read_stored(spark, path)

    changes = changed_rows(stored, batch, keys).withColumn(PARTITION_COLUMN, partition)
    changes.write.parquet(f"{work}/changes")
    incoming = spark.read.schema(changes.schema).parquet(f"{work}/changes")
    receiving, holding = _touched(stored, incoming, keys)
    if not receiving:
        return read_stored(spark, path)
    emptied = holding - receiving
    if emptied:
        left = stored.where(_in_partitions(emptied)).join(incoming.select(*keys), keys, "left_anti")
        emptied -= {row[0] for row in left.select(PARTITION_COLUMN).distinct().collect()}
    # Partitions are given as literals, so that the scan lists only those.
    old = stored.where(_in_partitions(receiving | holding))
    incoming = incoming.select(*stored.columns)
    (
        _by_partition(merge_by_key(old, incoming, keys))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )
    for part in emptied:
        folder = f"{PARTITION_COLUMN}={'__HIVE_DEFAULT_PARTITION__' if part is None else part}"
        incoming.drop(PARTITION_COLUMN).limit(0).write.mode("overwrite").parquet(f"{path}/{folder}")
    return read_stored(spark, path)
