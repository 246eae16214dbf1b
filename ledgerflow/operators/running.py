"""Running totals that never put a whole key into one task.

A cumulative sum per key ordered by time is a window partitioned by the key; a key that
holds a third of all rows would then sit in one task. Here rows are first combined per
(key, order value), the order axis is cut into buckets, each (key, bucket) gets its own
window, and a small per-key table of bucket totals supplies each bucket's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sorts before every real bucket, so NULL order values come first (as NULLS FIRST would).
_NULL_BUCKET = -(1 << 40)


def bucketed_running_sum(
    df: DataFrame,
    keys: list[str],
    order_col: str,
    bucket: Column,
    sums: list[str],
) -> DataFrame:
    """Adds ``<c>_running`` for each column in ``sums``: the inclusive running sum per ``keys``.

    ``df`` must hold one row per (keys, order_col) and non-NULL keys; ``bucket`` must be
    non-decreasing in ``order_col`` (for example the day of a timestamp or a block range).
    Rows with equal order values are never split, so ties share one total.
    """
    b = "_bucket"
    data = df.withColumn(b, F.coalesce(bucket.cast("long"), F.lit(_NULL_BUCKET)))
    inside = Window.partitionBy(*keys, b).orderBy(F.col(order_col).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    data = data.select("*", *[F.sum(c).over(inside).alias(f"_in_{c}") for c in sums])
    # Bucket totals: one row per (key, bucket); small compared with the rows.
    totals = data.groupBy(*keys, b).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    before = Window.partitionBy(*keys).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, b, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_off_{c}") for c in sums]
    )
    out = data.join(offsets, [*keys, b])
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_off_{c}") + F.col(f"_in_{c}")).alias(f"{c}_running") for c in sums],
    )


EXPAND_CHUNK = 4096


def expand_counts(df: DataFrame, count_col: str, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Repeats each row ``count_col`` times (the inverse of counting identical rows).

    Rows are first cut into chunks of at most ``chunk`` copies and the chunk rows (one per
    chunk, still compact) are rebalanced over tasks; only then is each chunk expanded. A row
    standing for a huge number of copies is thus expanded by many tasks, never as one array.
    """
    n = F.col(count_col).cast("long")
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / F.lit(chunk)))))
    copies = F.least(F.lit(chunk).cast("long"), n - F.col("_chunk") * F.lit(chunk)).cast("int")
    expanded = chunks.hint("rebalance").withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies)))
    return expanded.drop("_chunk", "_copy")
