"""Windows over block numbers without a single global partition.

A window ordered by block number with no partition key runs in one task. Block numbers
are cut into buckets of ``bucket_size``; a row that a neighbouring bucket's frames need is
copied into that bucket, each bucket runs its own window, and each row keeps only the
result computed in its home bucket. With frames of ``preceding`` rows the copy factor is
at most ``1 + preceding / bucket_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKET = 4096


def range_window_by_number(
    df: DataFrame,
    number: str,
    preceding: int,
    aggregates: dict[str, callable],
    bucket_size: int = DEFAULT_BUCKET,
) -> DataFrame:
    """Adds one column per entry of ``aggregates``, computed over ``number`` in [n - preceding, n].

    ``aggregates`` maps an output name to a function of a window spec returning a Column,
    e.g. ``{"s": lambda w: F.sum("x").over(w)}``. ``df`` must hold one row per number.
    """
    n = F.col(number)
    home = F.floor(n / F.lit(bucket_size))
    reach = F.floor((n + F.lit(preceding)) / F.lit(bucket_size))
    copies = df.withColumns({"_home": home, "_bucket": F.explode(F.sequence(home, reach))})
    w = Window.partitionBy("_bucket").orderBy(n).rangeBetween(-preceding, 0)
    out = copies.select("*", *[fn(w).alias(name) for name, fn in aggregates.items()])
    return out.where(F.col("_bucket") == F.col("_home")).drop("_home", "_bucket")


def next_number(df: DataFrame, number: str, bucket_size: int = DEFAULT_BUCKET) -> DataFrame:
    """Adds ``next_<number>``: the smallest larger number present in ``df`` (NULL for the last).

    ``df`` must hold one row per number. Within a bucket ``lead`` finds the next number; the
    last number of a bucket takes the first number of the next non-empty bucket from a
    per-bucket table (one row per bucket).
    """
    n = F.col(number)
    data = df.withColumn("_bucket", F.floor(n / F.lit(bucket_size)))
    w = Window.partitionBy("_bucket").orderBy(n)
    data = data.withColumn("_lead", F.lead(n).over(w))
    firsts = data.groupBy("_bucket").agg(F.min(n).alias("_first"))
    # One row per non-empty bucket: small even for long chains.
    following = Window.orderBy("_bucket").rowsBetween(1, 1)
    firsts = firsts.select("_bucket", F.first("_first").over(following).alias("_next_first"))
    return data.join(firsts, "_bucket").select(
        *df.columns, F.coalesce(F.col("_lead"), F.col("_next_first")).alias(f"next_{number}")
    )


def rounded_mean(total: Column, count: Column, places: int = 2) -> Column:
    """``total / count`` rounded half up to ``places`` decimals, exactly, as a double.

    Works on integers: floor((2 * 10^p * total + count) / (2 * count)) / 10^p, which is
    exact for non-negative totals (no binary rounding at the half-way point).
    """
    scale = 10 ** places
    num = F.lit(2 * scale) * total.cast("long") + count.cast("long")
    return F.when(count > 0, F.floor(num / (F.lit(2) * count.cast("long"))).cast("double") / F.lit(float(scale)))
