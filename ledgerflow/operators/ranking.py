"""Top-n per group in two steps, so a group with millions of rows is never sorted in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    groups: list[str],
    order: list[Column],
    n: int,
    rank_col: str = "rank",
    salt_col: str | None = None,
    salt_buckets: int = 64,
) -> DataFrame:
    """Rows ranked 1..n within each group by ``order`` (which must be a total order).

    First each (group, salt) slice keeps its own top n, where the salt is a hash of
    ``salt_col``; the union of those candidates (at most n x salt_buckets per group)
    always contains the group's top n, which a second window then ranks.
    """
    if salt_col is not None:
        salt = F.pmod(F.xxhash64(F.col(salt_col)), F.lit(salt_buckets))
        local = Window.partitionBy(*groups, salt).orderBy(*order)
        df = df.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= n).drop("_local")
    final = Window.partitionBy(*groups).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= n)
