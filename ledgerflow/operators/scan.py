"""Running values over rows in order, spread evenly however many rows one key has.

Rows are sorted into ranges of (keys, order) and stored. Each range is worked through on its
own. Only a key that lies across a border needs what the ranges before it found: at most one
key for each range, so those values are broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.sources.tables import stored

RANGE = "range_number"


def in_ranges(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """``df`` with the number of each row's range; keys must not be NULL."""
    return stored(df.repartitionByRange(*keys, *order).withColumn(RANGE, F.spark_partition_id()), "ranges")


def _summary(kind: str, column: str, order: list[str]) -> Column:
    if kind == "last":
        return F.max_by(column, F.when(F.col(column).isNotNull(), F.struct(*order)))
    return {"sum": F.sum, "max": F.max}[kind](column)


def _joined(kind: str, before: Column, here: Column) -> Column:
    if kind == "last":
        return F.coalesce(here, before)
    if kind == "max":
        return F.when(before > here, before).otherwise(F.coalesce(here, before))
    return F.coalesce(before + here, before, here)


def running(
    rows: DataFrame, keys: list[str], order: list[str], values: dict[str, tuple[str, str]], inclusive: bool = True
) -> DataFrame:
    """Adds a running value for each entry of ``values``: its name, then its kind and column.

    ``sum``, ``max`` and ``last`` (the last value that is not NULL) cover the rows of the same
    keys up to and including the row, or before it if not ``inclusive``; they are NULL where
    there is none. ``rows`` come from :func:`in_ranges` with the same keys and order, and may
    have gained columns since. ``order`` must tell all rows of a key apart, except that rows
    with equal places may stand in either order where that makes no difference.
    """
    inside = Window.partitionBy(RANGE, *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    last = lambda column: F.last(column, ignorenulls=True)
    inner = {name: {"sum": F.sum, "max": F.max, "last": last}[kind](column).over(inside) for name, (kind, column) in values.items()}
    key = F.struct(*keys)
    edges = rows.groupBy(RANGE).agg(F.min(key).alias("first"), F.max(key).alias("last"))
    split = edges.select("first").join(edges.select(F.col("last").alias("first")), "first", "left_semi").distinct()
    # Besides keys across a border this holds keys that fill a range of their own: still one for each range at most.
    held = rows.join(F.broadcast(split.select("first.*")), keys, "left_semi").groupBy(RANGE, *keys).agg(
        *[_summary(kind, column, order).alias(name) for name, (kind, column) in values.items()]
    )
    earlier = Window.partitionBy(*keys).orderBy(RANGE).rowsBetween(Window.unboundedPreceding, -1)
    merged = {"sum": F.sum, "max": F.max, "last": last}
    before = held.select(RANGE, *keys, *[merged[kind](name).over(earlier).alias(f"before_{name}") for name, (kind, _) in values.items()])
    joined = rows.withColumns(inner).join(F.broadcast(before), [RANGE, *keys], "left")
    found = [_joined(kind, F.col(f"before_{name}"), F.col(name)).alias(name) for name, (kind, _) in values.items()]
    return joined.select(*rows.columns, *found)
