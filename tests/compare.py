"""Row-multiset comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter


def _norm(value, places: int):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(round(value, places))
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, places)
    if isinstance(value, int):
        return value
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def normalize(rows, places: int = 6) -> Counter:
    return Counter(tuple(_norm(v, places) for v in row) for row in rows)


def assert_same_rows(spark_rows, duck_rows, places: int = 6, label: str = ""):
    left, right = normalize(spark_rows, places), normalize(duck_rows, places)
    if left != right:
        only_left = list((left - right).elements())[:5]
        only_right = list((right - left).elements())[:5]
        raise AssertionError(
            f"{label}: {sum(left.values())} spark rows vs {sum(right.values())} oracle rows\n"
            f"only in spark: {only_left}\nonly in oracle: {only_right}"
        )
