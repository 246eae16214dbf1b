"""Steps that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.session import work_dir


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until ``df`` has no column of that name in any case."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared checkpoint folder and read it back.

    Later passes read the files instead of repeating the work, and a lost executor costs
    only the tasks it was running.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def slices(batches: Iterator[pa.RecordBatch], rows: int = 512) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the Python objects alive at once."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def text_slices(
    batches: Iterator[pa.RecordBatch], column: str, rows: int = 512, most_bytes: int = 16 << 20
) -> Iterator[pa.RecordBatch]:
    """Like :func:`slices`, but a batch also ends about where its texts reach ``most_bytes``."""
    for batch in slices(batches, rows):
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy().astype(np.int64))
        edges = [0, *(np.flatnonzero(np.diff(total // most_bytes)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(edges, edges[1:]):
            yield batch.slice(start, stop - start)


def numbered(table: DataFrame, group: str, name: str) -> DataFrame:
    """Number the rows of each ``group`` from 0 without gaps, in the new column ``name``.

    ``table`` must be stored and have the column ``row_at`` from
    ``monotonically_increasing_id``, whose upper bits are the partition that wrote the row.
    Rows are numbered within (group, partition), and a running sum of the counts gives each
    partition its first number, so no task ever holds a whole group.
    """
    rows = table.withColumn("_part", F.shiftrightunsigned("row_at", 33))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        rows.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n"))
        .select(group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy("row_at"))
    return (
        rows.withColumn("_within", within)
        .join(starts, [group, "_part"])
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_part", "_within", "_start", "row_at")
    )
