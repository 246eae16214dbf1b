"""Ledger tables stored as one Parquet dataset per table under a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerflow.schemas import RAW_SCHEMAS
from ledgerflow.session import work_dir


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` and project it onto the table's fixed columns.

    Projecting onto the declared columns (in export order) keeps downstream plans
    independent of extra columns and lets Catalyst prune what a job does not read.
    """
    df = spark.read.parquet(table_path(source_dir, name))
    schema = RAW_SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def counted_rows(df: DataFrame, counted: Observation) -> DataFrame:
    """The same rows; once they are written, ``counted.get["rows"]`` is their number."""
    return df.observe(counted, F.count(F.lit(1)).alias("rows"))


def write_parquet(
    df: DataFrame, path: str, mode: str = "overwrite", partitions: int | None = None, counted: Observation | None = None
) -> None:
    """Write a result as Parquet.

    By default the output is rebalanced by adaptive execution into reasonably sized
    files instead of a fixed partition count; pass ``partitions`` to force a count.
    ``counted`` counts the rows on their way to the files, see :func:`counted_rows`.
    """
    out = df.repartition(partitions) if partitions else df.hint("rebalance")
    out = counted_rows(out, counted) if counted else out
    out.write.mode(mode).parquet(path)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new work folder and read it back, so that later steps don't repeat its work."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
