"""Rows that a ``foreachBatch`` sink keeps for its later micro-batches."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.sources.folders import folder_names, write_whole


@dataclass(frozen=True)
class BatchTable:
    """A table with one folder for each micro-batch, written whole and once.

    After every ``merged`` micro-batches their rows are also written together, so a read
    opens few folders however long the stream has run. The merged ones can then be expired.
    """

    path: str
    schema: str
    merged: int = 100

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Store the rows of a micro-batch; a repetition of it changes nothing."""
        write_whole(rows, self.path, f"batch={batch_id}")
        if (batch_id + 1) % self.merged == 0:
            group = batch_id // self.merged
            own = self.read(rows.sparkSession, batch_id + 1).where(F.col("batch") >= group * self.merged)
            write_whole(own, self.path, f"merged={group}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows, with their ``batch``; with ``before``, those of earlier micro-batches only."""
        folders = {"batch": [], "merged": []}
        for name in folder_names(spark, self.path):
            kind, _, number = name.partition("=")
            folders.get(kind, []).append(number)
        batches, groups = sorted(map(int, folders["batch"])), sorted(map(int, folders["merged"]))
        if before is not None:
            batches = [b for b in batches if b < before]
            groups = [g for g in groups if (g + 1) * self.merged <= before]
        batches = [b for b in batches if b // self.merged not in set(groups)]
        schema, path = f"{self.schema}, batch bigint", self.path.rstrip("/")
        found = spark.createDataFrame([], schema)
        if groups:
            found = spark.read.schema(schema).parquet(*(f"{path}/merged={g}" for g in groups))
        if batches:
            loose = spark.read.schema(schema).option("basePath", path).parquet(*(f"{path}/batch={b}" for b in batches))
            found = found.unionByName(loose) if groups else loose
        return found
