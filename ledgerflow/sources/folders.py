"""Folders that appear all at once, so that readers never see half a write or the same one twice."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def _path(spark: SparkSession, path: str):
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark._jsc.hadoopConfiguration())


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    folder, files = _path(spark, path)
    found = files.listStatus(folder) if files.exists(folder) else []
    return [status.getPath().getName() for status in found if status.isDirectory()]


def write_whole(df: DataFrame, folder: str, name: str) -> bool:
    """Write ``df`` as Parquet to ``folder/name``, unless that exists; tells whether it was written.

    The files are written aside, under a name that readers skip, and moved in one step. A run
    that dies before the move leaves nothing to read, and one that dies after it is done: its
    repetition finds the folder and changes nothing. Moves are one step on file systems such
    as HDFS; an object store needs a committer that makes them so.
    """
    spark, folder = df.sparkSession, folder.rstrip("/")
    target, files = _path(spark, f"{folder}/{name}")
    if files.exists(target):
        return False
    aside = f"{folder}/_unfinished/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(aside)
    if not files.rename(_path(spark, aside)[0], target):
        raise OSError(f"{aside} could not be moved to {target}")
    return True
