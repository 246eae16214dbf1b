"""Removal of lines that many documents share, such as menus, notices and licence text.

Only digests of lines are compared. Those of common lines are dealt to shards, and each
shard lays its own out by a minimal perfect hash: arrays of fingerprints, of counts and of
the document that keeps the line. Documents send their line digests to probe the arrays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.perfect_hash import PerfectHash
from ledgerflow.llm.shared import slices, stored, unused

BLANK = b" \t\n\x0b\x0c\r"

#: Common lines of one shard; its arrays take about 30 bytes for each.
SHARD_LINES = 50_000

#: A shard's arrays go to one more task for so many probes, which spreads a line's many holders.
TASK_PROBES = 500_000

INDEX_SCHEMA = "shard long, levels array<binary>, sizes array<long>, prints binary, counts binary, keepers binary"


def line_digests(text: str, min_chars: int) -> list[bytes | None]:
    """A digest of each line that is long enough to count, without case or outer blanks."""
    found: list[bytes | None] = []
    for line in text.encode().lower().split(b"\n"):  # bytes: lower() changes A-Z only
        line = line.strip(BLANK)
        long = len(line) >= min_chars and (len(line) >= 4 * min_chars or len(line.decode()) >= min_chars)
        found.append(xxhash.xxh3_128_digest(line) if long else None)
    return found


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)


def _build_shard(lines: pd.DataFrame) -> pd.DataFrame:
    high, low = lines["high"].to_numpy().view(np.uint64), lines["low"].to_numpy().view(np.uint64)
    index = PerfectHash.build(high, low)
    order = np.argsort(index.find(high, low))
    levels, sizes = index.pack()
    column = lambda name: lines[name].to_numpy(np.int64)[order].tobytes()
    row = [lines["shard"].iloc[0], levels, sizes, column("low"), column("holders"), column("keeper")]
    return pd.DataFrame([row], columns=["shard", "levels", "sizes", "prints", "counts", "keepers"])


def drop_common_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents without their common lines, with ``n_lines`` (before) and ``n_dropped`` added.

    A line counts without outer blanks and with A-Z in lower case. If it has at least
    ``min_chars`` characters and at least ``min_docs`` documents hold it, it stays only in
    the one with the largest ``key``. NULL and empty texts are one empty line; a NULL text
    stays NULL. Rows with the same key are separate documents, which keep or lose a line
    alike; a NULL key is the smallest. Columns named like the two added ones are replaced.
    """
    spark = docs.sparkSession
    smallest = -(1 << 63)
    whose, gone_lines = unused(docs, "owner"), unused(docs, "dropped_lines")

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, found = [], []
            for owner, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                own = {x for x in line_digests(content or "", min_chars) if x}
                owners += [owner] * len(own)
                found += own
            halves = _halves(found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(halves[:, 0]), pa.array(halves[:, 1])], ["owner", "high", "low"]
            )

    owner = F.coalesce(F.col(key).cast("long"), F.lit(smallest))
    lines = stored(
        docs.select(owner, F.col(text)).mapInArrow(digests, "owner long, high long, low long"), "line-digests"
    )
    common = stored(
        lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("holders"), F.max("owner").alias("keeper"))
        .where(F.col("holders") >= min_docs),
        "common-lines",
    )
    shards = common.count() // SHARD_LINES + 1
    shard = F.pmod(F.xxhash64("high"), F.lit(shards)).alias("shard")
    index = common.select("*", shard).groupBy("shard").applyInPandas(_build_shard, INDEX_SCHEMA)

    copies = lines.count() // (shards * TASK_PROBES) + 1
    copy = F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    spread = F.pmod(F.xxhash64("owner", "low"), F.lit(copies)).cast("int")
    probes = index.select("*", copy.alias("copy")).unionByName(
        lines.select("*", shard, spread.alias("copy")), allowMissingColumns=True
    )

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come by shard, its arrays first: only one shard's arrays are held at a time."""
        current = packed = arrays = None
        for batch in batches:
            of, is_index = batch.column("shard").to_numpy(), batch.column("prints").is_valid().to_numpy(False)
            starts = np.flatnonzero((np.diff(of, prepend=-1) != 0) | is_index)
            for start, stop in zip(starts.tolist(), [*starts[1:].tolist(), len(of)]):
                if is_index[start]:
                    row = batch.slice(start, 1).to_pylist()[0]
                    current = of[start]
                    arrays = tuple(np.frombuffer(row[n], np.int64) for n in ("prints", "counts", "keepers"))
                    packed = PerfectHash.unpack(row["levels"], row["sizes"])
                    start += 1
                if start == stop or of[start] != current:
                    continue  # no probes, or a shard without common lines
                part = batch.slice(start, stop - start)
                high, low, owners = (part.column(n).to_numpy() for n in ("high", "low", "owner"))
                prints, counts, keepers = arrays
                at = packed.find(high.view(np.uint64), low.view(np.uint64))
                drop = (at >= 0) & (prints[at] == low) & (counts[at] >= min_docs) & (keepers[at] != owners)
                yield pa.RecordBatch.from_arrays([pa.array(x[drop]) for x in (owners, high, low)], ["owner", "high", "low"])

    dropped = (
        probes.repartition("shard", "copy").sortWithinPartitions("shard", "copy", F.col("prints").isNull())
        .mapInArrow(probe, "owner long, high long, low long")
        .groupBy(F.col("owner").alias(whose)).agg(F.collect_set(F.struct("high", "low")).alias(gone_lines))
    )

    own = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, before, gone = [], [], []
            for content, drops in zip(batch.column(text).to_pylist(), batch.column(gone_lines).to_pylist()):
                drop = {x["high"].to_bytes(8, "big", signed=True) + x["low"].to_bytes(8, "big", signed=True) for x in drops or ()}
                held = (content or "").split("\n")
                stay = [a for a, b in zip(held, line_digests(content or "", min_chars)) if b not in drop] if drop else held
                texts.append(content if len(stay) == len(held) else "\n".join(stay))
                before.append(len(held))
                gone.append(len(held) - len(stay))
            columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in own]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(before), pa.array(gone)], [*own, "n_lines", "n_dropped"])

    schema = T.StructType([*(docs.schema[c] for c in own), *(T.StructField(c, T.LongType()) for c in ("n_lines", "n_dropped"))])
    return docs.select(*own, owner.alias(whose)).join(dropped, whose, "left").mapInArrow(rebuild, schema)


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: its lines, how many were dropped, and the digest of the text that is left."""
    kept = drop_common_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
