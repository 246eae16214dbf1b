"""Removal of passages that repeat within or across documents, keeping the first of each.

Lines are cut further at punctuation, since a copied passage rarely begins and ends with a
line. Pieces of a word or two, as in lists, are taken together with their neighbours. Each
unit is normalised and hashed, the hashes are grouped over all documents, and the earliest
occurrence of a unit keeps it. A document loses the others where enough of them follow each
other to make a passage; short phrases that recur by chance stay.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.shared import slices, stored, unused
from ledgerflow.operators.skew import join_groups

BREAK = re.compile(r"[.,;:!?]+\s+|\n+")
WORD = re.compile(r"\w+")


@dataclass(frozen=True)
class Units:
    """A text's pieces, and which of them each unit consists of."""

    edges: list[int]  # where the pieces start, in code points, and the end of the text
    before: list[int]  # words before each edge
    ranges: list[tuple[int, int]]  # first piece of each unit and the one after its last, in order
    digests: list[bytes]


def text_units(text: str, min_words: int, passage_words: int) -> Units:
    """Units such that any ``passage_words`` words of whole pieces are made up of some.

    A piece of ``min_words`` words is a unit. A shorter one says too little by itself, so the
    units that it belongs to also take in the pieces after it, or before it, up to half a
    passage: on one side of it, a passage has that many words.
    """
    folded = text.lower()
    if len(folded) != len(text):  # a few letters change their length
        folded = "".join(c if len(c.lower()) != 1 else c.lower() for c in text)
    edges, before, words = [0], [0], []
    for end in [*(m.end() for m in BREAK.finditer(folded)), len(folded)]:
        words += WORD.findall(folded, edges[-1], end)
        edges.append(end)
        before.append(len(words))
    half, ranges = max(min_words, (passage_words + 1) // 2), set()
    for at in range(len(edges) - 1):
        count = before[at + 1] - before[at]
        if count >= min_words:
            ranges.add((at, at + 1))
        elif count:
            if before[at] + half <= len(words):
                ranges.add((at, bisect_left(before, before[at] + half)))
            if before[at + 1] >= half:
                ranges.add((bisect_right(before, before[at + 1] - half) - 1, at + 1))
    found = sorted(ranges)
    digests = [xxhash.xxh3_128_digest(" ".join(words[before[a] : before[b]]).encode()) for a, b in found]
    return Units(edges, before, found, digests)


def passages(units: Units, repeats: set[int], min_words: int, gap_words: int) -> list[tuple[int, int]]:
    """Spans of repeated units with fewer than ``gap_words`` words between them, and ``min_words`` in them."""
    runs: list[list[int]] = []  # first piece, the one after the last, words in units
    for start, end in (units.ranges[at] for at in sorted(repeats)):
        if not runs or units.before[start] - units.before[runs[-1][1]] >= gap_words:
            runs.append([start, start, 0])
        run = runs[-1]
        if end > run[1]:
            run[2] += units.before[end] - units.before[max(start, run[1])]
            run[1] = end
    return [(units.edges[start], units.edges[end]) for start, end, words in runs if words >= min_words]


def drop_repeated_passages(
    docs: DataFrame, passage_words: int = 20, unit_words: int = 3, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Documents without repeated passages; ``removed`` has their spans in the original text.

    Occurrences rank by ``key``, then by position; a NULL key ranks last. A passage is a run
    of units that all occurred before, of ``passage_words`` words or more. Pieces of fewer
    than ``unit_words`` words count together with their neighbours; so few words between two
    repeated units go with them. Rows without a key are documents of their own; rows that repeat
    a key and text keep and lose the same. NULL texts stay NULL, and all rows stay. A column
    named ``removed`` is replaced.
    """
    last = (1 << 63) - 1
    whose_key, row_number, repeated_places = (unused(docs, name) for name in ("owner_key", "row_number", "repeats"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            owners, numbers, places, digests = [], [], [], []
            for owner, number, content in zip(*(column.to_pylist() for column in batch.columns)):
                found = text_units(content or "", unit_words, passage_words).digests
                owners += [owner] * len(found)
                numbers += [number] * len(found)
                places += range(len(found))
                digests += found
            halves = np.frombuffer(b"".join(digests), ">i8").astype(np.int64).reshape(-1, 2)
            whose = [pa.array(owners, pa.int64()), pa.array(numbers, pa.int64()), pa.array(places, pa.int32())]
            columns = [pa.array(halves[:, 0]), pa.array(halves[:, 1]), *whose]
            yield pa.RecordBatch.from_arrays(columns, ["high", "low", "owner", "number", "place"])

    own = [c for c in docs.columns if c != "removed"]
    owner = F.col(key).cast("long")
    # Only a stored number tells rows without a key apart each time they are read.
    keyless = stored(
        docs.where(owner.isNull()).select(*own, F.lit(last).alias(whose_key), (F.monotonically_increasing_id() + 1).alias(row_number)),
        "rows-without-key",
    )
    keyed = docs.where(owner.isNotNull()).select(*own, owner.alias(whose_key), F.lit(0).cast("long").alias(row_number))
    rows = keyed.unionByName(keyless)
    units = stored(
        rows.select(whose_key, row_number, text).mapInArrow(split, "high long, low long, owner long, number long, place int"),
        "passage-units",
    )
    occurrence = F.struct("owner", "number", "place")
    repeated = stored(
        units.groupBy("high", "low").agg(F.min(occurrence).alias("first"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").withColumnRenamed("low", "first_low"),
        "repeated-units",
    )
    later = (
        join_groups(units, repeated, "high", units.count())
        .where((F.col("low") == F.col("first_low")) & (occurrence != F.col("first")))
        .groupBy(F.col("owner").alias(whose_key), F.col("number").alias(row_number))
        .agg(F.collect_list(F.struct("place", "high")).alias(repeated_places))
    )

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, removed = [], []
            for content, repeats in zip(batch.column(text).to_pylist(), batch.column(repeated_places).to_pylist()):
                spans = []
                if content and repeats:
                    units = text_units(content, unit_words, passage_words)
                    high = [int.from_bytes(digest[:8], "big", signed=True) for digest in units.digests]
                    # Rows of one key may differ in text, so the unit must be the one meant.
                    here = {x["place"] for x in repeats if x["place"] < len(high) and high[x["place"]] == x["high"]}
                    spans = passages(units, here, passage_words, unit_words)
                if spans:
                    edges = [0, *(edge for span in spans for edge in span), len(content)]
                    content = "".join(content[a:b] for a, b in zip(edges[::2], edges[1::2]))
                texts.append(content)
                removed.append([{"start": a, "end": b} for a, b in spans])
            columns = [pa.array(texts, pa.string()) if c == text else batch.column(c) for c in own]
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([*columns, pa.array(removed, spans_type)], [*own, "removed"])

    span = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
    schema = T.StructType([*(docs.schema[c] for c in own), T.StructField("removed", T.ArrayType(span))])
    return rows.join(later, [whose_key, row_number], "left").mapInArrow(cut, schema)


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: the text that is left, its length, and the spans removed from the original."""
    kept = drop_repeated_passages(docs.select("doc_id", "text"))
    return kept.select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"), "removed")
