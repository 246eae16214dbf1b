"""Near-duplicate documents by SimHash: texts link when few bits of their fingerprints differ.

Linked fingerprints are found by a self-join of a binary trie. Pairs of nodes descend it
together, starting with every node paired with itself; a pair counts the bits in which its
paths differ and is dropped once they exceed the limit. To spread the work, the 64 bits are
cut into blocks. With more blocks than the bits that may differ, some blocks of a linked
pair are equal, so for each choice of blocks those bits go first, and only the fingerprints
that agree in them form a trie.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import slices, stored, unused
from ledgerflow.operators.components import connected_components
from ledgerflow.operators.skew import join_groups

BITS = 64

#: Node pairs that a task holds at once.
FRONTIER = 1 << 18

#: Fingerprints after which a task works through the complete tries it has read.
TRIE_BATCH = 1 << 18

#: Shingles whose bits are counted at once.
COUNTED = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """A bit is 1 if more than half of the text's shingle hashes have it; no words give 0.

    Words lie between blanks, A-Z counts as a-z, and shingles of words joined by single
    spaces are hashed by XXH64 with seed 42, repeats included.
    """
    words = text.encode().lower().split()  # bytes: only A-Z and only the six ASCII blanks
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))[: max(1, len(words) - shingle_words + 1)].tolist()
    ends = ends[min(shingle_words, len(words)) - 1 :].tolist()
    counts, digest = np.zeros(BITS, np.int64), xxhash.xxh64_digest
    for at in range(0, len(starts), COUNTED):
        block = b"".join([digest(line[a:b], 42) for a, b in zip(starts[at : at + COUNTED], ends[at : at + COUNTED])])
        counts += np.unpackbits(np.frombuffer(block, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * counts > len(starts)).tobytes(), "big")


def block_orders(fingerprints: int, max_bits: int) -> list[tuple[list[tuple[int, int]], int]]:
    """Ways to reorder the bits: (start, width) of each block in turn, and the bits that lead.

    Of ``max_bits + k`` blocks a linked pair has ``k`` equal ones, so every choice of ``k``
    leads once. More blocks give longer leads; ``k`` grows until tries stay small.
    """
    need = math.log2(max(2, fingerprints)) - 6
    for k in range(1, BITS - max_bits + 1):
        count = max_bits + k
        edges = [BITS * i // count for i in range(count + 1)]
        blocks = [(a, b - a) for a, b in itertools.pairwise(edges)]
        if k * (BITS // count) >= need or k == 4:
            break
    orders = []
    for lead in itertools.combinations(blocks, k):
        orders.append(([*lead, *(b for b in blocks if b not in lead)], sum(width for _, width in lead)))
    return orders


def reorder(values: np.ndarray, order: list[tuple[int, int]]) -> np.ndarray:
    """The same bits with the blocks, counted from the top, in another order."""
    out = np.zeros_like(values)
    for start, width in order:
        block = values >> np.uint64(BITS - start - width) & np.uint64((1 << width) - 1)
        out = out << np.uint64(width) | block if width < BITS else block
    return out


def trie_links(values: np.ndarray, lead: int, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of sorted, distinct ``values`` that share ``lead`` bits and differ in few others.

    A trie node is a range of ``values`` with a common prefix; a column of ``pairs`` is the
    ranges of two nodes of one level and the number of bits in which their prefixes differ.
    """
    top = values >> np.uint64(BITS - lead) if lead else np.zeros(len(values), np.uint64)
    starts = np.flatnonzero(np.concatenate(([True], top[1:] != top[:-1])))
    stops = np.concatenate((starts[1:], [len(values)]))
    todo = [(lead, np.stack((starts, stops, starts, stops, np.zeros_like(starts)))[:, stops - starts > 1])]
    while todo:
        depth, pairs = todo.pop()
        if pairs.shape[1] > FRONTIER:
            todo += [(depth, part) for part in np.array_split(pairs, 2, axis=1)]
            continue
        a, a_end, b, b_end, errors = pairs
        leaves = (a_end - a == 1) & (b_end - b == 1)
        if leaves.any():
            one, other = a[leaves], b[leaves]
            near = np.bitwise_count(values[one] ^ values[other]) <= max_bits
            yield one[near], other[near]
            a, a_end, b, b_end, errors = pairs[:, ~leaves]
        if not len(a):
            continue
        bit = np.uint64(BITS - 1 - depth)
        half = lambda node: np.searchsorted(values, (values[node] >> bit | np.uint64(1)) << bit)
        a_mid, b_mid = np.clip(half(a), a, a_end), np.clip(half(b), b, b_end)
        children = np.concatenate(
            (
                np.stack((a, a_mid, b, b_mid, errors)),
                np.stack((a_mid, a_end, b_mid, b_end, errors)),
                np.stack((a, a_mid, b_mid, b_end, errors + 1)),
                np.stack((a_mid, a_end, b, b_mid, errors + 1))[:, a != b],  # a node with itself: one way is enough
            ),
            axis=1,
        )
        a, a_end, b, b_end, errors = children
        lasting = (a < a_end) & (b < b_end) & (errors <= max_bits) & ((a != b) | (a_end - a > 1))
        if lasting.any():
            todo.append((depth + 1, children[:, lasting]))


def spanning_links(values: np.ndarray, lead: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Of all links, enough to connect what they connect: each value with the first of its group."""
    root = np.arange(len(values))
    for one, other in trie_links(values, lead, max_bits):
        while True:
            a, b = root[one], root[other]
            apart = a != b
            if not apart.any():
                break
            one, other, a, b = one[apart], other[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    linked = np.flatnonzero(root != np.arange(len(values)))
    return linked, root[linked]


def link_fingerprints(prints: DataFrame, count: int, max_bits: int) -> DataFrame:
    """``(src, dst)`` links that connect all distinct ``fingerprint`` values within ``max_bits``."""
    orders = block_orders(count, max_bits)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for way, (order, lead) in enumerate(orders):
                moved = reorder(values, order)
                columns = [np.full(len(values), way), (moved >> np.uint64(BITS - lead)).view(np.int64), moved.view(np.int64), values.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["way", "lead", "moved", "fingerprint"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = []

        def links(rows: np.ndarray) -> Iterator[pa.RecordBatch]:
            for way in np.unique(rows[0]):
                _, _, moved, values = rows[:, rows[0] == way]
                moved = moved.view(np.uint64)
                order = np.argsort(moved)
                one, other = spanning_links(moved[order], orders[way][1], max_bits)
                values = values[order]
                yield pa.RecordBatch.from_arrays([pa.array(values[one]), pa.array(values[other])], ["src", "dst"])

        full = TRIE_BATCH
        for batch in batches:
            kept.append(np.stack([x.to_numpy() for x in batch.columns]))
            if sum(x.shape[1] for x in kept) >= full:
                rows = np.concatenate(kept, axis=1)
                last = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
                done = last[-1] + 1 if len(last) else 0  # the last trie may go on in the next batch
                if done:
                    yield from links(rows[:, :done])
                kept = [rows[:, done:]]
                full = max(TRIE_BATCH, 2 * kept[0].shape[1])
        if kept:
            yield from links(np.concatenate(kept, axis=1))

    dealt = prints.select("fingerprint").mapInArrow(deal, "way long, lead long, moved long, fingerprint long")
    return (
        dealt.repartition("way", "lead").sortWithinPartitions("way", "lead").mapInArrow(join, "src long, dst long")
    )


def near_copies(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per document: its ``fingerprint`` (a long) and ``component_id``, the smallest key it links to.

    Links are followed through other documents; ``component`` is the same for all that are
    connected, and ``text_hash`` tells rows of one key apart. A NULL or empty text, or one of
    blanks, has fingerprint 0 and links like any other. A NULL key never names a component
    unless all its keys are NULL. Columns other than the two named are ignored.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            prints = [simhash(x or "", shingle_words) for x in batch.column(1).to_pylist()]
            signed = pa.array(np.array(prints, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), signed], ["doc_id", "text_hash", "fingerprint"])

    signed = stored(
        docs.select(F.col(key).cast("long"), text, F.xxhash64(text))
        .mapInArrow(sign, "doc_id long, text_hash long, fingerprint long"),
        "simhash",
    )
    prints = stored(
        signed.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("group_size")),
        "fingerprints",
    )
    count = prints.count()
    parts = connected_components(link_fingerprints(prints, count, max_bits)).withColumnRenamed("vertex", "fingerprint")
    grouped = prints.join(parts, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    firsts = grouped.groupBy("component").agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members"))
    named = stored(
        join_groups(grouped, firsts, "component", count, "members")
        .select("fingerprint", "group_size", "component", "component_id"),
        "components",
    )
    return join_groups(signed, named, "fingerprint", signed.count()).drop("group_size")


def drop_near_copies(docs: DataFrame, key: str = "doc_id", text: str = "text", **limits: int) -> DataFrame:
    """The documents without near copies: of each group one row stays, that of the smallest key.

    A NULL key stays only where its group has no other. All columns stay as they are.
    """
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")
    kept = near_copies(docs, key=key, text=text, **limits).groupBy("component").agg(F.min(rank).alias("kept"))
    kept = kept.select(F.col("kept.doc_id").alias("kept_key"), F.col("kept.text_hash").alias("kept_hash"))
    own_hash = unused(docs, "text_hash")
    hashed = docs.withColumn(own_hash, F.xxhash64(text))
    same = (hashed[own_hash] == kept["kept_hash"]) & hashed[key].eqNullSafe(kept["kept_key"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([key, own_hash]).drop(own_hash)


def near_copy_report(docs: DataFrame) -> DataFrame:
    """Per document: its fingerprint in hexadecimal and the smallest document of its group."""
    return near_copies(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )
