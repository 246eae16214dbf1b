"""Ranked lexical search: the best documents for each of a set of texts.

Every document gets a Bloom signature of its terms. The signatures of a group of documents
are stored turned over, as one bitmap of documents per signature bit, so a few bitmaps tell
which documents may hold a term. Summed with the terms' weights, they bound every score from
above. Only documents whose bound reaches the best scores found are read again and scored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.llm.shared import stored, text_slices

#: Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z lose their case.
PLAIN = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

#: A signature also tells whether a term occurs at least this often, which tightens the bound.
OFTEN = (1, 2, 3, 5, 9)

#: Bits of a signature for each term in it, and bitmaps that must agree on a term.
BITS, PROBES = 8, 3

#: Documents of one group, and bits of all its signatures, at most (unless one document needs more).
GROUP, GROUP_BITS = 1024, 1 << 23

#: Characters of queries that are worked on in one pass over the signatures.
QUERY_CHARS = 4 << 20

INDEX_SCHEMA = (
    "documents long, words long, width long, doc_ids array<long>, text_hashes array<long>, lengths array<long>, "
    "slices binary, term string, holders long"
)


def terms(text: str | None) -> list[bytes]:
    """All terms of a text in order."""
    return (text or "").encode().translate(PLAIN).split()


def term_counts(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct terms of some texts, and the text, term and number of each one's occurrences."""
    texts = pc.fill_null(texts, "")
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    held = texts.buffers()[2] or pa.py_buffer(b"")
    data = held.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(PLAIN)
    plain = pa.StringArray.from_buffers(len(texts), pa.py_buffer(offsets - offsets[0]), pa.py_buffer(data))
    split = pc.ascii_split_whitespace(plain)
    words, owner = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    filled = pc.greater(pc.binary_length(words), 0)
    coded = words.filter(filled).dictionary_encode()
    found, counts = np.unique(
        owner[filled.to_numpy(zero_copy_only=False)] * max(1, len(coded.dictionary)) + coded.indices.to_numpy(), return_counts=True
    )
    return coded.dictionary, *np.divmod(found, max(1, len(coded.dictionary))), counts


def places(hashes: np.ndarray, level: int, probe: int, width: int) -> np.ndarray:
    """Signature bits of terms; ``width`` is a power of two."""
    factor = np.uint64((0x9E3779B97F4A7C15 * (2 * (PROBES * level + probe) + 1)) % (1 << 64))
    return ((hashes * factor) >> np.uint64(24)).astype(np.int64) & (width - 1)


def _hashes(values: list[bytes] | list[str]) -> np.ndarray:
    return np.array([xxhash.xxh3_64_intdigest(v) for v in values], np.uint64)


@dataclass
class SearchIndex:
    """Signatures of all documents and how many of them hold each term."""

    docs: DataFrame
    table: DataFrame
    documents: int
    words: int


def index_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> SearchIndex:
    """An index of whole texts for any later queries. NULL texts have no terms."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text", 2048):
            dictionary, owner, term, counts = term_counts(batch.column("text"))
            lengths = np.bincount(owner, counts, batch.num_rows).astype(np.int64)
            entries = sum(np.bincount(owner[counts >= often], minlength=batch.num_rows) for often in OFTEN)
            hashes, order, start = _hashes(dictionary.to_pylist()), np.argsort(-entries, kind="stable"), 0
            rows = []
            while start < batch.num_rows and entries[order[start]]:
                width = 1 << int(BITS * entries[order[start]]).bit_length()
                group = order[start : start + max(1, min(GROUP, GROUP_BITS // width))]
                group = group[entries[group] > 0]
                start += len(group)
                column = np.full(batch.num_rows, -1)
                column[group] = np.arange(len(group))
                bits = np.zeros((width, len(group)), bool)
                for level, often in enumerate(OFTEN):
                    here = (column[owner] >= 0) & (counts >= often)
                    for probe in range(PROBES):
                        bits[places(hashes[term[here]], level, probe, width), column[owner[here]]] = True
                ids, marks = (batch.column(c).take(pa.array(group)).to_pylist() for c in ("doc_id", "text_hash"))
                packed = np.packbits(bits, axis=1).tobytes()
                rows.append((len(group), int(lengths[group].sum()), width, ids, marks, lengths[group].tolist(), packed, None, None))
            holders = np.bincount(term, minlength=len(dictionary))
            rows += [(None,) * 7 + pair for pair in zip(dictionary.to_pylist(), holders.tolist())]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    longs = pa.list_(pa.int64())
    kinds = [pa.int64()] * 3 + [longs] * 3 + [pa.binary(), pa.string(), pa.int64()]
    schema = pa.schema([(part.split()[0], kind) for part, kind in zip(INDEX_SCHEMA.split(", "), kinds)])
    own = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    table = stored(own.mapInArrow(sign, INDEX_SCHEMA), "signatures")
    totals = table.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    return SearchIndex(own, table, *totals)


@dataclass
class Queries:
    """Texts to search for, with their terms' weights, and how well a document must score for each."""

    ids: list
    weights: list[dict[bytes, int]]
    documents: int
    words: int

    def penalty(self, length: int) -> int:
        """How much a document's length counts against it: 100 at the mean length."""
        return 10 + 90 * length * self.documents // self.words

    def score(self, query: int, counts: Counter, length: int) -> int:
        rest = 8 * self.penalty(length)
        held = ((w, counts[t]) for t, w in self.weights[query].items() if t in counts)
        return sum(w * (1_000_000_000 * n // (1000 * n + rest)) for w, n in held)


class Bounds:
    """Upper bounds of the scores of some queries, from signatures alone."""

    def __init__(self, queries: Queries):
        self.queries = queries
        known = {t: i for i, t in enumerate(dict.fromkeys(t for w in queries.weights for t in w))}
        self.hashes = _hashes(list(known))
        self.rows = [np.array([known[t] for t in w], np.int64) for w in queries.weights]
        self.weights = [np.array(list(w.values()), np.float32) for w in queries.weights]

    def of_group(self, width: int, lengths: np.ndarray, slices: bytes) -> np.ndarray:
        """A bound for each query and document of one group."""
        bitmaps = np.frombuffer(slices, np.uint8).reshape(width, -1)
        most, before, held = np.zeros((len(self.rows), len(lengths))), 0.0, np.uint8(255)
        penalty = 9 + np.floor(90 * lengths * (self.queries.documents / self.queries.words))
        for level in range(len(OFTEN)):
            for probe in range(PROBES):
                held = held & bitmaps[places(self.hashes, level, probe, width)]
            maybe = np.unpackbits(held, axis=1, count=len(lengths)).astype(np.float32)
            often = lengths if level + 1 == len(OFTEN) else np.minimum(OFTEN[level + 1] - 1, lengths)
            gain = 1e9 * often / (1000 * often + 8 * penalty)
            for at, (rows, weights) in enumerate(zip(self.rows, self.weights)):
                most[at] += (weights @ maybe[rows]) * (gain - before)
            before = gain
        return most * 1.0001 + (most > 0)  # sums of single precision are that close


def _query_blocks(queries: DataFrame, key: str, text: str) -> Iterator[list[tuple]]:
    """The queries in blocks of about ``QUERY_CHARS`` characters."""
    blocks = (queries.agg(F.sum(F.char_length(text))).first()[0] or 0) // QUERY_CHARS + 1
    for block in range(blocks):
        yield [tuple(row) for row in queries.where(F.pmod(F.xxhash64(key, text), F.lit(blocks)) == block).select(key, text).collect()]


def _weighted(index: SearchIndex, block: list[tuple]) -> Queries:
    """A term weighs the more, the fewer documents hold it."""
    wanted = [set(terms(text)) for _, text in block]
    spark = index.table.sparkSession
    names = spark.createDataFrame([(t.decode(),) for t in set().union(*wanted)], "term string")
    held = index.table.where("term is not null").join(F.broadcast(names), "term").groupBy("term").agg(F.sum("holders"))
    weight = {t.encode(): math.floor(1000 * math.log((2 * index.documents + 2) / (2 * n + 1))) for t, n in held.collect()}
    return Queries([i for i, _ in block], [{t: weight[t] for t in w if t in weight} for w in wanted], index.documents, index.words)


def _exact(index: SearchIndex, queries: Queries, pairs: DataFrame) -> DataFrame:
    """The true scores above 0 of ``(query, doc_id, text_hash)``, read from the texts."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            rows = []
            for doc, text, wanted in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "queries"))):
                counts = Counter(terms(text))
                length = counts.total()
                rows += [(q, doc, s) for q in wanted if (s := queries.score(q, counts, length)) > 0]
            columns = [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * 3)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "doc_id", "score"])

    wanted = stored(
        pairs.groupBy(F.col("doc_id").alias("wanted_id"), F.col("text_hash").alias("wanted_hash"))
        .agg(F.collect_set("query").alias("queries")),
        "search-candidates",
    )
    docs = index.docs
    same = (docs["text_hash"] == wanted["wanted_hash"]) & docs["doc_id"].eqNullSafe(wanted["wanted_id"])
    found = docs.join(wanted, same).select("doc_id", "text", "queries")
    return stored(found.mapInArrow(score, "query long, doc_id long, score long"), "scores")


def _search_block(index: SearchIndex, queries: Queries, top: int) -> DataFrame:
    signatures = index.table.where("slices is not null").select("width", "doc_ids", "text_hashes", "lengths", "slices")

    def groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list, list]]:
        bounds = Bounds(queries)
        for batch in batches:
            for at in range(batch.num_rows):  # one row at a time: its bitmaps may be large
                row = batch.slice(at, 1).to_pylist()[0]
                yield bounds.of_group(row["width"], np.array(row["lengths"]), row["slices"]), row["doc_ids"], row["text_hashes"]

    def rows(query, doc_ids, hashes, bounds) -> pa.RecordBatch:
        kinds = {"query": pa.int64(), "doc_id": pa.int64(), "text_hash": pa.int64(), "bound": pa.float64()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((query, doc_ids, hashes, bounds), kinds.values())], list(kinds))

    def promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The ``top`` highest bounds of each query in this task."""
        best = [[] for _ in queries.ids]
        for bounds, ids, hashes in groups(batches):
            for query, row in enumerate(bounds):
                highest = np.argpartition(-row, top - 1)[:top] if len(row) > top else range(len(row))
                new = [(row[i], ids[i], hashes[i]) for i in highest if row[i] > 0]
                best[query] = sorted(best[query] + new, key=lambda x: -x[0])[:top]
        flat = [(query, i, h, bound) for query, found in enumerate(best) for bound, i, h in found]
        if flat:
            yield rows(*zip(*flat))

    schema = "query long, doc_id long, text_hash long, bound double"
    order = Window.partitionBy("query").orderBy(F.desc("bound"))
    first = signatures.mapInArrow(promising, schema).withColumn("place", F.row_number().over(order)).where(F.col("place") <= top)
    order = Window.partitionBy("query").orderBy(F.desc("score"))
    scored = _exact(index, queries, first).withColumn("place", F.row_number().over(order)).where(F.col("place") == top)
    enough = dict(scored.select("query", "score").collect())
    least = np.array([enough.get(query, 0) for query in range(len(queries.ids))])[:, None]

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Every document that may still reach the scores found."""
        for bounds, ids, hashes in groups(batches):
            query, at = np.nonzero((bounds >= least) & (bounds > 0))
            yield rows(query, [ids[i] for i in at], [hashes[i] for i in at], bounds[query, at])

    scores = _exact(index, queries, signatures.mapInArrow(possible, schema))
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    kind = index.table.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(F.broadcast(kind), "query").select("item_id", "rank", "doc_id", "score")


def search(index: SearchIndex, queries: DataFrame, top: int = 10, key: str = "item_id", text: str = "text") -> DataFrame:
    """``(item_id, rank, doc_id, score)`` of the ``top`` best documents for each query.

    A score sums, over the distinct terms that query and document share, the term's weight
    times a share that grows with its occurrences and shrinks with the document's length.
    Documents that score 0 are left out; equal scores rank by id, a NULL id last. Queries
    without text find nothing; repeated queries and repeated documents count each for itself.
    """
    found = index.table.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    if not index.documents:
        return found
    for block in _query_blocks(queries, key, text):
        if block:
            found = found.unionByName(_search_block(index, _weighted(index, block), top))
    return found
