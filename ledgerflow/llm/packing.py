"""Packing of tokenised documents into training sequences of a fixed length.

Documents longer than a sequence are cut into full sequences and a rest. The histogram of
piece lengths alone decides the packing: lengths are placed longest first, each into the
emptiest pattern with room, for as many sequences at a time as the counts allow. A piece
then finds its place by its rank among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.shared import numbered, slices, stored

#: Contractions, letters, numbers and other signs, each with one space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: The faster library gives up on runs of about a million blanks; the other one has no limit.
LONG_BLANK = re.compile(r"\s{100000}")

#: Ranks of a length lie below this.
RANKS = 1 << 44


def token_ranks(model) -> dict[bytes, int]:
    """The id of each token's bytes, for a byte-level vocabulary whose ids follow its merges."""
    from tokenizers import pre_tokenizers

    signs = sorted(pre_tokenizers.ByteLevel.alphabet())  # printable bytes stand for themselves
    plain = {c: ord(c) for c in signs if ord(c) < 256}
    other = dict(zip(signs[len(plain) :], sorted(set(range(256)) - set(plain.values()))))
    byte_of, special = plain | other, {t.content for t in model.get_added_tokens_decoder().values()}
    return {bytes(map(byte_of.get, t)): i for t, i in model.get_vocab(False).items() if t not in special}


class TokenIds:
    """Token ids of whole texts; the names of special tokens in a text are ordinary text."""

    def __init__(self, vocabulary: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(vocabulary)
        self.model.encode_special_tokens = True
        self.fast = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=token_ranks(self.model), special_tokens={})

    def packed(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        if LONG_BLANK.search(text):
            return np.array(self.model.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return self.fast.encode_to_numpy(text, disallowed_special=()).astype("<u4").tobytes()


_TOKENS: dict[int, TokenIds] = {}


def token_ids(vocabulary: str) -> TokenIds:
    """This process's tokeniser for a vocabulary; built once and kept for later tasks."""
    key = xxhash.xxh3_64_intdigest(vocabulary)
    if key not in _TOKENS:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task on every core
        _TOKENS.clear()
        _TOKENS[key] = TokenIds(vocabulary)
    return _TOKENS[key]


def pack_histogram(counts: dict[int, int], room: int) -> list[tuple[tuple[int, ...], int]]:
    """(lengths, number of sequences) of each packing pattern; every piece gets one place."""
    open_patterns: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            space = max((s for s, patterns in open_patterns.items() if patterns), default=0)
            if space < length:
                space, lengths, sequences = room, (), left
            else:
                lengths, sequences = open_patterns[space].pop()
            used = min(left, sequences)
            if sequences > used:
                open_patterns[space].append((lengths, sequences - used))
            open_patterns[space - length].append(((*lengths, length), used))
            left -= used
    return [item for patterns in open_patterns.values() for item in patterns]


def places(patterns: list[tuple[tuple[int, ...], int]]) -> np.ndarray:
    """Rows (length * RANKS + first rank, first sequence, offset), sorted, of runs of equal pieces."""
    rows, ranks, sequence = [], defaultdict(int), 0
    for lengths, count in patterns:
        offset = 0
        for length in lengths:
            rows.append((length * RANKS + ranks[length], sequence, offset))
            ranks[length] += count
            offset += length
        sequence += count
    return np.array(sorted(rows), np.int64).reshape(-1, 3)


def pack_documents(
    docs: DataFrame, vocabulary: str, room: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per piece of a document: its place in its document's ids and in a training sequence.

    ``vocabulary`` is a tokeniser file in JSON, read by the driver. A document's ids are its
    text's, without special tokens, then ``end_id``; a NULL or empty text has that id alone.
    ``start`` and ``length`` say which ids a piece has, ``sequence_id`` and ``offset`` where
    they go, and ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers.
    Rows that repeat a key are packed each for itself. Other columns are ignored.
    """
    with open(vocabulary, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = token_ids(shared.value)
        for batch in slices(batches):
            rows = []
            for owner, content in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = tokens.packed(content or "") + end
                total = len(ids) // 4
                for start in range(0, total, room):
                    piece = ids[4 * start : 4 * (start + room)]
                    rows.append((owner, start, len(piece) // 4, zlib.crc32(piece), total))
            columns = [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else [[]] * 5)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    pieces = stored(
        docs.select(F.col(key).cast("long"), text)
        .mapInArrow(tokenise, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long")
        .withColumn("row_at", F.monotonically_increasing_id()),
        "pieces",
    )
    histogram = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}  # at most `room` rows
    table = places(pack_histogram(histogram, room))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("length").to_numpy() * RANKS + batch.column("rank").to_numpy()
            found = table[np.searchsorted(table[:, 0], wanted, side="right") - 1]
            columns = [batch.column(c) for c in names]
            sequence = found[:, 1] + wanted - found[:, 0]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(sequence), pa.array(found[:, 2])], [*names, "sequence_id", "offset"])

    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return numbered(pieces, "length", "rank").mapInArrow(place, ", ".join(f"{c} long" for c in [*names, "sequence_id", "offset"]))
