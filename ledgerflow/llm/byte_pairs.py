"""Byte-level byte-pair encoding of whole texts with a given vocabulary, and its inverse.

A text falls into pre-tokens by the vocabulary's split pattern. A pre-token that is a
vocabulary entry as a whole is found through a minimal perfect hash; any other is merged
from its bytes, which are linked to their neighbours while a heap yields the next merge.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.perfect_hash import PerfectHash
from ledgerflow.llm.shared import slices

#: Contractions, letters, numbers and other signs, each with one space before it, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: No pre-token reaches across a space that a visible character follows.
WORD_GAP = re.compile(r" (?=\S)")

#: Encoded words that a worker remembers, in each of two generations.
REMEMBERED = 500_000

#: Characters of a text that are split at once.
BLOCK = 1 << 22


class Encoder(dict):
    """Maps a word (with the space before it left out) to its ids, packed as uint32.

    A first word, which has no space before it, is looked up as a tuple. The mapping fills
    itself; when it is full, it moves to ``older``, and words still in use move back.
    """

    def __init__(self, rank_lines: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_lines.splitlines())}
        self.tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        known = list(self.ranks)
        halves = np.array([divmod(xxhash.xxh3_128_intdigest(t), 1 << 64) for t in known], np.uint64)
        self.index = PerfectHash.build(halves[:, 0], halves[:, 1])
        self.whole = [b""] * len(known)
        for token, at in zip(known, self.index.find(halves[:, 0], halves[:, 1]).tolist()):
            self.whole[at] = token
        self.bytes_of = pa.array(self.tokens, pa.binary())
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.older: dict = {}

    def __missing__(self, word: str | tuple[str]) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            pieces = self.split(word[0] if isinstance(word, tuple) else " " + word)
            if len(pieces) == 1:
                ids = np.array(self.piece(pieces[0].encode()), "<u4").tobytes()
            else:  # a word and the signs after it are remembered apart as well
                ids = b"".join([self[p[1:] if p[0] == " " and p.strip() else (p,)] for p in pieces])
        if len(self) >= REMEMBERED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def piece(self, token: bytes) -> list[int]:
        """The ids of one pre-token."""
        at = self.index.find_one(*divmod(xxhash.xxh3_128_intdigest(token), 1 << 64))
        if at >= 0 and self.whole[at] == token:
            return [self.ranks[token]]
        return self.merge(token)

    def merge(self, token: bytes) -> list[int]:
        """Join neighbours, lowest rank and leftmost first, until no pair is an entry."""
        rank, end = self.ranks.get, len(token)
        following = list(range(1, end + 1))
        previous = list(range(-1, end - 1))
        length = [1] * end
        heap = [(r, i, 2) for i in range(end - 1) if (r := rank(token[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, left, size = heapq.heappop(heap)
            right = following[left]
            if not length[left] or right == end or length[left] + length[right] != size:
                continue  # one of the two has been merged since
            length[left], length[right] = size, 0
            after = following[left] = following[right]
            if after < end:
                previous[after] = left
                if (r := rank(token[left : after + length[after]])) is not None:
                    heapq.heappush(heap, (r, left, size + length[after]))
            if (before := previous[left]) >= 0 and (r := rank(token[before : left + size])) is not None:
                heapq.heappush(heap, (r, before, length[before] + size))
        return [self.ranks[token[i : i + n]] for i, n in enumerate(length) if n]

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        parts, start = [], 0
        while start < len(text):
            gap = WORD_GAP.search(text, start + BLOCK) if len(text) - start > BLOCK else None
            stop = gap.start() if gap else len(text)
            words: list = WORD_GAP.split(text[start:stop])
            if not start:
                words[0] = (words[0],)
            parts.append(b"".join(map(self.__getitem__, words)))
            start = stop + 1
        return b"".join(parts)

    def decode(self, ids: bytes) -> bytes:
        taken = self.bytes_of.take(pa.array(np.frombuffer(ids, "<u4")))
        if not len(taken):
            return b""
        _, offsets, data = taken.buffers()
        first, last = np.frombuffer(offsets, np.int32)[[taken.offset, taken.offset + len(taken)]]
        return data[int(first) : int(last)].to_pybytes()


_ENCODERS: dict[int, Encoder] = {}


def encoder(rank_lines: bytes) -> Encoder:
    """This process's encoder for a vocabulary; built once and kept for later tasks."""
    key = xxhash.xxh3_64_intdigest(rank_lines)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(rank_lines)
    return _ENCODERS[key]


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text", decoded: str | None = None) -> DataFrame:
    """Add ``ids``: the text's token ids as little-endian unsigned 32-bit integers, in bytes.

    ``vocabulary`` is a file of lines "base64 token, rank", read by the driver (under a few
    MB) and sent to the tasks. NULL and empty texts have no ids. ``decoded`` names a further
    column for the bytes that the ids stand for. Existing columns of these names are
    replaced; all other columns and all rows stay.
    """
    with open(vocabulary, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    added = ["ids"] + ([decoded] if decoded else [])
    others = [c for c in docs.columns if c not in added or c == text]
    if text in added:
        raise ValueError(f"the text column can't be named {text}")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoder(shared.value)
        for batch in slices(batches):
            ids = [codec.encode(x or "") for x in batch.column(text).to_pylist()]
            columns = [*batch.columns, pa.array(ids, pa.binary())]
            if decoded:
                columns.append(pa.array([codec.decode(x) for x in ids], pa.binary()))
            yield pa.RecordBatch.from_arrays(columns, [*others, *added])

    schema = T.StructType([docs.schema[c] for c in others] + [T.StructField(c, T.BinaryType()) for c in added])
    return docs.select(*others).mapInArrow(encode, schema)


def token_digests(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Per document: its token count and the digests of its ids and of the decoded bytes."""
    tokens = encode_texts(docs.select("doc_id", "text"), vocabulary, decoded="decoded")
    return tokens.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
