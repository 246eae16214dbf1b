"""Stretches of text in which the same words come round again and again.

Words are numbered, and blocks of them are compared with the windows that follow at dyadic
distances. The sum of squared differences between a block and each place of a window comes
from a number-theoretic transform, exactly, and is zero where the block occurs again. The
distance of such an occurrence is a possible period, which is then extended both ways.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.shared import text_slices

#: Modulus of the transform, a prime with roots of unity of every order up to 65,536.
PRIME = 65_537
#: 3 generates all numbers below the modulus.
GENERATOR = 3

#: Longest block that is compared as a whole; longer distances use more windows, not longer blocks.
BLOCK = 32

#: Blocks that are transformed at once.
ROWS = 1 << 14

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _reduced(values: np.ndarray) -> np.ndarray:
    """Values modulo the prime; exact, since all of them are integers below 2**39."""
    return values - np.floor(values / PRIME) * PRIME


@lru_cache
def transforms(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The transform of ``size`` points and its inverse as matrices; their products stay exact in doubles."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    powers = np.array([pow(root, i, PRIME) for i in range(size)], np.float64)
    at = np.outer(np.arange(size), np.arange(size)) % size
    return powers[at], _reduced(powers[-at % size] * pow(size, -1, PRIME))


def differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences between each block and every place of its window.

    Windows are twice as long as blocks. The result is exact where it is below the modulus.
    """
    size = blocks.shape[1]
    forward, inverse = transforms(2 * size)
    # The block goes in reversed, so that the product of both transforms is a correlation.
    spectrum = _reduced(blocks[:, ::-1] @ forward[:size]) * _reduced(windows @ forward)
    products = _reduced(_reduced(spectrum) @ inverse[:, size - 1 : 2 * size - 1])
    squares = np.cumsum(windows * windows, axis=1)
    own = np.pad(squares, ((0, 0), (1, 0)))
    return _reduced((blocks * blocks).sum(1)[:, None] + own[:, size : 2 * size] - own[:, :size] - 2 * products + 2 * PRIME)


def _occurrences(words: np.ndarray, room: np.ndarray, scale: int, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and distances at which blocks come again, for distances of ``scale`` up to twice that.

    Blocks start at multiples of ``scale``; ``room`` is the length of the text at each word.
    """
    size = min(scale, BLOCK)
    # Few enough numbers that a block's squared differences stay below the modulus.
    small = (words % int((PRIME / size) ** 0.5)).astype(np.float64)
    starts = np.arange(0, len(words) - 3 * scale + 1, scale)
    starts = starts[room[starts] >= least * scale]
    windows = scale // size
    for first in range(0, len(starts) * windows, ROWS):
        block, window = np.divmod(np.arange(first, min(first + ROWS, len(starts) * windows)), windows)
        at, after = starts[block], starts[block] + scale + window * size
        zero = differences(small[at[:, None] + np.arange(size)], small[after[:, None] + np.arange(2 * size)]) == 0
        row, shift = np.nonzero(zero)
        yield at[row], after[row] - at[row] + shift


def _stretch(words: np.ndarray, at: int, step: int, stop: int, period: int) -> int:
    """How many words from ``at`` on, in direction ``step``, equal the one a period later."""
    count, chunk = 0, 16
    while True:
        many = min(chunk, (stop - at) * step - count)
        if many <= 0:
            return count
        low = at + count * step if step > 0 else at - count - many + 1
        same = words[low : low + many] == words[low + period : low + period + many]
        wrong = np.flatnonzero(~same[::step])
        if len(wrong):
            return count + int(wrong[0])
        count, chunk = count + many, min(2 * chunk, 1 << 16)


def find_runs(words: np.ndarray, room: np.ndarray, repeats: int = 4, min_words: int = 6) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` of every run in a sequence of numbered words.

    A run is a stretch that its smallest period fills at least ``repeats`` times (4 or more),
    of ``min_words`` or more, and that can't be made longer. ``room`` holds, for each word, the
    length of the text around it. Texts must be divided by words that occur nowhere else.
    """
    spans: dict[tuple[int, int], int] = {}
    until, last_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    scale = 1
    while len(words) and repeats * scale <= room.max():
        size = min(scale, BLOCK)
        found = [(np.empty(0, np.int64),) * 2, *_candidates(words, room, scale, repeats, until, last_period)]
        at, periods = (np.concatenate(x) for x in zip(*found))
        order = np.lexsort((at, periods))
        known_period = known_end = -1
        for place, period in zip(at[order].tolist(), periods[order].tolist()):
            if period == known_period and place < known_end:
                continue  # in the stretch that was looked at just before
            after = _stretch(words, place, 1, len(words) - period, period)
            before = _stretch(words, place - 1, -1, -1, period)
            start, end = place - before, place + after + period
            known_period, known_end = period, place + after
            # A stretch with a smaller period has been found at a smaller scale.
            if end - start >= max(min_words, repeats * period) and (start, end) not in spans:
                spans[start, end] = period
        for (start, end), period in spans.items():
            if period >= scale:
                longer = until[start:end] < end
                until[start:end][longer], last_period[start:end][longer] = end, period
        scale *= 2
    return sorted((start, end - start, period) for (start, end), period in spans.items())


def _candidates(words, room, scale, repeats, until, last_period) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Occurrences that may belong to a run which is not known yet."""
    size = min(scale, BLOCK)
    for at, period in _occurrences(words, room, scale, repeats):
        # The first block of a run is followed by at least two more periods.
        inside = at + 3 * period < len(words)
        at, period = at[inside], period[inside]
        again = (words[at] == words[at + period]) & (words[at] == words[at + 2 * period]) & (words[at] == words[at + 3 * period])
        # A known run around both occurrences, with a period that fits, explains them.
        known = (until[at] >= at + period + size) & ((last_period[at] <= size) | (period % last_period[at] == 0))
        keep = again & ~known
        yield at[keep], period[keep]


def numbered_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of some texts, one number for each distinct word, and the texts' first words.

    Words are divided by ASCII white space; a NULL text has none.
    """
    split = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(pc.fill_null(texts, "")))
    words, owner = split.flatten(), np.repeat(np.arange(len(texts)), pc.list_value_length(split).to_numpy())
    filled = pc.greater(pc.binary_length(words), 0)
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    numbers = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    return words, numbers, np.searchsorted(owner, np.arange(len(texts) + 1))


def text_runs(numbers: np.ndarray, edges: np.ndarray, **limits: int) -> list[list[tuple[int, int, int]]]:
    """The runs of each text, counted from its own first word."""
    lengths = np.diff(edges)
    owner = np.repeat(np.arange(len(lengths)), lengths + 1)
    place = np.arange(len(numbers)) + np.repeat(np.arange(len(lengths)), lengths)
    # Each text is followed by a number that no word has, so no run reaches into the next.
    divided = numbers.max(initial=0) + 1 + owner
    divided[place] = numbers
    found: list[list[tuple[int, int, int]]] = [[] for _ in lengths]
    for start, length, period in find_runs(divided, lengths[owner], **limits):
        text = owner[start]
        found[text].append((int(start - edges[text] - text), length, period))
    return found


def collapse_runs(docs: DataFrame, repeats: int = 4, min_words: int = 6, text: str = "text") -> DataFrame:
    """Documents with ``runs``, sorted by start and period, and the text ``collapsed`` without repetition.

    ``collapsed`` has the words that stay, joined by one space: of each run, only the first
    period does. Words are divided by ASCII white space and count as written. ``start``,
    ``length`` and ``period`` count words. A NULL or empty text has no runs, and ``collapsed``
    is empty. All rows and columns stay; columns named like the two added ones are replaced.
    """
    own = [c for c in docs.columns if c.lower() not in ("runs", "collapsed")]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, text):
            words, numbers, edges = numbered_words(batch.column(text))
            runs = text_runs(numbers, edges, repeats=repeats, min_words=min_words)
            stay = np.ones(len(words), bool)
            for first, found in zip(edges.tolist(), runs):
                for start, length, period in found:
                    stay[first + start + period : first + start + length] = False
            offsets = np.concatenate([[0], np.cumsum(stay)])[edges]
            kept = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), words.filter(pa.array(stay)))
            flat = [x for found in runs for x in found]
            columns = [pa.array(x, pa.int64()) for x in (zip(*flat) if flat else [[]] * 3)]
            structs = pa.StructArray.from_arrays(columns, ["start", "length", "period"])
            ends = np.cumsum([0, *map(len, runs)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in own), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs), pc.binary_join(kept, " ")],
                [*own, "runs", "collapsed"],
            )

    added = [T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return docs.select(own).mapInArrow(find, T.StructType([*(docs.schema[c] for c in own), *added]))


def run_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: its number of runs, the one repeated most often, and digests of the rest.

    The run with the greatest ratio of length to period wins, then the earliest, then the
    smallest period; without a run it is NULL. ``exponent_milli`` is its ratio in thousandths,
    rounded down. ``runs_sha256`` covers a line ``start,length,period`` for each run and
    ``collapsed_sha256`` the text without repetition.
    """
    found = collapse_runs(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    stronger = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    # Runs come by start and period, so of equals the first one stays.
    best = F.reduce("runs", F.element_at("runs", 1), lambda top, run: F.when(stronger(run, top), run).otherwise(top))
    best = F.when(F.size("runs") > 0, best)
    line = lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))
    return found.select(
        "doc_id", "collapsed", "runs", F.size("runs").cast("long").alias("n_runs"), best.alias("best")
    ).select(
        "doc_id", "n_runs", "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
