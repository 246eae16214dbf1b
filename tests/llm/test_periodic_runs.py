"""Runs of repeated words against a direct search of every period."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from ledgerflow.llm import periodic_runs


def _direct(words: list[str]) -> list[tuple[int, int, int]]:
    """Every longest stretch of each period, but for those that a smaller period explains."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            if not same and start is not None:
                length = i - start + period
                if length >= max(6, 4 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, length, period) for (start, length), period in found.items())


def _random_text(draw: random.Random) -> str:
    parts = []
    for _ in range(draw.randint(0, 6)):
        part = draw.choices("ab" if draw.random() < 0.4 else "abcdefgh", k=draw.randint(1, 40))
        parts += part * draw.choice([1, 1, 4, 5, 9]) + part[: draw.randint(0, len(part))]
    return " ".join(parts)


def _texts() -> list[str | None]:
    draw = random.Random(5)
    long = [f"w{i}" for i in range(3000)]
    return [
        None, "", " \t\r\n\v\f ", "a", "a a a a a", "a a a a a a", "A a A a A a A a", " x  x  x  x  x  x",
        "a " * 20_000, " ".join(long * 5), " ".join(["x"] + long[:65] * 300 + ["y"]), "a b" * 4,
        *(_random_text(draw) for _ in range(300)),
    ]


def test_squared_differences_are_exact():
    draw = np.random.default_rng(1)
    for size in (1, 2, 8, 32):
        most = int((periodic_runs.PRIME / size) ** 0.5)
        blocks, windows = draw.integers(0, most, (50, size)), draw.integers(0, most, (50, 2 * size))
        blocks[0], windows[0] = 0, most - 1
        direct = [[((b - w[i : i + size]) ** 2).sum() for i in range(size)] for b, w in zip(blocks, windows)]
        assert (periodic_runs.differences(blocks.astype(float), windows.astype(float)) == direct).all()


def test_runs_equal_a_direct_search(spark):
    texts = _texts()
    rows = [(i, text, "kept") for i, text in enumerate(texts)] + [(None, "b b b b b b b", None), (5, texts[5], "kept")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Runs string")
    result = periodic_runs.collapse_runs(docs)
    assert result.columns == ["doc_id", "text", "runs", "collapsed"]
    assert result.count() == len(rows)
    for row in result.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row["text"] or "")
        runs = [(x["start"], x["length"], x["period"]) for x in row["runs"]]
        if len(words) < 1000:
            assert runs == _direct(words), row["text"]
        gone = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    long = {row["doc_id"]: [tuple(x) for x in row["runs"]] for row in result.where("doc_id in (8, 9, 10)").collect()}
    assert long == {8: [(0, 20_000, 1)], 9: [(0, 15_000, 3000)], 10: [(1, 19_500, 65)]}


def test_report_names_the_strongest_run(spark):
    docs = spark.createDataFrame([(1, "x y x y x y x y x b b b b b b b c"), (2, None), (3, "z " * 6 + "q " * 6)], "doc_id long, text string")
    rows = {row["doc_id"]: row for row in periodic_runs.run_report(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert tuple(rows[1]) == (1, 2, 9, 7, 1, 7000, sha("0,9,2\n9,7,1\n"), sha("x y b c"))
    assert tuple(rows[2]) == (2, 0, None, None, None, None, sha(""), sha(""))
    assert tuple(rows[3])[:6] == (3, 2, 0, 6, 1, 6000)
    assert periodic_runs.run_report(docs.limit(0)).count() == 0
