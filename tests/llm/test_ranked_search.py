"""Ranked search against scoring every document for every query."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from ledgerflow.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _terms(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t) for t in TERM.findall(text or "")]


def _direct(docs, items, top=10):
    held = [(i, Counter(_terms(text))) for i, text in docs]
    documents, words = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    holders = Counter(t for _, c in held for t in c)
    found = []
    for item, text in items:
        scores = []
        for i, counts in held:
            m = 10 + 90 * counts.total() * documents // words
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * holders[t] + 1)))
            score = sum(weight(t) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m)) for t in set(_terms(text)) if counts[t])
            scores += [(-score, i is None, i or 0)] * (score > 0)
        found += [(item, rank, None if null else i, -score) for rank, (score, null, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(found)


def _corpus():
    draw = random.Random(2)
    names = [f"w{i}" for i in range(400)] + ["Été", "漢字", "X9", "ÀB"]
    text = lambda count: " ".join(names[int(draw.random() ** 3 * len(names))] + draw.choice(["", ".", ",\n"]) for _ in range(count))
    docs = [(i, text(draw.choice([3, 20, 60, 400]))) for i in range(700)]
    docs += [(i, docs[5][1]) for i in range(700, 730)] + [(9, docs[9][1]), (9, "w1 W1 w1"), (None, docs[5][1]), (None, None)]
    docs += [(800, ""), (801, None), (802, " .\n"), (803, text(30_000))]
    items = [(i, text(30)) for i in range(40)] + [(40, docs[5][1]), (41, None), (42, "nowhere"), (43, "w0 w0"), (44, docs[803 - 66][1]), (1, "w3")]
    return docs, items


def test_search_equals_scoring_everything(spark):
    docs, items = _corpus()
    table = spark.createDataFrame([(*row, "x") for row in docs], "doc_id long, text string, queries string").repartition(5)
    queries = spark.createDataFrame(items, "item_id long, text string")
    index = ranked_search.index_documents(table)
    assert Counter(map(tuple, ranked_search.search(index, queries).collect())) == _direct(docs, items)
    assert Counter(map(tuple, ranked_search.search(index, queries, top=2).collect())) == _direct(docs, items, 2)
    assert ranked_search.search(index, queries.limit(0)).count() == 0
    assert ranked_search.search(ranked_search.index_documents(table.limit(0)), queries).count() == 0


def test_bounds_hold_and_leave_most_documents_out(spark):
    docs, items = _corpus()
    index = ranked_search.index_documents(spark.createDataFrame(docs[:700], "doc_id long, text string"))
    queries = ranked_search._weighted(index, items[:40])
    bounds, texts, close = ranked_search.Bounds(queries), dict(docs[:700]), []
    for row in index.table.where("slices is not null").collect():
        most = bounds.of_group(row["width"], np.array(row["lengths"]), row["slices"])
        for at, doc in enumerate(row["doc_ids"]):
            counts = Counter(ranked_search.terms(texts[doc]))
            scores = np.array([queries.score(q, counts, counts.total()) for q in range(40)])
            assert (most[:, at] >= scores).all()
            close.append((most[:, at] <= 1.1 * scores + 1).mean())
    assert np.mean(close) > 0.8


def test_terms_keep_other_letters_as_they_are():
    text = "Don't STOP: Éa9_b c D\x1fe"
    assert [t.decode() for t in ranked_search.terms(text)] == _terms(text)
    dictionary, owner, term, counts = ranked_search.term_counts(pa.array([None, "a b A", "", text])[1:])
    assert [(o, dictionary[t].as_py(), n) for o, t, n in zip(owner, term, counts)][:2] == [(0, "a", 2), (0, "b", 1)]
    assert sorted(dictionary[t].as_py() for o, t in zip(owner, term) if o == 2) == sorted(_terms(text))
