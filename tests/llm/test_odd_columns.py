"""Operators that return documents keep rows without text or id, and columns of any name."""

from __future__ import annotations

import pytest

from ledgerflow.llm import common_lines, near_copies, repeated_passages

NOTICE = "All rights are reserved by the makers of this example."
PASSAGE = " ".join(f"word{i} and then{i}, some{i} more of it{i}." for i in range(20))


@pytest.mark.parametrize("names", [
    ("owner", "dropped_lines", "row_number"), ("_owner", "_dropped", "_hash"), ("owner_key", "repeats", "Text_Hash"),
])
def test_rows_without_text_or_id_and_clashing_names(spark, names):
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in names)
    texts = [(i, f"{NOTICE}\nOwn text of {i}. {PASSAGE}") for i in range(6)] + [(None, NOTICE), (None, None), (3, None), (5, "")]
    docs = spark.createDataFrame([(*row, "a", "b", "c") for row in texts], schema)
    lines = common_lines.drop_common_lines(docs)
    assert lines.columns == [*docs.columns, "n_lines", "n_dropped"]
    kept = lines.collect()
    assert len(kept) == len(texts) and sum(r["n_dropped"] for r in kept) == 6
    assert sum(r["text"] is None for r in kept) == 2 and all(r[2:5] == ("a", "b", "c") for r in kept)
    passages = repeated_passages.drop_repeated_passages(docs)
    assert passages.columns == [*docs.columns, "removed"] and passages.count() == len(texts)
    assert near_copies.drop_near_copies(docs).columns == docs.columns
