"""Each stage of the corpus pipeline on odd rows, and all of them together.

Texts are made up; the abusive ones use one invented insult.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
NOTICE = "All rights in these pages are reserved by their makers."


def _sentences(seed: int, count: int) -> str:
    draw = random.Random(seed)
    word = lambda: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=draw.randint(2, 8)))
    return " ".join(" ".join(word() for _ in range(9)) + "." for _ in range(count))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rows = [(i, _sentences(i, 12) + (" You are a grumblefink, grumblefink." if i % 4 == 0 else "")) for i in range(240)]
    rows += [(300 + i, f"{NOTICE}\n{_sentences(400 + i, 10)}") for i in range(6)]
    passage = _sentences(999, 8)
    rows += [(310 + i, f"{_sentences(500 + i, 10)} {passage}") for i in range(2)]
    rows += [(320 + i, _sentences(600, 60)[i:]) for i in range(3)]
    rows += [(330, None), (331, ""), (332, " \n\t"), (None, "A text without an id."), (None, None), (333, _sentences(7000, 3000)), (333, None)]
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in rows], SCHEMA)
    docs.write.parquet(f"{path}/documents.parquet")
    labels = [(i, 1, int(i % 4 == 0)) for i in range(240) if i % 5]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def test_stages_keep_the_columns_and_the_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    kept = stages["toxicity"](spark, docs, folder)
    ids = {row["doc_id"] for row in kept.select("doc_id").collect()}
    assert kept.columns == docs.columns
    assert ids == {i for i in (row["doc_id"] for row in docs.collect()) if i is None or i >= 240 or i % 4}

    lines = stages["common lines"](spark, docs, folder)
    assert lines.columns == docs.columns and lines.count() == docs.count()
    assert [row["doc_id"] for row in lines.where(lines.text.contains(NOTICE)).collect()] == [305]

    single = stages["near copies"](spark, docs, folder)
    assert single.columns == docs.columns
    left = {row["doc_id"] for row in single.collect()}
    assert len(left & {320, 321, 322}) == 1 and left >= set(range(240)) | {310, 311, 333}

    cut = stages["repeated passages"](spark, docs, folder)
    assert cut.columns == docs.columns and cut.count() == docs.count()
    passage = _sentences(999, 8)
    assert [row["doc_id"] for row in cut.where(cut.text.contains(passage)).collect()] == [310]
    assert all(row["n_chars"] == len(row["text"]) for row in cut.where("text is not null").collect())

    packed = stages["packing"](spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_pipeline_ends_with_pieces_of_what_was_kept(spark, folder):
    pieces = corpus_pipeline.run(spark, folder)
    found = {row["doc_id"] for row in pieces.select("doc_id").distinct().collect()}
    assert found >= {i for i in range(240) if i % 4} | {310, 311, 333}
    assert not found & {i for i in range(240) if i % 4 == 0}


def test_pipeline_on_empty_tables(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
