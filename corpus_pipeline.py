"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, source_dir)``, where ``docs`` is all that the stage before
it kept, and returns documents with the same columns; the last returns their places in
training sequences. ``source_dir`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm import common_lines, near_copies, packing, queries, repeated_passages, toxicity
from ledgerflow.llm.shared import stored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the changed text."""
    kind = docs.schema["n_chars"].dataType
    return changed.withColumn("n_chars", F.char_length("text").cast(kind)).select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that score below 0.7."""
    model = toxicity.learn_toxicity(docs, queries.read(spark, source_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).where("score < 0.7").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Lines that five or more documents have stay in one of them."""
    return _like(docs, common_lines.drop_common_lines(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return near_copies.drop_near_copies(docs, shingle_words=4, max_bits=4)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Passages that occurred before are cut out."""
    return _like(docs, repeated_passages.drop_repeated_passages(docs))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of each piece of a document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, queries.tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("common lines", drop_common_lines),
    ("near copies", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next reads it."""
    docs = queries.read(spark, source_dir)
    for at, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, source_dir)
        if at < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
