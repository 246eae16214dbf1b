"""Each corpus operator with production settings over the ``documents`` table of a folder.

Every function takes ``(spark, source_dir)``; the folder holds ``documents`` and ``labels``
as Parquet. Tokeniser files come from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm import (
    byte_pairs,
    common_lines,
    exact_copies,
    fingerprints,
    near_copies,
    packing,
    quality,
    ranked_search,
    repeated_passages,
    sharding,
    toxicity,
    url_filter,
)

SHARDS = 24


def read(spark: SparkSession, source_dir: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, per document."""
    return byte_pairs.token_digests(read(spark, source_dir), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def exact_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_copies.exact_copies(read(spark, source_dir))


def passages_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each document without the passages that occurred before, and where they were."""
    return repeated_passages.passage_report(read(spark, source_dir))


def shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard and slot of each document, and its shard after one more has been added."""
    return sharding.shard_records(read(spark, source_dir), [1.0] * SHARDS)


def common_lines_removed(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many lines each document loses to others that also have them, and what is left."""
    return common_lines.line_report(read(spark, source_dir))


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The place of every piece of every tokenised document in training sequences."""
    return packing.pack_documents(read(spark, source_dir), tokenizer_file("byte_bpe_50k.json"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    return near_copies.near_copy_report(read(spark, source_dir))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labelled ones."""
    return toxicity.toxicity_report(read(spark, source_dir), read(spark, source_dir, "labels"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is worth training on, learned from the labelled ones."""
    return quality.quality_report(read(spark, source_dir), read(spark, source_dir, "labels"))


def version_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """How alike each document is to an edited version of itself and to the next document."""
    return fingerprints.version_report(read(spark, source_dir))


def best_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item, to find leaked test texts."""
    index = ranked_search.index_documents(read(spark, source_dir))
    return ranked_search.search(index, read(spark, source_dir, "benchmark"))


#: Parts of the web that are kept or left out by hand.
URL_RULES = {
    "com/": "allow",
    "example.com/en/": "block",
    "www.example.com/en/": "allow",
    "net/es/": "block",
    "net/fr/": "block",
}


def page_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which pages to keep, by their addresses."""
    pages = read(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge_pages(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")
