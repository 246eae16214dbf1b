"""Quality scores learned from pairs of documents of which one is better (Bradley-Terry).

The chance that one document beats another is a logistic function of the difference of
their scores, and a score is a weighted sum of measures of the text. The weights are fitted
on differences between a good and a bad document. The best cut between the labelled ones
then separates the two; a quantile of all scores only places it within the gap there.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerflow.llm.learning import fit_logistic, fold, labelled_sample
from ledgerflow.llm.shared import slices, stored

#: ASCII characters counted together.
CLASSES = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:", "!?", "#$%&*+=@^~_\\", "|<>[]{}()/", "'\"-`", "\n", " \t"]


def text_measures(text: str) -> np.ndarray:
    """Shares of kinds of characters, of repeated words and lines, and word lengths."""
    data = np.bincount(np.frombuffer(text.encode(), np.uint8), minlength=256)
    total = max(1, int(data.sum()))
    words, lines = text.split(), text.split("\n")
    shares = [data[list(kind.encode())].sum() / total for kind in CLASSES]
    count = max(1, len(words))
    shares += [
        sum(map(eq, words, words[1:])) / count,  # a word right after itself
        1 - len(set(lines)) / len(lines),
        len(set(words)) / count**0.8,
        sum(map(len, words)) / count / 20,
    ]
    values = np.minimum(np.array(shares), 1.0)
    return np.concatenate((values, np.log(values + 0.002), [np.log1p(len(words)) / 10]))


@dataclass(frozen=True)
class QualityModel:
    weights: list[float]
    bad_share: float  # of documents below the best cut between good and bad ones
    gap: tuple[float, float]  # the sample's scores next to the cut
    spread: float  # typical distance of a score from it


def fit_quality(sample: DataFrame, pairs: int = 100_000, ridge: float = 1e-3, seed: int = 7) -> QualityModel:
    """Learn from ``(text, label)`` rows by ``pairs`` random pairs of a good and a bad document."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [text_measures(x).tolist() for x in batch.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.list_(pa.float64())), batch.column(1)], ["x", "label"])

    rows = sample.mapInArrow(measure, "x array<double>, label long").collect()  # as many as the sample at most
    rows.sort(key=lambda row: (row["label"], row["x"]))
    good = np.array([row["x"] for row in rows if row["label"] > 0])
    bad = np.array([row["x"] for row in rows if row["label"] <= 0])
    if not len(good) or not len(bad):
        return QualityModel([0.0] * len(text_measures("")), 0.0, (0.0, 0.0), 1.0)
    draw = np.random.default_rng(seed)
    gains = good[draw.integers(0, len(good), pairs)] - bad[draw.integers(0, len(bad), pairs)]
    scale = gains.std(axis=0) + 1e-6
    weights = fit_logistic(gains / scale, np.ones(pairs), ridge) / scale
    scores = np.concatenate((bad @ weights, good @ weights))
    order = np.argsort(scores)
    is_good = np.concatenate((np.zeros(len(bad)), np.ones(len(good))))[order]
    # Errors of each cut: good documents below it and bad ones above it.
    errors = np.concatenate(([0], np.cumsum(is_good))) + np.concatenate((np.cumsum(1 - is_good[::-1])[::-1], [0]))
    cut = int(np.flatnonzero(errors == errors.min()).mean())
    scores = scores[order]
    gap = scores[max(cut - 1, 0)], scores[min(cut, len(scores) - 1)]
    spread = float(np.median(np.abs(scores - np.mean(gap)))) / 4 + 1e-9
    return QualityModel(weights.tolist(), cut / len(scores), gap, spread)


def quality_scores(docs: DataFrame, model: QualityModel, threshold: float, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, which reaches ``threshold`` above the model's cut.

    NULL and empty texts are measured like any other. All rows and columns stay; a column
    named ``score`` is replaced. The scores are stored once, since the quantile needs them all.
    """
    own = [c for c in docs.columns if c != "score"]
    rest = [c for c in own if c != text]
    weights = np.array(model.weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = [float(text_measures(x or "") @ weights) for x in batch.column(text).to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(scores, pa.float64())], [*rest, "score"])

    schema = T.StructType([*(docs.schema[c] for c in rest), T.StructField("score", T.DoubleType())])
    scored = stored(docs.select(*own).mapInArrow(score, schema), "quality-scores")
    cut = scored.agg(F.percentile_approx("score", F.lit(model.bad_share), F.lit(100_000))).first()[0] or 0.0
    low, high = model.gap
    cut = min(max(cut, 0.9 * low + 0.1 * high), 0.1 * low + 0.9 * high)  # shares differ a little between sample and whole
    logit = float(np.log(threshold / (1 - threshold)))
    return scored.withColumn("score", 1 / (1 + F.exp(-((F.col("score") - cut) / model.spread + logit))))


def quality_report(docs: DataFrame, labels: DataFrame, threshold: float = 0.3, sample_size: int = 8000) -> DataFrame:
    """Per document: its score, whether that reaches ``threshold``, and whether it was held out."""
    sample = labelled_sample(docs, labels, "quality", fold("doc_id", 5) != 0, sample_size)
    scores = quality_scores(docs.select("doc_id", "text"), fit_quality(sample), threshold)
    return scores.select(
        "doc_id",
        F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
