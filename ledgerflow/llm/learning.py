"""Labelled samples and logistic fits for the document classifiers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(key: str, folds: int) -> Column:
    """The fold, from 0, of a document: the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds))


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, training: Column, size: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``(text, label)`` of up to ``size`` labelled documents for which ``training`` holds.

    The sample is that of the smallest key hashes, so it is the same in every run. Equal
    texts count once, which keeps a much copied document from deciding alone.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isNotNull() & training)
        .groupBy(key).agg(F.max(label).cast("long").alias("label"))
        .orderBy(F.xxhash64(key), key).limit(size)
    )
    found = docs.where(F.col(text).isNotNull()).select(key, F.col(text).alias("text")).join(F.broadcast(known), key)
    return found.dropDuplicates(["text"]).select("text", "label")


def fit_logistic(rows: np.ndarray, target: np.ndarray, ridge: float, steps: int = 30) -> np.ndarray:
    """Weights that minimise the logistic loss plus ``ridge`` times half their squares (Newton steps)."""
    weights = np.zeros(rows.shape[1])
    for _ in range(steps):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - target) / len(target) + ridge * weights
        curve = (rows * (chance * (1 - chance))[:, None]).T @ rows / len(target) + ridge * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights -= step / max(1.0, np.abs(step).max() / 5)
        if np.abs(step).max() < 1e-6:
            break
    return weights
