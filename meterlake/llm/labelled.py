"""Labelled documents for training: which rows may be learned from, and a bounded sample of them.

A fifth of all documents, chosen by a checksum of ``doc_id``, is held out from
everything that is fitted.  Another fifth only calibrates scores.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def fold(doc_id: Column) -> Column:
    """0: held out; 1: calibration; above: training.  A null id is never held out."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % FOLDS, F.lit(1)).cast("int")


def sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """``doc_id``, ``text``, ``label`` and ``fold`` of at most ``per_class`` documents of each label.

    The choice follows a hash of ``doc_id``, so reruns agree.  The chosen ids are
    at most ``2 * per_class`` rows, which bounds what is broadcast.  Of documents that
    share a ``doc_id``, the one whose text sorts first counts, which bounds the sample.
    """
    usable = labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).alias("label"))
    usable = usable.where("labelled_id is not null").withColumn("fold", fold(F.col("labelled_id"))).where("fold <> 0")
    parts = [usable.where(F.col("label") == v).orderBy(F.xxhash64("labelled_id"), "labelled_id").limit(per_class) for v in (0, 1)]
    chosen = F.broadcast(parts[0].union(parts[1]))
    found = docs.select("doc_id", "text").join(chosen, F.col("doc_id") == F.col("labelled_id"))
    return found.groupBy("doc_id", "label", "fold").agg(F.min("text").alias("text")).select("doc_id", "text", "label", "fold")


def class_weights(labels: np.ndarray, share: float) -> np.ndarray:
    """Row weights that give label 1 the share it has among all labelled rows."""
    ones = max(labels.mean(), 1e-9)
    return np.where(labels == 1, share / ones, (1 - share) / max(1 - ones, 1e-9))


def label_share(labels: DataFrame, label: str) -> float:
    """Share of label 1 among the rows that may be learned from; 0.5 if there are none."""
    share = labels.where(fold(F.col("doc_id")) != 0).agg(F.avg(F.col(label).cast("double"))).first()[0]
    return 0.5 if share is None else min(max(share, 0.001), 0.999)


def calibrate(scores: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve from raw score to probability (Newton steps, slightly damped).

    Without both labels there is nothing to fit: the scores stay as they are.
    """
    if len(set(labels.tolist())) < 2:
        return 1.0, 0.0
    centre, spread = float(scores.mean()), float(scores.std()) + 1e-9
    x = np.stack([(scores - centre) / spread, np.ones(len(scores))], axis=1)
    beta = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (weights * (p - labels)) + 0.5 * beta * [1, 0]
        curve = (x * (weights * p * (1 - p))[:, None]).T @ x + np.diag([0.5, 1e-6])
        beta -= np.clip(np.linalg.solve(curve, gradient), -2, 2)
    return float(beta[0] / spread), float(beta[1] - beta[0] * centre / spread)
