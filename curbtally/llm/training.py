"""Shared training utilities: cross-validation folds, bounded samples of labelled documents, and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbtally.llm.tables import readable
from curbtally.operators.materialize import checkpoint, checkpoint_with_metrics


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


@dataclass(frozen=True)
class LabelledSample:
    """Checkpointed ``rows`` (``doc_id``, ``label``, ``text``) with per-label inverse sampling rates as ``weights``."""

    rows: DataFrame
    weights: np.ndarray

    @classmethod
    def draw(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        most_per_label: int,
    ) -> LabelledSample:
        """Sample at most ``most_per_label`` documents per label, selected by a hash of their id.

        Null ids and labels other than 0 and 1 are dropped. Ids are deduplicated, keeping the maximum label and text.
        """
        valid_labels = labels.select(
            "doc_id", F.col(label_col).cast("int").alias("label")
        )
        valid_labels = (
            valid_labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        valid_labels, counts = checkpoint_with_metrics(
            valid_labels.join(documents.select("doc_id").distinct(), "doc_id"),
            zeros=F.count_if(F.col("label") == 0),
            ones=F.count_if(F.col("label") == 1),
        )
        negatives, positives = (
            valid_labels.filter(F.col("label") == value)
            .orderBy(F.xxhash64("doc_id"))
            .limit(most_per_label)
            for value in (0, 1)
        )
        sampled = documents.select("doc_id", "text").join(
            F.broadcast(negatives.union(positives)), "doc_id"
        )
        rows = sampled.groupBy(F.col("doc_id").cast("bigint"), "label").agg(
            F.max(readable()).alias("text")
        )
        class_sizes = np.array([counts["zeros"] or 0, counts["ones"] or 0])
        return cls(
            checkpoint(rows), class_sizes / np.clip(class_sizes, 1, most_per_label)
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


@dataclass(frozen=True)
class Calibration:
    """Converts a model's raw scores to probabilities using Platt scaling (Platt, 1999)."""

    slope: float
    intercept: float

    @classmethod
    def fit(
        cls, scores: np.ndarray, labels: np.ndarray, weights: np.ndarray | float = 1.0
    ) -> Calibration:
        """Fit by Newton's method. Label smoothing keeps the parameters finite when the classes are separable."""
        num_positives = np.count_nonzero(labels)
        targets = np.where(
            labels,
            (num_positives + 1) / (num_positives + 2),
            1 / (len(labels) - num_positives + 2),
        )
        inputs = np.column_stack([scores, np.ones(len(scores))])
        params = np.zeros(2)
        for _ in range(60):
            probs = sigmoid(inputs @ params)
            hessian = (
                inputs.T * (weights * probs * (1 - probs))
            ) @ inputs + 1e-6 * np.eye(2)
            step = np.linalg.solve(hessian, inputs.T @ (weights * (targets - probs)))
            params += step / max(1, np.abs(inputs @ step).max(initial=0) / 4)
        return cls(*params.tolist())

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(self.slope * scores.astype(np.float64) + self.intercept)
