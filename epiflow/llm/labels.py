"""Labelled rows for training, and fitting and applying a logistic model."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(folds: int, fold: int):
    """Whether a row's ``doc_id`` lies in the fold whose labels training never sees; false without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled(rows: DataFrame, labels: DataFrame, label: str, folds: int, fold: int) -> DataFrame:
    """``rows`` with their ``label`` (0 or 1) where it may be learned from; other labels are left out."""
    known = labels.select(F.col("doc_id"), F.col(label).alias("label")).where(F.col("label").isin(0, 1))
    return rows.join(known.where(~held_out(folds, fold)), "doc_id")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 50) -> np.ndarray:
    """Weights (bias first) by Newton's method; without rows or with one class, a constant near the base rate."""
    x = np.column_stack([np.ones(len(x)), x])
    rate = (y.sum() + 1) / (len(y) + 2)
    weights = np.zeros(x.shape[1])
    weights[0] = np.log(rate / (1 - rate))
    if len(np.unique(y)) < 2:
        return weights
    penalty = np.full(x.shape[1], ridge)
    penalty[0] = 1e-6
    for _ in range(steps):
        p = sigmoid(x @ weights)
        gradient = x.T @ (p - y) + penalty * weights
        curvature = (x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curvature, gradient)
        weights = weights - step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
