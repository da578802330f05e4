"""Logistic regression over any number of rows: tasks add up their rows, the driver solves for the weights."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: Sums count in whole units of this size, so that they don't depend on how rows are dealt to tasks.
UNIT = 2.0**-30
#: Rows whose products are held in memory at once.
ROWS_AT_ONCE = 2_000


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def list_rows(lists: pa.ListArray) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return lists.flatten().to_numpy(zero_copy_only=False).reshape(len(lists), -1)


def matrix_lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix as a column of equally long lists."""
    return pa.ListArray.from_arrays(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1], rows.ravel())


def summed(frame: DataFrame, terms: Callable[[np.ndarray, np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """Sum of ``terms(features, label)``, which gives ``width`` numbers a row, over all rows of ``frame``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(width, dtype=np.int64)
        for batch in batches:
            rows, labels = list_rows(batch.column(0)), batch.column(1).to_numpy(zero_copy_only=False)
            for i in range(0, len(rows), ROWS_AT_ONCE):
                part = terms(rows[i : i + ROWS_AT_ONCE], labels[i : i + ROWS_AT_ONCE])
                total += np.rint(part / UNIT).astype(np.int64).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()], pa.list_(pa.int64()))], names=["sums"])

    sums = [row.sums for row in frame.select("features", "label").mapInArrow(add, "sums array<long>").collect()]  # one per task
    return np.array([sum(parts) for parts in zip(*sums, strict=True)] or [0] * width, dtype=float) * UNIT


def fit_logistic(frame: DataFrame, width: int, penalty: float = 1.0, steps: int = 30) -> np.ndarray:
    """Weights that minimise logistic loss plus ``penalty / 2`` times their squared length (Newton's method).

    ``frame`` has ``features`` (lists of ``width`` numbers) and ``label`` (0 or 1), and is read once a step.
    """
    left, right = np.triu_indices(width)
    weights = np.zeros(width)
    for _ in range(steps):

        def terms(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            # Summed row by row: a matrix product rounds differently with the number of rows.
            chance = sigmoid((rows * weights).sum(axis=1))
            curve = rows[:, left] * rows[:, right] * (chance * (1 - chance))[:, None]
            return np.hstack([rows * (chance - labels)[:, None], curve])

        sums = summed(frame, terms, width + len(left))
        curve = np.zeros((width, width))
        curve[left, right] = curve[right, left] = sums[width:]
        step = np.linalg.solve(curve + penalty * np.eye(width), sums[:width] + penalty * weights)
        weights = weights - step
        if np.abs(step).max(initial=0) < 1e-6:
            break
    return weights
