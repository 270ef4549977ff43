"""Logistic regression over sparse numeric rows, fitted on a bounded sample and calibrated on held-back rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class SparseRows:
    """Row i holds ``values[bounds[i]:bounds[i + 1]]`` at the columns ``index`` names there."""

    index: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    @staticmethod
    def stack(rows: list[tuple[np.ndarray, np.ndarray]]) -> SparseRows:
        bounds = np.zeros(len(rows) + 1, np.int64)
        np.cumsum([len(i) for i, _ in rows], out=bounds[1:])
        index = np.concatenate([np.asarray(i, np.int32) for i, _ in rows]) if rows else np.zeros(0, np.int32)
        values = np.concatenate([np.asarray(v, np.float32) for _, v in rows]) if rows else np.zeros(0, np.float32)
        return SparseRows(index, values, bounds)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def take(self, which: np.ndarray) -> SparseRows:
        return SparseRows.stack([(self.index[self.bounds[i]:self.bounds[i + 1]],
                                  self.values[self.bounds[i]:self.bounds[i + 1]]) for i in which])

    def dot(self, weights: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.index) + 1)
        np.cumsum(weights[self.index] * self.values, out=total[1:])
        return total[self.bounds[1:]] - total[self.bounds[:-1]]


def fit_logistic(rows: SparseRows, labels: np.ndarray, size: int, epochs: int = 8, batch: int = 64,
                 rate: float = 0.1, penalty: float = 1e-5,
                 means: tuple[np.ndarray, np.ndarray] | None = None) -> tuple[np.ndarray, float]:
    """Weights and intercept by gradient steps over small batches with per-weight step sizes (Adam).

    ``means`` has the mean features and the label of some groups of further rows; together they weigh as much as all rows.
    With no rows, or labels of one class only, the weights stay 0 and the intercept gives the smoothed class share.
    """
    labels = np.asarray(labels, np.float64)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    w = np.zeros(size + 1)
    w[-1] = np.log(share / (1 - share))
    if len(labels) == 0 or labels.min() == labels.max():
        return w[:-1], float(w[-1])
    first, second, slope = np.zeros_like(w), np.zeros_like(w), np.zeros_like(w)
    parts = [(part := rows.take(which), labels[which], np.repeat(np.arange(len(which)), np.diff(part.bounds)))
             for which in np.array_split(np.random.default_rng(0).permutation(len(rows)), -(-len(rows) // batch))]
    step = 0
    for epoch in range(epochs):
        for part, wanted, row_of in parts:
            step += 1
            error = (sigmoid(part.dot(w) + w[-1]) - wanted) / len(wanted)
            slope[:-1] = np.bincount(part.index, error[row_of] * part.values, size)
            slope[-1] = error.sum()
            if means is not None and len(means[1]):
                error = (sigmoid(means[0] @ w[:-1] + w[-1]) - means[1]) / len(means[1])
                slope[:-1] = (slope[:-1] + error @ means[0]) / 2
                slope[-1] = (slope[-1] + error.sum()) / 2
            slope += penalty * w
            first += 0.1 * (slope - first)
            second += 0.01 * (slope ** 2 - second)
            pace = rate * (1 - epoch / epochs)
            w -= pace * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_calibration(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> np.ndarray:
    """Slopes and intercept that turn one or more margins into a probability (Platt scaling, by Newton steps).

    ``margins`` has a column per classifier. A small penalty keeps the slopes finite when the classes are apart;
    the labels are softened by one pseudo-row per class for the same reason.
    """
    labels = np.asarray(labels, np.float64)
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels > 0.5, (good + 1) / (good + 2), 1 / (bad + 2))
    margins = np.asarray(margins, np.float64)
    margins = margins[:, None] if margins.ndim == 1 else margins
    spread = np.r_[np.maximum(margins.std(axis=0), 1e-6) if len(labels) else np.ones(margins.shape[1]), 1.0]
    x = np.column_stack([margins, np.ones(len(labels))]) / spread
    beta = np.zeros(x.shape[1])
    for _ in range(steps):
        p = sigmoid(x @ beta)
        slope = x.T @ (p - target) + 0.1 * beta
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        move = np.linalg.solve(curve, slope)
        beta -= np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return beta / spread
