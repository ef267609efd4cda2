"""Logistic regression on a bounded sample: sparse rows, held-out calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class Sparse:
    """A matrix as (row, column, value) entries, sorted by row."""

    row: np.ndarray
    col: np.ndarray
    value: np.ndarray
    rows: int
    cols: int

    def times(self, w: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.value * w[self.col], self.rows)

    def times_rows(self, e: np.ndarray) -> np.ndarray:
        return np.bincount(self.col, self.value * e[self.row], self.cols)

    def take(self, rows: np.ndarray) -> Sparse:
        place = np.full(self.rows, -1)
        place[rows] = np.arange(len(rows))
        at = place[self.row]
        keep = at >= 0
        return Sparse(at[keep], self.col[keep], self.value[keep], len(rows), self.cols)


def fit(x: Sparse, y: np.ndarray, importance: np.ndarray | None = None, penalty: float = 1e-3, steps: int = 150, rate: float = 0.3) -> tuple[np.ndarray, float]:
    """Weights and intercept that minimise the penalised log loss, by Adam over all rows at once."""
    share = np.ones(len(y)) if importance is None else importance
    share = share / max(share.sum(), 1e-9)
    w, b = np.zeros(x.cols), 0.0
    m, v = np.zeros(x.cols + 1), np.zeros(x.cols + 1)
    for step in range(1, steps + 1):
        error = (sigmoid(x.times(w) + b) - y) * share
        gradient = np.append(x.times_rows(error) + penalty * w * 1e-2, error.sum())
        m += 0.1 * (gradient - m)
        v += 0.01 * (gradient**2 - v)
        move = rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        w -= move[:-1]
        b -= move[-1]
    return w, float(b)


def calibrate(margins: np.ndarray, y: np.ndarray, importance: np.ndarray | None = None) -> np.ndarray:
    """Scales and an offset that turn margins (one column per model) into log odds, on held-out rows.

    Targets are drawn in by half a row each, so that a clean split gives finite odds.
    """
    x = np.column_stack([margins, np.ones(len(y))])
    share = np.ones(len(y)) if importance is None else importance
    n1, n0 = y.sum(), len(y) - y.sum()
    target = np.where(y > 0, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    start = np.append(np.ones(x.shape[1] - 1) / max(1, x.shape[1] - 1), 0.0)

    def loss(a: np.ndarray) -> float:
        z = x @ a
        return share @ (np.logaddexp(0, z) - target * z) + 5e-3 * ((a - start) ** 2).sum()

    a = start.copy()
    for _ in range(50):
        p = sigmoid(x @ a)
        hessian = (x * (share * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(a))
        step = np.linalg.solve(hessian, x.T @ (share * (p - target)) + 1e-2 * (a - start))
        # Far out on the curve a full step overshoots, up to the wrong sign; shorten it until it helps.
        while loss(a - step) > loss(a) and np.abs(step).max() > 1e-9:
            step = step / 2
        if np.abs(step).max() <= 1e-9:
            break
        a = a - step
    return a
