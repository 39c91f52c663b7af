"""Many linear classifiers fitted together: each pass over the rows serves all of them.

A fit minimizes ``0.5 ||b||^2 + C * sum w * loss`` with a free intercept. Rows carry an array
of weights and an array of labels, and every fit names those it uses. That covers row weights,
cross-validation (weight 0 in the fold held out) and copies counted once. A fit may also leave
features out. The loss is one of ``LOSSES``.

Each step takes two passes. The first sums gradient and curvature of every fit, the second the
loss at a few trial points along several damped Newton directions, of which the best is taken.
The plain hinge loss has no curvature, so its corner is rounded over a width that shrinks step
by step; the last width, ``ROUNDING[-1]``, moves a row's loss by at most a quarter of it.

The passes can run over a DataFrame (``fit_rows``) or over arrays in memory (``fit_arrays``).
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from evenhand.operators.learn import partition_sums, training_rows

LOSSES = ("logistic", "hinge", "squared_hinge")
ROUNDING = tuple(4.0 / 2**k for k in range(10))
DAMPING = (1e-9, 1e-5, 1e-3, 1e-1)
LENGTHS = (1.0, 0.6, 0.3, 0.1, 0.02)
#: A fit is done once a step gains less than this share of the objective, and its corner made
#: sharper once it gains less than ``SHARPER_GAIN``.
LEAST_GAIN = {"logistic": 1e-12, "squared_hinge": 1e-12, "hinge": 1e-6}
SHARPER_GAIN = 1e-4
MOST_STEPS = 200

Rows = tuple[np.ndarray, np.ndarray, np.ndarray]  # features with a last column of ones, labels, weights
Sums = Callable[[Callable[[Rows], np.ndarray], int], np.ndarray]


@dataclass(frozen=True)
class Fit:
    """One classifier to fit: its loss and C, the positions of its weight and label, and features to leave out."""

    loss: str
    c: float = 1.0
    weight: int = 0
    label: int = 0
    without: tuple[int, ...] = ()


def loss_of(kind: str, z: np.ndarray, y: np.ndarray, width: float) -> np.ndarray:
    """Loss of every margin ``z``; ``y`` has the labels 0 or 1 in a shape that fits."""
    if kind == "logistic":
        return np.logaddexp(0.0, z) - y * z
    slack = 1.0 - (2.0 * y - 1.0) * z
    if kind == "squared_hinge":
        return np.maximum(slack, 0.0) ** 2
    return np.where(slack >= width, slack, np.maximum(slack + width, 0.0) ** 2 / (4.0 * width))


def _slopes(kind: str, z: np.ndarray, y: np.ndarray, width: float) -> tuple[np.ndarray, np.ndarray]:
    """First and second derivative of the loss by the margin."""
    if kind == "logistic":
        p = 1.0 / (1.0 + np.exp(-np.clip(z, -500.0, 500.0)))
        return p - y, p * (1.0 - p)
    sign = 2.0 * y - 1.0
    slack = 1.0 - sign * z
    if kind == "squared_hinge":
        return -2.0 * sign * np.maximum(slack, 0.0), 2.0 * (slack > 0)
    return -sign * np.clip((slack + width) / (2.0 * width), 0.0, 1.0), (np.abs(slack) < width) / (2.0 * width)


def _minimize(fits: Sequence[Fit], size: int, sums: Sums) -> np.ndarray:
    """Coefficients of every fit, the intercept last; ``sums`` adds up a function of the rows."""
    penalty = np.append(np.ones(size - 1), 0.0)
    upper = np.triu_indices(size)
    points = np.zeros((len(fits), size))
    sharpness = np.array([0 if fit.loss == "hinge" else len(ROUNDING) - 1 for fit in fits])
    steps = np.array([(damping, length) for damping in DAMPING for length in LENGTHS])
    used = 1 + max(fit.weight for fit in fits)
    spread = sums(lambda rows: (rows[2][:, :used].T @ rows[0] ** 2).ravel(), used * size).reshape(used, size)
    active = list(range(len(fits)))
    for _ in range(MOST_STEPS):
        if not active:
            return points

        def slopes(rows: Rows, active=tuple(active)) -> np.ndarray:
            x, y, w = rows
            out = []
            for k in active:
                first, second = _slopes(fits[k].loss, x @ points[k], y[:, fits[k].label], ROUNDING[sharpness[k]])
                weight = w[:, fits[k].weight]
                some = weight * second > 0
                part = x[some]
                out += [x.T @ (weight * first), ((part.T * (weight * second)[some]) @ part)[upper]]
            return np.concatenate(out)

        found = sums(slopes, len(active) * (size + len(upper[0]))).reshape(len(active), -1)
        trials = np.empty((len(active), len(steps) + 1, size))
        for j, k in enumerate(active):
            gradient = penalty * points[k] + fits[k].c * found[j, :size]
            curvature = np.zeros((size, size))
            curvature[upper] = fits[k].c * found[j, size:]
            curvature += np.triu(curvature, 1).T + np.diag(penalty)
            out = list(fits[k].without)
            gradient[out], curvature[out], curvature[:, out], curvature[out, out] = 0.0, 0.0, 0.0, 1.0
            scale = penalty + fits[k].c * spread[fits[k].weight] + 1e-12
            turns = {d: np.linalg.solve(curvature + np.diag(d * scale), -gradient) for d in DAMPING}
            trials[j, 0] = points[k]
            trials[j, 1:] = [points[k] + length * turns[damping] for damping, length in steps]

        def losses(rows: Rows, active=tuple(active), trials=trials) -> np.ndarray:
            x, y, w = rows
            return np.concatenate([
                w[:, fits[k].weight]
                @ loss_of(fits[k].loss, x @ trials[j].T, y[:, fits[k].label, None], ROUNDING[sharpness[k]])
                for j, k in enumerate(active)
            ])

        loss = sums(losses, trials.shape[0] * trials.shape[1]).reshape(trials.shape[:2])
        objective = 0.5 * (penalty * trials**2).sum(axis=2) + np.array([[fits[k].c] for k in active]) * loss
        still = []
        for j, k in enumerate(active):
            best = int(np.argmin(objective[j]))
            points[k] = trials[j, best]
            last = sharpness[k] == len(ROUNDING) - 1
            least = LEAST_GAIN[fits[k].loss] if last else SHARPER_GAIN
            gains = objective[j, 0] - objective[j, best] > least * abs(objective[j, best])
            sharpness[k] += not gains and not last
            if gains or not last:
                still.append(k)
        active = still
    warnings.warn(f"{len(active)} of {len(fits)} fits stopped after {MOST_STEPS} steps: {fits[active[0]]}", stacklevel=2)
    return points


def fit_arrays(x: np.ndarray, y: np.ndarray, weights: np.ndarray, fits: Sequence[Fit]) -> np.ndarray:
    """``fit_rows`` for features, labels 0 or 1 and weights (a column per weighting) in memory."""
    rows = np.hstack([x, np.ones((len(x), 1))]), y[:, None], weights
    return _minimize(fits, x.shape[1] + 1, lambda function, _: function(rows))


def fit_rows(rows: DataFrame, width: int, fits: Sequence[Fit]) -> np.ndarray:
    """Coefficients of every fit over all rows, one line per fit with the intercept last.

    ``rows`` has the arrays ``x`` (``width`` numbers), ``y`` (labels 0 or 1) and ``w`` (weights).
    """
    rows = training_rows(rows.select("x", "y", "w"))

    def sums(function: Callable[[Rows], np.ndarray], size: int) -> np.ndarray:
        def of_batch(batch) -> np.ndarray:
            x, y, w = (np.stack(batch[name].to_numpy()).astype(float) for name in ("x", "y", "w"))
            return function((np.hstack([x, np.ones((len(x), 1))]), y, w))

        return partition_sums(rows, ["x", "y", "w"], size, of_batch)

    try:
        return _minimize(fits, width + 1, sums)
    finally:
        rows.unpersist()
