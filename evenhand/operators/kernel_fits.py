"""Support vector machines with a Gaussian kernel.

The kernel ``exp(-gamma |x - x'|^2)`` is approximated on landmark rows (Nyström's method), which
turns each machine into a linear one. ``LandmarkFeatures`` gives its features for every row of a
table, so that one machine can be fitted on all of them. ``fit_machines`` fits many machines at
once, each on a bounded sample that the caller takes, so every fit fits one task; the fits are
dealt over the cluster. Scoring covers all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.learn import feature_matrix
from evenhand.operators.linear_fits import Fit, fit_arrays

LANDMARKS = 256
#: Directions of the landmarks' kernel with a smaller share of the largest eigenvalue are left out.
LEAST_EIGENVALUE = 1e-8
#: The landmarks of a table are chosen from this many of its rows.
LANDMARK_SAMPLE = 8192


def kernel(x: np.ndarray, landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """The kernel of every row with every landmark."""
    distances = (x**2).sum(axis=1)[:, None] + (landmarks**2).sum(axis=1) - 2.0 * x @ landmarks.T
    return np.exp(-gamma * np.maximum(distances, 0.0))


def choose_landmarks(x: np.ndarray, counts: np.ndarray, most: int = LANDMARKS) -> np.ndarray:
    """Different rows: the most frequent ones as one half, any others as the other."""
    rows, number = np.unique(x, axis=0, return_inverse=True)
    order = np.argsort(-np.bincount(number.ravel(), weights=counts), kind="stable")
    others = np.random.default_rng(0).permutation(order[most // 2 :])
    return rows[np.concatenate([order[: most // 2], others])[:most]]


def kernel_directions(landmarks: np.ndarray, gamma: float) -> np.ndarray:
    """Turns the kernels of a row with the landmarks into features whose products are the kernel."""
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks, gamma))
    some = values > LEAST_EIGENVALUE * values[-1]
    return vectors[:, some] / np.sqrt(values[some])


def sample_landmarks(df: DataFrame, inputs: Sequence[str], key: str, most: int = LANDMARKS) -> np.ndarray:
    """At most ``most`` different rows of ``inputs``, from a sample drawn by a hash of ``key``."""
    rows = df.select(*inputs, F.xxhash64(key).alias("_draw"))
    # Few rows beyond the sample are sorted, however many partitions there are.
    share = 2 * LANDMARK_SAMPLE / max(1, rows.count())
    while share < 1:
        lowest = rows.where(F.col("_draw") < int((share - 0.5) * 2**64))
        if lowest.count() >= LANDMARK_SAMPLE:
            rows = lowest
            break
        share *= 4
    sample = rows.orderBy("_draw").limit(LANDMARK_SAMPLE).toPandas()
    x = feature_matrix(sample, inputs)
    return choose_landmarks(x, np.ones(len(x)), most)


@dataclass(frozen=True)
class LandmarkFeatures:
    """Features whose products are close to the kernel, for every row of a table."""

    landmarks: np.ndarray
    turn: np.ndarray
    gamma: float

    @staticmethod
    def of(landmarks: np.ndarray, gamma: float) -> LandmarkFeatures:
        return LandmarkFeatures(landmarks, kernel_directions(landmarks, gamma), gamma)

    @property
    def width(self) -> int:
        return self.turn.shape[1]

    def of_rows(self, x: np.ndarray) -> np.ndarray:
        """The features of every row of ``x``."""
        return kernel(x, self.landmarks, self.gamma) @ self.turn


@dataclass(frozen=True)
class KernelMachine:
    """The margin of a row is the sum of its kernels with the landmarks times ``weights``, plus ``intercept``."""

    gamma: float
    weights: np.ndarray
    intercept: float


def fit_machine(x: np.ndarray, y: np.ndarray, w: np.ndarray, landmarks: np.ndarray, gamma: float, c: float) -> list[KernelMachine]:
    """A hinge-loss machine for every weighting (column of ``w``)."""
    turn = kernel_directions(landmarks, gamma)
    points = fit_arrays(kernel(x, landmarks, gamma) @ turn, y, w, [Fit("hinge", c, k) for k in range(w.shape[1])])
    return [KernelMachine(gamma, turn @ point[:-1], float(point[-1])) for point in points]


def fit_machines(
    spark: SparkSession, x: np.ndarray, y: np.ndarray, w: np.ndarray, landmarks: np.ndarray, grid: Sequence[tuple[float, float]]
) -> list[list[KernelMachine]]:
    """``fit_machine`` for every (gamma, C) of ``grid``, each in a task of its own."""
    sample = spark.sparkContext.broadcast((x, y, w, landmarks))

    def fit(batches):
        for batch in batches:
            for number, gamma, c in batch.itertuples(index=False):
                machines = fit_machine(*sample.value, gamma, c)
                weights = [[*machine.weights, machine.intercept] for machine in machines]
                yield pd.DataFrame({"number": number, "weighting": range(len(machines)), "weights": weights})

    rows = [(k, float(gamma), float(c)) for k, (gamma, c) in enumerate(grid)]
    tasks = spark.createDataFrame(rows, "number int, gamma double, c double").repartitionByRange(len(rows), "number")
    found = tasks.mapInPandas(fit, "number int, weighting int, weights array<double>").toPandas()
    sample.unpersist()
    out: list[list[KernelMachine]] = [[] for _ in rows]
    for number, _, weights in found.sort_values(["number", "weighting"]).itertuples(index=False):
        out[number].append(KernelMachine(rows[number][1], np.array(weights[:-1]), float(weights[-1])))
    return out
