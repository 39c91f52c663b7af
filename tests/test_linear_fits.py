"""Linear and kernel classifiers against plain NumPy, on made-up rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from evenhand.operators import curves, learn
from evenhand.operators.kernel_fits import choose_landmarks, fit_machines, kernel
from evenhand.operators.linear_fits import Fit, fit_arrays, fit_rows


def newton_logistic(x: np.ndarray, y: np.ndarray, w: np.ndarray, c: float) -> np.ndarray:
    """Coefficients that minimize 0.5 |b|^2 + c sum w logloss, the intercept last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    penalty, point = np.append(np.ones(x.shape[1] - 1), 1e-12), np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ point))
        gradient = penalty * point + c * x.T @ (w * (p - y))
        point = point - np.linalg.solve(np.diag(penalty) + c * (x.T * (w * p * (1 - p))) @ x, gradient)
    return point


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 4))
    y = (x @ [1.0, -2.0, 0.5, 0.0] + rng.normal(size=400) > 0.7).astype(float)
    return x, np.stack([y, x[:, 3] > 0], axis=1).astype(float), np.stack([np.ones(400), rng.integers(0, 4, 400)], axis=1).astype(float)


def test_weights_labels_and_features_of_fits(spark, rows):
    x, y, w = rows
    df = spark.createDataFrame([(a.tolist(), b.tolist(), c.tolist()) for a, b, c in zip(x, y, w, strict=True)],
                               "x array<double>, y array<double>, w array<double>").repartition(3)
    fits = [Fit("logistic", 2.0), Fit("logistic", 0.5, weight=1), Fit("logistic", 1.0, label=1, without=(1, 3))]
    found = fit_rows(df, 4, fits)
    np.testing.assert_allclose(found[0], newton_logistic(x, y[:, 0], w[:, 0], 2.0), atol=1e-5)
    np.testing.assert_allclose(found[1], newton_logistic(x, y[:, 0], w[:, 1], 0.5), atol=1e-5)
    np.testing.assert_allclose(found[2][[0, 2, 4]], newton_logistic(x[:, [0, 2]], y[:, 1], w[:, 0], 1.0), atol=1e-5)
    assert found[2][1] == found[2][3] == 0


def test_hinge_fit_is_near_the_best_line():
    rng = np.random.default_rng(8)
    x = rng.normal(size=(60, 1)) * 5
    y = (x[:, 0] + rng.normal(size=60) * 3 > 1).astype(float)
    for c in (0.01, 1.0, 1000.0):
        def objective(slope, offset, c=c):
            slack = np.maximum(0, 1 - (2 * y - 1) * (np.multiply.outer(slope, x[:, 0]) + np.asarray(offset)[..., None]))
            return 0.5 * np.square(slope) + c * slack.sum(axis=-1)

        slope, offset = fit_arrays(x, y, np.ones((60, 1)), [Fit("hinge", c)])[0]
        best = objective(*np.meshgrid(np.linspace(-1, 2, 301), np.linspace(-3, 3, 301))).min()
        assert objective(slope, offset) <= 1.005 * best


def test_kernel_machine_learns_what_no_line_can(spark):
    rng = np.random.default_rng(2)
    x = rng.uniform(-2, 2, (600, 2))
    y = (x[:, 0] * x[:, 1] > 0).astype(float)
    landmarks = choose_landmarks(x[:400], np.ones(400), 100)
    assert landmarks.shape == (100, 2)
    machines = fit_machines(spark, x[:400], y[:400], np.ones((400, 1)), landmarks, [(1.0, 10.0), (0.5, 1.0)])
    line = fit_arrays(x[:400], y[:400], np.ones((400, 1)), [Fit("hinge", 1.0)])[0]
    assert ((x[400:] @ line[:-1] + line[-1] > 0) == y[400:]).mean() < 0.7
    for machine, in machines:
        margin = kernel(x[400:], landmarks, machine.gamma) @ machine.weights + machine.intercept
        assert ((margin > 0) == y[400:]).mean() > 0.9


def test_sums_over_many_partitions(spark):
    df = spark.range(500).repartition(40)
    total = learn.partition_sums(df, ["id"], 2, lambda batch: np.array([batch["id"].sum(), len(batch)], float), fan_in=3)
    assert total.tolist() == [124750.0, 500.0]


def test_one_long_vector_reaches_the_driver(spark, monkeypatch):
    received, to_arrow = [], DataFrame.toArrow
    monkeypatch.setattr(type(spark.range(1)), "toArrow", lambda df: received.append(to_arrow(df)) or received[-1])
    total = learn.partition_sums(spark.range(80).repartition(40), ["id"], 20_000, lambda batch: np.full(20_000, float(len(batch))))
    assert total.tolist() == [80.0] * 20_000
    assert [table.num_rows for table in received] == [1]


def test_sums_take_few_rows_at_once(spark):
    df = spark.range(0, 9000, 1, 1)
    longest = learn.partition_sums(df, ["id"], 2, lambda batch: np.array([len(batch) > 2048, len(batch)], float))
    assert longest.tolist() == [0.0, 9000.0]


def test_counted_rows_fit_like_repeated_ones(spark):
    rng = np.random.default_rng(5)
    rows = [(rng.normal(size=2).tolist(), int(k % 3 == 0), k % 2, k % 4 + 1) for k in range(60)]
    counted = spark.createDataFrame(rows, "x array<double>, y int, fold int, n int")
    repeated = counted.selectExpr("x", "y", "fold", "explode(sequence(1, n)) as k")
    for kind in learn.LOSSES:
        a = learn.fit_linear_grid(counted, "x", "y", "fold", 2, [0.5], kind, 2, count_col="n")
        b = learn.fit_linear_grid(repeated, "x", "y", "fold", 2, [0.5], kind, 2)
        assert all(np.allclose(a[k], b[k], atol=1e-7) for k in b)


def test_area_under_curve_counts_ties_half(spark):
    rng = np.random.default_rng(4)
    rows = [(k % 3, float(score), int(label)) for k, (score, label) in enumerate(zip(rng.integers(0, 9, 300) / 8, rng.integers(0, 2, 300), strict=True))]
    rows += [(7, 0.5, 1), (7, 0.25, 1)]
    found = {r["k"]: r["auc"] for r in curves.area_under_curve(spark.createDataFrame(rows, "k int, score double, label int"), ["k"]).collect()}
    for key in (0, 1, 2):
        ones, zeros = ([s for k, s, y in rows if k == key and y == label] for label in (1, 0))
        assert found[key] == pytest.approx(np.mean([(a > b) + (a == b) / 2 for a in ones for b in zeros]))
    assert found[7] is None


def test_area_under_curve_of_no_rows(spark):
    empty = spark.createDataFrame([], "k int, score double, label int")
    assert curves.area_under_curve(empty, ["k"]).select(F.col("auc")).count() == 0
