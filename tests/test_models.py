"""Model jobs: fitted objectives against a NumPy solve, and scoring with given weights."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.operators import learn
from evenhand.plans import models as md
from tests.compare import assert_same_rows, duck_rows, spark_rows


def _design_arrays(spark, root):
    design, names = md.census_design(spark, root)
    rows = design.filter(F.col("source") == "train").select(*names, "label").toPandas()
    return rows[names].to_numpy(float), rows["label"].to_numpy(float), names


def _logistic_objective(beta, x, y, c):
    z = x @ beta[:-1] + beta[-1]
    return c * np.sum(np.logaddexp(0, z) - y * z) + 0.5 * np.sum(beta[:-1] ** 2)


def _newton(grad_hess, beta, iters=100):
    for _ in range(iters):
        g, h = grad_hess(beta)
        step = np.linalg.solve(h, -g)
        beta = beta + step
        if np.max(np.abs(step)) < 1e-13:
            break
    return beta


def test_logistic_reaches_the_minimum(spark, root):
    x, y, names = _design_arrays(spark, root)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    xs = np.hstack([(x - mu) / sd, np.ones((len(x), 1))])
    pen = np.append(1 / sd ** 2, 0)

    def gh(b):
        p = 1 / (1 + np.exp(-(xs @ b)))
        return pen * b + 100 * xs.T @ (p - y), np.diag(pen) + 100 * (xs.T * (p * (1 - p))) @ xs

    bs = _newton(gh, np.zeros(xs.shape[1]))
    best = np.append(bs[:-1] / sd, bs[-1] - np.sum(bs[:-1] * mu / sd))
    got = {r["feature"]: r["coefficient"] for r in md.logistic_regression(spark, root).collect()}
    mine = np.array([got[n] for n in names] + [got["intercept"]])
    f_best, f_mine = _logistic_objective(best, x, y, 100), _logistic_objective(mine, x, y, 100)
    assert (f_mine - f_best) / f_best < 1e-6


def test_squared_hinge_reaches_the_minimum(spark, root):
    x, y01, names = _design_arrays(spark, root)
    y = 2 * y01 - 1
    design, _ = md.census_design(spark, root)
    model = learn.fit_squared_hinge(design.filter(F.col("source") == "train"), names, "label", 1.0)

    def objective(w, b):
        slack = np.maximum(0, 1 - y * (x @ w + b))
        return 0.5 * np.sum(w ** 2) + np.sum(slack ** 2)

    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    xs = np.hstack([(x - mu) / sd, np.ones((len(x), 1))])
    pen = np.append(1 / sd ** 2, 0)

    def gh(b):
        s = 1 - y * (xs @ b)
        a = s > 0
        return pen * b - 2 * xs[a].T @ (s[a] * y[a]), np.diag(pen + 1e-12) + 2 * xs[a].T @ xs[a]

    bs = _newton(gh, np.zeros(xs.shape[1]))
    w_best, b_best = bs[:-1] / sd, bs[-1] - np.sum(bs[:-1] * mu / sd)
    f_best, f_mine = objective(w_best, b_best), objective(model.weights, model.intercept)
    assert (f_mine - f_best) / f_best < 1e-6


@pytest.mark.parametrize("job,sql", [(md.score_rows, md.SCORE_ROWS_SQL), (md.network_predict, md.NETWORK_PREDICT_SQL)],
                         ids=["score_rows", "network_predict"])
def test_given_weights_match_sql(spark, root, duck, job, sql):
    df = job(spark, root)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck, sql, cols), key=[0])


def test_kernel_machine_learns_what_no_line_can(spark):
    """Points made up for the test: inside a circle or outside."""
    rng = np.random.default_rng(0)
    points = rng.uniform(-2, 2, (3000, 2))
    rows = [(k, float(x), float(y), int(x * x + y * y < 2.5)) for k, (x, y) in enumerate(points)]
    df = spark.createDataFrame(rows, "id long, x double, y double, label int")
    train, test = df.filter("id < 2000"), df.filter("id >= 2000")
    right = (F.col("prediction") == F.col("label")).cast("double")
    line = learn.fit_squared_hinge(train, ["x", "y"], "label", 1.0)
    by_line = test.withColumn("prediction", (line.margin() > 0).cast("int")).agg(F.avg(right)).first()[0]
    for gamma in (0.1, 10.0):
        machine = md.fit_rbf_svm(train, ["x", "y"], ["id", "label"], gamma)
        by_kernel = machine.predict(test, ["x", "y"], ["id", "label"]).agg(F.avg(right)).first()[0]
        assert by_kernel > 0.95 > by_line + 0.2


def test_kernel_features_are_never_kept(spark, monkeypatch):
    """Points made up for the test."""
    df = spark.createDataFrame([(k, k / 40, k % 7 / 7, int(k % 7 > 3)) for k in range(80)], "id long, x double, y double, label int")
    kept, persist = [], type(df).persist
    monkeypatch.setattr(type(df), "persist", lambda self, *level: kept.extend(self.columns) or persist(self, *level))
    md.fit_rbf_svm(df, ["x", "y"], ["id", "label"])
    assert kept and "features" not in kept


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    net = learn.Network.init(4, 3, 1)
    adv = np.array([0.3, -0.2, 0.5, 0.1, 0.7])
    x = rng.normal(size=(20, 4))
    y = (rng.random(20) > 0.5).astype(float)
    a = (rng.random(20) > 0.5).astype(float)
    w = rng.random(20) + 0.5
    out = learn._network_grads(net, adv, x, y, a, w, True)
    n = net.flat().size
    g_p, g_a = out[1:1 + n], out[2 + n:2 + 2 * n]
    base = net.flat()
    eps = 1e-6
    for k in range(0, n, 3):
        up, down = base.copy(), base.copy()
        up[k] += eps
        down[k] -= eps
        net.set_flat(up)
        lu = learn._network_grads(net, adv, x, y, a, w, True)
        net.set_flat(down)
        ld = learn._network_grads(net, adv, x, y, a, w, True)
        net.set_flat(base)
        assert abs((lu[0] - ld[0]) / (2 * eps) - g_p[k]) < 1e-4
        assert abs((lu[1 + n] - ld[1 + n]) / (2 * eps) - g_a[k]) < 1e-4
    g_adv = out[2 + 2 * n:]
    for k in range(5):
        up, down = adv.copy(), adv.copy()
        up[k] += eps
        down[k] -= eps
        lu = learn._network_grads(net, up, x, y, a, w, True)[1 + n]
        ld = learn._network_grads(net, down, x, y, a, w, True)[1 + n]
        assert abs((lu - ld) / (2 * eps) - g_adv[k]) < 1e-4


def test_networks_trained_together_equal_networks_trained_alone(spark):
    # Made-up rows: 300 random feature arrays, labels and groups.
    rng = np.random.default_rng(3)
    x = rng.normal(size=(300, 6))
    rows = [(x[i].tolist(), float(x[i, 0] > 0), float(x[i, 1] > 0), 1.0) for i in range(300)]
    df = spark.createDataFrame(rows, "x array<double>, y double, a double, w double").repartition(3)
    together = learn.train_networks(df, "x", "y", "a", "w", 6, [False, True], hidden=5, steps=4)
    for (net, adv), with_adv in zip(together, [False, True]):
        alone, alone_adv = learn.train_network(df, "x", "y", "a" if with_adv else None, "w", 6, hidden=5, steps=4)
        np.testing.assert_allclose(net.flat(), alone.flat(), rtol=1e-12, atol=1e-12)
        assert (adv is None) == (alone_adv is None)
        if adv is not None:
            np.testing.assert_allclose(adv, alone_adv, rtol=1e-12, atol=1e-12)


def test_logistic_newton_reaches_the_minimum(spark, root):
    x, y, names = _design_arrays(spark, root)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    xs = np.hstack([(x - mu) / sd, np.ones((len(x), 1))])

    def gh(b):
        p = 1 / (1 + np.exp(-(xs @ b)))
        pen = np.append(np.ones(len(names)), 0)
        return pen * b + 100 * xs.T @ (p - y), np.diag(pen) + 100 * (xs.T * (p * (1 - p))) @ xs

    best = _newton(gh, np.zeros(xs.shape[1]))
    design, _ = md.census_design(spark, root)
    scaled = md._scaled_inputs(design, names, design.filter(F.col("source") == "train"))
    model = learn.fit_logistic_newton(scaled.filter(F.col("source") == "train"), names, "label", 100.0)
    mine = np.append(model.weights, model.intercept)
    f_best = _logistic_objective(best, xs[:, :-1], y, 100)
    f_mine = _logistic_objective(mine, xs[:, :-1], y, 100)
    assert (f_mine - f_best) / f_best < 1e-9


def test_array_newton_squared_hinge_reaches_the_minimum(spark):
    # Made-up rows: 400 random feature arrays with noisy labels.
    rng = np.random.default_rng(11)
    x = rng.normal(size=(400, 5))
    y01 = (x @ np.array([1.0, -2.0, 0.5, 0.0, 1.5]) + rng.normal(scale=1.0, size=400) > 0).astype(float)
    df = spark.createDataFrame([(x[i].tolist(), float(y01[i])) for i in range(400)], "x array<double>, y double")
    beta = learn.fit_array_newton(df, "x", "y", 2.0, "squared_hinge", 5)
    xs = np.hstack([x, np.ones((400, 1))])
    y = 2 * y01 - 1
    pen = np.append(np.ones(5), 0)

    def objective(b):
        slack = np.maximum(0, 1 - y * (xs @ b))
        return 0.5 * np.sum(pen * b ** 2) + 2.0 * np.sum(slack ** 2)

    def gh(b):
        slack = 1 - y * (xs @ b)
        act = slack > 0
        g = pen * b - 4.0 * xs[act].T @ (slack[act] * y[act])
        return g, np.diag(pen) + 4.0 * xs[act].T @ xs[act]

    best = _newton(gh, np.zeros(6))
    assert (objective(beta) - objective(best)) / objective(best) < 1e-9
    # Its margin column agrees with NumPy.
    got = np.array([r["m"] for r in df.select(learn.linear_margin("x", beta).alias("m")).collect()])
    np.testing.assert_allclose(got, xs @ beta, rtol=1e-9, atol=1e-9)


def test_reweighed_logistic_reaches_the_minimum(spark, root):
    design, names = md.census_design(spark, root)
    rows = design.filter(F.col("source") == "train").select(*names, "label", "priv").toPandas()
    y, priv, w = rows["label"].to_numpy(float), rows["priv"].to_numpy(float), np.ones(len(rows))
    known = ~np.isnan(priv)
    for g in (0, 1):
        for label in (0, 1):
            cell = (priv == g) & (y == label)
            w[cell] = (priv == g).sum() * (known & (y == label)).sum() / (known.sum() * cell.sum())
    x = rows[names].to_numpy(float)
    mu, sd = x.mean(0), x.std(0)
    sd[sd == 0] = 1
    xs = np.hstack([(x - mu) / sd, np.ones((len(x), 1))])
    pen = np.append(1 / sd ** 2, 0)

    def gh(b):
        p = 1 / (1 + np.exp(-(xs @ b)))
        return pen * b + 100 * xs.T @ (w * (p - y)), np.diag(pen) + 100 * (xs.T * (w * p * (1 - p))) @ xs

    bs = _newton(gh, np.zeros(xs.shape[1]))
    best = np.append(bs[:-1] / sd, bs[-1] - np.sum(bs[:-1] * mu / sd))
    got = {r["feature"]: r["coefficient"] for r in md.logistic_regression(spark, root, reweighed=True).collect()}
    np.testing.assert_allclose([got[n] for n in [*names, "intercept"]], best, rtol=1e-2, atol=1e-3)


def test_plain_network_beats_the_larger_class(spark, root):
    rows = {r["source"]: r for r in md.plain_network(spark, root).collect()}
    design, _ = md.census_design(spark, root)
    share = design.filter(F.col("source") == "train").agg(F.avg("label")).first()[0]
    assert rows["train"]["accuracy"] > max(share, 1 - share)
