"""Searches, mitigations, networks and retrained models against plain NumPy and pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from evenhand.functions import THRESHOLD_GRID
from evenhand.plans import mitigations, networks, retraining, searches
from evenhand.sources.tables import table_path
from tests.test_linear_fits import newton_logistic


def _table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(root, name))


def _balanced(said: np.ndarray, y: np.ndarray) -> float:
    return (said[y == 1].mean() + 1 - said[y == 0].mean()) / 2


def _best_threshold(p: np.ndarray, y: np.ndarray) -> float:
    return THRESHOLD_GRID[int(np.argmax([_balanced(p > t, y) for t in THRESHOLD_GRID]))]


def _metrics(said: np.ndarray, y: np.ndarray, priv: np.ndarray) -> dict[str, float]:
    rate = [said[priv == g].mean() for g in (0, 1)]
    tpr = [said[(priv == g) & (y == 1)].mean() for g in (0, 1)]
    fpr = [said[(priv == g) & (y == 0)].mean() for g in (0, 1)]
    return {
        "accuracy": (said == y).mean(), "statistical_parity_difference": rate[0] - rate[1], "disparate_impact": rate[0] / rate[1],
        "equal_opportunity_difference": tpr[0] - tpr[1], "average_odds_difference": (tpr[0] - tpr[1] + fpr[0] - fpr[1]) / 2,
    }


def _reweighed(x: np.ndarray, y: np.ndarray, priv: np.ndarray, part: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probabilities of the models without and with reweighing; 0/1 features, ``part`` below 14 is train."""
    train = part < 14
    sd = x[train].std(axis=0)
    x = (x - x[train].mean(axis=0)) / np.where(sd > 0, sd, 1)
    w = np.ones(len(y))
    for g in (0, 1):
        for label in (0, 1):
            cell = (priv == g) & (y == label)
            w[cell] = (train & (priv == g)).sum() * (train & (y == label)).sum() / (train.sum() * (train & cell).sum())
    points = [newton_logistic(x[train], y[train], weights[train], 1.0) for weights in (np.ones(len(y)), w)]
    return tuple(1 / (1 + np.exp(-(x @ b[:-1] + b[-1]))) for b in points)


def _assert_metrics(row, expected: dict[str, float]) -> None:
    for name in expected.keys() & set(row.asDict()):
        assert row[name] == pytest.approx(expected[name], abs=1e-9), name


def test_credit_reweighing(spark, root):
    t = _table(root, "credit_applicants").drop_duplicates("applicant_id")
    t = t[t["age"].notna() & t["credit"].isin([1, 2])]
    code = {c: t[c].str.strip().str.upper() for c in ("personal_status", "credit_history", "savings", "employment")}
    groups = [("personal_status", "134"), *[("credit_history", g) for g in ("012", "3", "4")],
              *[("savings", g) for g in ("12", "34", "5")], *[("employment", g) for g in ("1", "23", "45")]]
    digit = {"personal_status": "A9", "credit_history": "A3", "savings": "A6", "employment": "A7"}
    priv, y = (t["age"] >= 26).to_numpy(int), (t["credit"] == 1).to_numpy(int)
    x = np.stack([priv, *[code[c].isin([digit[c] + k for k in ends]) for c, ends in groups]], axis=1).astype(float)
    part = (t["applicant_id"] % 20).to_numpy()
    before, after = _reweighed(x, y, priv, part)
    valid, test = (part >= 14) & (part < 17), part >= 17
    threshold = _best_threshold(before[valid], y[valid])
    found = {row["stage"]: row for row in mitigations.credit_reweighing(spark, root).collect()}
    _assert_metrics(found["before"], _metrics(before[test] > threshold, y[test], priv[test]))
    _assert_metrics(found["after"], _metrics(after[test] > threshold, y[test], priv[test]))
    train = part < 14
    assert found["before"]["train_mean_difference"] == pytest.approx(y[train & (priv == 0)].mean() - y[train & (priv == 1)].mean())
    assert abs(found["after"]["train_mean_difference"]) < 1e-6


def test_compare_mitigations(spark, root):
    t = _table(root, "recidivism_cases")
    race = t["race"].str.strip().str.lower()
    t, race = (v[race.isin(["african-american", "caucasian"]) & t["is_violent_recid"].isin([0, 1])] for v in (t, race))
    priv, y = (race == "caucasian").to_numpy(int), (t["is_violent_recid"] == 0).to_numpy(int)
    x = np.stack([priv, t["sex"] == "Female", t["age"] < 25, t["age"] > 45, t["priors_count"] == 0, t["priors_count"] > 3,
                  t["c_charge_degree"].str.contains("F", na=False)], axis=1).astype(float)
    part = (t["case_id"] % 20).to_numpy()
    none, reweighed = _reweighed(x, y, priv, part)
    valid, test = (part >= 14) & (part < 17), part >= 17
    threshold = _best_threshold(none[valid], y[valid])
    own = np.zeros(len(y))
    for g in (0, 1):
        rows = valid & (priv == g)
        own[priv == g] = max(s for s in none[rows] if (none[rows & (y == 1)] >= s).mean() >= 0.79)
    expected = {"none": none > threshold, "reweighing": reweighed > threshold, "group_thresholds": none >= own - 1e-12}
    found = {row["method"]: row for row in mitigations.compare_mitigations(spark, root).collect()}
    assert found.keys() == expected.keys()
    for name, said in expected.items():
        _assert_metrics(found[name], _metrics(said[test], y[test], priv[test]))


def _income(root: str) -> pd.DataFrame:
    t = _table(root, "income_matrix")
    finite = np.array([len(v) == 113 and bool(np.isfinite(v).all()) for v in t["x"]])
    return t[finite & t["y"].isin([0, 1]) & t["a"].isin([0, 1])]


def _divided(x: np.ndarray, train: np.ndarray) -> np.ndarray:
    largest = np.abs(x[train]).max(axis=0)
    return x / np.where(largest > 0, largest, 1)


def test_blind_training(spark, root):
    t = _income(root)
    train, y, a = (t["source"] == "train").to_numpy(), t["y"].to_numpy(), t["a"].to_numpy()
    x = _divided(np.stack(t["x"]), train)
    names = _table(root, "feature_names").sort_values("position")["name"]
    blind = ~names.str.startswith("sex_").to_numpy()
    found = {row["model"]: row for row in mitigations.blind_training(spark, root).collect()}
    for name, some, label in (("aware", blind | True, y), ("blind", blind, y), ("proxy", blind, a)):
        b = newton_logistic(x[train][:, some], label[train], np.ones(train.sum()), 1.0)
        z, labels = x[~train][:, some] @ b[:-1] + b[-1], label[~train]
        pairs = z[labels == 1][:, None] - z[labels == 0]
        auc = ((pairs > 1e-9) + (np.abs(pairs) <= 1e-9) / 2).mean()
        row = found[name]
        assert (row["n"], row["accuracy"]) == (len(z), pytest.approx(((z > 0) == labels).mean()))
        assert row["auc"] == pytest.approx(auc, abs=1e-3)
        gap = abs((z > 0)[a[~train] == 0].mean() - (z > 0)[a[~train] == 1].mean())
        assert row["parity_gap"] == (None if name == "proxy" else pytest.approx(gap))


def _descended(x, y, a, start, debiased: bool):
    """Hidden weights, hidden bias, output weights and output bias after 100 steps."""
    net, u, e, c = [v.copy() for v in start], np.zeros(3), 0.0, 1.0
    for _ in range(100):
        w, b, v, d = net
        hidden = x @ w + b
        z = np.maximum(hidden, 0) @ v + d

        def gradient(by_z, hidden=hidden, v=v):
            inner = by_z[:, None] * v * (hidden > 0)
            return [x.T @ inner, inner.sum(axis=0), np.maximum(hidden, 0).T @ by_z, by_z.sum()]

        step = gradient((1 / (1 + np.exp(-z)) - y) / len(y))
        if debiased:
            s = 1 / (1 + np.exp(-(1 + abs(c)) * z))
            seen = np.stack([s, s * y, s * (1 - y)], axis=1)
            error = (1 / (1 + np.exp(-(seen @ u + e))) - a) / len(y)
            by_s = error * (u[0] + u[1] * y + u[2] * (1 - y)) * s * (1 - s)
            h = gradient(by_s * (1 + abs(c)))
            size, along = sum(np.sum(p * p) for p in h), sum(np.sum(p * q) for p, q in zip(step, h, strict=True))
            if size > 0:
                step = [p - along / size * q - 0.1 * q for p, q in zip(step, h, strict=True)]
            u, e, c = u - 0.5 * seen.T @ error, e - 0.5 * error.sum(), c - 0.5 * np.sign(c) * (by_s @ z)
        net = [p - 0.5 * q for p, q in zip(net, step, strict=True)]
    return net


def test_network_training(spark, root):
    t = _income(root).merge(_table(root, "matrix_splits"), on="row_id")
    split, y, a = t["split"].to_numpy(), t["y"].to_numpy(float), t["a"].to_numpy(float)
    train = split == "train"
    x = _divided(np.stack(t["x"]), train)
    units = _table(root, "network_start").sort_values("unit")
    start = [np.stack(units["input_weights"]).T, units["bias"].to_numpy(), units["output_weight"].to_numpy(), np.zeros(())]
    found = networks.network_training(spark, root).toPandas()
    assert len(found) == 2 * len(t)
    for name, debiased in networks.NETWORKS.items():
        w, b, v, d = _descended(x[train], y[train], a[train], start, debiased)
        p = 1 / (1 + np.exp(-(np.maximum(x @ w + b, 0) @ v + d)))
        rows = found[found["network"] == name].set_index("row_id").loc[t["row_id"]]
        np.testing.assert_allclose(rows["probability"], p, atol=1e-6)
        valid = split == "valid"
        assert set(rows["threshold"]) == {_best_threshold(p[valid], y[valid])}
        assert (rows["prediction"] == (rows["probability"] > rows["threshold"])).all()


def test_debiased_networks(spark, root):
    rows = networks.debias_credit_and_recidivism(spark, root).collect()
    assert {(r["dataset"], r["network"]) for r in rows} == {(d, n) for d in ("credit", "recidivism") for n in ("plain", "debiased")}
    assert all(r["balanced_accuracy"] > 0.4 for r in rows)


def _cases(root: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, pd.DataFrame]:
    """Unscaled features, labels and folds, in the order of the cases."""
    t = _table(root, "recidivism_cases")
    t = t[t["is_violent_recid"].isin([0, 1])].sort_values("case_id")
    x = [t[c].fillna(0) for c in searches.COUNTS] + [t[c] == v for c in searches.CATEGORIES for v in t[c].dropna().unique()]
    return np.stack(x, axis=1).astype(float), t["is_violent_recid"].to_numpy(int), (t.groupby("is_violent_recid").cumcount() % 4).to_numpy(), t


def test_grid_search_reports(spark, small_root):
    x, y, fold, _ = _cases(small_root)
    found = searches.grid_search_report(spark, small_root).toPandas()
    assert len(found) == 63
    accuracy = found[["accuracy_0", "accuracy_1", "accuracy_2"]].to_numpy()
    np.testing.assert_allclose(found["mean_accuracy"], accuracy.mean(axis=1))
    np.testing.assert_allclose(found["two_std"], 2 * accuracy.std(axis=1), atol=1e-12)
    for row in found[found["family"] == "logistic"].itertuples():
        for k in range(3):
            train = (fold != k) & (fold != 3)
            b = newton_logistic(x[train], y[train], np.ones(train.sum()), row.c)
            assert getattr(row, f"accuracy_{k}") == pytest.approx((((x @ b[:-1] + b[-1]) > 0) == y)[fold == k].mean(), abs=0.005)
    for logistic in (False, True):
        search = found[(found["family"] == "logistic") == logistic]
        best = search[search["best"]]
        assert len(best) == 1 and best["mean_accuracy"].item() == search["mean_accuracy"].max()

    report = searches.grid_search_test_report(spark, small_root).toPandas().set_index(["search", "row_name"])
    best = found[found["best"]].set_index(found[found["best"]]["family"].eq("logistic").map({True: "logistic", False: "svm"}))
    test = fold == 3
    for search in ("svm", "logistic"):
        rows = report.loc[search]
        assert rows["c"].unique() == [best.loc[search, "c"]]
        assert rows.loc[["0", "1", "accuracy"], "support"].tolist() == [(y[test] == 0).sum(), (y[test] == 1).sum(), test.sum()]
        right = rows.loc[["0", "1"], "recall"] * rows.loc[["0", "1"], "support"]
        assert rows.loc["accuracy", "recall"] == pytest.approx(right.sum() / test.sum())


def test_classification_rows():
    rows = searches.classification_rows(tp=3, fp=1, tn=4, fn=2)
    assert rows["1"] == (0.75, 0.6, pytest.approx(2 / 3), 5)
    assert rows["0"] == (pytest.approx(2 / 3), 0.8, pytest.approx(8 / 11), 5)
    assert rows["accuracy"] == (0.7, 0.7, 0.7, 10)
    assert rows["macro avg"][:2] == (pytest.approx((0.75 + 2 / 3) / 2), 0.7)
    assert searches.classification_rows(0, 0, 0, 0)["weighted avg"] == (0.0, 0.0, 0.0, 0)


def test_retrained_logistic_models(spark, root):
    x, y, fold, t = _cases(root)
    train, test = fold < 3, fold == 3
    models = _table(root, "models").set_index("model_id")
    found = retraining.retrain_registered_models(spark, root).toPandas().set_index(["model_id", "part", "metric"])
    assert found.index.is_unique
    thresholds = _table(root, "threshold_maps")
    race = t["race"].str.strip().fillna("unknown").to_numpy()
    for key in found.index.unique("model_id"):
        model = models.loc[key]
        if model["algorithm"] != "logistic":
            continue
        w = np.ones(len(y))
        if model["mitigation"] == "reweighing":
            priv = (t[model["protected_attribute"]] == model["privileged_value"]).to_numpy()
            for g in (False, True):
                for label in (0, 1):
                    cell = train & (priv == g) & (y == label)
                    w[cell] = (train & (priv == g)).sum() * (train & (y == label)).sum() / (train.sum() * cell.sum())
        b = newton_logistic(x[train], y[train], w[train], float({p["name"]: p["value"] for p in model["params"]}["C"]))
        p = 1 / (1 + np.exp(-(x @ b[:-1] + b[-1])))
        said = p > 0.5
        if model["mitigation"] == "group_thresholds":
            own = thresholds[thresholds["model_id"] == key].set_index("group_value")["threshold"].fillna(0.5)
            said = p >= pd.Series(race).map(own).fillna(2.0).to_numpy()
        for name in np.unique(race[test]):
            rows = test & (race == name)
            assert found.loc[(key, name, "selection_rate"), "value"] == pytest.approx(said[rows].mean())
            assert found.loc[(key, name, "selection_rate"), "n"] == rows.sum()
        assert found.loc[(key, "1", "recall"), "value"] == pytest.approx(said[test & (y == 1)].mean())
