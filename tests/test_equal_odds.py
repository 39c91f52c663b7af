"""Randomized thresholds and bootstrap intervals against plain computations on the rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from evenhand.operators.audit import income_audit_rows, income_scored_rows
from evenhand.plans.equal_odds import equal_odds_policies, equalized_odds
from evenhand.plans.intervals import gap_intervals


def _expected_rates(rows, policy):
    passed = sum(p["weight"] * (rows["score"] >= p["threshold"]) for p in policy if p["threshold"] is not None)
    passed = passed + np.zeros(len(rows))
    return [passed[rows["label"] == label].mean() for label in (1, 0)]


def _best_tpr(rows, at):
    """The best true positive rate at each rate of ``at``, over all pairs of thresholds."""
    marks = [np.inf, *np.unique(rows["score"])]
    points = [[(rows["score"][rows["label"] == label] >= mark).mean() for label in (0, 1)] for mark in marks]
    best = np.zeros(len(at))
    for x0, y0 in points:
        best = np.where(at >= x0, np.maximum(best, y0), best)
        for x1, y1 in points:
            if x1 > x0:
                inside = (at >= x0) & (at <= x1)
                best = np.where(inside, np.maximum(best, y0 + (y1 - y0) * (at - x0) / (x1 - x0)), best)
    return best


def test_best_policies(spark):
    rnd = np.random.default_rng(4)
    rows = []
    for model in range(6):
        for priv, n in ((0, 40), (1, 70)):
            label = rnd.integers(0, 2, n)
            score = np.round(rnd.random(n) + label * (0.1 * model + 0.2 * priv - 0.2), 1 + model % 2)
            rows += [(model, priv, float(s), int(x)) for s, x in zip(score, label)]
    rows += [(9, 0, 0.5, 1), (9, 0, 0.4, 0), (9, 1, 0.5, 1)]  # no negative row in one group
    table = spark.createDataFrame(rows, "model_id long, priv int, score double, label int")
    every, at = table.toPandas(), np.linspace(0, 1, 401)
    found = {(row["model_id"], row["priv"]): row["policy"] for row in equal_odds_policies(table).collect()}
    assert {*found} == {(model, priv) for model in range(6) for priv in (0, 1)}
    for model in range(6):
        groups = [every[(every["model_id"] == model) & (every["priv"] == priv)] for priv in (0, 1)]
        rates = [_expected_rates(group, found[model, priv]) for priv, group in enumerate(groups)]
        assert rates[0] == pytest.approx(rates[1])
        possible = np.minimum(_best_tpr(groups[0], at), _best_tpr(groups[1], at)) - at
        assert rates[0][0] - rates[0][1] >= possible.max() - 1e-9
        for priv in (0, 1):
            assert sum(p["weight"] for p in found[model, priv]) == pytest.approx(1)


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_equalized_odds(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    rows = income_scored_rows(spark, folder).where("priv is not null").toPandas()
    found = equalized_odds(spark, folder).collect()
    assert found or where == "odd"
    for row in found:
        of_group = rows[(rows["model_id"] == row["model_id"]) & (rows["priv"] == (row["gender"] == "male"))]
        for split in ("valid", "test"):
            part = of_group[of_group["split"] == split]
            if part["label"].nunique() == 2:
                assert [row[f"{split}_tpr"], row[f"{split}_fpr"]] == pytest.approx(_expected_rates(part, row["policy"]))
        other = next(o for o in found if o["model_id"] == row["model_id"] and o["gender"] != row["gender"])
        assert (row["valid_tpr"], row["valid_fpr"]) == pytest.approx((other["valid_tpr"], other["valid_fpr"]))


@pytest.mark.parametrize("where", ["sf0.001", "odd"])
def test_gap_intervals_match_redrawn_rows(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    rows = income_audit_rows(spark, folder).where("race is not null").withColumn("race", F.lower(F.trim("race"))).toPandas()
    found = gap_intervals(spark, folder).toPandas()
    assert not found.duplicated(["model_id", "race", "metric"]).any()
    rnd = np.random.default_rng(1)
    model = rows["model_id"].value_counts().index[0]
    of_model = rows[rows["model_id"] == model]
    said, label, race = (of_model[c].to_numpy() for c in ("prediction", "label", "race"))
    drawn = [np.arange(len(of_model)), *rnd.integers(0, len(of_model), (2000, len(of_model)))]
    kinds = {"selection_rate": label >= 0, "tpr": label == 1, "fpr": label == 0}
    for row in found[found["model_id"] == model].itertuples():
        assert row.n == (race == row.race).sum()
        rates = []
        for name in (row.race, "white"):
            counts = (race == name) & kinds[row.metric]
            with np.errstate(invalid="ignore"):
                rates.append(np.array([(said[d] == 1)[counts[d]].sum() / counts[d].sum() for d in drawn]))
        gaps = rates[0] - rates[1]
        if np.isnan(gaps[0]):
            assert np.isnan([row.gap, row.low, row.high]).all()
            continue
        assert row.gap == pytest.approx(gaps[0])
        redrawn = gaps[1:][~np.isnan(gaps[1:])]
        assert (redrawn < row.low - 1e-9).mean() < 0.045 and (redrawn <= row.low + 1e-9).mean() > 0.01
        assert (redrawn > row.high + 1e-9).mean() < 0.045 and (redrawn >= row.high - 1e-9).mean() > 0.01
