"""Randomized score thresholds that give women and men equal true and false positive rates.

The rates a group can get by drawing among thresholds are the convex hull of its ROC
curve. Both groups can get what lies in both hulls, and the best such point is on the
lower of their upper edges. A hull is found in parts: each stretch of a curve keeps its
own corners only, and those of all stretches meet in one small group for each model.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.audit import income_scored_rows
from evenhand.operators.curves import roc_points
from evenhand.operators.joins import join_small

STRETCHES = 4096
POLICY = "policy array<struct<threshold: double, weight: double>>"


def upper_corners(points: pd.DataFrame) -> pd.DataFrame:
    """The rows of ``points`` (counts ``fp``, ``tp``) at the corners of the upper edge of their convex hull."""
    points = points.sort_values(["fp", "tp"])
    corners: list[tuple[int, int, int]] = []
    for place, (x, y) in enumerate(zip(points["fp"].tolist(), points["tp"].tolist(), strict=True)):
        while len(corners) > 1:
            (x0, y0, _), (x1, y1, _) = corners[-2:]
            if (x1 - x0) * (y - y0) < (y1 - y0) * (x - x0):
                break
            corners.pop()
        corners.append((x, y, place))
    return points.iloc[[place for *_, place in corners]]


def _edge(points: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """False and true positive rates and thresholds along the upper edge; the first one selects nobody."""
    nobody = pd.DataFrame({"fp": [0], "tp": [0], "fpr": [0.0], "tpr": [0.0], "threshold": [np.nan]})
    corners = upper_corners(pd.concat([nobody, points[nobody.columns]]))
    return tuple(corners[name].to_numpy(float) for name in ("fpr", "tpr", "threshold"))


def _height(edge: tuple[np.ndarray, ...], at: np.ndarray) -> np.ndarray:
    """The best true positive rate at each false positive rate."""
    top = np.append(edge[0][1:] != edge[0][:-1], True)  # the curve may start with a vertical stretch
    return np.interp(at, edge[0][top], edge[1][top])


def _best_rates(first: tuple[np.ndarray, ...], second: tuple[np.ndarray, ...]) -> tuple[float, float]:
    """The point under both edges with the greatest distance of the two rates."""
    x = np.union1d(first[0], second[0])
    gap = _height(first, x) - _height(second, x)
    crosses = np.flatnonzero(gap[:-1] * gap[1:] < 0)
    share = gap[crosses] / (gap[crosses] - gap[crosses + 1])
    x = np.union1d(x, x[crosses] + share * (x[crosses + 1] - x[crosses]))
    y = np.minimum(_height(first, x), _height(second, x))
    best = np.argmax(y - x)
    return float(x[best]), float(y[best])


def _policy(edge: tuple[np.ndarray, ...], fpr: float, tpr: float) -> list[dict]:
    """Thresholds and weights with these expected rates, a point on the edge or below it."""
    x, y, thresholds = edge
    top = float(_height(edge, np.array([fpr]))[0])
    use = min((tpr - fpr) / (top - fpr), 1.0) if top > fpr else 1.0
    weights = np.zeros(len(x))
    right = min(int(np.searchsorted(x, fpr, side="right")), len(x) - 1)
    share = (fpr - x[right - 1]) / (x[right] - x[right - 1]) if x[right] > x[right - 1] else 1.0
    weights[right - 1], weights[right] = use * (1 - share), use * share
    # The rest selects people by chance: everybody or nobody.
    weights[-1] += (1 - use) * fpr
    weights[0] += (1 - use) * (1 - fpr)
    found = [(None if np.isnan(t) else float(t), float(w)) for t, w in zip(thresholds, weights, strict=True) if w > 0]
    return [{"threshold": threshold, "weight": weight} for threshold, weight in found]


def _model_policies(points: pd.DataFrame) -> pd.DataFrame:
    edges = {priv: _edge(group) for priv, group in points.groupby("priv")}
    if len(edges) < 2:
        return pd.DataFrame(columns=["model_id", "priv", "policy"], dtype=object)
    rates = _best_rates(*edges.values())
    policies = [_policy(edge, *rates) for edge in edges.values()]
    return pd.DataFrame({"model_id": points["model_id"].iloc[0], "priv": list(edges), "policy": policies})


def equal_odds_policies(scored: DataFrame) -> DataFrame:
    """``policy`` per ``model_id`` and group ``priv``, from rows with ``score`` and ``label``.

    Both groups get the same expected rates, with the greatest balanced accuracy that is
    possible for both. A null threshold selects nobody. Models that lack a label in
    either group give no rows.
    """
    points = roc_points(scored, ["model_id", "priv"]).select("model_id", "priv", "threshold", "tp", "fp", "tpr", "fpr")
    stretch = F.floor((F.col("tpr") + F.col("fpr")) / 2 * STRETCHES)
    corners = points.groupBy("model_id", "priv", stretch).applyInPandas(upper_corners, points.schema)
    return corners.groupBy("model_id").applyInPandas(_model_policies, f"model_id long, priv int, {POLICY}")


def equalized_odds(spark: SparkSession, root: str) -> DataFrame:
    """Thresholds per gender, chosen on validation rows, under which both genders have equal error rates.

    ``balanced_accuracy`` is that of the validation rows. The test rows tell whether the
    rates stay equal on people whom the choice has not seen.
    """
    rows = income_scored_rows(spark, root).where("priv is not null and split in ('valid', 'test')")
    rows = rows.select("model_id", "priv", "split", "score", "label")
    policies = equal_odds_policies(rows.where("split = 'valid'")).checkpoint()
    passed = F.aggregate(
        "policy", F.lit(0.0), lambda sum_, p: sum_ + F.when(F.col("score") >= p["threshold"], p["weight"]).otherwise(0.0)
    )
    judged = join_small(rows, policies, ["model_id", "priv"], salt_by="score").withColumn("selected", passed)
    rate = lambda split, label: F.avg(F.when((F.col("split") == split) & (F.col("label") == label), F.col("selected")))
    rates = judged.groupBy("model_id", "priv").agg(
        F.first("policy").alias("policy"),
        rate("valid", 1).alias("valid_tpr"), rate("valid", 0).alias("valid_fpr"),
        rate("test", 1).alias("test_tpr"), rate("test", 0).alias("test_fpr"),
    )
    return rates.select(
        "model_id", F.when(F.col("priv") == 1, "male").otherwise("female").alias("gender"), "policy", "valid_tpr", "valid_fpr",
        ((1 + F.col("valid_tpr") - F.col("valid_fpr")) / 2).alias("balanced_accuracy"), "test_tpr", "test_fpr",
    )
