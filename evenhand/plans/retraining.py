"""Retrains the registered recidivism models and reports on each by class and by race."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import ratio_or_zero
from evenhand.operators.kernel_fits import KernelMachine, choose_landmarks, fit_machines, kernel
from evenhand.operators.linear_fits import Fit, fit_rows
from evenhand.operators.reweighing import fit_reweighing
from evenhand.plans.searches import FOLDS, KERNEL_ROWS, classification_rows, numbered_cases
from evenhand.sources import read_table

LOSS = {"logistic": "logistic", "linear_svm": "squared_hinge", "rbf_svm": "hinge"}


def _registered(spark: SparkSession, root: str) -> list[dict]:
    """Active recidivism models: id, algorithm, C, gamma, mitigation and group. The registry has one row per model."""
    models = read_table(spark, root, "models").where(
        F.col("is_active") & (F.col("dataset") == "recidivism") & F.col("algorithm").isin(*LOSS)
    )
    out = []
    for row in models.orderBy("model_id").collect():
        params = {p["name"]: p["value"] for p in row["params"] if p["value"] is not None}
        out.append({
            "id": row["model_id"], "algorithm": row["algorithm"], "mitigation": row["mitigation"],
            "c": float(params.get("C", 1.0)), "gamma": float(params.get("gamma", 0.1)),
            "group": (row["protected_attribute"], row["privileged_value"]) if row["mitigation"] == "reweighing" else None,
        })
    return out


def _with_weights(train: DataFrame, groups: list[tuple[str, str] | None]) -> DataFrame:
    """``w``: the row's weight for every group; 1 for None."""
    weights = [F.lit(1.0)]
    for attribute, privileged in groups[1:]:
        train = train.withColumn("priv", F.coalesce(F.col(attribute) == privileged, F.lit(False)).cast("int"))
        factor = fit_reweighing(train.withColumn("one", F.lit(1.0)), "priv", "y", "one").factor()
        name = f"w{len(weights)}"
        train = train.withColumn(name, factor)
        weights.append(F.col(name))
    return train.withColumn("w", F.array(*weights))


def _fitted(spark: SparkSession, cases: DataFrame, width: int, models: list[dict]) -> tuple[list, np.ndarray | None]:
    """The model of every registry entry, and the landmarks of those with a kernel. Equal fits are made once."""
    groups = [None, *dict.fromkeys(model["group"] for model in models if model["group"])]
    train = _with_weights(cases.where(F.col("fold") < FOLDS), groups)
    keys = [(model["algorithm"], model["c"], model["gamma"] if model["algorithm"] == "rbf_svm" else 0.0, groups.index(model["group"])) for model in models]
    found: dict[tuple, np.ndarray | KernelMachine] = {}
    if linear := [key for key in dict.fromkeys(keys) if key[0] != "rbf_svm"]:
        # Rows with the same features, label and weights are one row with their number as factor.
        rows = train.groupBy("x", "y", "w").agg(F.count("*").alias("n"))
        rows = rows.select("x", F.array("y").alias("y"), F.transform("w", lambda w: w * F.col("n")).alias("w"))
        found |= zip(linear, fit_rows(rows, width, [Fit(LOSS[a], c, weight) for a, c, _, weight in linear]), strict=True)
    landmarks = None
    if machines := [key for key in dict.fromkeys(keys) if key[0] == "rbf_svm"]:
        sample = train.orderBy(F.xxhash64("case_id"), "case_id").limit(KERNEL_ROWS).select("x", "y", "w").toPandas()
        x, y, w = np.stack(sample["x"]), sample["y"].to_numpy(float), np.stack(sample["w"])
        landmarks = choose_landmarks(x, np.ones(len(x)))
        fitted = fit_machines(spark, x, y, w, landmarks, [(gamma, c) for _, c, gamma, _ in machines])
        found |= {key: machine[key[3]] for key, machine in zip(machines, fitted, strict=True)}
    return [found[key] for key in keys], landmarks


def _scored(test: DataFrame, models: list[dict], fitted: list, landmarks: np.ndarray | None) -> DataFrame:
    """A row per model and test row: ``model_id``, ``race``, ``y``, ``n`` and the model's score (margin or probability)."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["x"].to_numpy()) if len(batch) else np.zeros((0, 1))
            for model, point in zip(models if len(batch) else (), fitted, strict=False):
                if isinstance(point, KernelMachine):
                    value = kernel(x, landmarks, point.gamma) @ point.weights + point.intercept
                else:
                    value = x @ point[:-1] + point[-1]
                if model["algorithm"] == "logistic":
                    value = 1.0 / (1.0 + np.exp(-np.clip(value, -500.0, 500.0)))
                yield batch[["race", "y", "n"]].assign(model_id=model["id"], score=value)

    counts = test.groupBy("x", "y", F.trim("race").alias("race")).agg(F.count("*").alias("n"))
    return counts.mapInPandas(score, "race string, y int, n long, model_id long, score double")


def retrain_registered_models(spark: SparkSession, root: str) -> DataFrame:
    """Every active recidivism SVM and logistic model, retrained with its own parameters and
    mitigation: precision, recall and F1 by class, and selection and error rates by race, on test cases."""
    schema = "model_id bigint, part string, metric string, value double, n bigint"
    models = _registered(spark, root)
    if not models:
        return spark.createDataFrame([], schema)
    cases, names = numbered_cases(spark, root)
    fitted, landmarks = _fitted(spark, cases, len(names), models)
    scored = _scored(cases.where(F.col("fold") == FOLDS), models, fitted, landmarks)

    by_threshold = [model["id"] for model in models if model["mitigation"] == "group_thresholds"]
    thresholds = read_table(spark, root, "threshold_maps").where(F.col("model_id").isin(by_threshold))
    thresholds = thresholds.select("model_id", F.col("group_value").alias("race"), F.coalesce("threshold", F.lit(0.5)).alias("threshold"))
    scored = scored.join(thresholds.dropDuplicates(["model_id", "race"]), ["model_id", "race"], "left")
    probabilities = [model["id"] for model in models if model["algorithm"] == "logistic"]
    own = F.coalesce(F.col("score") >= F.col("threshold"), F.lit(False))
    plain = F.col("score") > F.when(F.col("model_id").isin(probabilities), 0.5).otherwise(0.0)
    said = F.when(F.col("model_id").isin(by_threshold), own).otherwise(plain).cast("int")

    cells = {"tp": (1, 1), "fp": (0, 1), "tn": (0, 0), "fn": (1, 0)}
    counts = [F.sum(F.when((F.col("y") == y) & (said == p), F.col("n")).otherwise(0)).alias(name) for name, (y, p) in cells.items()]
    by_race = scored.groupBy("model_id", F.coalesce("race", F.lit("unknown")).alias("part")).agg(*counts).persist()
    totals = by_race.groupBy("model_id").agg(*[F.sum(name).alias(name) for name in cells]).collect()  # one row per model
    report = [
        (row["model_id"], part, metric, float(value), scores[3])
        for row in totals
        for part, scores in classification_rows(*[row[name] for name in cells]).items()
        if part != "accuracy"
        for metric, value in zip(("precision", "recall", "f1"), scores[:3], strict=True)
    ]
    tp, fp, tn, fn = (F.col(name) for name in cells)
    rates = {"selection_rate": ratio_or_zero(tp + fp, tp + fp + tn + fn), "fpr": ratio_or_zero(fp, fp + tn), "tpr": ratio_or_zero(tp, tp + fn)}
    races = by_race.select("model_id", "part", *[rate.alias(name) for name, rate in rates.items()], (tp + fp + tn + fn).alias("n"))
    races = races.unpivot(["model_id", "part", "n"], list(rates), "metric", "value").select("model_id", "part", "metric", "value", "n")
    return spark.createDataFrame(report, schema).union(races)
