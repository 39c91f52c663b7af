"""Cross-validated searches for the best recidivism classifier.

Cases are numbered by id within each label, and the number modulo 4 is the fold: three folds
for cross-validation, the last one as test set. Screened people share few combinations of
features, so equal rows are counted once per fold, and every pass reads those counts.

Linear and logistic candidates are fitted on all rows, the machines with a Gaussian kernel on a
sample of at most ``KERNEL_ROWS`` training cases. All candidates are scored on all rows.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from math import fsum, sqrt

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.curves import running_totals
from evenhand.operators.encode import fit_vocabulary
from evenhand.operators.kernel_fits import KernelMachine, choose_landmarks, fit_machines, kernel
from evenhand.operators.learn import partition_sums
from evenhand.operators.linear_fits import Fit, fit_rows
from evenhand.session import checkpoint_root
from evenhand.sources import read_table

COUNTS = ("age", "priors_count", "juv_fel_count", "juv_other_count")
CATEGORIES = ("sex", "race", "c_charge_degree")
GRID = (1e-3, 1e-2, 0.1, 1.0, 10.0, 100.0, 1000.0)
FOLDS = 3
KERNEL_ROWS = 8192


def numbered_cases(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Cases with a known label and their fold (0 to 3), and the names of the features in ``x``.

    The features are the four counts (null as 0) and an indicator for every value of sex, race
    and charge degree, as it is stored.
    """
    cases = read_table(spark, root, "recidivism_cases").where(F.col("is_violent_recid").isin(0, 1))
    cases = cases.select("case_id", F.col("is_violent_recid").cast("int").alias("y"), *COUNTS, *CATEGORIES)
    levels = fit_vocabulary(cases, CATEGORIES)
    x = [F.coalesce(F.col(name).cast("double"), F.lit(0.0)) for name in COUNTS]
    x += [F.coalesce((F.col(name) == level).cast("double"), F.lit(0.0)) for name in CATEGORIES for level in levels[name]]
    names = [*COUNTS, *[f"{name}_{level}" for name in CATEGORIES for level in levels[name]]]
    # The running total counts this case and those after it.
    ranked = running_totals(cases.withColumn("one", F.lit(1)), ["y"], "case_id", ["one"])
    sizes = cases.groupBy("y").agg(F.count("*").alias("n"))
    number = F.col("n") - F.col("cum_one")
    numbered = ranked.join(F.broadcast(sizes), "y")
    return numbered.select("case_id", "y", *CATEGORIES, F.array(*x).alias("x"), (number % 4).cast("int").alias("fold")), names


def fold_counts(cases: DataFrame) -> DataFrame:
    """How many cases of each fold have the same features and label: ``x``, ``y``, ``n``."""
    counts = F.array(*[F.count_if(F.col("fold") == k).cast("double") for k in range(FOLDS + 1)])
    return cases.groupBy("x", "y").agg(counts.alias("n"))


def _training_weights() -> Column:
    """For each fold, how often a row occurs in the other two; then how often in all three."""
    every = F.col("n")[0] + F.col("n")[1] + F.col("n")[2]
    return F.array(*[every - F.col("n")[k] for k in range(FOLDS)], every)


@dataclass
class Candidate:
    """One classifier of a search, and its accuracy on each fold after training on the other two."""

    family: str
    c: float
    gamma: float | None = None
    accuracy: list[float] = field(default_factory=list)

    @property
    def mean(self) -> float:
        return fsum(self.accuracy) / FOLDS

    @property
    def two_std(self) -> float:
        return 2 * sqrt(fsum((a - self.mean) ** 2 for a in self.accuracy) / FOLDS)


class CaseModels:
    """Classifiers of any family, fitted on ``counts`` and scored on the same table."""

    def __init__(self, cases: DataFrame, width: int):
        self.spark, self.width = cases.sparkSession, width
        checkpoint_root(self.spark)
        self.counts = fold_counts(cases).checkpoint()
        sample = cases.where(F.col("fold") < FOLDS).orderBy(F.xxhash64("case_id"), "case_id").limit(KERNEL_ROWS)
        self._sample = fold_counts(sample).select("x", "y", _training_weights().alias("w"))

    def fit(self, candidates: list[Candidate], weights: list[int]) -> list[list[np.ndarray | KernelMachine]]:
        """A model of every candidate for each of the training weights."""
        linear = [c for c in candidates if c.gamma is None]
        losses = {"logistic": "logistic", "linear": "hinge"}
        fits = [Fit(losses[c.family], c.c, w) for c in linear for w in weights]
        points = fit_rows(self.counts.select("x", F.array("y").alias("y"), _training_weights().alias("w")), self.width, fits) if fits else []
        models = {id(c): list(points[k * len(weights) : (k + 1) * len(weights)]) for k, c in enumerate(linear)}
        if machines := [c for c in candidates if c.gamma is not None]:
            sample = self._sample.orderBy("x", "y").toPandas()
            x, w = np.stack(sample["x"]), np.stack(sample["w"])
            self.landmarks = choose_landmarks(x, w[:, -1])
            grid = [(c.gamma, c.c) for c in machines]
            fitted = fit_machines(self.spark, x, sample["y"].to_numpy(float), w[:, weights], self.landmarks, grid)
            models |= {id(c): found for c, found in zip(machines, fitted, strict=True)}
        return [models[id(c)] for c in candidates]

    def confusion(self, models: list[np.ndarray | KernelMachine], folds: list[int]) -> np.ndarray:
        """True and false positives, true and false negatives of every model on its fold."""
        landmarks = getattr(self, "landmarks", None)

        def cells(batch) -> np.ndarray:
            x, y, n = np.stack(batch["x"].to_numpy()), batch["y"].to_numpy(), np.stack(batch["n"].to_numpy())
            kernels: dict[float, np.ndarray] = {}
            out = []
            for model, fold in zip(models, folds, strict=True):
                if isinstance(model, KernelMachine):
                    if model.gamma not in kernels:
                        kernels = {model.gamma: kernel(x, landmarks, model.gamma)}
                    margin = kernels[model.gamma] @ model.weights + model.intercept
                else:
                    margin = x @ model[:-1] + model[-1]
                said = margin > 0
                out += [n[said == (p > 0), fold] @ (y[said == (p > 0)] == label) for p, label in ((1, 1), (1, 0), (0, 0), (0, 1))]
            return np.array(out, float)

        return partition_sums(self.counts, ["x", "y", "n"], 4 * len(models), cells).reshape(len(models), 4)


def _searched(models: CaseModels) -> list[Candidate]:
    """All candidates with their accuracy per fold; better families first among equals."""
    candidates = [Candidate("rbf", c, gamma) for gamma in GRID for c in GRID]
    candidates += [Candidate(family, c) for family in ("linear", "logistic") for c in GRID]
    fitted = models.fit(candidates, list(range(FOLDS)))
    cells = models.confusion([model for found in fitted for model in found], list(range(FOLDS)) * len(candidates))
    right, total = (cells[:, 0] + cells[:, 2]).reshape(-1, FOLDS), cells.sum(axis=1).reshape(-1, FOLDS)
    for candidate, accuracy in zip(candidates, right / np.maximum(total, 1), strict=True):
        candidate.accuracy = accuracy.tolist()
    return candidates


def _best(candidates: list[Candidate], families: tuple[str, ...]) -> Candidate:
    """The highest mean accuracy; among equals a Gaussian kernel first, then the lower C, then the lower gamma."""
    chosen = [c for c in candidates if c.family in families]
    return min(chosen, key=lambda c: (-c.mean, c.family != "rbf", c.c, c.gamma or 0.0))


SEARCHES = {"svm": ("rbf", "linear"), "logistic": ("logistic",)}


def grid_search_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of every SVM and logistic candidate in threefold cross-validation, and each search's best."""
    cases, names = numbered_cases(spark, root)
    candidates = _searched(CaseModels(cases, len(names)))
    best = [_best(candidates, families) for families in SEARCHES.values()]
    rows = [(c.family, c.c, c.gamma, *c.accuracy, c.mean, c.two_std, any(c is b for b in best)) for c in candidates]
    folds = ", ".join(f"accuracy_{k} double" for k in range(FOLDS))
    schema = f"family string, c double, gamma double, {folds}, mean_accuracy double, two_std double, best boolean"
    return spark.createDataFrame(rows, schema)


def classification_rows(tp: float, fp: float, tn: float, fn: float) -> dict[str, tuple[float, float, float, int]]:
    """Precision, recall, F1 and support of both classes, the accuracy and both averages; 0 where nothing is divided."""

    def scores(right: float, said: float, support: float) -> tuple[float, float, float, int]:
        precision, recall = right / said if said else 0.0, right / support if support else 0.0
        f1 = 2 * precision * recall / (precision + recall) if right else 0.0
        return precision, recall, f1, int(support)

    no, yes = scores(tn, tn + fn, tn + fp), scores(tp, tp + fp, tp + fn)
    n = no[3] + yes[3]
    accuracy = (tp + tn) / n if n else 0.0
    weighted = [(a * no[3] + b * yes[3]) / n if n else 0.0 for a, b in zip(no[:3], yes[:3], strict=True)]
    return {
        "0": no,
        "1": yes,
        "accuracy": (accuracy, accuracy, accuracy, n),
        "macro avg": (*[(a + b) / 2 for a, b in zip(no[:3], yes[:3], strict=True)], n),
        "weighted avg": (*weighted, n),
    }


def grid_search_test_report(spark: SparkSession, root: str) -> DataFrame:
    """Classification report on the test cases of each search's best candidate, trained on all three folds."""
    cases, names = numbered_cases(spark, root)
    models = CaseModels(cases, len(names))
    candidates = _searched(models)
    best = [_best(candidates, families) for families in SEARCHES.values()]
    fitted = [found[0] for found in models.fit(best, [FOLDS])]
    cells = models.confusion(fitted, [FOLDS] * len(best))
    rows = [
        (search, candidate.c, candidate.gamma, name, *scores)
        for search, candidate, counts in zip(SEARCHES, best, cells.tolist(), strict=True)
        for name, scores in classification_rows(*counts).items()
    ]
    schema = "search string, c double, gamma double, row_name string, precision double, recall double, f1 double, support bigint"
    return spark.createDataFrame(rows, schema)
