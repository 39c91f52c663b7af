"""What reweighing, group thresholds and blindness do to the fairness of a logistic model.

Each job fits its models together in shared passes over the training rows, chooses thresholds
on validation rows and compares the predictions for the test rows.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import THRESHOLD_GRID, norm
from evenhand.operators import curves
from evenhand.operators import metrics as m
from evenhand.operators.encode import CREDIT_MALE_CODES, clean_code
from evenhand.operators.learn import linear_margin
from evenhand.operators.linear_fits import Fit, fit_rows
from evenhand.operators.reweighing import fit_reweighing
from evenhand.plans.threshold_reports import best_grid_point, sweep_balanced_accuracy
from evenhand.sources import read_table

TARGET_TPR = 0.79
MATRIX_WIDTH = 113


def probability(x: str, point: np.ndarray) -> Column:
    """The probability that a logistic model gives to the features in the array ``x``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-linear_margin(x, point)))


def _split_by_id(key: str) -> Column:
    """70% train, 15% valid, 15% test by the id's remainder."""
    part = F.col(key) % 20
    return F.when(part < 14, "train").when(part < 17, "valid").otherwise("test")


def _standardized(rows: DataFrame, features: Mapping[str, Column]) -> DataFrame:
    """``x``: the 0/1 features less their mean over train rows, divided by their deviation there."""
    rows = rows.select("*", *[F.coalesce(f.cast("double"), F.lit(0.0)).alias(f"x_{name}") for name, f in features.items()])
    names = [f"x_{name}" for name in features]
    train = rows.where("split = 'train'")
    means = train.agg(*[F.avg(name) for name in names]).first()
    deviations = train.agg(*[F.stddev_pop(name) for name in names]).first()
    x = [(F.col(name) - (mean or 0.0)) / (sd or 1.0) for name, mean, sd in zip(names, means, deviations, strict=True)]
    return rows.select("split", "priv", "label", F.array(*x).alias("x"))


def credit_rows(spark: SparkSession, root: str, group: Column | None = None) -> DataFrame:
    """Applicants with a known age and outcome: ``split``, ``priv`` (26 or older), ``label`` (good credit) and ``x``.

    Another 0/1 column may be given as ``group``; applicants for whom it is null are left out.
    """
    credit = read_table(spark, root, "credit_applicants").dropDuplicates(["applicant_id"])
    credit = credit.where(F.col("age").isNotNull() & F.col("credit").isin(1, 2))
    history, savings, employment = clean_code("credit_history"), clean_code("savings"), clean_code("employment")
    rows = credit.select(
        "*",
        _split_by_id("applicant_id").alias("split"),
        (F.col("age") >= 26 if group is None else group).cast("int").alias("priv"),
        (F.col("credit") == 1).cast("int").alias("label"),
    ).where("priv is not null")
    return _standardized(rows, {
        "priv": F.col("priv"),
        "male": clean_code("personal_status").isin(*CREDIT_MALE_CODES),
        "history_paid": history.isin("A30", "A31", "A32"),
        "history_delay": history == "A33",
        "history_other": history == "A34",
        "savings_low": savings.isin("A61", "A62"),
        "savings_high": savings.isin("A63", "A64"),
        "savings_unknown": savings == "A65",
        "unemployed": employment == "A71",
        "employed_to_4_years": employment.isin("A72", "A73"),
        "employed_longer": employment.isin("A74", "A75"),
    })


def case_rows(spark: SparkSession, root: str) -> DataFrame:
    """Cases of the two large races: ``split``, ``priv`` (Caucasian), ``label`` (no violent recidivism) and ``x``."""
    race = norm("race")
    cases = read_table(spark, root, "recidivism_cases").where(
        race.isin("african-american", "caucasian") & F.col("is_violent_recid").isin(0, 1)
    )
    rows = cases.select(
        "*",
        _split_by_id("case_id").alias("split"),
        (race == "caucasian").cast("int").alias("priv"),
        (1 - F.col("is_violent_recid")).cast("int").alias("label"),
    )
    return _standardized(rows, {
        "priv": F.col("priv"),
        "female": norm("sex") == "female",
        "young": F.col("age") < 25,
        "old": F.col("age") > 45,
        "no_priors": F.col("priors_count") == 0,
        "many_priors": F.col("priors_count") > 3,
        "felony": F.upper("c_charge_degree").contains("F"),
    })


def fit_reweighed(rows: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Logistic models of the train rows: the coefficients without and with reweighing, and both
    differences between the groups' weighted shares of label 1.

    Raises an error if the weights don't keep the total weight of the train rows.
    """
    train = rows.where("split = 'train'").withColumn("one", F.lit(1.0))
    weight = fit_reweighing(train, "priv", "label", "one").factor()
    # Rows with the same features, group and label are one row with their number as weight.
    counts = train.groupBy("x", "priv", "label").agg(F.count("*").cast("double").alias("n"))
    counts = counts.select("*", F.array("n", F.col("n") * weight).alias("w"), F.array("label").alias("y")).persist()

    def difference(w: Column) -> Column:
        shares = [F.try_divide(F.sum(F.when(F.col("priv") == g, w * F.col("label"))), F.sum(F.when(F.col("priv") == g, w))) for g in (0, 1)]
        return shares[0] - shares[1]

    w = F.col("w")
    before, after, total, reweighed = counts.agg(difference(w[0]), difference(w[1]), F.sum(w[0]), F.sum(w[1])).first()
    if abs(total - reweighed) > 1e-6 * total:
        raise ValueError(f"reweighing changed the total weight from {total} to {reweighed}")
    width = len(counts.first()["x"])
    points = fit_rows(counts, width, [Fit("logistic", weight=0), Fit("logistic", weight=1)])
    counts.unpersist()
    return points, np.array([before, after])


def tuned_threshold(scored: DataFrame) -> float:
    """The grid threshold with the best balanced accuracy of ``score`` on the validation rows; the lowest among equals."""
    valid = scored.where("split = 'valid'").withColumn("model", F.lit(0))
    best = best_grid_point(sweep_balanced_accuracy(valid, keys=("model",)), keys=("model",)).first()
    if best is None:
        raise ValueError("no threshold can be chosen: the validation rows lack one of the two labels")
    return THRESHOLD_GRID[best["i"]]


def credit_reweighing(spark: SparkSession, root: str) -> DataFrame:
    """Fairness by age of a credit model before and after reweighing, at the threshold tuned before it."""
    rows = credit_rows(spark, root)
    points, differences = fit_reweighed(rows)
    threshold = tuned_threshold(rows.withColumn("score", probability("x", points[0])))
    stages = F.explode(F.array(*[
        F.struct(
            F.lit(stage).alias("stage"),
            F.lit(float(difference)).alias("train_mean_difference"),
            (probability("x", point) > threshold).cast("int").alias("prediction"),
        )
        for stage, point, difference in zip(("before", "after"), points, differences, strict=True)
    ]))
    test = rows.where("split = 'test'").select("priv", "label", stages.alias("s")).select("priv", "label", "s.*")
    return m.confusion_counts(test, ["stage", "train_mean_difference"]).select(
        "stage",
        "train_mean_difference",
        m.accuracy().alias("accuracy"),
        m.statistical_parity_difference().alias("statistical_parity_difference"),
        m.disparate_impact().alias("disparate_impact"),
        m.average_odds_difference().alias("average_odds_difference"),
        m.equal_opportunity_difference().alias("equal_opportunity_difference"),
    )


def compare_mitigations(spark: SparkSession, root: str) -> DataFrame:
    """A recidivism model as it is, reweighed, and with a threshold for each race: accuracy and fairness on test cases."""
    rows = case_rows(spark, root)
    points, _ = fit_reweighed(rows)
    scored = rows.select("split", "priv", "label", probability("x", points[0]).alias("score"), probability("x", points[1]).alias("reweighed"))
    threshold = tuned_threshold(scored)
    reached = curves.threshold_for_tpr(scored.where("split = 'valid'"), ["priv"], TARGET_TPR)
    own = {row["priv"]: row["threshold"] for row in reached.collect()}  # two groups
    # Where no validation score reaches the target, no row of the group is predicted 1.
    at_own = F.coalesce(*[F.when(F.col("priv") == g, F.col("score") >= F.lit(own.get(g)).cast("double")) for g in (0, 1)], F.lit(False))
    predictions = {"none": F.col("score") > threshold, "reweighing": F.col("reweighed") > threshold, "group_thresholds": at_own}
    methods = F.explode(F.array(*[
        F.struct(F.lit(name).alias("method"), said.cast("int").alias("prediction")) for name, said in predictions.items()
    ]))
    test = scored.where("split = 'test'").select("priv", "label", methods.alias("s")).select("priv", "label", "s.*")
    return m.confusion_counts(test, ["method"]).select(
        "method",
        m.accuracy().alias("accuracy"),
        m.statistical_parity_difference().alias("statistical_parity_difference"),
        m.disparate_impact().alias("disparate_impact"),
        m.equal_opportunity_difference().alias("equal_opportunity_difference"),
    )


def usable_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Encoded income rows with all features finite and a label and sex of 0 or 1."""
    finite = F.forall("x", lambda v: v.isNotNull() & (F.abs(v) < float("inf")))
    return read_table(spark, root, "income_matrix").where(
        (F.size("x") == MATRIX_WIDTH) & finite & F.col("y").isin(0, 1) & F.col("a").isin(0, 1)
    )


def divided_by_maximum(rows: DataFrame, train: DataFrame) -> DataFrame:
    """``rows`` with every feature in ``x`` divided by its largest absolute value in ``train``."""
    largest = train.select(*[F.abs(F.col("x")[k]).alias(f"x{k}") for k in range(MATRIX_WIDTH)])
    largest = largest.agg(*[F.max(f"x{k}") for k in range(MATRIX_WIDTH)]).first()
    scale = F.array(*[F.lit(float(v or 1.0)) for v in largest])
    return rows.withColumn("x", F.zip_with("x", scale, lambda v, s: v / s))


def blind_training(spark: SparkSession, root: str) -> DataFrame:
    """Income models with and without the sex features, and how well the other features tell the sex."""
    rows = usable_matrix(spark, root)
    rows = divided_by_maximum(rows, rows.where("source = 'train'"))
    names = read_table(spark, root, "feature_names").where(F.col("name").startswith("sex_"))
    sex = tuple(row["position"] for row in names.collect())  # at most one row for each feature
    train = rows.where("source = 'train'").select("x", F.array("y", "a").alias("y"), F.array(F.lit(1.0)).alias("w"))
    models = {"aware": Fit("logistic"), "blind": Fit("logistic", without=sex), "proxy": Fit("logistic", label=1, without=sex)}
    points = fit_rows(train, MATRIX_WIDTH, list(models.values()))
    scores = F.explode(F.array(*[
        F.struct(F.lit(name).alias("model"), F.col("a" if fit.label else "y").alias("label"), probability("x", point).alias("score"))
        for (name, fit), point in zip(models.items(), points, strict=True)
    ]))
    test = rows.where("source = 'test'").select(F.col("a").alias("priv"), scores.alias("s")).select("priv", "s.*")
    counts = m.confusion_counts(test.withColumn("prediction", (F.col("score") > 0.5).cast("int")), ["model"])
    gap = F.when(F.col("model") != "proxy", F.abs(m.statistical_parity_difference()))
    return counts.join(curves.area_under_curve(test, ["model"]), "model").select(
        "model", m.n().alias("n"), m.accuracy().alias("accuracy"), "auc", gap.alias("parity_gap")
    )
