"""Model jobs: fitting, scoring and comparing classifiers on the record tables.

Logistic regression uses the Spark ML estimator; the squared-hinge SVMs and the
networks use the distributed full-batch optimizers of ``operators.learn``. Sklearn-style ``C`` values are
turned into Spark's ``regParam`` as ``1 / (C * total weight)``, since Spark
averages the loss over the weight where ``C`` multiplies its sum.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import income_label, norm, ratio
from evenhand.operators import learn
from evenhand.operators import metrics as m
from evenhand.operators.encode import fit_vocabulary
from evenhand.operators.kernel_fits import LandmarkFeatures, sample_landmarks
from evenhand.operators.reweighing import fit_reweighing
from evenhand.sources import read_table

CENSUS_NUMERIC = ("age", "educational_num", "hours_per_week", "capital_gain", "capital_loss")
LOGISTIC_C = 100.0
SVM_C = 1.0
RBF_GAMMA = 0.1
RBF_LANDMARKS = 300
SEED = 42


# ---------------------------------------------------------------- census design matrix

def census_design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Census rows with a valid label: person_id, source, label, priv and the
    model features (five numbers with nulls as 0, male, and one indicator per
    trimmed lower-case workclass level seen in train rows)."""
    census = read_table(spark, root, "census_income")
    work = norm("workclass")
    levels = fit_vocabulary(census.filter(F.col("source") == "train").select(work.alias("workclass")),
                            ["workclass"])["workclass"]
    names = [*CENSUS_NUMERIC, "male", *[f"workclass_{lv}" for lv in levels]]
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in CENSUS_NUMERIC]
    cols.append(F.coalesce((norm("gender") == "male").cast("double"), F.lit(0.0)).alias("male"))
    cols += [F.coalesce((work == lv).cast("double"), F.lit(0.0)).alias(f"workclass_{lv}") for lv in levels]
    label = income_label("income")
    g = norm("gender")
    design = census.filter(label.isNotNull()).select(
        "person_id", "source", label.alias("label"),
        F.when(g == "male", 1).when(g == "female", 0).alias("priv"), *cols)
    return design, names


def _assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out).transform(df)


def _reg_param(df: DataFrame, c: float, weight: str | None = None) -> float:
    total = df.agg(F.sum(F.col(weight)) if weight else F.count(F.lit(1))).collect()[0][0]
    return 1.0 / (c * float(total))


def fit_logistic(train: DataFrame, features: Sequence[str], c: float = LOGISTIC_C, weight: str | None = None,
                 label: str = "label"):
    """L2 logistic regression minimizing ``C sum w logloss + 0.5 ||beta||^2``."""
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=_reg_param(train, c, weight),
                            elasticNetParam=0.0, standardization=False, maxIter=1000, tol=1e-12,
                            fitIntercept=True)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr.fit(_assemble(train, features))


def logistic_regression(spark: SparkSession, root: str, reweighed: bool = False) -> DataFrame:
    """Coefficients of the C = 100 logistic model on train census rows, on request
    with the rows reweighed so that label and sex are independent; people in neither
    group keep the weight 1."""
    design, names = census_design(spark, root)
    train, weight = design.filter(F.col("source") == "train").withColumn("w", F.lit(1.0)), None
    if reweighed:
        factor = fit_reweighing(train.filter(F.col("priv").isNotNull()), "priv", "label", "w").factor()
        train, weight = train.withColumn("w", F.coalesce(factor, F.lit(1.0))), "w"
    model = fit_logistic(train, names, weight=weight)
    rows = [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def linear_svm(spark: SparkSession, root: str, c: float = SVM_C) -> DataFrame:
    """Test accuracy of the squared-hinge linear SVM fitted on train census rows."""
    design, names = census_design(spark, root)
    train = design.filter(F.col("source") == "train").persist()
    model = learn.fit_squared_hinge(train, names, "label", c)
    train.unpersist()
    test = design.filter(F.col("source") == "test")
    pred = (model.margin() > 0).cast("int")
    return test.agg(F.count(F.lit(1)).alias("n_test"),
                    ratio(F.count_if(pred == F.col("label")), F.count(F.lit(1))).alias("test_accuracy"))


def _scaled_inputs(design: DataFrame, names: Sequence[str], fit_on: DataFrame) -> DataFrame:
    stats = fit_on.agg(*[F.avg(n).alias(f"m_{n}") for n in names],
                       *[F.stddev_pop(n).alias(f"s_{n}") for n in names]).collect()[0]
    cols = []
    for n in names:
        sd = stats[f"s_{n}"] or 1.0
        cols.append(((F.col(n) - F.lit(stats[f"m_{n}"] or 0.0)) / F.lit(sd if sd else 1.0)).alias(n))
    return design.select(*[c for c in design.columns if c not in names], *cols)


@dataclass(frozen=True)
class RbfSvm:
    """A linear SVM on landmark features: the feature map and the
    coefficients on its outputs (intercept last)."""

    features: LandmarkFeatures
    beta: np.ndarray

    def predict(self, df: DataFrame, inputs: Sequence[str], keep: Sequence[str]) -> DataFrame:
        """``keep`` columns and the 0/1 ``prediction`` (margin above 0)."""
        features, beta = self.features, self.beta

        @F.pandas_udf("int")
        def prediction(rows: pd.Series) -> pd.Series:
            parts = [rows.iloc[k:k + learn.BATCH_ROWS] for k in range(0, len(rows), learn.BATCH_ROWS)]
            margins = [features.of_rows(np.stack(part.to_numpy())) @ beta[:-1] + beta[-1] for part in parts]
            return pd.Series(np.concatenate([np.zeros(0), *margins]) > 0).astype("int32")

        return df.select(*keep, prediction(_array(inputs)).alias("prediction"))


def _array(inputs: Sequence[str]) -> Column:
    return F.array(*[F.col(name).cast("double") for name in inputs])


def fit_rbf_svm(train: DataFrame, inputs: Sequence[str], keep: Sequence[str], gamma: float = RBF_GAMMA,
                c: float = SVM_C, n_landmarks: int = RBF_LANDMARKS, label: str = "label") -> RbfSvm:
    """Squared-hinge SVM on all rows of ``train``, fitted by Newton passes (the loss of
    the linear SVM and the grid search). The RBF kernel is approximated on landmark
    rows, drawn by the first column of ``keep``. Each pass makes the kernel features anew
    from the inputs: kept, they would take many times the room of the table."""
    base = learn.training_rows(train.select(*inputs, *[k for k in keep if k not in inputs]))
    features = LandmarkFeatures.of(sample_landmarks(base, inputs, keep[0], n_landmarks), gamma)
    rows = base.select(_array(inputs).alias("inputs"), label)
    beta = learn.fit_array_newton(rows, "inputs", label, c, "squared_hinge", features.width, expand=features.of_rows)
    base.unpersist()
    return RbfSvm(features, beta)


def rbf_svm(spark: SparkSession, root: str) -> DataFrame:
    """Train and test accuracy of the RBF SVM (gamma 0.1, C 1) over standardized
    census features, its kernel approximated on landmark rows."""
    design, names = census_design(spark, root)
    train_rows = design.filter(F.col("source") == "train")
    scaled = _scaled_inputs(design, names, train_rows)
    keep = ["person_id", "source", "label", "priv"]
    model = fit_rbf_svm(scaled.filter(F.col("source") == "train"), names, keep)
    pred = model.predict(scaled, names, keep)
    return pred.groupBy("source").agg(
        F.count(F.lit(1)).alias("n"),
        ratio(F.count_if(F.col("prediction") == F.col("label")), F.count(F.lit(1))).alias("accuracy"),
        F.lit(len(model.features.landmarks)).alias("landmarks"))


# ---------------------------------------------------------------- scoring with given weights

SCORE_COEFFICIENTS = {"age": 0.03, "educational_num": 0.25, "hours_per_week": 0.02, "male": 0.8}
SCORE_INTERCEPT = -4.0


def score_rows(spark: SparkSession, root: str) -> DataFrame:
    """Probability and label of a given logistic model for every census row."""
    census = read_table(spark, root, "census_income")
    z = F.lit(SCORE_INTERCEPT)
    for name, w in SCORE_COEFFICIENTS.items():
        x = (F.coalesce((norm("gender") == "male").cast("double"), F.lit(0.0)) if name == "male"
             else F.coalesce(F.col(name).cast("double"), F.lit(0.0)))
        z = z + F.lit(w) * x
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    return census.select("person_id", prob.alias("probability"),
                         (prob > 0.5).cast("int").alias("prediction"))


SCORE_ROWS_SQL = """
WITH z AS (SELECT person_id, -4.0 + 0.03 * coalesce(age, 0) + 0.25 * coalesce(educational_num, 0)
                  + 0.02 * coalesce(hours_per_week, 0)
                  + 0.8 * CAST(coalesce(lower(trim(gender)) = 'male', false) AS INTEGER) AS z FROM census_income)
SELECT person_id, 1.0 / (1.0 + exp(-z)) AS probability, CAST(1.0 / (1.0 + exp(-z)) > 0.5 AS INTEGER) AS prediction
FROM z
"""


MATRIX_WIDTH = 113


def network_predict(spark: SparkSession, root: str) -> DataFrame:
    """A given two-unit network applied to the full-width encoded income rows."""
    x = F.col("x")
    unit1 = F.greatest(F.lit(0.0), x[2] - F.lit(9.0))
    unit2 = F.greatest(F.lit(0.0), x[67] - F.lit(0.5))
    z = F.lit(-1.0) + F.lit(0.6) * unit1 + F.lit(1.0) * unit2
    prob = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
    rows = read_table(spark, root, "income_matrix").filter(F.size("x") == MATRIX_WIDTH)
    return rows.select("row_id", prob.alias("probability"), (prob > 0.5).cast("int").alias("prediction"))


NETWORK_PREDICT_SQL = """
WITH z AS (SELECT row_id, -1.0 + 0.6 * greatest(0.0, x[3] - 9.0) + 1.0 * greatest(0.0, x[68] - 0.5) AS z
           FROM income_matrix WHERE len(x) = 113)
SELECT row_id, 1.0 / (1.0 + exp(-z)) AS probability, CAST(1.0 / (1.0 + exp(-z)) > 0.5 AS INTEGER) AS prediction
FROM z
"""


# ---------------------------------------------------------------- networks on the encoded rows

NETWORK_HIDDEN = 200
NETWORK_STEPS = 100
ADVERSARY_WEIGHT = 0.1


def encoded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Full-width encoded income rows with the sex group (1 male) and, per
    identical (features, label, group) triple, one row weighted by its count."""
    rows = read_table(spark, root, "income_matrix").filter(F.size("x") == MATRIX_WIDTH)
    return rows.groupBy("source", "x", "y", "a").agg(F.count(F.lit(1)).cast("double").alias("w"),
                                                     F.min("row_id").alias("row_id"))


def _max_abs(rows: DataFrame) -> np.ndarray:
    per = rows.select(F.posexplode("x").alias("p", "v")).groupBy("p").agg(F.max(F.abs("v")).alias("m")).collect()
    out = np.ones(MATRIX_WIDTH)
    for r in per:
        if r["m"]:
            out[r["p"]] = r["m"]
    return out


def _scaled_matrix(rows: DataFrame, scale: np.ndarray) -> DataFrame:
    s = F.array(*[F.lit(float(v)) for v in scale])
    return rows.withColumn("xs", F.transform("x", lambda v, i: v / s[i]))


def fit_income_networks(spark: SparkSession, root: str, adversaries: Sequence[bool],
                        steps: int = NETWORK_STEPS, hidden: int = NETWORK_HIDDEN, alpha: float = ADVERSARY_WEIGHT):
    """Networks trained together on train rows (features divided by their train
    maximum), one per entry of ``adversaries`` (with the sex adversary or
    without); returns (network, scale, scored rows of all sources with
    probability and prediction) for each."""
    rows = encoded_rows(spark, root)
    train = rows.filter(F.col("source") == "train")
    scale = _max_abs(train)
    train_x = _scaled_matrix(train, scale).select("xs", "y", "a", "w")
    fitted = learn.train_networks(train_x, "xs", "y", "a", "w", MATRIX_WIDTH, list(adversaries),
                                  hidden=hidden, steps=steps, alpha=alpha, seed=SEED)
    out = []
    for net, _ in fitted:
        scored = _scaled_matrix(rows, scale).withColumn("probability", learn.network_probability(net, "xs"))
        scored = scored.withColumn("prediction", (F.col("probability") > 0.5).cast("int")).drop("xs")
        out.append((net, scale, scored))
    return out


def fit_income_network(spark: SparkSession, root: str, adversary: bool, steps: int = NETWORK_STEPS,
                       hidden: int = NETWORK_HIDDEN, alpha: float = ADVERSARY_WEIGHT):
    """One network, with or without the adversary; see ``fit_income_networks``."""
    return fit_income_networks(spark, root, [adversary], steps, hidden, alpha)[0]


def _network_report(scored: DataFrame) -> DataFrame:
    """Per source: weighted accuracy, mean difference of predictions (women
    minus men) and the fairness metrics of the predictions."""
    df = scored.withColumn("label", F.col("y")).withColumn("priv", F.col("a"))
    counts = m.confusion_counts(df, ["source"], weight="w")
    return counts.select(
        "source", m.n().alias("n"), m.accuracy().alias("accuracy"),
        m.statistical_parity_difference().alias("mean_difference"),
        m.disparate_impact().alias("disparate_impact"),
        m.equal_opportunity_difference().alias("equal_opportunity_difference"),
        m.average_odds_difference().alias("average_odds_difference"),
        m.theil_index().alias("theil_index"))


def plain_network(spark: SparkSession, root: str) -> DataFrame:
    """The network without an adversary on the census features: accuracy and fairness per source."""
    design, names = census_design(spark, root)
    scaled = _scaled_inputs(design, names, design.filter(F.col("source") == "train"))
    rows = scaled.select("source", F.array(*names).alias("xs"), F.col("label").alias("y"), F.col("priv").alias("a"),
                         F.lit(1.0).alias("w"))
    net, _ = learn.train_network(rows.filter(F.col("source") == "train"), "xs", "y", None, "w", len(names),
                                 hidden=NETWORK_HIDDEN, steps=NETWORK_STEPS, seed=SEED)
    scored = rows.withColumn("prediction", (learn.network_probability(net, "xs") > 0.5).cast("int"))
    return _network_report(scored).withColumn("model", F.lit("plain"))


def adversarial_debiasing(spark: SparkSession, root: str) -> DataFrame:
    """The network trained against the sex adversary: accuracy and fairness per source."""
    _, _, scored = fit_income_network(spark, root, adversary=True)
    return _network_report(scored).withColumn("model", F.lit("adversarial"))


def adversarial_mitigation(spark: SparkSession, root: str) -> DataFrame:
    """Plain and adversarial networks side by side: train and test mean
    difference, and test accuracy and fairness metrics, for both."""
    (_, _, plain_rows), (_, _, debiased_rows) = fit_income_networks(spark, root, [False, True])
    plain = _network_report(plain_rows).withColumn("model", F.lit("plain"))
    debiased = _network_report(debiased_rows).withColumn("model", F.lit("adversarial"))
    return plain.unionByName(debiased).select("model", "source", "n", "accuracy", "mean_difference",
                                              "disparate_impact", "equal_opportunity_difference",
                                              "average_odds_difference", "theil_index")

