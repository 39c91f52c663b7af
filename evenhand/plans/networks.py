"""Networks trained with and without an adversary that tries to tell a protected group."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import THRESHOLD_GRID
from evenhand.operators import metrics as m
from evenhand.operators.encode import credit_sex
from evenhand.operators.learn import Network, descend_networks, network_probability
from evenhand.plans.mitigations import case_rows, credit_rows, divided_by_maximum, usable_matrix
from evenhand.plans.threshold_reports import best_grid_point, sweep_balanced_accuracy
from evenhand.sources import read_table

NETWORKS = {"plain": False, "debiased": True}
STEPS = 100
RATE = 0.5


def start_network(spark: SparkSession, root: str) -> Network:
    """The stored start weights, one row per hidden unit."""
    units = read_table(spark, root, "network_start").orderBy("unit").toPandas()
    return Network(np.stack(units["input_weights"]).T, units["bias"].to_numpy(), units["output_weight"].to_numpy(), 0.0)


def _predicted(rows: DataFrame, networks: list[Network], keep: list[str]) -> DataFrame:
    """The columns ``keep``, ``label`` and ``split``, and for each network ``probability``, its
    ``threshold`` with the best balanced accuracy on validation rows, and the ``prediction``."""
    scores = [network_probability(network, "x").alias(name) for name, network in zip(NETWORKS, networks, strict=True)]
    keep = [*keep, "split", "label"]
    scored = rows.select(*keep, *scores).unpivot(keep, list(NETWORKS), "network", "score")
    best = best_grid_point(sweep_balanced_accuracy(scored.where("split = 'valid'"), keys=("network",)), keys=("network",))
    thresholds = {row["network"]: THRESHOLD_GRID[row["i"]] for row in best.collect()}  # two networks
    if len(thresholds) < len(NETWORKS):
        raise ValueError("no threshold can be chosen: the validation rows lack one of the two labels")
    threshold = F.when(F.col("network") == "plain", thresholds["plain"]).otherwise(thresholds["debiased"])
    prediction = (F.col("score") > threshold).cast("int")
    return scored.select(
        "network", *keep, F.col("score").alias("probability"), threshold.alias("threshold"), prediction.alias("prediction")
    )


def network_training(spark: SparkSession, root: str) -> DataFrame:
    """Probability and prediction of both income networks for every row with a split."""
    rows = usable_matrix(spark, root).join(read_table(spark, root, "matrix_splits").select("row_id", "split"), "row_id")
    rows = rows.where("split is not null").select("row_id", "split", "x", F.col("y").alias("label"), "a")
    train = F.col("split") == "train"
    rows = divided_by_maximum(rows, rows.where(train))
    train = rows.where(train).select("x", F.col("label").alias("y"), "a")
    networks = descend_networks(train, start_network(spark, root), list(NETWORKS.values()), STEPS, RATE)
    return _predicted(rows, networks, ["row_id"]).select("network", "row_id", "split", "probability", "threshold", "prediction")


def debias_credit_and_recidivism(spark: SparkSession, root: str, hidden: int = 16, seed: int = 42) -> DataFrame:
    """Both networks on credit by sex and on recidivism by race: accuracy and fairness on test rows."""
    reports = []
    datasets = {"credit": credit_rows(spark, root, credit_sex("personal_status")), "recidivism": case_rows(spark, root)}
    for dataset, rows in datasets.items():
        train = rows.where("split = 'train'").select("x", F.col("label").alias("y"), F.col("priv").alias("a"))
        first = train.first()
        if first is None:
            raise ValueError(f"no train rows in the {dataset} dataset")
        start = Network.init(len(first["x"]), hidden, seed)
        networks = descend_networks(train, start, list(NETWORKS.values()), STEPS, RATE)
        test = _predicted(rows, networks, ["priv"]).where("split = 'test'")
        reports.append(m.confusion_counts(test, ["network", "threshold"]).select(
            F.lit(dataset).alias("dataset"), "network", "threshold", m.n().alias("n"), m.accuracy().alias("accuracy"), *m.fairness_metrics()
        ))
    return reports[0].union(reports[1])
