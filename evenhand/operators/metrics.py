"""Confusion counts and the fairness metrics written over them.

Every binary metric is a function of one small table: the confusion counts per
key, overall and for the unprivileged (``priv = 0``, suffix ``_u``) and
privileged (``priv = 1``, suffix ``_p``) groups. ``confusion_counts`` computes
that table in a single aggregation with map-side partial aggregation, so a
key holding a large share of rows costs no more than any other; the metric
builders below are plain ``Column`` expressions over its columns.

Differences are unprivileged minus privileged. Rates with a zero denominator
are null unless a builder says otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions import ratio, ratio_or_zero

CELLS = (("tp", 1, 1), ("fp", 0, 1), ("tn", 0, 0), ("fn", 1, 0))
GROUPS = (("", None), ("_u", 0), ("_p", 1))
TWO_LN_2 = 2.0 * math.log(2.0)


def confusion_counts(df: DataFrame, by: Sequence[str | Column] = (), label: str = "label",
                     prediction: str = "prediction", group: str | None = "priv",
                     weight: str | None = None) -> DataFrame:
    """tp, fp, tn, fn overall and per group (``_u``, ``_p``) for each ``by`` key.

    With ``weight`` the cells are sums of that column instead of row counts.
    Rows whose group is null count only in the overall cells.
    """
    aggs = []
    for suffix, g in GROUPS:
        if g is not None and group is None:
            continue
        for name, lab, pred in CELLS:
            cond = (F.col(label) == lab) & (F.col(prediction) == pred)
            if g is not None:
                cond = cond & (F.col(group) == g)
            if weight is None:
                aggs.append(F.count_if(cond).alias(name + suffix))
            else:
                aggs.append(F.sum(F.when(cond, F.col(weight)).otherwise(F.lit(0.0))).alias(name + suffix))
    return df.groupBy(*by).agg(*aggs)


def group_counts(df: DataFrame, by: Sequence[str | Column], label: str = "label",
                 prediction: str = "prediction") -> DataFrame:
    """tp, fp, tn, fn and n for each ``by`` key, one row per key (long form)."""
    aggs = [F.count_if((F.col(label) == lab) & (F.col(prediction) == pred)).alias(name)
            for name, lab, pred in CELLS]
    return df.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias("n"))


def c(name: str, suffix: str = "") -> Column:
    return F.col(name + suffix)


def n(s: str = "") -> Column:
    return c("tp", s) + c("fp", s) + c("tn", s) + c("fn", s)


def selection_rate(s: str = "") -> Column:
    return ratio(c("tp", s) + c("fp", s), n(s))


def tpr(s: str = "") -> Column:
    return ratio(c("tp", s), c("tp", s) + c("fn", s))


def fpr(s: str = "") -> Column:
    return ratio(c("fp", s), c("fp", s) + c("tn", s))


def tnr(s: str = "") -> Column:
    return ratio(c("tn", s), c("tn", s) + c("fp", s))


def fnr(s: str = "") -> Column:
    return ratio(c("fn", s), c("fn", s) + c("tp", s))


def ppv(s: str = "") -> Column:
    return ratio(c("tp", s), c("tp", s) + c("fp", s))


def npv(s: str = "") -> Column:
    return ratio(c("tn", s), c("tn", s) + c("fn", s))


def fdr(s: str = "") -> Column:
    return ratio(c("fp", s), c("fp", s) + c("tp", s))


def accuracy(s: str = "") -> Column:
    return ratio(c("tp", s) + c("tn", s), n(s))


def balanced_accuracy(s: str = "") -> Column:
    return (tpr(s) + tnr(s)) / F.lit(2.0)


def statistical_parity_difference() -> Column:
    return selection_rate("_u") - selection_rate("_p")


def disparate_impact() -> Column:
    return F.try_divide(selection_rate("_u"), selection_rate("_p"))


def average_odds_difference() -> Column:
    return ((fpr("_u") - fpr("_p")) + (tpr("_u") - tpr("_p"))) / F.lit(2.0)


def equal_opportunity_difference() -> Column:
    return tpr("_u") - tpr("_p")


def theil_index(s: str = "") -> Column:
    """Generalized entropy index (alpha = 1) of b = 1 + prediction - label.

    b is 2 for a false positive, 0 for a false negative and 1 otherwise, so with
    K = N + FP - FN (the sum of b) the mean of (b/mu) ln(b/mu) is
    2 ln 2 FP / K - ln(K / N). Null when mu = 0.
    """
    k = n(s) + c("fp", s) - c("fn", s)
    return F.when(k > 0, F.lit(TWO_LN_2) * ratio(c("fp", s), k) - F.log(ratio(k, n(s))))


def both_groups() -> Column:
    """True when the key has rows in both the unprivileged and privileged group."""
    return (n("_u") > 0) & (n("_p") > 0)


def both_labels(s: str = "") -> Column:
    return ((c("tp", s) + c("fn", s)) > 0) & ((c("fp", s) + c("tn", s)) > 0)


def fairness_metrics() -> list[Column]:
    """The six summary metrics, in report order."""
    return [
        balanced_accuracy().alias("balanced_accuracy"),
        statistical_parity_difference().alias("statistical_parity_difference"),
        disparate_impact().alias("disparate_impact"),
        average_odds_difference().alias("average_odds_difference"),
        equal_opportunity_difference().alias("equal_opportunity_difference"),
        theil_index().alias("theil_index"),
    ]


def fairness_report(df: DataFrame, by: Sequence[str] = (), label: str = "label",
                    prediction: str = "prediction", group: str = "priv") -> DataFrame:
    """Balanced accuracy, parity difference, disparate impact, average odds,
    equal opportunity and Theil index per ``by`` key, for keys with both groups."""
    counts = confusion_counts(df, by, label, prediction, group)
    return counts.filter(both_groups()).select(*by, *fairness_metrics())


def rates_from_long(s: str = "") -> dict[str, Column]:
    """Zero-filled selection rate, FPR and TPR, as group charts show them."""
    return {
        "selection_rate": ratio_or_zero(c("tp", s) + c("fp", s), n(s)),
        "fpr": ratio_or_zero(c("fp", s), c("fp", s) + c("tn", s)),
        "tpr": ratio_or_zero(c("tp", s), c("tp", s) + c("fn", s)),
    }
