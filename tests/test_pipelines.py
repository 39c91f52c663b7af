"""Mitigation and audit pipelines: the SQL-stated audit, and properties of the rest."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from evenhand.plans import pipelines as pl
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_audit_all_models_matches_sql(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    df = pl.audit_all_models(spark, folder)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(duck_views(folder), pl.AUDIT_ALL_MODELS_SQL, cols), key=[0])


def test_reweighing_shrinks_the_parity_gap(spark, root):
    rows = {r["stage"]: r for r in pl.reweighing_mitigation(spark, root).collect()}
    assert set(rows) == {"before", "after"}
    assert abs(rows["after"]["statistical_parity_difference"]) < abs(rows["before"]["statistical_parity_difference"])
    assert rows["before"]["threshold"] == rows["after"]["threshold"]


def test_group_thresholds_cover_every_test_race(spark, root):
    out = pl.group_threshold_job(spark, root).collect()
    assert out and all(0.0 <= r["selection_rate"] <= 1.0 for r in out)
    assert sum(r["n"] for r in out) > 0


def test_classifier_audit_has_both_modes(spark, root):
    out = pl.classifier_audit(spark, root)
    modes = {r["mode"] for r in out.select("mode").distinct().collect()}
    assert modes == {"plain", "group_thresholds"}
    totals = {r["mode"]: r["n"] for r in out.filter(F.col("race") == "all").collect()}
    assert totals["plain"] == totals["group_thresholds"]


def test_compare_classifiers_reports_three(spark, root):
    out = {r["classifier"]: r for r in pl.compare_classifiers(spark, root).collect()}
    assert set(out) == {"linear_svm", "logistic", "rbf_svm"}
    assert all(0.0 <= r["accuracy"] <= 1.0 for r in out.values())
