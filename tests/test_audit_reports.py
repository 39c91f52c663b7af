"""Audit reports against their reference SQL on the sf0.01 tables."""

from __future__ import annotations

import pytest

from evenhand.plans import audit_reports as ar
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (ar.confusion_matrix, ar.CONFUSION_MATRIX_SQL, ["model_id", "label", "prediction"]),
    (ar.class_rates, ar.CLASS_RATES_SQL, ["model_id", "class"]),
    (ar.class_rates_by_group, ar.CLASS_RATES_BY_GROUP_SQL, ["model_id", "priv"]),
    (ar.accuracy, ar.ACCURACY_SQL, ["model_id"]),
    (ar.group_mean_accuracy, ar.GROUP_MEAN_ACCURACY_SQL, ["model_id"]),
    (ar.classification_report, ar.CLASSIFICATION_REPORT_SQL, ["model_id", "row_name"]),
    (ar.group_selection_rates, ar.GROUP_SELECTION_RATES_SQL, ["model_id", "race"]),
    (ar.group_error_rates, ar.GROUP_ERROR_RATES_SQL, ["model_id", "race"]),
    (ar.parity_gap, ar.PARITY_GAP_SQL, ["model_id"]),
    (ar.within_group_label_gap, ar.WITHIN_GROUP_LABEL_GAP_SQL, ["model_id", "priv"]),
    (ar.overall_rates, ar.OVERALL_RATES_SQL, ["model_id"]),
    (ar.balanced_accuracy, ar.BALANCED_ACCURACY_SQL, ["model_id"]),
    (ar.statistical_parity_difference, ar.STATISTICAL_PARITY_DIFFERENCE_SQL, ["model_id"]),
    (ar.disparate_impact, ar.DISPARATE_IMPACT_SQL, ["model_id"]),
    (ar.average_odds_difference, ar.AVERAGE_ODDS_DIFFERENCE_SQL, ["model_id"]),
    (ar.equal_opportunity_difference, ar.EQUAL_OPPORTUNITY_DIFFERENCE_SQL, ["model_id"]),
    (ar.theil_index, ar.THEIL_INDEX_SQL, ["model_id"]),
    (ar.fairness_report, ar.FAIRNESS_REPORT_SQL, ["model_id", "split"]),
    (ar.group_report, ar.GROUP_REPORT_SQL, ["model_id", "priv", "metric"]),
    (ar.fairness_trend, ar.FAIRNESS_TREND_SQL, ["model_id", "month"]),
    (ar.before_after, ar.BEFORE_AFTER_SQL, ["metric"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql, key):
    df = job(spark, root)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck, sql, cols)
    assert got, "expected some rows"
    assert_same_rows(got, want, key=[cols.index(k) for k in key])
