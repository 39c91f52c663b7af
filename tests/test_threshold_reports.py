"""Threshold jobs against their reference SQL, and the sketch jobs against exact ranks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from evenhand.operators import curves
from evenhand.plans import threshold_reports as tr
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (tr.group_roc, tr.GROUP_ROC_SQL, ["model_id", "priv", "threshold"]),
    (tr.group_thresholds, tr.GROUP_THRESHOLDS_SQL, ["model_id", "priv"]),
    (tr.apply_threshold, tr.APPLY_THRESHOLD_SQL, ["model_id", "record_id"]),
    (tr.apply_group_thresholds, tr.APPLY_GROUP_THRESHOLDS_SQL, ["model_id", "record_id"]),
    (tr.threshold_sweep, tr.THRESHOLD_SWEEP_SQL, ["model_id", "i"]),
    (tr.best_threshold, tr.BEST_THRESHOLD_SQL, ["model_id"]),
    (tr.tradeoff_curve, tr.TRADEOFF_CURVE_SQL, ["model_id", "i"]),
    (tr.approx_group_roc, tr.APPROX_GROUP_ROC_SQL, ["model_id", "priv", "j"]),
    (tr.group_calibration, tr.GROUP_CALIBRATION_SQL, ["model_id", "priv", "bin"]),
    (tr.threshold_audit, tr.THRESHOLD_AUDIT_SQL, ["race"]),
    (tr.late_score_share, tr.LATE_SCORE_SHARE_SQL, ["model_id", "month"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, root, duck, job, sql, key):
    df = job(spark, root)
    cols = df.columns
    got = spark_rows(df, cols)
    want = duck_rows(duck, sql, cols)
    assert got, "expected some rows"
    assert_same_rows(got, want, key=[cols.index(k) for k in key])


def test_running_totals_many_buckets_match_plain_window(spark):
    # Made-up rows: three keys, one of them holding most rows, with repeated values.
    rows = [(k, float(v), v % 3, 1) for k, n in (("a", 500), ("b", 7), ("c", 1)) for v in range(n)]
    df = spark.createDataFrame(rows, "k string, s double, x int, y int")
    got = curves.running_totals(df, ["k"], "s", ["x", "y"], buckets=16)
    expected = {}
    for k, n in (("a", 500), ("b", 7), ("c", 1)):
        for v in range(n):
            expected[(k, float(v))] = (sum(u % 3 for u in range(v, n)), n - v)
    out = {(r["k"], r["s"]): (r["cum_x"], r["cum_y"]) for r in got.collect()}
    assert out == expected


def test_score_quantiles_rank_within_one_percent(spark, root):
    got = tr.approx_score_quantiles(spark, root).collect()
    rows = tr.income_scored_rows(spark, root).select("model_id", "priv", "score").collect()
    groups = {}
    for r in rows:
        groups.setdefault((r["model_id"], r["priv"]), []).append(r["score"])
    assert len(got) == 9 * len(groups)
    for r in got:
        scores = sorted(groups[(r["model_id"], r["priv"])])
        n = len(scores)
        v = r["score_quantile"]
        lo = sum(1 for s in scores if s < v)
        hi = sum(1 for s in scores if s <= v)
        target = r["q"] / 10 * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_approx_roc_rates_do_not_increase(spark, root):
    rows = tr.approx_group_roc(spark, root).orderBy("model_id", "priv", "j").collect()
    last = {}
    for r in rows:
        key = (r["model_id"], r["priv"])
        if key in last:
            assert r["tpr"] <= last[key][0] + 1e-12 and r["fpr"] <= last[key][1] + 1e-12
        last[key] = (r["tpr"], r["fpr"])
    assert last


@pytest.mark.parametrize("job", [tr.group_roc, tr.group_thresholds], ids=["group_roc", "group_thresholds"])
def test_exact_curves_read_saved_counts_not_scores(spark, root, job):
    # The counts are computed once and saved; the returned plan reads them,
    # not the score files, however many branches the running totals have.
    df = job(spark, root)
    assert not [f for f in df.inputFiles() if "model_scores" in f]
    assert df.count() > 0
