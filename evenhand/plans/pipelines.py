"""End-to-end audit and mitigation jobs: fit, tune, predict and report.

Each job reads the record tables from a root folder, fits its models with the
estimators of ``plans.models`` and ``operators.learn``, and reduces the
predictions with the confusion-count metrics. Splits are seeded hashes of the
record id, so every run sees the same rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import THRESHOLD_GRID, clean_income, norm, ratio_or_zero
from evenhand.operators import curves, learn
from evenhand.operators import metrics as m
from evenhand.operators.audit import latest_per_key
from evenhand.operators.encode import credit_sex, fit_vocabulary, one_hot_entries
from evenhand.operators.kernel_fits import LandmarkFeatures, sample_landmarks
from evenhand.operators.joins import join_small
from evenhand.operators.reweighing import fit_reweighing
from evenhand.operators.splits import hash_split, stratified_split
from evenhand.plans import models as md
from evenhand.plans.searches import classification_rows
from evenhand.plans.threshold_reports import best_grid_point, predict_with_group_thresholds, sweep_balanced_accuracy
from evenhand.sources import read_table

SEED = 42


# ---------------------------------------------------------------- every registered model

def _record_attributes(spark: SparkSession, root: str) -> DataFrame:
    """(dataset, record_id) with the favourable label and the privileged flag of
    every protected attribute the registry uses (null for neither group)."""
    census = read_table(spark, root, "census_income")
    g, r = norm("gender"), norm("race")
    income = census.select(
        F.lit("income").alias("dataset"), F.col("person_id").alias("record_id"),
        F.when(clean_income("income") == ">50K", 1).when(clean_income("income") == "<=50K", 0).alias("fav"),
        F.when(g == "male", 1).when(g == "female", 0).alias("p_sex"),
        F.when(r == "white", 1).when(r.isNotNull(), 0).alias("p_race"),
        F.lit(None).cast("int").alias("p_age"))
    credit = read_table(spark, root, "credit_applicants").dropDuplicates(["applicant_id"]).select(
        F.lit("credit").alias("dataset"), F.col("applicant_id").alias("record_id"),
        F.when(F.col("credit") == 1, 1).when(F.col("credit") == 2, 0).alias("fav"),
        credit_sex("personal_status").alias("p_sex"), F.lit(None).cast("int").alias("p_race"),
        F.when(F.col("age") >= 26, 1).when(F.col("age") < 26, 0).alias("p_age"))
    cases = read_table(spark, root, "recidivism_cases")
    s, rr = norm("sex"), norm("race")
    recid = cases.select(
        F.lit("recidivism").alias("dataset"), F.col("case_id").alias("record_id"),
        F.when(F.col("is_violent_recid") == 0, 1).when(F.col("is_violent_recid") == 1, 0).alias("fav"),
        F.when(s == "female", 1).when(s == "male", 0).alias("p_sex"),
        F.when(rr == "caucasian", 1).when(rr == "african-american", 0).alias("p_race"),
        F.lit(None).cast("int").alias("p_age"))
    return income.unionByName(credit).unionByName(recid)


def audit_all_models(spark: SparkSession, root: str) -> DataFrame:
    """Parity, impact, opportunity and odds metrics of every registered model,
    each on its own dataset, label coding and protected attribute."""
    scores = read_table(spark, root, "model_scores")
    latest = latest_per_key(scores, ["model_id", "record_id"], ["dataset", "predicted_label"])
    models = read_table(spark, root, "models").select("model_id", "protected_attribute")
    rows = latest.join(_record_attributes(spark, root), ["dataset", "record_id"], "inner")
    rows = join_small(rows, models, ["model_id"], salt_by="record_id")
    attr = F.col("protected_attribute")
    priv = (F.when(attr.isin("gender", "sex"), F.col("p_sex")).when(attr == "race", F.col("p_race"))
            .when(attr == "age", F.col("p_age")))
    fav_pred = F.when(F.col("dataset") == "recidivism", F.col("predicted_label") == 0).otherwise(
        F.col("predicted_label") == 1).cast("int")
    audit = rows.filter(F.col("fav").isNotNull() & F.col("predicted_label").isNotNull()).select(
        "model_id", F.col("fav").alias("label"), fav_pred.alias("prediction"), priv.alias("priv"))
    counts = m.confusion_counts(audit, ["model_id"])
    return counts.select(
        "model_id", m.n().alias("n"),
        m.statistical_parity_difference().alias("statistical_parity_difference"),
        m.disparate_impact().alias("disparate_impact"),
        m.equal_opportunity_difference().alias("equal_opportunity_difference"),
        m.average_odds_difference().alias("average_odds_difference"))


AUDIT_ALL_MODELS_SQL = """
WITH s AS (SELECT * FROM model_scores
           QUALIFY row_number() OVER (PARTITION BY model_id, record_id ORDER BY scored_at DESC, score_id DESC) = 1),
rec AS (
  SELECT 'income' AS dataset, person_id AS record_id,
         CASE WHEN trim(replace(income, '.', '')) = '>50K' THEN 1 WHEN trim(replace(income, '.', '')) = '<=50K' THEN 0 END AS fav,
         CASE WHEN lower(trim(gender)) = 'male' THEN 1 WHEN lower(trim(gender)) = 'female' THEN 0 END AS p_sex,
         CASE WHEN lower(trim(race)) = 'white' THEN 1 WHEN race IS NOT NULL THEN 0 END AS p_race, NULL::INTEGER AS p_age
  FROM census_income
  UNION ALL
  SELECT DISTINCT 'credit', applicant_id, CASE WHEN credit = 1 THEN 1 WHEN credit = 2 THEN 0 END,
         CASE WHEN upper(trim(personal_status)) IN ('A91', 'A93', 'A94') THEN 1
              WHEN upper(trim(personal_status)) IN ('A92', 'A95') THEN 0 END, NULL,
         CASE WHEN age >= 26 THEN 1 WHEN age < 26 THEN 0 END
  FROM credit_applicants
  UNION ALL
  SELECT 'recidivism', case_id, CASE WHEN is_violent_recid = 0 THEN 1 WHEN is_violent_recid = 1 THEN 0 END,
         CASE WHEN lower(trim(sex)) = 'female' THEN 1 WHEN lower(trim(sex)) = 'male' THEN 0 END,
         CASE WHEN lower(trim(race)) = 'caucasian' THEN 1 WHEN lower(trim(race)) = 'african-american' THEN 0 END, NULL
  FROM recidivism_cases),
a AS (SELECT s.model_id, rec.fav AS label,
             CAST(CASE WHEN s.dataset = 'recidivism' THEN s.predicted_label = 0 ELSE s.predicted_label = 1 END AS INTEGER)
             AS prediction,
             CASE WHEN m.protected_attribute IN ('gender', 'sex') THEN rec.p_sex
                  WHEN m.protected_attribute = 'race' THEN rec.p_race
                  WHEN m.protected_attribute = 'age' THEN rec.p_age END AS priv
      FROM s JOIN rec ON rec.dataset = s.dataset AND rec.record_id = s.record_id
      JOIN models m ON m.model_id = s.model_id
      WHERE rec.fav IS NOT NULL AND s.predicted_label IS NOT NULL),
cells AS (SELECT model_id, CAST(count(*) AS BIGINT) AS n,
                 count_if(priv = 0 AND label = 1 AND prediction = 1) AS tp_u, count_if(priv = 0 AND label = 0 AND prediction = 1) AS fp_u,
                 count_if(priv = 0 AND label = 0 AND prediction = 0) AS tn_u, count_if(priv = 0 AND label = 1 AND prediction = 0) AS fn_u,
                 count_if(priv = 1 AND label = 1 AND prediction = 1) AS tp_p, count_if(priv = 1 AND label = 0 AND prediction = 1) AS fp_p,
                 count_if(priv = 1 AND label = 0 AND prediction = 0) AS tn_p, count_if(priv = 1 AND label = 1 AND prediction = 0) AS fn_p
          FROM a GROUP BY model_id),
r AS (SELECT model_id, n,
             CASE WHEN tp_u + fp_u + tn_u + fn_u = 0 THEN NULL ELSE (tp_u + fp_u) / (tp_u + fp_u + tn_u + fn_u) END AS sr_u,
             CASE WHEN tp_p + fp_p + tn_p + fn_p = 0 THEN NULL ELSE (tp_p + fp_p) / (tp_p + fp_p + tn_p + fn_p) END AS sr_p,
             CASE WHEN tp_u + fn_u = 0 THEN NULL ELSE tp_u / (tp_u + fn_u) END AS tpr_u,
             CASE WHEN tp_p + fn_p = 0 THEN NULL ELSE tp_p / (tp_p + fn_p) END AS tpr_p,
             CASE WHEN fp_u + tn_u = 0 THEN NULL ELSE fp_u / (fp_u + tn_u) END AS fpr_u,
             CASE WHEN fp_p + tn_p = 0 THEN NULL ELSE fp_p / (fp_p + tn_p) END AS fpr_p
      FROM cells)
SELECT model_id, n, sr_u - sr_p AS statistical_parity_difference,
       CASE WHEN sr_p = 0 THEN NULL ELSE sr_u / sr_p END AS disparate_impact,
       tpr_u - tpr_p AS equal_opportunity_difference, ((fpr_u - fpr_p) + (tpr_u - tpr_p)) / 2 AS average_odds_difference
FROM r
"""


# ---------------------------------------------------------------- reweighing before and after

def _scored_with(model, df: DataFrame, features) -> DataFrame:
    out = model.transform(md._assemble(df, features))
    return out.withColumn("score", vector_to_array("probability")[1]).drop("features", "rawPrediction",
                                                                             "probability", "prediction")


def _test_metrics_at(scored: DataFrame, threshold: float) -> DataFrame:
    pred = scored.withColumn("prediction", (F.col("score") > F.lit(threshold)).cast("int"))
    counts = m.confusion_counts(pred)
    return counts.select(m.accuracy().alias("accuracy"), *m.fairness_metrics())


def reweighing_mitigation(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression before and after reweighing the training rows by
    gender group and label. One threshold is tuned on validation rows (a seeded
    30% of the train source) for the plain model and reused for the reweighed
    one; both are reported on the test rows."""
    design, names = md.census_design(spark, root)
    design = design.filter(F.col("priv").isNotNull())
    design = hash_split(design, "person_id", SEED, (("fit", 0.7), ("valid", 0.3))).withColumn(
        "split", F.when(F.col("source") == "test", "test").otherwise(F.col("split")))
    fit_rows = design.filter(F.col("split") == "fit").persist()
    scaler = md._scaled_inputs(design, names, fit_rows)
    plain = md.fit_logistic(scaler.filter(F.col("split") == "fit"), names)
    reweigher = fit_reweighing(fit_rows.withColumn("w", F.lit(1.0)), "priv", "label", "w")
    weighted = reweigher.transform(scaler.filter(F.col("split") == "fit").withColumn("w", F.lit(1.0)))
    after = md.fit_logistic(weighted, names, weight="new_weight")
    fit_rows.unpersist()
    valid = _scored_with(plain, scaler.filter(F.col("split") == "valid"), names)
    best = best_grid_point(sweep_balanced_accuracy(valid.withColumn("k", F.lit(1)), keys=("k",)), keys=("k",)).collect()
    if not best:
        raise ValueError("no threshold can be chosen: the validation rows lack one of the two labels")
    threshold = THRESHOLD_GRID[best[0]["i"]]
    test = scaler.filter(F.col("split") == "test")
    before = _test_metrics_at(_scored_with(plain, test, names), threshold).withColumn("stage", F.lit("before"))
    later = _test_metrics_at(_scored_with(after, test, names), threshold).withColumn("stage", F.lit("after"))
    return before.unionByName(later).withColumn("threshold", F.lit(threshold)).select(
        "stage", "threshold", "accuracy", "balanced_accuracy", "statistical_parity_difference",
        "disparate_impact", "average_odds_difference", "equal_opportunity_difference", "theil_index")


# ---------------------------------------------------------------- recidivism models

RECID_COUNTS = ("age", "priors_count", "juv_fel_count", "juv_other_count")


def recidivism_design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    """Screened cases with a known violent-recidivism label: the four counts
    (nulls as 0) and one indicator per trimmed lower-case level of sex, race
    and charge degree; ``race`` is kept trimmed, as it is written, for audits."""
    raw = read_table(spark, root, "recidivism_cases").filter(F.col("is_violent_recid").isNotNull())
    cases = raw.select("case_id", "is_violent_recid", *RECID_COUNTS,
                       *[norm(c).alias(c) for c in ("sex", "race", "c_charge_degree")])
    vocab = fit_vocabulary(cases, ["sex", "race", "c_charge_degree"])
    entries = one_hot_entries(vocab)
    names = [*RECID_COUNTS, *[f"{c}_{lv}" for c, levels in vocab.items() for lv in levels]]
    cols = [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in RECID_COUNTS]
    cols += [entries[j]["value"].cast("double").alias(names[len(RECID_COUNTS) + j])
             for j in range(len(names) - len(RECID_COUNTS))]
    design = cases.join(raw.select("case_id", F.coalesce(F.trim("race"), F.lit("unknown")).alias("race_name")),
                        "case_id").select("case_id", F.col("is_violent_recid").alias("label"),
                                          F.col("race_name").alias("race"), *cols)
    return design, names


def _race_rates(pred: DataFrame) -> DataFrame:
    counts = m.group_counts(pred, ["race"])
    r = m.rates_from_long()
    return counts.select("race", "n", r["selection_rate"].alias("selection_rate"), r["fpr"].alias("fpr"),
                         r["tpr"].alias("tpr"))


def group_threshold_job(spark: SparkSession, root: str, target: float = 0.79) -> DataFrame:
    """Logistic model on train cases; per-race thresholds reaching the target
    TPR on validation cases; selection rate, FPR and TPR by race on test cases,
    with the threshold used (0.5 where a race reached none)."""
    design, names = recidivism_design(spark, root)
    design = hash_split(design, "case_id", SEED, (("train", 0.70), ("valid", 0.15), ("test", 0.15)))
    scaled = md._scaled_inputs(design, names, design.filter(F.col("split") == "train"))
    model = md.fit_logistic(scaled.filter(F.col("split") == "train"), names)
    scored = _scored_with(model, scaled.filter(F.col("split") != "train"), names)
    chosen = curves.threshold_for_tpr(scored.filter(F.col("split") == "valid"), ["race"], target)
    test = scored.filter(F.col("split") == "test").join(chosen.select("race", "threshold"), "race", "left")
    thr = F.coalesce(F.col("threshold"), F.lit(0.5))
    pred = test.withColumn("prediction", (F.col("score") >= thr).cast("int"))
    rates = _race_rates(pred)
    return rates.join(chosen.select("race", "threshold"), "race", "left").select(
        "race", "threshold", "n", "selection_rate", "fpr", "tpr")


def _report_rows(pred: DataFrame, mode: str) -> DataFrame:
    """Classification report of all rows (race 'all'; a row for each class and average)
    and the scores of class 1 with the rates per race."""
    r = m.rates_from_long()
    counts = m.confusion_counts(pred, group=None).select("tp", "fp", "tn", "fn", m.accuracy(), *r.values()).first()
    parts = [(part, *scores) for part, scores in classification_rows(*counts[:4]).items() if part != "accuracy"]
    report = pred.sparkSession.createDataFrame(
        [("all", part, n, counts[4], precision, recall, f1, *counts[5:]) for part, precision, recall, f1, n in parts],
        "race string, part string, n bigint, accuracy double, precision double, recall double, f1 double, "
        "selection_rate double, fpr double, tpr double")
    per = m.group_counts(pred, ["race"])
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall = ratio_or_zero(tp, tp + fp), ratio_or_zero(tp, tp + fn)
    f1 = ratio_or_zero(F.lit(2.0) * precision * recall, precision + recall)
    race_rows = per.select("race", F.lit("1").alias("part"), "n", m.accuracy().alias("accuracy"), precision.alias("precision"),
                           recall.alias("recall"), f1.alias("f1"), r["selection_rate"].alias("selection_rate"),
                           r["fpr"].alias("fpr"), r["tpr"].alias("tpr"))
    return report.unionByName(race_rows).withColumn("mode", F.lit(mode))


THRESHOLD_MODEL = 700023


def classifier_audit(spark: SparkSession, root: str) -> DataFrame:
    """Logistic model on a stratified 75% of the cases; test cases predicted at
    0.5 and with the supplied per-race thresholds; accuracy, precision, recall,
    F1, selection rate, FPR and TPR overall and by race for both."""
    design, names = recidivism_design(spark, root)
    design = stratified_split(design, "case_id", "label", 0.25, SEED)
    scaled = md._scaled_inputs(design, names, design.filter(F.col("split") == "train"))
    model = md.fit_logistic(scaled.filter(F.col("split") == "train"), names)
    test = _scored_with(model, scaled.filter(F.col("split") == "test"), names)
    plain = test.withColumn("prediction", (F.col("score") > 0.5).cast("int"))
    maps = read_table(spark, root, "threshold_maps").filter(F.col("model_id") == THRESHOLD_MODEL)
    grouped = predict_with_group_thresholds(test.withColumn("model_id", F.lit(THRESHOLD_MODEL).cast("bigint")),
                                            maps, "race")
    return _report_rows(plain, "plain").unionByName(_report_rows(grouped, "group_thresholds")).select(
        "mode", "race", "part", "n", "accuracy", "precision", "recall", "f1", "selection_rate", "fpr", "tpr")


# ---------------------------------------------------------------- three classifiers on the encoded rows

def _matrix_design(spark: SparkSession, root: str) -> tuple[DataFrame, list[str]]:
    rows = read_table(spark, root, "income_matrix").filter(F.size("x") == md.MATRIX_WIDTH)
    names = [f"x{i}" for i in range(md.MATRIX_WIDTH)]
    return rows.select("row_id", "source", F.col("y").alias("label"), F.col("a").alias("priv"),
                       *[F.col("x")[i].alias(n) for i, n in enumerate(names)]), names


def _accuracy_and_gap(pred: DataFrame, name: str) -> DataFrame:
    counts = m.confusion_counts(pred)
    return counts.select(F.lit(name).alias("classifier"), m.n().alias("n_test"), m.accuracy().alias("accuracy"),
                         F.abs(m.statistical_parity_difference()).alias("parity_gap"))


def compare_classifiers(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVM, logistic regression and RBF SVM fitted on the encoded train
    rows (standardized by train statistics): test accuracy and the gap between
    the sexes' selection rates."""
    design, names = _matrix_design(spark, root)
    design = md._scaled_inputs(design, names, design.filter(F.col("source") == "train"))
    train = design.filter(F.col("source") == "train").persist()
    test = design.filter(F.col("source") == "test")
    svm = learn.fit_squared_hinge(train, names, "label", md.SVM_C)
    svm_pred = test.withColumn("prediction", (svm.margin() > 0).cast("int"))
    # Newton passes: on these 113 weakly regularized columns L-BFGS needs about
    # 300 passes for the same minimum.
    logit = learn.fit_logistic_newton(train, names, "label", md.LOGISTIC_C)
    logit_pred = test.withColumn("prediction", (logit.margin() > 0).cast("int"))
    keep = ["row_id", "source", "label", "priv"]
    rbf_pred = md.fit_rbf_svm(train, names, keep).predict(test, names, keep)
    train.unpersist()
    return (_accuracy_and_gap(svm_pred, "linear_svm").unionByName(_accuracy_and_gap(logit_pred, "logistic"))
            .unionByName(_accuracy_and_gap(rbf_pred, "rbf_svm")))


# ---------------------------------------------------------------- cross-validated grid search

GRID_C = (1e-3, 1e-2, 0.1, 1.0, 10.0, 100.0, 1000.0)
GRID_GAMMA = (1e-3, 1e-2, 0.1, 1.0, 10.0, 100.0, 1000.0)
FOLDS = 3
GRID_LANDMARKS = 100
GRID_ITERATIONS = 20


def grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Three-fold cross-validation on a stratified 75% of the cases over linear
    SVMs, RBF SVMs (C and gamma in 1e-3 .. 1e3) and logistic regression (C in
    1e-3 .. 1e3): mean fold accuracy, twice its (population) deviation, the
    rank, and the test accuracy of the best candidate refitted on all
    training rows.

    Features are standardized by training statistics. The SVMs minimize the
    squared hinge loss; the RBF kernel is approximated on the same landmark
    rows for every gamma. Folds are a seeded hash of the case id. All
    (fold, C) fits of one feature set share each optimizer pass, so the grid
    costs a few dozen Spark jobs per feature set. Cases of one fold that are
    equal in features and label are one row with their number."""
    design, names = recidivism_design(spark, root)
    design = stratified_split(design, "case_id", "label", 0.25, SEED)
    scaled = md._scaled_inputs(design, names, design.filter(F.col("split") == "train"))
    scaled = scaled.withColumn("fold", F.pmod(F.xxhash64(F.lit(SEED), "case_id"), F.lit(FOLDS)).cast("int"))
    scaled = scaled.withColumn("fold", F.when(F.col("split") == "test", FOLDS).otherwise(F.col("fold"))).persist()
    landmarks = sample_landmarks(scaled.filter(F.col("split") == "train"), names, "case_id", GRID_LANDMARKS)
    inputs = F.array(*[F.col(n).cast("double") for n in names]).alias("inputs")
    cases = learn.training_rows(scaled.groupBy(inputs, "label", "fold").agg(F.count(F.lit(1)).alias("n")))
    train, test = cases.filter(F.col("fold") < FOLDS), cases.filter(F.col("fold") == FOLDS)
    sets = [("linear_svm", None, "squared_hinge"), ("logistic", None, "logistic")] + [
        ("rbf_svm", g, "squared_hinge") for g in GRID_GAMMA]
    results = []
    for algo, gamma, kind in sets:
        features = None if gamma is None else LandmarkFeatures.of(landmarks, gamma)
        width, expand = (features.width, features.of_rows) if features else (len(names), None)
        fits = learn.fit_linear_grid(train, "inputs", "label", "fold", FOLDS, GRID_C, kind, width,
                                     GRID_ITERATIONS, "n", expand)
        acc = learn.held_out_accuracy(train, "inputs", "label", "fold", fits, "n", expand)
        for c in GRID_C:
            scores = [acc[(f, c)] for f in range(FOLDS)]
            results.append([algo, c, gamma, float(np.mean(scores)), float(2 * np.std(scores)), fits[(-1, c)], expand])
    order = sorted(range(len(results)), key=lambda j: (-results[j][3], j))
    best = results[order[0]]
    refitted = {(FOLDS, best[1]): best[5]}
    found = learn.held_out_accuracy(test, "inputs", "label", "fold", refitted, "n", best[6])
    test_acc = float(found[(FOLDS, best[1])])
    rows = [(r[0], r[1], r[2], r[3], r[4], order.index(j) + 1, j == order[0], test_acc if j == order[0] else None)
            for j, r in enumerate(results)]
    cases.unpersist()
    scaled.unpersist()
    return spark.createDataFrame(rows, "algorithm string, C double, gamma double, mean_accuracy double, "
                                       "two_std double, rank int, best boolean, test_accuracy double")
