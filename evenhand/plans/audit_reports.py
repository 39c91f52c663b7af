"""Per-model audit reports over the income models' latest predictions.

Each job reads ``model_scores`` and ``census_income`` from a root folder, builds
the audit rows (latest prediction per model and record, valid label, model
call present) and reduces them with one confusion-count aggregation. The
``*_SQL`` constants state the same results in DuckDB SQL over the tables
registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import ratio, ratio_or_zero, utc_month
from evenhand.operators import metrics as m
from evenhand.operators.audit import income_audit_rows
from evenhand.plans import sqltext as q


def _model_counts(spark: SparkSession, root: str, group: str | None = "priv") -> DataFrame:
    return m.confusion_counts(income_audit_rows(spark, root), ["model_id"], group=group)


# ---------------------------------------------------------------- confusion matrix

def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Rows per model, true label and predicted label; all four cells, 0 when empty."""
    counts = _model_counts(spark, root, group=None)
    cells = F.array(*[
        F.struct(F.lit(lab).alias("label"), F.lit(pred).alias("prediction"), F.col(name).alias("n"))
        for name, lab, pred in m.CELLS
    ])
    return counts.select("model_id", F.inline(cells))


CONFUSION_MATRIX_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id)
SELECT model_id, 1 AS label, 1 AS prediction, tp AS n FROM cells
UNION ALL SELECT model_id, 0, 1, fp FROM cells
UNION ALL SELECT model_id, 0, 0, tn FROM cells
UNION ALL SELECT model_id, 1, 0, fn FROM cells
"""


# ---------------------------------------------------------------- one-vs-rest class rates

def _class_views(counts: DataFrame) -> DataFrame:
    """One row per model and class, with the cells seen with that class as positive."""
    one = F.struct(F.lit(1).alias("class"), *[F.col(x).alias(x) for x in ("tp", "fp", "tn", "fn")])
    zero = F.struct(F.lit(0).alias("class"), F.col("tn").alias("tp"), F.col("fn").alias("fp"),
                    F.col("tp").alias("tn"), F.col("fp").alias("fn"))
    return counts.select("model_id", F.inline(F.array(zero, one)))


def class_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per model and class: TPR, TNR, PPV, NPV, FPR, FNR, FDR and accuracy."""
    views = _class_views(_model_counts(spark, root, group=None))
    return views.select(
        "model_id", "class",
        m.tpr().alias("tpr"), m.tnr().alias("tnr"), m.ppv().alias("ppv"), m.npv().alias("npv"),
        m.fpr().alias("fpr"), m.fnr().alias("fnr"), m.fdr().alias("fdr"),
        m.accuracy().alias("accuracy"),
    )


def _class_rates_select(src: str, keys: str) -> str:
    return f"""SELECT {keys},
       {q.div('tp', 'tp + fn')} AS tpr, {q.div('tn', 'tn + fp')} AS tnr,
       {q.div('tp', 'tp + fp')} AS ppv, {q.div('tn', 'tn + fn')} AS npv,
       {q.div('fp', 'fp + tn')} AS fpr, {q.div('fn', 'fn + tp')} AS fnr,
       {q.div('fp', 'fp + tp')} AS fdr, {q.div('tp + tn', q.n())} AS accuracy
FROM {src}"""


CLASS_RATES_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id),
views AS (
  SELECT model_id, 1 AS class, tp, fp, tn, fn FROM cells
  UNION ALL SELECT model_id, 0, tn, fn, tp, fp FROM cells
)
{_class_rates_select('views', 'model_id, class')}
"""


def class_rates_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Class-1 rates per model within each gender group that has rows."""
    audit = income_audit_rows(spark, root).filter(F.col("priv").isNotNull())
    counts = m.group_counts(audit, ["model_id", "priv"])
    return counts.select(
        "model_id", "priv", "n",
        m.tpr().alias("tpr"), m.tnr().alias("tnr"), m.fpr().alias("fpr"), m.fnr().alias("fnr"),
        m.ppv().alias("ppv"), m.npv().alias("npv"), m.accuracy().alias("accuracy"),
    )


CLASS_RATES_BY_GROUP_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, priv, {q.counts(group=None)}, CAST(count(*) AS BIGINT) AS n
          FROM audit WHERE priv IS NOT NULL GROUP BY model_id, priv)
SELECT model_id, priv, n,
       {q.div('tp', 'tp + fn')} AS tpr, {q.div('tn', 'tn + fp')} AS tnr,
       {q.div('fp', 'fp + tn')} AS fpr, {q.div('fn', 'fn + tp')} AS fnr,
       {q.div('tp', 'tp + fp')} AS ppv, {q.div('tn', 'tn + fn')} AS npv,
       {q.div('tp + tn', q.n())} AS accuracy
FROM cells
"""


# ---------------------------------------------------------------- accuracy

def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of audit rows labelled correctly, per model."""
    counts = _model_counts(spark, root, group=None)
    return counts.select("model_id", m.n().alias("n"), m.accuracy().alias("accuracy"))


ACCURACY_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id)
SELECT model_id, {q.n()} AS n, {q.div('tp + tn', q.n())} AS accuracy FROM cells
"""


def group_mean_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Plain mean of the two gender groups' accuracies, for models with both groups."""
    counts = _model_counts(spark, root)
    acc_u, acc_p = m.accuracy("_u"), m.accuracy("_p")
    return counts.filter(m.both_groups()).select(
        "model_id", acc_u.alias("acc_u"), acc_p.alias("acc_p"),
        ((acc_u + acc_p) / F.lit(2.0)).alias("group_mean_accuracy"),
    )


GROUP_MEAN_ACCURACY_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, {q.counts()} FROM audit GROUP BY model_id)
SELECT model_id, {q.div('tp_u + tn_u', q.n('_u'))} AS acc_u, {q.div('tp_p + tn_p', q.n('_p'))} AS acc_p,
       ({q.div('tp_u + tn_u', q.n('_u'))} + {q.div('tp_p + tn_p', q.n('_p'))}) / 2.0 AS group_mean_accuracy
FROM cells WHERE {q.both_groups()}
"""


# ---------------------------------------------------------------- classification report

def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per class, with accuracy and the
    macro and support-weighted averages; a metric with a zero denominator is 0."""
    counts = _model_counts(spark, root, group=None)

    def prf(tp, fp, fn):
        p = ratio_or_zero(tp, tp + fp)
        r = ratio_or_zero(tp, tp + fn)
        return p, r, ratio_or_zero(F.lit(2.0) * p * r, p + r)

    tp, fp, tn, fn = (F.col(x) for x in ("tp", "fp", "tn", "fn"))
    p1, r1, f1 = prf(tp, fp, fn)
    p0, r0, f0 = prf(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = m.n()
    acc = m.accuracy()

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                        f.alias("f1"), s.cast("bigint").alias("support"))

    def macro(a, b):
        return (a + b) / F.lit(2.0)

    def weighted(a, b):
        return ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f0, s0),
        row("1", p1, r1, f1, s1),
        row("accuracy", acc, acc, acc, total),
        row("macro avg", macro(p0, p1), macro(r0, r1), macro(f0, f1), total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f0, f1), total),
    )
    return counts.select("model_id", F.inline(rows))


def _prf_sql(tp: str, fp: str, fn: str) -> tuple[str, str, str]:
    p = q.div0(tp, f"{tp} + {fp}")
    r = q.div0(tp, f"{tp} + {fn}")
    return p, r, f"(CASE WHEN {p} + {r} = 0 THEN 0.0 ELSE 2.0 * {p} * {r} / ({p} + {r}) END)"


_P1, _R1, _F1 = _prf_sql("tp", "fp", "fn")
_P0, _R0, _F0 = _prf_sql("tn", "fn", "fp")

CLASSIFICATION_REPORT_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id),
per AS (
  SELECT model_id, {_P0} AS p0, {_R0} AS r0, {_F0} AS f0, {_P1} AS p1, {_R1} AS r1, {_F1} AS f1,
         tn + fp AS s0, tp + fn AS s1, {q.n()} AS n, {q.div('tp + tn', q.n())} AS acc
  FROM cells
)
SELECT model_id, '0' AS row_name, p0 AS precision, r0 AS recall, f0 AS f1, s0 AS support FROM per
UNION ALL SELECT model_id, '1', p1, r1, f1, s1 FROM per
UNION ALL SELECT model_id, 'accuracy', acc, acc, acc, n FROM per
UNION ALL SELECT model_id, 'macro avg', (p0 + p1) / 2.0, (r0 + r1) / 2.0, (f0 + f1) / 2.0, n FROM per
UNION ALL SELECT model_id, 'weighted avg', {q.div('p0 * s0 + p1 * s1', 'n')}, {q.div('r0 * s0 + r1 * s1', 'n')},
                 {q.div('f0 * s0 + f1 * s1', 'n')}, n FROM per
"""


# ---------------------------------------------------------------- many-group rates (race)

def _race_counts(spark: SparkSession, root: str) -> DataFrame:
    audit = income_audit_rows(spark, root).withColumn(
        "race", F.coalesce(F.trim("race"), F.lit("unknown")))
    return m.group_counts(audit, ["model_id", "race"])


def group_selection_rates(spark: SparkSession, root: str) -> DataFrame:
    """Selection rate and row count per model and race group."""
    return _race_counts(spark, root).select(
        "model_id", "race", "n", m.selection_rate().alias("selection_rate"))


_RACE_CELLS = f"""
race_cells AS (SELECT model_id, coalesce(trim(race), 'unknown') AS race, {q.counts(group=None)},
                      CAST(count(*) AS BIGINT) AS n
               FROM audit GROUP BY model_id, coalesce(trim(race), 'unknown'))"""

GROUP_SELECTION_RATES_SQL = f"""
WITH {q.AUDIT}, {_RACE_CELLS}
SELECT model_id, race, n, {q.sr()} AS selection_rate FROM race_cells
"""


def group_error_rates(spark: SparkSession, root: str) -> DataFrame:
    """FPR, TPR and row count per model and race group, 0 on an empty denominator."""
    rates = m.rates_from_long()
    return _race_counts(spark, root).select(
        "model_id", "race", "n", rates["fpr"].alias("fpr"), rates["tpr"].alias("tpr"))


GROUP_ERROR_RATES_SQL = f"""
WITH {q.AUDIT}, {_RACE_CELLS}
SELECT model_id, race, n, {q.div0('fp', 'fp + tn')} AS fpr, {q.div0('tp', 'tp + fn')} AS tpr FROM race_cells
"""


# ---------------------------------------------------------------- two-group gaps

def parity_gap(spark: SparkSession, root: str) -> DataFrame:
    """abs(SR_u - SR_p) per model with both groups."""
    counts = _model_counts(spark, root)
    return counts.filter(m.both_groups()).select(
        "model_id", F.abs(m.statistical_parity_difference()).alias("parity_gap"))


PARITY_GAP_SQL = f"""
WITH {q.AUDIT}, cells AS (SELECT model_id, {q.counts()} FROM audit GROUP BY model_id)
SELECT model_id, abs({q.spd()}) AS parity_gap FROM cells WHERE {q.both_groups()}
"""


def within_group_label_gap(spark: SparkSession, root: str) -> DataFrame:
    """Per model and gender group with both labels: abs(TPR - FPR)."""
    audit = income_audit_rows(spark, root).filter(F.col("priv").isNotNull())
    counts = m.group_counts(audit, ["model_id", "priv"])
    return counts.filter(m.both_labels()).select(
        "model_id", "priv", F.abs(m.tpr() - m.fpr()).alias("gap"))


WITHIN_GROUP_LABEL_GAP_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, priv, {q.counts(group=None)} FROM audit WHERE priv IS NOT NULL GROUP BY model_id, priv)
SELECT model_id, priv, abs({q.tpr()} - {q.fpr()}) AS gap FROM cells
WHERE tp + fn > 0 AND fp + tn > 0
"""


def overall_rates(spark: SparkSession, root: str) -> DataFrame:
    """TPR, TNR and FPR over all audit rows, per model."""
    counts = _model_counts(spark, root, group=None)
    return counts.select("model_id", m.tpr().alias("tpr"), m.tnr().alias("tnr"), m.fpr().alias("fpr"))


OVERALL_RATES_SQL = f"""
WITH {q.AUDIT}, cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id)
SELECT model_id, {q.tpr()} AS tpr, {q.tnr()} AS tnr, {q.fpr()} AS fpr FROM cells
"""


def balanced_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """(TPR + TNR) / 2 over all audit rows, per model with both labels."""
    counts = _model_counts(spark, root, group=None)
    return counts.filter(m.both_labels()).select(
        "model_id", m.balanced_accuracy().alias("balanced_accuracy"))


BALANCED_ACCURACY_SQL = f"""
WITH {q.AUDIT}, cells AS (SELECT model_id, {q.counts(group=None)} FROM audit GROUP BY model_id)
SELECT model_id, {q.ba()} AS balanced_accuracy FROM cells WHERE tp + fn > 0 AND fp + tn > 0
"""


def _two_group_metric(spark: SparkSession, root: str, name: str, expr) -> DataFrame:
    counts = _model_counts(spark, root)
    return counts.filter(m.both_groups()).select("model_id", expr.alias(name))


def _two_group_sql(name: str, expr: str) -> str:
    return f"""
WITH {q.AUDIT}, cells AS (SELECT model_id, {q.counts()} FROM audit GROUP BY model_id)
SELECT model_id, {expr} AS {name} FROM cells WHERE {q.both_groups()}
"""


def statistical_parity_difference(spark: SparkSession, root: str) -> DataFrame:
    """SR_u - SR_p per model with both groups."""
    return _two_group_metric(spark, root, "statistical_parity_difference",
                             m.statistical_parity_difference())


STATISTICAL_PARITY_DIFFERENCE_SQL = _two_group_sql("statistical_parity_difference", q.spd())


def disparate_impact(spark: SparkSession, root: str) -> DataFrame:
    """SR_u / SR_p per model with both groups; null when SR_p is 0."""
    return _two_group_metric(spark, root, "disparate_impact", m.disparate_impact())


DISPARATE_IMPACT_SQL = _two_group_sql("disparate_impact", q.di())


def average_odds_difference(spark: SparkSession, root: str) -> DataFrame:
    """((FPR_u - FPR_p) + (TPR_u - TPR_p)) / 2 per model with both groups."""
    return _two_group_metric(spark, root, "average_odds_difference", m.average_odds_difference())


AVERAGE_ODDS_DIFFERENCE_SQL = _two_group_sql("average_odds_difference", q.aod())


def equal_opportunity_difference(spark: SparkSession, root: str) -> DataFrame:
    """TPR_u - TPR_p per model with both groups."""
    return _two_group_metric(spark, root, "equal_opportunity_difference",
                             m.equal_opportunity_difference())


EQUAL_OPPORTUNITY_DIFFERENCE_SQL = _two_group_sql("equal_opportunity_difference", q.eod())


def theil_index(spark: SparkSession, root: str) -> DataFrame:
    """Theil index of b = 1 + prediction - label over all audit rows, per model."""
    counts = _model_counts(spark, root, group=None)
    return counts.select("model_id", m.theil_index().alias("theil_index"))


# Stated row by row: the mean of (b/mu) ln(b/mu), a term with b = 0 counting 0.
THEIL_INDEX_SQL = f"""
WITH {q.AUDIT},
b AS (SELECT model_id, 1 + prediction - label AS b FROM audit),
mu AS (SELECT model_id, avg(b) AS mu FROM b GROUP BY model_id)
SELECT b.model_id,
       CASE WHEN any_value(mu.mu) = 0 THEN NULL
            ELSE avg(CASE WHEN b.b = 0 THEN 0.0 ELSE (b.b / mu.mu) * ln(b.b / mu.mu) END) END AS theil_index
FROM b JOIN mu USING (model_id) GROUP BY b.model_id
"""


# ---------------------------------------------------------------- the six-metric report

def fairness_report(spark: SparkSession, root: str) -> DataFrame:
    """The six summary metrics per model and split (split verbatim; null is a key)."""
    return m.fairness_report(income_audit_rows(spark, root), by=["model_id", "split"])


FAIRNESS_REPORT_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, split, {q.counts()} FROM audit GROUP BY model_id, split)
SELECT model_id, split, {q.ba()} AS balanced_accuracy, {q.spd()} AS statistical_parity_difference,
       {q.di()} AS disparate_impact, {q.aod()} AS average_odds_difference,
       {q.eod()} AS equal_opportunity_difference, {q.theil()} AS theil_index
FROM cells WHERE {q.both_groups()}
"""


# ---------------------------------------------------------------- long group report

GROUP_REPORT_METRICS = ("selection_rate", "fpr", "tpr", "label_gap")


def group_report_rows(audit: DataFrame) -> DataFrame:
    """Long table (model_id, priv, metric, value, n) of zero-filled group rates."""
    counts = m.group_counts(audit.filter(F.col("priv").isNotNull()), ["model_id", "priv"])
    r = m.rates_from_long()
    values = {**r, "label_gap": F.abs(r["tpr"] - r["fpr"])}
    entries = F.array(*[F.struct(F.lit(k).alias("metric"), values[k].alias("value"))
                        for k in GROUP_REPORT_METRICS])
    return counts.select("model_id", "priv", "n", F.inline(entries)).select(
        "model_id", "priv", "metric", "value", "n")


def group_report(spark: SparkSession, root: str) -> DataFrame:
    """Per model and gender group: selection rate, FPR, TPR and abs(TPR - FPR), with n."""
    return group_report_rows(income_audit_rows(spark, root))


GROUP_REPORT_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, priv, {q.counts(group=None)}, CAST(count(*) AS BIGINT) AS n
          FROM audit WHERE priv IS NOT NULL GROUP BY model_id, priv),
r AS (SELECT model_id, priv, n, {q.div0('tp + fp', 'n')} AS sr, {q.div0('fp', 'fp + tn')} AS fpr,
             {q.div0('tp', 'tp + fn')} AS tpr FROM cells)
SELECT model_id, priv, 'selection_rate' AS metric, sr AS value, n FROM r
UNION ALL SELECT model_id, priv, 'fpr', fpr, n FROM r
UNION ALL SELECT model_id, priv, 'tpr', tpr, n FROM r
UNION ALL SELECT model_id, priv, 'label_gap', abs(tpr - fpr), n FROM r
"""


# ---------------------------------------------------------------- drift by month

def fairness_trend(spark: SparkSession, root: str) -> DataFrame:
    """Monthly selection rate per gender and their difference, per model."""
    audit = income_audit_rows(spark, root).withColumn("month", utc_month(F.col("scored_at")))
    counts = m.confusion_counts(audit, ["model_id", "month"])
    return counts.filter(m.both_groups()).select(
        "model_id", "month", m.n("_u").alias("n_u"), m.n("_p").alias("n_p"),
        m.selection_rate("_u").alias("sr_u"), m.selection_rate("_p").alias("sr_p"),
        m.statistical_parity_difference().alias("statistical_parity_difference"),
    )


FAIRNESS_TREND_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT model_id, strftime(timezone('UTC', scored_at), '%Y-%m') AS month, {q.counts()}
          FROM audit GROUP BY ALL)
SELECT model_id, month, {q.n('_u')} AS n_u, {q.n('_p')} AS n_p, {q.sr('_u')} AS sr_u, {q.sr('_p')} AS sr_p,
       {q.spd()} AS statistical_parity_difference
FROM cells WHERE {q.both_groups()}
"""


# ---------------------------------------------------------------- before and after mitigation

BEFORE_MODEL, AFTER_MODEL = 700001, 700002
BEFORE_AFTER_METRICS = ("accuracy", "statistical_parity_difference", "disparate_impact",
                        "equal_opportunity_difference")


def before_after_rows(audit: DataFrame, before_model: int, after_model: int) -> DataFrame:
    """Accuracy, parity difference, disparate impact and equal opportunity of two
    models side by side, with delta = after - before."""
    stage = F.when(F.col("model_id") == before_model, "before").when(
        F.col("model_id") == after_model, "after")
    rows = audit.filter(F.col("model_id").isin(before_model, after_model)).withColumn("stage", stage)
    counts = m.confusion_counts(rows, ["stage"])
    values = {
        "accuracy": m.accuracy(),
        "statistical_parity_difference": m.statistical_parity_difference(),
        "disparate_impact": m.disparate_impact(),
        "equal_opportunity_difference": m.equal_opportunity_difference(),
    }
    entries = F.array(*[F.struct(F.lit(k).alias("metric"), values[k].alias("value"))
                        for k in BEFORE_AFTER_METRICS])
    long = counts.select("stage", F.inline(entries))
    metrics = long.sparkSession.createDataFrame([(k,) for k in BEFORE_AFTER_METRICS], "metric string")
    wide = long.groupBy("metric").pivot("stage", ["before", "after"]).agg(F.first("value"))
    return (metrics.join(wide, "metric", "left")
            .select("metric", "before", "after", (F.col("after") - F.col("before")).alias("delta")))


def before_after(spark: SparkSession, root: str) -> DataFrame:
    """The plain income model against its reweighed version."""
    return before_after_rows(income_audit_rows(spark, root), BEFORE_MODEL, AFTER_MODEL)


BEFORE_AFTER_SQL = f"""
WITH {q.AUDIT},
cells AS (SELECT CASE WHEN model_id = {BEFORE_MODEL} THEN 'before' ELSE 'after' END AS stage, {q.counts()}
          FROM audit WHERE model_id IN ({BEFORE_MODEL}, {AFTER_MODEL}) GROUP BY 1),
v AS (SELECT stage, {q.div('tp + tn', q.n())} AS accuracy, {q.spd()} AS spd, {q.di()} AS di, {q.eod()} AS eod
      FROM cells),
metric_names AS (SELECT * FROM (VALUES ('accuracy'), ('statistical_parity_difference'),
                 ('disparate_impact'), ('equal_opportunity_difference')) t(metric)),
long AS (
  SELECT stage, 'accuracy' AS metric, accuracy AS value FROM v
  UNION ALL SELECT stage, 'statistical_parity_difference', spd FROM v
  UNION ALL SELECT stage, 'disparate_impact', di FROM v
  UNION ALL SELECT stage, 'equal_opportunity_difference', eod FROM v
)
SELECT metric_names.metric,
       max(value) FILTER (WHERE stage = 'before') AS before,
       max(value) FILTER (WHERE stage = 'after') AS after,
       max(value) FILTER (WHERE stage = 'after') - max(value) FILTER (WHERE stage = 'before') AS delta
FROM metric_names LEFT JOIN long USING (metric) GROUP BY metric_names.metric
"""
