"""Threshold jobs over the income models' latest scores: ROC curves, tuned
thresholds, grid sweeps and the fairness-accuracy trade-off.

All of them start from the scored audit rows (latest score per model and
record, valid label, score neither null nor NaN). The exact curves use the
two-level running totals of ``operators.curves``; the grid jobs reduce every
row to a bucket index and never sort the score table. The ``*_SQL`` constants
state the results in DuckDB SQL over the tables registered as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand.functions import THRESHOLD_GRID, norm, ratio, utc_month
from evenhand.operators import curves
from evenhand.operators import metrics as m
from evenhand.operators.audit import income_scored_rows, latest_per_key
from evenhand.plans import sqltext as q
from evenhand.sources import read_table

TPR_TARGET = 0.79
ROC_GRID = [j / 100 for j in range(101)]


def _in_groups(df: DataFrame) -> DataFrame:
    return df.filter(F.col("priv").isNotNull())


# ---------------------------------------------------------------- exact ROC per group

def group_roc(spark: SparkSession, root: str) -> DataFrame:
    """Every ROC point per model and gender group, for groups with both labels."""
    pts = curves.roc_points(_in_groups(income_scored_rows(spark, root)), ["model_id", "priv"])
    return pts.select("model_id", "priv", "threshold", "tp", "fp", "tpr", "fpr")


_GROUP_CUM = f"""
WITH {q.SCORED},
d AS (SELECT model_id, priv, score, count_if(label = 1) AS pos, count_if(label = 0) AS neg
      FROM scored WHERE priv IS NOT NULL GROUP BY ALL),
c AS (SELECT *, sum(pos) OVER w AS cum_pos, sum(neg) OVER w AS cum_neg,
             sum(pos) OVER (PARTITION BY model_id, priv) AS p,
             sum(neg) OVER (PARTITION BY model_id, priv) AS n_neg
      FROM d WINDOW w AS (PARTITION BY model_id, priv ORDER BY score DESC
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))"""

GROUP_ROC_SQL = f"""{_GROUP_CUM}
SELECT model_id, priv, score AS threshold, CAST(cum_pos AS BIGINT) AS tp, CAST(cum_neg AS BIGINT) AS fp,
       cum_pos / p AS tpr, cum_neg / n_neg AS fpr
FROM c WHERE p > 0 AND n_neg > 0
"""


def group_thresholds(spark: SparkSession, root: str, target: float = TPR_TARGET) -> DataFrame:
    """Per model and gender group, the highest score whose TPR reaches ``target``."""
    return curves.threshold_for_tpr(_in_groups(income_scored_rows(spark, root)),
                                    ["model_id", "priv"], target)


GROUP_THRESHOLDS_SQL = f"""{_GROUP_CUM},
hit AS (SELECT model_id, priv, max(score) AS threshold FROM c
        WHERE p > 0 AND CAST(cum_pos AS DOUBLE) / p >= {TPR_TARGET}::DOUBLE GROUP BY ALL),
g AS (SELECT DISTINCT model_id, priv FROM c)
SELECT g.model_id, g.priv, hit.threshold, CAST(c.cum_pos AS DOUBLE) / c.p AS tpr
FROM g LEFT JOIN hit USING (model_id, priv)
LEFT JOIN c ON c.model_id = g.model_id AND c.priv = g.priv AND c.score = hit.threshold
"""


# ---------------------------------------------------------------- applying thresholds

def apply_threshold(spark: SparkSession, root: str, threshold: float = 0.5) -> DataFrame:
    """Prediction 1 where the score is strictly above one global threshold."""
    rows = income_scored_rows(spark, root)
    return rows.select("model_id", "record_id", "score", "label",
                       (F.col("score") > F.lit(threshold)).cast("int").alias("prediction"))


APPLY_THRESHOLD_SQL = f"""
WITH {q.SCORED}
SELECT model_id, record_id, score, label, CAST(score > 0.5::DOUBLE AS INTEGER) AS prediction FROM scored
"""


def group_threshold_table(maps: DataFrame) -> DataFrame:
    """Supplied thresholds keyed by model and lower-cased group name (matched
    against the trimmed, lower-cased group of a row); a null threshold stands
    for 0.5."""
    return maps.select(
        "model_id", F.lower("group_value").alias("group_key"),
        F.coalesce(F.col("threshold"), F.lit(0.5)).alias("group_threshold"),
    ).dropDuplicates(["model_id", "group_key"])


def predict_with_group_thresholds(rows: DataFrame, maps: DataFrame, group_col: str) -> DataFrame:
    """Rows of models with supplied thresholds, predicted ``score >= threshold``
    of their group; a row whose group is not listed, or null, gets 0.

    The threshold table is one row per model and group, so the join is a small
    build side that AQE broadcasts when its measured size allows."""
    table = group_threshold_table(maps)
    listed = table.select("model_id").distinct()
    keyed = rows.join(listed, "model_id", "left_semi").withColumn("group_key", norm(group_col))
    joined = keyed.join(table, ["model_id", "group_key"], "left")
    hit = F.col("group_threshold").isNotNull() & (F.col("score") >= F.col("group_threshold"))
    return joined.withColumn("prediction", hit.cast("int")).drop("group_key", "group_threshold")


def apply_group_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Income rows predicted with the per-gender thresholds supplied for their model."""
    out = predict_with_group_thresholds(income_scored_rows(spark, root),
                                        read_table(spark, root, "threshold_maps"), "gender")
    return out.select("model_id", "record_id", "score", "prediction")


APPLY_GROUP_THRESHOLDS_SQL = f"""
WITH {q.SCORED},
t AS (SELECT model_id, lower(group_value) AS g, any_value(coalesce(threshold, 0.5::DOUBLE)) AS thr
      FROM threshold_maps GROUP BY ALL)
SELECT s.model_id, s.record_id, s.score,
       CAST(coalesce(s.score >= t.thr, false) AS INTEGER) AS prediction
FROM scored s LEFT JOIN t ON t.model_id = s.model_id AND t.g = lower(trim(s.gender))
WHERE s.model_id IN (SELECT model_id FROM threshold_maps)
"""


# ---------------------------------------------------------------- grid sweeps

def _with_threshold(cells: DataFrame, grid=THRESHOLD_GRID) -> DataFrame:
    return cells.withColumn("threshold", F.element_at(
        F.array(*[F.lit(float(t)) for t in grid]), F.col("i") + 1))


def sweep_balanced_accuracy(scored: DataFrame, keys=("model_id",), grid=THRESHOLD_GRID) -> DataFrame:
    """Balanced accuracy of ``score > t`` at each grid point, per key; null for a
    key lacking a label."""
    cells = curves.grid_cells(scored, list(keys), grid, strict=True, group=None)
    ba = F.when(m.both_labels(), m.balanced_accuracy())
    return _with_threshold(cells, grid).select(*keys, "i", "threshold", ba.alias("balanced_accuracy"))


def _valid(spark: SparkSession, root: str) -> DataFrame:
    return income_scored_rows(spark, root).filter(F.col("split") == "valid")


def threshold_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Validation balanced accuracy per model at the 100 grid thresholds."""
    return sweep_balanced_accuracy(_valid(spark, root))


def best_grid_point(sweep: DataFrame, keys=("model_id",)) -> DataFrame:
    """Per key, the grid point of highest balanced accuracy; the lowest i wins ties."""
    best = F.max(F.struct(F.col("balanced_accuracy"), (-F.col("i")).alias("neg_i"))).alias("_b")
    top = sweep.filter(F.col("balanced_accuracy").isNotNull()).groupBy(*keys).agg(best)
    return top.select(*keys, (-F.col("_b.neg_i")).alias("i"),
                      F.col("_b.balanced_accuracy").alias("balanced_accuracy"))


def best_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Per model, the grid threshold with the best validation balanced accuracy."""
    top = best_grid_point(threshold_sweep(spark, root))
    return _with_threshold(top).select("model_id", "i", "threshold", "balanced_accuracy")


_GRID_VALUES = ", ".join(f"({i}, {t!r}::DOUBLE)" for i, t in enumerate(THRESHOLD_GRID))

_SWEEP = f"""
WITH {q.SCORED},
grid AS (SELECT * FROM (VALUES {_GRID_VALUES}) g(i, threshold)),
v AS (SELECT * FROM scored WHERE split = 'valid'),
cells AS (SELECT v.model_id, g.i, g.threshold,
                 CAST(count_if(label = 1 AND score > g.threshold) AS BIGINT) AS tp,
                 CAST(count_if(label = 0 AND score > g.threshold) AS BIGINT) AS fp,
                 CAST(count_if(label = 0 AND NOT score > g.threshold) AS BIGINT) AS tn,
                 CAST(count_if(label = 1 AND NOT score > g.threshold) AS BIGINT) AS fn
          FROM v CROSS JOIN grid g GROUP BY ALL),
sweep AS (SELECT model_id, i, threshold,
                 CASE WHEN tp + fn > 0 AND fp + tn > 0 THEN {q.ba()} END AS balanced_accuracy FROM cells)"""

THRESHOLD_SWEEP_SQL = _SWEEP + "\nSELECT * FROM sweep\n"

BEST_THRESHOLD_SQL = _SWEEP + """
SELECT model_id, i, threshold, balanced_accuracy FROM sweep WHERE balanced_accuracy IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY balanced_accuracy DESC, i) = 1
"""


# ---------------------------------------------------------------- trade-off curve

def tradeoff_rows(scored: DataFrame, grid=THRESHOLD_GRID) -> DataFrame:
    """Per model and grid point on the test rows: balanced accuracy and the five
    fairness metrics of ``score > t``, with ``chosen`` marking the point of best
    validation balanced accuracy (lowest point on ties).

    Test and validation cells come from one aggregation keyed by split, so the
    score rows are read once; the validation pick is a window over each model's
    cells (two splits x the grid, a few hundred rows), after which only the
    test cells are kept."""
    both = scored.filter(F.col("split").isin("test", "valid"))
    cells = curves.grid_cells(both, ["model_id", "split"], grid, strict=True, group="priv")
    valid_point = F.when((F.col("split") == "valid") & m.both_labels(),
                         F.struct(m.balanced_accuracy().alias("ba"), (-F.col("i")).alias("neg_i")))
    picked = cells.withColumn("_best", F.max(valid_point).over(Window.partitionBy("model_id")))
    test = picked.filter(F.col("split") == "test")
    di = m.disparate_impact()
    return _with_threshold(test, grid).select(
        "model_id", "i", "threshold",
        m.balanced_accuracy().alias("balanced_accuracy"),
        di.alias("disparate_impact"),
        F.abs(F.lit(1.0) - di).alias("one_minus_di"),
        m.average_odds_difference().alias("average_odds_difference"),
        m.equal_opportunity_difference().alias("equal_opportunity_difference"),
        m.statistical_parity_difference().alias("statistical_parity_difference"),
        m.theil_index().alias("theil_index"),
        F.coalesce(F.col("i") == -F.col("_best.neg_i"), F.lit(False)).alias("chosen"),
    )


def tradeoff_curve(spark: SparkSession, root: str) -> DataFrame:
    """Test-row fairness and accuracy of each income model at every grid threshold."""
    return tradeoff_rows(income_scored_rows(spark, root))


TRADEOFF_CURVE_SQL = f"""
WITH {q.SCORED},
grid AS (SELECT * FROM (VALUES {_GRID_VALUES}) g(i, threshold)),
p AS (SELECT s.model_id, g.i, g.threshold, s.label, s.priv,
             CAST(s.score > g.threshold AS INTEGER) AS prediction, s.split
      FROM scored s CROSS JOIN grid g WHERE s.split IN ('test', 'valid')),
cells AS (SELECT model_id, i, threshold, {q.counts()} FROM p WHERE split = 'test' GROUP BY ALL),
vcells AS (SELECT model_id, i, {q.counts(group=None)} FROM p WHERE split = 'valid' GROUP BY ALL),
pick AS (SELECT model_id, i AS chosen_i FROM vcells WHERE tp + fn > 0 AND fp + tn > 0
         QUALIFY row_number() OVER (PARTITION BY model_id ORDER BY {q.ba()} DESC, i) = 1)
SELECT c.model_id, c.i, c.threshold, {q.ba()} AS balanced_accuracy, {q.di()} AS disparate_impact,
       abs(1.0 - {q.di()}) AS one_minus_di, {q.aod()} AS average_odds_difference,
       {q.eod()} AS equal_opportunity_difference, {q.spd()} AS statistical_parity_difference,
       {q.theil()} AS theil_index, coalesce(c.i = pick.chosen_i, false) AS chosen
FROM cells c LEFT JOIN pick USING (model_id)
"""


# ---------------------------------------------------------------- approximate curves

def approx_group_roc(spark: SparkSession, root: str) -> DataFrame:
    """ROC per model and gender group at the 101 thresholds j / 100.

    Each row passes ``score >= j / 100`` exactly for j below its bucket, so the
    rates are exact at those points; the cost is one aggregation, whatever the
    number of distinct scores."""
    cells = curves.grid_cells(_in_groups(income_scored_rows(spark, root)), ["model_id", "priv"],
                              ROC_GRID, strict=False, group=None)
    return cells.filter(m.both_labels()).select(
        "model_id", "priv", F.col("i").alias("j"), m.tpr().alias("tpr"), m.fpr().alias("fpr"))


APPROX_GROUP_ROC_SQL = f"""
WITH {q.SCORED},
grid AS (SELECT j, j / 100.0 AS t FROM range(0, 101) r(j)),
cells AS (SELECT model_id, priv, CAST(j AS INTEGER) AS j,
                 count_if(label = 1 AND score >= t) AS tp, count_if(label = 1) AS p,
                 count_if(label = 0 AND score >= t) AS fp, count_if(label = 0) AS nn
          FROM scored CROSS JOIN grid WHERE priv IS NOT NULL GROUP BY ALL)
SELECT model_id, priv, j, tp / p AS tpr, fp / nn AS fpr FROM cells WHERE p > 0 AND nn > 0
"""


def approx_score_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Score deciles per model and gender group (null gender its own group),
    from mergeable quantile sketches (rank error about 1 / ``accuracy``)."""
    probs = [q_ / 10 for q_ in range(1, 10)]
    sketch = F.percentile_approx("score", probs, accuracy).alias("_q")
    per = income_scored_rows(spark, root).groupBy("model_id", "priv").agg(sketch)
    return per.select("model_id", "priv", F.posexplode("_q").alias("_pos", "score_quantile")).select(
        "model_id", "priv", (F.col("_pos") + 1).alias("q"), "score_quantile")


# ---------------------------------------------------------------- calibration

PROBABILITY_MODELS = ("logistic", "network")
BIN_EDGES = [j / 10 for j in range(1, 10)]


def group_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Whether scores mean what they say: per model and gender group, the mean
    score beside the share of high incomes in ten score bins.

    Only models whose scores are probabilities take part. They are picked after
    the aggregation, when a model is a few rows."""
    score_bin = sum((F.col("score") >= edge).cast("int") for edge in BIN_EDGES)
    bins = _in_groups(income_scored_rows(spark, root)).groupBy("model_id", "priv", score_bin.alias("bin")).agg(
        F.count("*").alias("n"), F.avg("score").alias("mean_score"), F.avg("label").alias("label_rate"))
    models = read_table(spark, root, "models").filter(F.col("algorithm").isin(*PROBABILITY_MODELS))
    return bins.join(models.select("model_id"), "model_id", "left_semi")


GROUP_CALIBRATION_SQL = f"""
WITH {q.SCORED}
SELECT model_id, priv, CAST({' + '.join(f'(score >= CAST({edge} AS DOUBLE))::INT' for edge in BIN_EDGES)} AS INTEGER) AS bin,
       count(*) AS n, avg(score) AS mean_score, avg(label) AS label_rate
FROM scored
WHERE priv IS NOT NULL AND model_id IN (SELECT model_id FROM models WHERE algorithm IN {PROBABILITY_MODELS})
GROUP BY ALL
"""


# ---------------------------------------------------------------- supplied race thresholds

THRESHOLD_AUDIT_MODEL = 700023


def threshold_audit(spark: SparkSession, root: str, model_id: int = THRESHOLD_AUDIT_MODEL) -> DataFrame:
    """Per race: selection rate, FPR and TPR of one recidivism model after its
    supplied per-race thresholds; the label is violent recidivism."""
    scores = read_table(spark, root, "model_scores").filter(F.col("model_id") == model_id).select(
        "model_id", "record_id", "score", "scored_at", "score_id")
    latest = latest_per_key(scores, ["model_id", "record_id"], ["score"])
    cases = read_table(spark, root, "recidivism_cases").select(
        F.col("case_id").alias("record_id"), F.trim("race").alias("race"),
        F.col("is_violent_recid").alias("label"))
    rows = (latest.join(cases, "record_id", "inner")
            .filter(F.col("score").isNotNull() & ~F.isnan("score") & F.col("label").isNotNull()))
    maps = read_table(spark, root, "threshold_maps").filter(F.col("model_id") == model_id).select(
        F.col("group_value").alias("race"),
        F.coalesce(F.col("threshold"), F.lit(0.5)).alias("thr")).dropDuplicates(["race"])
    pred = rows.join(maps, "race", "left").withColumn(
        "prediction", F.coalesce((F.col("score") >= F.col("thr")).cast("int"), F.lit(0)))
    counts = m.group_counts(pred.withColumn("race", F.coalesce("race", F.lit("unknown"))), ["race"])
    r = m.rates_from_long()
    return counts.select("race", "n", r["selection_rate"].alias("selection_rate"),
                         r["fpr"].alias("fpr"), r["tpr"].alias("tpr"))


THRESHOLD_AUDIT_SQL = f"""
WITH s AS (SELECT * FROM model_scores WHERE model_id = {THRESHOLD_AUDIT_MODEL}
           QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY scored_at DESC, score_id DESC) = 1),
r AS (SELECT coalesce(trim(c.race), 'unknown') AS race, trim(c.race) AS race_key, s.score,
             c.is_violent_recid AS label
      FROM s JOIN recidivism_cases c ON s.record_id = c.case_id
      WHERE s.score IS NOT NULL AND NOT isnan(s.score) AND c.is_violent_recid IS NOT NULL),
t AS (SELECT group_value, any_value(coalesce(threshold, 0.5::DOUBLE)) AS thr FROM threshold_maps
      WHERE model_id = {THRESHOLD_AUDIT_MODEL} GROUP BY ALL),
p AS (SELECT r.race, r.label, CAST(coalesce(r.score >= t.thr, false) AS INTEGER) AS prediction
      FROM r LEFT JOIN t ON t.group_value = r.race_key),
cells AS (SELECT race, {q.counts(group=None)}, CAST(count(*) AS BIGINT) AS n FROM p GROUP BY race)
SELECT race, n, {q.div0('tp + fp', 'n')} AS selection_rate, {q.div0('fp', 'fp + tn')} AS fpr,
       {q.div0('tp', 'tp + fn')} AS tpr FROM cells
"""


# ---------------------------------------------------------------- late arrivals

def late_score_share(spark: SparkSession, root: str) -> DataFrame:
    """Per model and month of scoring: rows, rows loaded more than a day after
    scoring, and their share. Repeated deliveries count once."""
    # Rows equal in score_id are copies, so distinct over the four columns used
    # is distinct over rows; the scan reads and the aggregate shuffles only these.
    scores = read_table(spark, root, "model_scores").select(
        "score_id", "model_id", "scored_at", "loaded_at").distinct()
    late = (F.unix_micros("loaded_at") - F.unix_micros("scored_at")) > F.lit(86_400_000_000)
    per = scores.groupBy("model_id", utc_month(F.col("scored_at")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(late).alias("n_late"))
    return per.select("model_id", "month", "n", "n_late", ratio("n_late", "n").alias("late_share"))


LATE_SCORE_SHARE_SQL = """
WITH d AS (SELECT DISTINCT * FROM model_scores)
SELECT model_id, strftime(timezone('UTC', scored_at), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(epoch_us(loaded_at) - epoch_us(scored_at) > 86400000000) AS BIGINT) AS n_late,
       count_if(epoch_us(loaded_at) - epoch_us(scored_at) > 86400000000) / count(*) AS late_share
FROM d GROUP BY ALL
"""
