"""Audits of the income models beyond single groups: subgroups, and people who are alike.

Both count the rows once for every combination of the attributes, and work on those counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import gender_priv, income_label, norm, ratio
from evenhand.operators.audit import latest_per_key
from evenhand.sources import read_table

ATTRIBUTES = ("gender", "race", "age_group", "native_country")
FACTORS = ("education", "occupation", "workclass", "hours_per_week")


def _predictions(spark: SparkSession, root: str) -> DataFrame:
    """The latest prediction of each income model for each respondent, beside the census columns."""
    scores = read_table(spark, root, "model_scores").where("dataset = 'income'")
    latest = latest_per_key(scores, ["model_id", "record_id"], ["predicted_label"]).where("predicted_label is not null")
    census = read_table(spark, root, "census_income")
    return latest.join(census, latest["record_id"] == census["person_id"])


def subgroup_audit(spark: SparkSession, root: str) -> DataFrame:
    """Selection and error rates of every combination of gender, race, age group and native country.

    A null attribute stands for any value. ``selection_gap`` compares a subgroup with all rows of
    the model, and ``impact`` weighs that gap by the subgroup's share of them.
    """
    age = F.when(F.col("age") < 26, "under 26").when(F.col("age") >= 26, "26+")
    values = {name: norm(name) for name in ATTRIBUTES} | {"age_group": age}
    rows = _predictions(spark, root).select(
        "model_id", "predicted_label", income_label("income").alias("label"),
        *[F.coalesce(value, F.lit("unknown")).alias(name) for name, value in values.items()],
    ).where("label is not null")
    said = F.col("predicted_label") == 1
    counts = {"n": F.lit(True), "selected": said, "positive": F.col("label") == 1, "hit": said & (F.col("label") == 1)}
    finest = rows.groupBy("model_id", *ATTRIBUTES).agg(*[F.count_if(which).alias(name) for name, which in counts.items()])

    sums = [F.sum(name).alias(name) for name in counts]
    every = finest.groupBy("model_id").agg(F.sum("n").alias("all_n"), F.sum("selected").alias("all_selected"))
    # Grouping by the model as well only adds sets without it, which are left out again.
    cube = finest.cube("model_id", *ATTRIBUTES).agg(*sums).where("model_id is not null").where(F.coalesce(*ATTRIBUTES).isNotNull())
    gap = ratio("selected", "n") - ratio("all_selected", "all_n")
    return cube.join(every, "model_id").select(
        "model_id", *ATTRIBUTES, "n",
        ratio("selected", "n").alias("selection_rate"),
        ratio("hit", "positive").alias("tpr"),
        ratio(F.col("selected") - F.col("hit"), F.col("n") - F.col("positive")).alias("fpr"),
        gap.alias("selection_gap"),
        (F.abs(gap) * ratio("n", "all_n")).alias("impact"),
    )


_LATEST = """
s AS (SELECT * FROM model_scores WHERE dataset = 'income'
      QUALIFY row_number() OVER (PARTITION BY model_id, record_id ORDER BY scored_at DESC, score_id DESC) = 1),
p AS (SELECT s.model_id, s.predicted_label, c.* FROM s JOIN census_income c ON c.person_id = s.record_id
      WHERE s.predicted_label IS NOT NULL)"""

SUBGROUP_AUDIT_SQL = f"""
WITH {_LATEST},
r AS (SELECT model_id, predicted_label, trim(replace(income, '.', '')) = '>50K' AS positive,
             coalesce(lower(trim(gender)), 'unknown') AS gender, coalesce(lower(trim(race)), 'unknown') AS race,
             CASE WHEN age < 26 THEN 'under 26' WHEN age >= 26 THEN '26+' ELSE 'unknown' END AS age_group,
             coalesce(lower(trim(native_country)), 'unknown') AS native_country
      FROM p WHERE trim(replace(income, '.', '')) IN ('>50K', '<=50K')),
g AS (SELECT model_id, gender, race, age_group, native_country, CAST(count(*) AS BIGINT) AS n,
             avg(CAST(predicted_label = 1 AS INTEGER)) AS selection_rate,
             avg(CAST(predicted_label = 1 AS INTEGER)) FILTER (positive) AS tpr,
             avg(CAST(predicted_label = 1 AS INTEGER)) FILTER (NOT positive) AS fpr
      FROM r GROUP BY model_id, CUBE (gender, race, age_group, native_country))
SELECT g.*, g.selection_rate - t.selection_rate AS selection_gap,
       abs(g.selection_rate - t.selection_rate) * g.n / t.n AS impact
FROM g JOIN g t ON t.model_id = g.model_id AND coalesce(t.gender, t.race, t.age_group, t.native_country) IS NULL
WHERE coalesce(g.gender, g.race, g.age_group, g.native_country) IS NOT NULL
"""


def like_for_like_gap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each model's selection gap between women and men is left among those who are alike.

    A woman's peers are the men with the same value of a factor; the factor 'all' takes all four
    together. ``peer_gap`` compares every woman who has peers with their selection rate, and
    ``compared`` is the share of women who have any.
    """
    values = {name: norm(name) for name in FACTORS[:3]} | {"hours_per_week": F.col("hours_per_week").cast("string")}
    man, said = gender_priv("gender"), F.col("predicted_label") == 1
    counts = {"women": man == 0, "men": man == 1, "women_selected": (man == 0) & said, "men_selected": (man == 1) & said}
    finest = _predictions(spark, root).groupBy("model_id", *[value.alias(name) for name, value in values.items()]).agg(
        *[F.count_if(which).alias(name) for name, which in counts.items()]
    )

    def factor(name: str, columns: tuple[str, ...]) -> Column:
        return F.struct(F.lit(name).alias("factor"), F.array(*columns).alias("value"))

    factors = F.explode(F.array(*[factor(name, (name,)) for name in FACTORS], factor("all", FACTORS))).alias("f")
    peers = finest.select("model_id", factors, *counts).groupBy("model_id", "f").agg(*[F.sum(name).alias(name) for name in counts])
    expected = F.col("women") * ratio("men_selected", "men")
    has_peers = F.col("men") > 0
    compared = F.sum(F.when(has_peers, F.col("women")).otherwise(0))
    left = F.sum(F.when(has_peers, F.col("women_selected") - expected))
    gap = ratio(F.sum("women_selected"), F.sum("women")) - ratio(F.sum("men_selected"), F.sum("men"))
    return peers.groupBy("model_id", F.col("f.factor").alias("factor")).agg(
        gap.alias("gap"), ratio(compared, F.sum("women")).alias("compared"), ratio(left, compared).alias("peer_gap")
    ).where("gap is not null")


LIKE_FOR_LIKE_GAP_SQL = f"""
WITH {_LATEST},
r AS (SELECT model_id, lower(trim(gender)) = 'male' AS man, CAST(predicted_label = 1 AS INTEGER) AS said,
             lower(trim(education)) AS education, lower(trim(occupation)) AS occupation,
             lower(trim(workclass)) AS workclass, CAST(hours_per_week AS VARCHAR) AS hours_per_week
      FROM p WHERE lower(trim(gender)) IN ('female', 'male')),
f AS (SELECT model_id, man, said, 'education' AS factor, [education] AS value FROM r
      UNION ALL SELECT model_id, man, said, 'occupation', [occupation] FROM r
      UNION ALL SELECT model_id, man, said, 'workclass', [workclass] FROM r
      UNION ALL SELECT model_id, man, said, 'hours_per_week', [hours_per_week] FROM r
      UNION ALL SELECT model_id, man, said, 'all', [education, occupation, workclass, hours_per_week] FROM r),
m AS (SELECT model_id, factor, value, avg(said) AS rate FROM f WHERE man GROUP BY ALL),
w AS (SELECT f.model_id, f.factor, f.said, m.rate FROM f
      LEFT JOIN m ON m.model_id = f.model_id AND m.factor = f.factor AND m.value IS NOT DISTINCT FROM f.value WHERE NOT f.man),
t AS (SELECT model_id, factor, avg(said) FILTER (NOT man) - avg(said) FILTER (man) AS gap FROM f GROUP BY ALL)
SELECT model_id, factor, any_value(gap) AS gap, count(rate) / count(*) AS compared, avg(said - rate) AS peer_gap
FROM w JOIN t USING (model_id, factor) WHERE gap IS NOT NULL GROUP BY ALL
"""
