"""Audit rows: the latest prediction per model and record, beside the true record.

A model may score a record several times (re-scoring, re-delivered rows). The
audit keeps, per ``(model_id, record_id)``, the row with the latest
``scored_at`` and then the greatest ``score_id``.

Plan shape: the score rows are joined to the record table on ``record_id``
first, and the latest-row aggregate is keyed by ``(model_id, record_id)``. The
join already hash-partitions by ``record_id``, which satisfies the aggregate's
distribution, so the whole plan has one shuffle of the score table. A hot model
holding a large share of the rows does not skew either step, because both are
keyed by the record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import clean_score, gender_priv, income_label
from evenhand.sources import read_table

LATEST_ORDER = ("scored_at", "score_id")


def latest_per_key(df: DataFrame, keys: Sequence[str], payload: Sequence[str],
                   order: Sequence[str] = LATEST_ORDER) -> DataFrame:
    """One row per key: the row greatest in ``order``, with ``payload`` columns.

    Written as a ``max`` over a struct whose leading fields are the ordering
    columns, so it is an aggregate (partial aggregation, no window over a key).
    Exact repeated rows collapse into one.
    """
    fields = list(order) + [c for c in payload if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def census_labels(census: DataFrame) -> DataFrame:
    """Census respondents with the 0/1 income label and 0/1 gender group."""
    return census.select(
        F.col("person_id"),
        income_label("income").alias("label"),
        gender_priv("gender").alias("priv"),
        F.col("gender"),
        F.col("race"),
    )


def income_audit_base(scores: DataFrame, census: DataFrame,
                      extra: Sequence[str] = ()) -> DataFrame:
    """Latest income score rows of each model, joined to census labels.

    Keeps rows whose record exists and whose label is valid; prediction and
    score are not filtered here, since jobs differ on which of them they need.
    Columns: model_id, record_id, split, score (NaN as null), predicted_label,
    scored_at, label, priv, race, gender and any ``extra`` score columns.
    """
    s = scores.filter(F.col("dataset") == "income").select(
        "model_id", "record_id", "split", "score", "predicted_label", "scored_at", "score_id",
        *[c for c in extra if c not in ("model_id", "record_id", "split", "score",
                                        "predicted_label", "scored_at", "score_id")],
    )
    people = census_labels(census).filter(F.col("label").isNotNull())
    joined = s.join(people, s["record_id"] == people["person_id"], "inner").drop("person_id")
    payload = ["split", "score", "predicted_label", "label", "priv", "race", "gender", *extra]
    latest = latest_per_key(joined, ["model_id", "record_id"], payload)
    return latest.withColumn("score", clean_score("score"))


def income_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows judged on the model's own call: rows without one are dropped."""
    base = income_audit_base(read_table(spark, root, "model_scores"),
                             read_table(spark, root, "census_income"))
    return (base.filter(F.col("predicted_label").isNotNull())
            .withColumn("prediction", F.col("predicted_label").cast("int")))


def income_scored_rows(spark: SparkSession, root: str) -> DataFrame:
    """Audit rows judged on the score: rows with a null or NaN score are dropped."""
    base = income_audit_base(read_table(spark, root, "model_scores"),
                             read_table(spark, root, "census_income"))
    return base.filter(F.col("score").isNotNull())
