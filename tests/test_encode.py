"""Indicator rows for more levels than a model could have columns."""

from __future__ import annotations

from pyspark.sql import functions as F

from evenhand.operators import encode, joins


def test_indicators_of_many_levels(spark, monkeypatch):
    df = spark.range(60).select("id", F.when(F.col("id") % 7 > 0, F.concat(F.lit("v"), "id")).alias("a"), F.lit(None).cast("string").alias("b"))
    levels = encode.level_table(df, ["a", "b"])
    expected = sorted((k, f"a=v{v}", int(k == v)) for k in range(60) for v in range(60) if v % 7)
    for bound in (joins.MAX_BROADCAST_ROWS, 10):  # beyond the bound the levels are shuffled
        monkeypatch.setattr(joins.join_small, "__defaults__", ("inner", bound, 4))
        rows = encode.indicator_rows(df, ["id"], levels, {"a": "a=", "b": "b="})
        assert sorted(map(tuple, rows.collect())) == expected
