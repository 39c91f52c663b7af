"""Splits, reweighing and record matching against reference SQL and their promises."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F


def test_stratified_split_exact_counts_with_skewed_strata(spark):
    from evenhand.operators.splits import stratified_split
    # Made-up rows: one stratum holds almost everything, one is tiny.
    df = spark.range(5_003).select(F.col("id").alias("k"), F.when(F.col("id") < 5_000, 1).otherwise(2).alias("s"))
    out = stratified_split(df, "k", "s", 0.25, 7, buckets=8)
    got = {(r["s"], r["split"]): r["count"] for r in out.groupBy("s", "split").count().collect()}
    assert got[(1, "test")] == 1250 and got[(1, "train")] == 3750
    assert got[(2, "test")] == 1 and got[(2, "train")] == 2
    assert out.count() == 5_003
