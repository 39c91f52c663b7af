"""Reproducible train / validation / test splits.

Splits hash a stable id with a seed instead of drawing random numbers, so a
row's side depends only on its id: rerunning, repartitioning or adding rows
never moves an existing row. The hash is the first 32 bits of an MD5 digest of
``'<seed>:<id>'``, which other engines can reproduce exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from evenhand.operators.curves import running_totals

TWO_TO_32 = 4294967296.0


def id_hash(key: Column | str, seed: int) -> Column:
    """First 32 bits of md5('<seed>:<id>') as a BIGINT in [0, 2^32)."""
    key = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def unit_hash(key: Column | str, seed: int) -> Column:
    """The id hash scaled to [0, 1)."""
    return id_hash(key, seed) / F.lit(TWO_TO_32)


def hash_split(df: DataFrame, key: str, seed: int, fractions: Sequence[tuple[str, float]]) -> DataFrame:
    """Add ``split``: the name whose cumulative fraction first exceeds the row's
    unit hash. Fractions are used in order and should sum to 1; the last name
    takes the rest."""
    u = unit_hash(key, seed)
    out = None
    edge = 0.0
    for name, frac in fractions[:-1]:
        edge += frac
        out = F.when(u < edge, name) if out is None else out.when(u < edge, name)
    last = fractions[-1][0]
    return df.withColumn("split", F.lit(last) if out is None else out.otherwise(last))


def stratified_split(df: DataFrame, key: str, strata: str, test_fraction: float, seed: int,
                     buckets: int | None = None) -> DataFrame:
    """Add ``split`` ('train' or 'test') with exactly round(test_fraction * n_s)
    test rows in each stratum s: the rows of largest id hash, ties by id.

    The rank of a row's hash inside its stratum comes from the running
    totals of ``curves``, so a stratum holding half the table is still ranked by
    many tasks; only rows sharing one hash value meet in one window."""
    h = df.withColumn("_h", id_hash(key, seed))
    per_hash = h.groupBy(strata, "_h").agg(F.count(F.lit(1)).alias("_c"))
    sizes = per_hash.groupBy(strata).agg(F.sum("_c").alias("_n"))
    ranked = running_totals(per_hash, [strata], "_h", ["_c"], buckets).join(sizes, [strata], "inner")
    ranked = ranked.select(strata, "_h", (F.col("cum__c") - F.col("_c")).alias("_before"),
                           F.round(F.col("_n") * F.lit(float(test_fraction))).cast("bigint").alias("_k"))
    tie = Window.partitionBy(strata, "_h").orderBy(key)
    placed = h.join(ranked, [strata, "_h"], "inner").withColumn(
        "_rank", F.col("_before") + F.row_number().over(tie))
    side = F.when(F.col("_rank") <= F.col("_k"), "test").otherwise("train")
    return placed.withColumn("split", side).drop("_h", "_before", "_k", "_rank")
