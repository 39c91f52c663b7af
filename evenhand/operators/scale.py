"""Scalers fitted on training rows and applied to every row.

As with Spark ML's scalers, fitting is one distributed aggregation whose
result (a mean and deviation per column, or a maximum per array position) is a
handful of numbers kept as model state; applying it is a projection.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class StandardScalerModel:
    """Per-column mean and population standard deviation."""

    stats: dict[str, tuple[float | None, float | None]]

    def scaled(self, column: str) -> Column:
        """(x - mean) / sd; 0 when sd is 0; null when x is null."""
        mean, sd = self.stats[column]
        x = F.col(column).cast("double")
        if mean is None:
            return F.lit(None).cast("double")
        if not sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(mean)) / F.lit(sd)

    def long(self, df: DataFrame, key: str) -> DataFrame:
        """One row per key and column: key, column_name, value."""
        entries = F.array(*[F.struct(F.lit(c).alias("column_name"), self.scaled(c).alias("value"))
                            for c in self.stats])
        return df.select(key, F.inline(entries))


def fit_standard_scaler(df: DataFrame, columns: Sequence[str]) -> StandardScalerModel:
    """Mean and population deviation of each column over its non-null values."""
    aggs = []
    for c in columns:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
                 F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}")]
    row = df.agg(*aggs).collect()[0]
    return StandardScalerModel({c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns})


@dataclass(frozen=True)
class MaxAbsScalerModel:
    """Largest absolute value of each array position."""

    max_abs: list[float]

    def scaled(self, column: str) -> Column:
        """Each element divided by its position's maximum, unchanged where that
        maximum is 0 or unknown (an array longer than the fitted width)."""
        m = F.array(*[F.lit(float(v)) for v in self.max_abs])
        return F.transform(F.col(column), lambda v, i: F.when(
            F.coalesce(F.try_element_at(m, i + 1), F.lit(0.0)) == 0.0, v
        ).otherwise(v / F.try_element_at(m, i + 1)))


def fit_max_abs_scaler(df: DataFrame, column: str, width: int) -> MaxAbsScalerModel:
    """Per position, max |x[p]| over rows whose array has exactly ``width`` values.

    Positions are exploded and aggregated with partial aggregation, so every
    task sends at most ``width`` partial maxima."""
    full = df.filter(F.size(column) == width)
    per = full.select(F.posexplode(column).alias("p", "v")).groupBy("p").agg(
        F.max(F.abs("v")).alias("m"))
    found = {r["p"]: r["m"] for r in per.collect()}
    return MaxAbsScalerModel([float(found.get(p) or 0.0) for p in range(width)])
