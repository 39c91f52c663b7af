"""Column builders used across operators."""

from evenhand.functions.columns import (
    FAVOURABLE_INCOME,
    MICROS_PER_DAY,
    THRESHOLD_GRID,
    UNFAVOURABLE_INCOME,
    clean_income,
    clean_score,
    count_at_or_below,
    count_below,
    gender_priv,
    grid_value,
    income_label,
    norm,
    ratio,
    ratio_or_zero,
    stable_unit_hash,
    utc_month,
)

__all__ = [
    "FAVOURABLE_INCOME",
    "MICROS_PER_DAY",
    "THRESHOLD_GRID",
    "UNFAVOURABLE_INCOME",
    "clean_income",
    "clean_score",
    "count_at_or_below",
    "count_below",
    "gender_priv",
    "grid_value",
    "income_label",
    "norm",
    "ratio",
    "ratio_or_zero",
    "stable_unit_hash",
    "utc_month",
]
