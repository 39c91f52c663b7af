"""Column builders: label coding, group tagging, safe rates and the threshold grid.

Everything here returns a ``Column`` evaluated inside the JVM (whole-stage
codegen); no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Income label codes of the census files; test files append a dot to each.
FAVOURABLE_INCOME = ">50K"
UNFAVOURABLE_INCOME = "<=50K"

# Grid of 100 decision thresholds from 0.01 to 0.99, evenly spaced: point i is
# i * ((0.99 - 0.01) / 99) + 0.01 in doubles for i < 99, and the last is exactly 0.99.
THRESHOLD_GRID: list[float] = [i * ((0.99 - 0.01) / 99) + 0.01 for i in range(99)] + [0.99]

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: Column | str) -> Column:
    """Trimmed, lower-cased text, for case-insensitive matching of categories."""
    return F.lower(F.trim(_col(c)))


def clean_income(c: Column | str) -> Column:
    """Income code with every dot and the outer spaces removed."""
    return F.trim(F.regexp_replace(_col(c), r"\.", ""))


def income_label(c: Column | str) -> Column:
    """1 for a high income, 0 for a low one, null for anything else."""
    cleaned = clean_income(c)
    return F.when(cleaned == FAVOURABLE_INCOME, 1).when(cleaned == UNFAVOURABLE_INCOME, 0)


def gender_priv(c: Column | str) -> Column:
    """1 for male (the privileged group), 0 for female, null for neither."""
    g = norm(c)
    return F.when(g == "male", 1).when(g == "female", 0)


def clean_score(c: Column | str) -> Column:
    """The score with NaN turned into null, so comparisons never select NaN rows."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def ratio(num: Column | str, den: Column | str) -> Column:
    """num / den in doubles; null when den is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def ratio_or_zero(num: Column | str, den: Column | str) -> Column:
    """num / den in doubles; 0 when den is 0."""
    return F.coalesce(ratio(num, den), F.lit(0.0))


def _search_tree(values: Sequence[float], x: Column, lo: int, hi: int, strict: bool) -> Column:
    if lo == hi:
        return F.lit(lo)
    mid = (lo + hi) // 2
    below = x > F.lit(values[mid]) if strict else x >= F.lit(values[mid])
    return F.when(below, _search_tree(values, x, mid + 1, hi, strict)).otherwise(
        _search_tree(values, x, lo, mid, strict)
    )


def count_below(values: Sequence[float], x: Column | str) -> Column:
    """How many of the sorted literal ``values`` are strictly below ``x``.

    Built as a balanced CASE tree, so each row does log2(len(values)) comparisons.
    With the threshold grid, ``score > t_i`` holds exactly for ``i < count_below``.
    Null for a null ``x``.
    """
    x = _col(x)
    return F.when(x.isNotNull(), _search_tree(list(values), x, 0, len(values), True))


def count_at_or_below(values: Sequence[float], x: Column | str) -> Column:
    """How many of the sorted literal ``values`` are at or below ``x``.

    ``x >= v_j`` holds exactly for ``j < count_at_or_below``.
    """
    x = _col(x)
    return F.when(x.isNotNull(), _search_tree(list(values), x, 0, len(values), False))


def grid_value(i: Column | str, grid: Sequence[float] = THRESHOLD_GRID) -> Column:
    """The grid threshold at 0-based position ``i``."""
    return F.element_at(F.array(*[F.lit(float(v)) for v in grid]), _col(i) + 1)


def stable_unit_hash(key: Column | str, seed: int) -> Column:
    """A number in [0, 1) that depends only on the key and the seed.

    Used for reproducible splits: unlike ``randomSplit`` it does not depend on
    partitioning or on the order rows arrive in.
    """
    h = F.xxhash64(F.lit(seed), _col(key))
    return F.pmod(h, F.lit(1_000_000_007)).cast("double") / F.lit(1_000_000_007.0)


def utc_month(ts: Column | str) -> Column:
    """'YYYY-MM' of a timestamp in UTC, whatever the session time zone."""
    days = F.expr(f"unix_micros({ts}) div {MICROS_PER_DAY}") if isinstance(ts, str) else None
    if days is None:
        days = F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))
    return F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM")
