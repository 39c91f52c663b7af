"""Recoding, bucketing, one-hot encoding and group tagging of record columns.

Most of these are projections: a ``Column`` per output, built from literal maps
or from a fitted vocabulary, so they run inside whole-stage codegen without a
shuffle. Fitting a vocabulary is one distributed ``distinct``. A model's columns need
its levels as state (``fit_vocabulary``), the way Spark ML encoders keep them; indicators
as rows join the levels as a table of any size (``indicator_rows``).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.functions import norm
from evenhand.operators.joins import join_small

# Credit personal-status codes by sex: A92 and A95 are female, A91, A93 and A94 male.
CREDIT_MALE_CODES = ("A91", "A93", "A94")
CREDIT_FEMALE_CODES = ("A92", "A95")

# Buckets of the credit file's codes, as the credit exploration groups them.
CREDIT_HISTORY_BUCKETS = {"A30": "None/Paid", "A31": "None/Paid", "A32": "None/Paid",
                          "A33": "Delay", "A34": "Other"}
EMPLOYMENT_BUCKETS = {"A71": "Unemployed", "A72": "1-4 years", "A73": "1-4 years",
                      "A74": "4+ years", "A75": "4+ years"}
SAVINGS_BUCKETS = {"A61": "<500", "A62": "<500", "A63": "500+", "A64": "500+",
                   "A65": "Unknown/None"}
STATUS_BUCKETS = {"A11": "<200", "A12": "<200", "A13": "200+", "A14": "None"}

UNMAPPED = "NA"
MAX_LEVELS = 100_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: Column | str, mapping: Mapping[str, str], default: Column | str | None = None) -> Column:
    """Exact, case-sensitive lookup of ``mapping``; other values become ``default``
    (a literal, or the input itself when ``default`` is None)."""
    c = _col(c)
    out = None
    for code, name in mapping.items():
        out = F.when(c == code, F.lit(name)) if out is None else out.when(c == code, F.lit(name))
    fallback = c if default is None else (F.lit(default) if isinstance(default, str) else default)
    return out.otherwise(fallback)


def bucket(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Bucket name of a code, ``'NA'`` for anything unmapped (null included)."""
    return recode(c, mapping, UNMAPPED)


def clean_code(c: Column | str) -> Column:
    """Code trimmed and upper-cased, so ' a92' reads as 'A92'."""
    return F.upper(F.trim(_col(c)))


def credit_sex(c: Column | str) -> Column:
    """1 for a male personal-status code, 0 for a female one, null otherwise
    (the code is cleaned first)."""
    code = clean_code(c)
    return F.when(code.isin(*CREDIT_MALE_CODES), 1).when(code.isin(*CREDIT_FEMALE_CODES), 0)


def at_least(c: Column | str, bound: float) -> Column:
    """1 when ``c >= bound``, 0 below, null for null."""
    c = _col(c)
    return F.when(c >= bound, 1).when(c < bound, 0)


def indicator_columns(c: Column | str, names: Mapping[str, str]) -> list[Column]:
    """One 0/1 column per (output name -> level) pair: 1 where ``c`` equals the level."""
    c = _col(c)
    return [F.coalesce((c == level).cast("int"), F.lit(0)).alias(name) for name, level in names.items()]


# ---------------------------------------------------------------- one-hot with a fitted vocabulary

def level_table(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The distinct non-null values of each column, verbatim: ``column_name``, ``level``."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in columns]
    return df.select(F.inline(F.array(*entries))).filter(F.col("level").isNotNull()).distinct()


def indicator_rows(df: DataFrame, keep: Sequence[str], levels: DataFrame, prefix: Mapping[str, str]) -> DataFrame:
    """A row (``feature``, ``value``) for every row of ``df`` and every level of the columns in ``prefix``.

    The feature is named prefix + level; its value is 1 where the column equals the level,
    else 0, also for null. ``levels`` is a ``level_table``; the first column of ``keep`` spreads
    the rows where it is too large to be broadcast."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(p).alias("_prefix"), F.col(c).cast("string").alias("_value"))
               for c, p in prefix.items()]
    rows = df.select(*keep, F.inline(F.array(*entries)))
    return join_small(rows, levels, ["column_name"], salt_by=keep[0]).select(
        *keep, F.concat("_prefix", "level").alias("feature"),
        F.coalesce((F.col("_value") == F.col("level")).cast("int"), F.lit(0)).alias("value"))


def fit_vocabulary(df: DataFrame, columns: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column, verbatim.

    One distributed aggregation over all columns; only the levels come back.
    A column with more than ``MAX_LEVELS`` levels can't be a set of model columns and fails
    the fit rather than being truncated."""
    levels = level_table(df, columns)
    counts = {r["column_name"]: r["n"] for r in levels.groupBy("column_name").count()
              .withColumnRenamed("count", "n").collect()}
    too_many = [c for c, n in counts.items() if n > MAX_LEVELS]
    if too_many:
        raise ValueError(f"columns with more than {MAX_LEVELS} levels: {too_many}")
    vocab: dict[str, list[str]] = {c: [] for c in columns}
    for r in levels.collect():
        vocab[r["column_name"]].append(r["level"])
    return {c: sorted(v) for c, v in vocab.items()}


def one_hot_entries(vocab: Mapping[str, Sequence[str]], prefix: Mapping[str, str] | None = None) -> Column:
    """Array of (feature, value) structs: one 0/1 indicator per level of each
    column, named prefix + level, dropping no level. Unseen or null values give
    0 everywhere."""
    entries = []
    for column, levels in vocab.items():
        p = (prefix or {}).get(column, f"{column}_")
        for level in levels:
            entries.append(F.struct(
                F.lit(p + level).alias("feature"),
                F.coalesce((F.col(column).cast("string") == F.lit(level)).cast("int"), F.lit(0)).alias("value"),
            ))
    return F.array(*entries)


# ---------------------------------------------------------------- group tagging

def matches_any(definitions: Sequence[Mapping[str, str]]) -> Column:
    """True when any definition matches: every listed attribute, trimmed and
    lower-cased, equals its value. A null attribute never matches."""
    out = F.lit(False)
    for d in definitions:
        cond = F.lit(True)
        for attr, value in d.items():
            cond = cond & F.coalesce(norm(attr) == F.lit(value.strip().lower()), F.lit(False))
        out = out | cond
    return out


def tag_privilege(privileged: Sequence[Mapping[str, str]],
                  unprivileged: Sequence[Mapping[str, str]]) -> Column:
    """1 for a privileged match, 0 for an unprivileged one, null for neither;
    privileged wins when both match."""
    return F.when(matches_any(privileged), 1).when(matches_any(unprivileged), 0)
