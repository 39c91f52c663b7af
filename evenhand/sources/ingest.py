"""Parsing the raw record files, held one line per row, into typed tables.

Each parser takes the line table (``file_name``, ``line_no``, ``line``) and
returns two DataFrames: parsed rows and quarantined lines with a reason. Every
input line lands in exactly one of them (the income preamble and the CSV
header lines excepted, which are metadata). Parsing is a projection of
built-in string functions; the only join, of CSV lines to their file's header,
is against one row per file.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from evenhand.operators.joins import join_small

TRAILING_SPACE = r"[\s\r]+$"

# The 21 fields of the space-separated credit file, in file order.
CREDIT_FIELDS = (
    "status", "month", "credit_history", "purpose", "credit_amount", "savings", "employment",
    "investment_as_income_percentage", "personal_status", "other_debtors", "residence_since",
    "property", "age", "installment_plans", "housing", "number_of_credits", "skill_level",
    "people_liable_for", "telephone", "foreign_worker", "credit",
)
CREDIT_INTEGERS = ("month", "credit_amount", "investment_as_income_percentage", "residence_since",
                   "age", "number_of_credits", "people_liable_for", "credit")

# The 15 fields of the income files, in file order.
INCOME_FIELDS = (
    "age", "workclass", "fnlwgt", "education", "educational_num", "marital_status", "occupation",
    "relationship", "race", "gender", "capital_gain", "capital_loss", "hours_per_week",
    "native_country", "income",
)
INCOME_INTEGERS = ("age", "fnlwgt", "educational_num", "capital_gain", "capital_loss", "hours_per_week")
INCOME_LABELS = ("<=50K", ">50K")

# The audit columns kept from the recidivism case files, and which are integers.
RECIDIVISM_COLUMNS = ("sex", "age", "race", "priors_count", "juv_fel_count", "juv_other_count",
                      "c_charge_degree", "is_violent_recid")
RECIDIVISM_INTEGERS = ("age", "priors_count", "juv_fel_count", "juv_other_count", "is_violent_recid")

# A comma outside double quotes: an even number of quotes follows it.
CSV_SEPARATOR = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


@dataclass(frozen=True)
class Parsed:
    rows: DataFrame
    quarantine: DataFrame


def _strip(line: Column) -> Column:
    return F.regexp_replace(line, TRAILING_SPACE, "")


def _first_failure(checks: Sequence[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, null when all pass."""
    out = None
    for ok, reason in checks:
        out = F.when(~ok, F.lit(reason)) if out is None else out.when(~ok, F.lit(reason))
    return out


def _split_fixed(lines: DataFrame, sep: str, fields: Sequence[str], integers: Sequence[str],
                 extra_checks=None, keep: Sequence[str] = ()) -> DataFrame:
    """Lines split on ``sep`` into named fields, with ``reason`` null when the
    line has exactly ``len(fields)`` fields whose ``integers`` parse and the
    ``extra_checks(typed_fields)`` pass."""
    df = lines.withColumn("_f", F.split(_strip(F.col("line")), sep))
    named = {name: F.try_element_at("_f", F.lit(i + 1)) for i, name in enumerate(fields)}
    typed = {name: (named[name].try_cast("int") if name in integers else named[name]) for name in fields}
    count_ok = (F.size("_f") == len(fields)) & (F.length(_strip(F.col("line"))) > 0)
    ints_ok = F.lit(True)
    for name in integers:
        ints_ok = ints_ok & typed[name].isNotNull()
    checks = [(count_ok, "field_count"), (ints_ok, "bad_integer")]
    if extra_checks is not None:
        checks += extra_checks(typed)
    return df.select("file_name", "line_no", "line", *keep, *[typed[n].alias(n) for n in fields],
                     _first_failure(checks).alias("reason"))


def _split_outcome(df: DataFrame, keep: Sequence[str]) -> Parsed:
    rows = df.filter(F.col("reason").isNull()).select(*keep)
    quarantine = df.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    return Parsed(rows, quarantine)


def parse_credit_lines(lines: DataFrame) -> Parsed:
    """Credit lines: exactly 21 space-separated fields with integer fields parsing."""
    credit = lines.filter(F.col("file_name").startswith("credit/"))
    df = _split_fixed(credit, " ", CREDIT_FIELDS, CREDIT_INTEGERS)
    return _split_outcome(df, ["file_name", "line_no", *CREDIT_FIELDS])


def parse_income_lines(lines: DataFrame, keep: Sequence[str] = ()) -> Parsed:
    """Income train and test lines: the '|' preamble dropped, 15 fields split by
    ', ', integer fields parsing, and a known label once its dots are removed.
    ``keep`` names line-table columns carried into the parsed rows."""
    income = lines.filter(F.col("file_name").startswith("income/") & ~F.col("line").startswith("|"))
    base = F.element_at(F.split(F.col("file_name"), "/"), -1)
    income = income.withColumn("source", F.when(base.startswith("train"), "train").otherwise("test"))

    def label_check(typed):
        cleaned = F.regexp_replace(typed["income"], r"\.", "")
        return [(F.coalesce(cleaned.isin(*INCOME_LABELS), F.lit(False)), "bad_label")]

    df = _split_fixed(income, ", ", INCOME_FIELDS, INCOME_INTEGERS, label_check, keep=["source", *keep])
    df = df.withColumn("income", F.regexp_replace("income", r"\.", ""))
    return _split_outcome(df, ["file_name", "line_no", *keep, "source", *INCOME_FIELDS])


def parse_csv_lines(lines: DataFrame, prefix: str, columns: Sequence[str],
                    integers: Sequence[str]) -> Parsed:
    """Comma-separated files whose line 1 is a header: fields matched to columns
    by header name, quotes around a field removed, commas inside quotes kept.

    The header table has one row per file; it is joined by file name after a
    size check (broadcast, salted beyond the bound)."""
    csv = lines.filter(F.col("file_name").startswith(prefix)).withColumn(
        "_f", F.transform(F.split(_strip(F.col("line")), CSV_SEPARATOR),
                          lambda s: F.regexp_replace(s, r'^"|"$', "")))
    headers = csv.filter(F.col("line_no") == 1).select("file_name", F.col("_f").alias("_h"))
    data = csv.filter(F.col("line_no") != 1)
    joined = join_small(data, headers, ["file_name"], salt_by="line_no", how="left")
    position = {c: F.array_position("_h", F.lit(c)).cast("int") for c in columns}
    field = {c: F.when(position[c] > 0, F.try_element_at("_f", position[c])) for c in columns}
    typed = {c: (field[c].try_cast("int") if c in integers else field[c]) for c in columns}
    ints_ok = F.lit(True)
    for c in integers:
        ints_ok = ints_ok & typed[c].isNotNull()
    has_columns = F.lit(True)
    for c in columns:
        has_columns = has_columns & (F.array_position("_h", F.lit(c)) > 0)
    checks = [
        (F.col("_h").isNotNull() & has_columns, "missing_header"),
        (F.length(_strip(F.col("line"))) > 0, "empty"),
        (F.size("_f") == F.size("_h"), "field_count"),
        (ints_ok, "bad_integer"),
    ]
    df = joined.select("file_name", "line_no", "line", *[typed[c].alias(c) for c in columns],
                       _first_failure(checks).alias("reason"))
    return _split_outcome(df, ["file_name", "line_no", *columns])


def parse_recidivism_lines(lines: DataFrame) -> Parsed:
    """The eight audit columns of the recidivism case files."""
    return parse_csv_lines(lines, "recidivism/", RECIDIVISM_COLUMNS, RECIDIVISM_INTEGERS)
