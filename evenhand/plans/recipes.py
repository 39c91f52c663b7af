"""Single-step recipes used when preparing the record tables: projections with
renames and tolerated missing names, equality filters, feature assembly, the
test-file preamble drop, the age binarization and the income-label cleaning.

Each is a projection or filter over one table (``drop_preamble`` adds one join
against a row per file), so each runs inside one scan stage. The ``*_SQL``
constants state the results in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import clean_income
from evenhand.operators import encode as enc
from evenhand.operators.joins import join_small
from evenhand.plans.datasets import (
    CREDIT_HISTORY_COLUMNS, EMPLOYMENT_COLUMNS, PREPARE_CREDIT_SQL, SAVINGS_COLUMNS, prepare_credit,
)
from evenhand.sources import read_lines, read_table

# ---------------------------------------------------------------- projections


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: Mapping[str, str] | None = None) -> DataFrame:
    """Columns of ``df`` named in ``keep`` (all when None), less ``drop``, then
    renamed by ``rename``. Names in ``drop`` or ``rename`` that ``df`` lacks are
    ignored, as are ``keep`` names it lacks."""
    present = [c for c in df.columns if keep is None or c in set(keep)]
    kept = [c for c in present if c not in set(drop)]
    renames = {k: v for k, v in (rename or {}).items() if k in kept}
    return df.select(*kept).withColumnsRenamed(renames)


# The census columns an income audit keeps, the sex column under its usual
# name, and a trailing-newline label column that some exports carry.
PROJECTED_COLUMNS = ("person_id", "source", "age", "education", "gender", "race", "income", "income\n")
PROJECTED_DROP = ("source", "income\n")
PROJECTED_RENAME = {"gender": "sex"}


def project_columns(spark: SparkSession, root: str) -> DataFrame:
    """Census rows cut to id, age, education, sex, race and income: columns kept
    by name, one dropped, one renamed, and a name absent from the table ignored."""
    census = read_table(spark, root, "census_income")
    return project(census, PROJECTED_COLUMNS, PROJECTED_DROP, PROJECTED_RENAME)


PROJECT_COLUMNS_SQL = """
SELECT person_id, age, education, gender AS sex, race, income FROM census_income
"""


def equal_to_all(conditions: Mapping[str, object]) -> Column:
    """True where every named column equals its value (AND of equalities);
    null-valued columns never match."""
    out = F.lit(True)
    for name, value in conditions.items():
        out = out & F.coalesce(F.col(name) == F.lit(value), F.lit(False))
    return out


# Census respondents who are women with a high income, as written in the files.
FILTER_CONDITIONS = {"gender": "Female", "income": ">50K"}


def filter_rows(spark: SparkSession, root: str) -> DataFrame:
    """Census rows matching every equality in ``FILTER_CONDITIONS`` exactly,
    the income compared after its dots are removed."""
    census = read_table(spark, root, "census_income").withColumn("income", clean_income("income"))
    return census.filter(equal_to_all(FILTER_CONDITIONS))


FILTER_ROWS_SQL = """
SELECT * REPLACE (trim(replace(income, '.', '')) AS income)
FROM census_income
WHERE gender = 'Female' AND trim(replace(income, '.', '')) = '>50K'
"""


# ---------------------------------------------------------------- features


def assemble(df: DataFrame, key: str, target: str, out: str = "features") -> DataFrame:
    """``key``, every other column except ``target`` (protected ones included)
    gathered in column order into one double array, and ``target`` as ``label``."""
    inputs = [c for c in df.columns if c not in (key, target)]
    return df.select(key, F.array(*[F.col(c).cast("double") for c in inputs]).alias(out),
                     F.col(target).alias("label"))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """The prepared credit rows as model input: applicant id, the twelve
    features in one array, and the credit label."""
    return assemble(prepare_credit(spark, root), "applicant_id", "credit")


_CREDIT_FEATURES = ("age_26", *CREDIT_HISTORY_COLUMNS, *SAVINGS_COLUMNS, *EMPLOYMENT_COLUMNS, "female", "male")
ASSEMBLE_FEATURES_SQL = f"""
WITH p AS ({PREPARE_CREDIT_SQL})
SELECT applicant_id, [{", ".join(f"CAST({c} AS DOUBLE)" for c in _CREDIT_FEATURES)}] AS features, credit AS label
FROM p
"""


# ---------------------------------------------------------------- files


def drop_first_lines(lines: DataFrame) -> DataFrame:
    """Lines less each file's first line by position (its smallest line number).
    The first lines form a table of one row per file, joined after a size check."""
    first = lines.groupBy("file_name").agg(F.min("line_no").alias("_first"))
    joined = join_small(lines, first, ["file_name"], salt_by="line_no")
    return joined.filter(F.col("line_no") != F.col("_first")).drop("_first")


def drop_preamble(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the income test files without the preamble, which is each file's
    first line by position whatever it holds."""
    lines = read_lines(spark, root).select("file_name", "line_no", "line")
    base = F.element_at(F.split(F.col("file_name"), "/"), -1)
    tests = lines.filter(F.col("file_name").startswith("income/") & base.startswith("test"))
    return drop_first_lines(tests)


DROP_PREAMBLE_SQL = """
WITH t AS (SELECT file_name, line_no, line FROM source_lines
           WHERE starts_with(file_name, 'income/') AND starts_with(split_part(file_name, '/', -1), 'test'))
SELECT file_name, line_no, line FROM t
WHERE line_no <> (SELECT min(line_no) FROM t AS f WHERE f.file_name = t.file_name)
"""


# ---------------------------------------------------------------- scalar recodes

AGE_BOUND = 26


def binarize(spark: SparkSession, root: str) -> DataFrame:
    """Each credit applicant's age with 1.0 at 26 or over and 0.0 below (null
    age stays null); repeated deliveries of an applicant count once."""
    credit = read_table(spark, root, "credit_applicants").select("applicant_id", "age").dropDuplicates()
    return credit.select("applicant_id", "age", enc.at_least("age", AGE_BOUND).cast("double").alias("age_binary"))


BINARIZE_SQL = f"""
SELECT DISTINCT applicant_id, age,
       CASE WHEN age >= {AGE_BOUND} THEN 1.0 WHEN age < {AGE_BOUND} THEN 0.0 END::DOUBLE AS age_binary
FROM credit_applicants
"""


def clean_label(spark: SparkSession, root: str) -> DataFrame:
    """Census income labels with every dot removed, beside the label as read."""
    census = read_table(spark, root, "census_income").select("person_id", "source", "income")
    return census.withColumn("income_clean", F.regexp_replace("income", r"\.", ""))


CLEAN_LABEL_SQL = """
SELECT person_id, source, income, replace(income, '.', '') AS income_clean FROM census_income
"""
