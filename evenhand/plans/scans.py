"""The raw record files read as typed rows, without writing anything.

The ingestion jobs in ``tables`` write these rows, and the quarantined lines,
as tables; the scans here return the parsed rows so a larger plan can use them
directly. ``prepare_income`` turns the two income files into one numbered
dataset, the shape the census analyses start from. The ``*_SQL`` constants
state the results in DuckDB SQL over the tables as views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.curves import number_rows
from evenhand.plans.tables import INGEST_CREDIT_FILE_SQL, INGEST_INCOME_FILES_SQL
from evenhand.sources import ingest, read_lines


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_lines(spark, root)


def scan_space_delimited(spark: SparkSession, root: str) -> DataFrame:
    """Credit applications from the headerless space-separated files: the 21
    named fields, integers typed; lines that do not parse are left out."""
    return ingest.parse_credit_lines(_lines(spark, root)).rows


SCAN_SPACE_DELIMITED_SQL = INGEST_CREDIT_FILE_SQL


def scan_comma_space(spark: SparkSession, root: str) -> DataFrame:
    """Income train and test rows from the files split on comma and space, the
    preamble dropped and label dots removed; lines that do not parse are left out."""
    return ingest.parse_income_lines(_lines(spark, root)).rows


SCAN_COMMA_SPACE_SQL = INGEST_INCOME_FILES_SQL


def scan_csv_columns(spark: SparkSession, root: str) -> DataFrame:
    """The eight audit columns of the recidivism case files, found by their
    header names; lines that do not parse are left out."""
    return ingest.parse_recidivism_lines(_lines(spark, root)).rows


def prepare_income(spark: SparkSession, root: str) -> DataFrame:
    """The income files as one dataset: test rows first, then train rows, each
    in file and line order, with ``person_id`` counting 1..n over that order.
    Labels lose their dots, the test preamble is dropped and duplicate rows are
    all kept."""
    rows = ingest.parse_income_lines(_lines(spark, root), keep=["line_id"]).rows
    order = F.when(F.col("source") == "test", 1).otherwise(2)
    numbered = number_rows(rows.withColumn("_order", order), ["_order", "file_name"], "line_no",
                           out="person_id", tiebreak=["line_id"])
    return numbered.select("person_id", "source", *ingest.INCOME_FIELDS)


PREPARE_INCOME_SQL = f"""
WITH p AS ({INGEST_INCOME_FILES_SQL})
SELECT row_number() OVER (ORDER BY CASE source WHEN 'test' THEN 1 ELSE 2 END, file_name, line_no) AS person_id,
       source, {", ".join(ingest.INCOME_FIELDS)}
FROM p
"""
