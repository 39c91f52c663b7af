"""Reading the audit tables from a folder of Parquet files.

Each table is one ``<name>.parquet`` under a root folder. Reads are lazy, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "credit_applicants",
    "recidivism_cases",
    "census_income",
    "income_matrix",
    "feature_names",
    "source_lines",
    "models",
    "threshold_maps",
    "model_scores",
)


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The table ``name`` stored under ``root``."""
    return spark.read.parquet(table_path(root, name))


# The raw record files, one row per line, as the ingestion jobs expect them.
LINE_SCHEMA = "line_id BIGINT, file_name STRING, line_no BIGINT, line STRING"


def read_lines(spark: SparkSession, root: str) -> DataFrame:
    """The line table read with its declared schema, so parsing never depends
    on what a file's footer claims and no schema is inferred."""
    return spark.read.schema(LINE_SCHEMA).parquet(table_path(root, "source_lines"))
