"""File scans, the numbered income dataset and single-step recipes against
reference SQL, a brute-force CSV reading and the row-numbering promise."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F

from evenhand.operators.curves import number_rows
from evenhand.plans import recipes as rp
from evenhand.plans import scans as sc
from evenhand.sources import ingest
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (sc.scan_space_delimited, sc.SCAN_SPACE_DELIMITED_SQL, ["file_name", "line_no"]),
    (sc.scan_comma_space, sc.SCAN_COMMA_SPACE_SQL, ["file_name", "line_no"]),
    (sc.prepare_income, sc.PREPARE_INCOME_SQL, ["person_id"]),
    (rp.project_columns, rp.PROJECT_COLUMNS_SQL, ["person_id"]),
    (rp.filter_rows, rp.FILTER_ROWS_SQL, ["person_id"]),
    (rp.assemble_features, rp.ASSEMBLE_FEATURES_SQL, ["applicant_id"]),
    (rp.drop_preamble, rp.DROP_PREAMBLE_SQL, ["file_name", "line_no"]),
    (rp.binarize, rp.BINARIZE_SQL, ["applicant_id"]),
    (rp.clean_label, rp.CLEAN_LABEL_SQL, ["person_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, where, job, sql, key):
    from tests.conftest import duck_views
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    con = duck_views(folder)
    df = job(spark, folder)
    cols = df.columns
    assert_same_rows(spark_rows(df, cols), duck_rows(con, sql, cols), key=[cols.index(k) for k in key])
    con.close()


def _csv_expected(lines):
    """Brute-force reading of header-bearing CSV files with the csv module."""
    by_file = {}
    for r in lines:
        by_file.setdefault(r["file_name"], []).append((r["line_no"], r["line"]))
    out = []
    for name, rows in by_file.items():
        rows.sort()
        header = next(csv.reader([rows[0][1].rstrip()]))
        if not all(c in header for c in ingest.RECIDIVISM_COLUMNS):
            continue
        for line_no, text in rows[1:]:
            text = text.rstrip()
            if not text:
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                continue
            rec = {c: fields[header.index(c)] for c in ingest.RECIDIVISM_COLUMNS}
            try:
                for c in ingest.RECIDIVISM_INTEGERS:
                    rec[c] = int(rec[c])
            except ValueError:
                continue
            out.append((name, line_no, *[rec[c] for c in ingest.RECIDIVISM_COLUMNS]))
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_scan_csv_columns_matches_csv_module(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    lines = (spark.read.parquet(os.path.join(folder, "source_lines.parquet"))
             .filter(F.col("file_name").startswith("recidivism/")).collect())
    df = sc.scan_csv_columns(spark, folder)
    got = spark_rows(df, ["file_name", "line_no", *ingest.RECIDIVISM_COLUMNS])
    assert_same_rows(got, _csv_expected(lines), key=[0, 1])


def test_prepare_income_numbers_every_parsed_row(spark, root):
    df = sc.prepare_income(spark, root)
    parsed = sc.scan_comma_space(spark, root).count()
    stats = df.agg(F.count("*").alias("n"), F.countDistinct("person_id").alias("d"),
                   F.min("person_id").alias("lo"), F.max("person_id").alias("hi")).collect()[0]
    assert stats["n"] == parsed == stats["d"] == stats["hi"] and stats["lo"] == 1
    assert df.filter(F.col("income").contains(".")).count() == 0


def test_number_rows_with_a_hot_segment_and_ties(spark):
    # Made-up rows: one segment holds nearly all rows, order values repeat and
    # a tiebreak column settles them.
    df = spark.range(3_000).select(
        F.when(F.col("id") < 2_900, "big").otherwise("small").alias("seg"),
        (F.col("id") % 97).alias("ord"), F.col("id").alias("tb"))
    out = number_rows(df, ["seg"], "ord", tiebreak=["tb"]).toPandas()
    expected = out.sort_values(["seg", "ord", "tb"]).reset_index(drop=True)
    assert list(expected["row_number"]) == list(range(1, 3_001))


def test_number_rows_with_many_segments_joined_by_salt(spark):
    # Made-up rows: 200 segments of ten rows each, numbered with the segment
    # table over the broadcast bound so the salted join is taken.
    df = spark.range(2_000).select((F.col("id") % 200).alias("seg"), F.col("id").alias("ord"))
    out = number_rows(df, ["seg"], "ord", max_broadcast_rows=10).toPandas()
    expected = out.sort_values(["seg", "ord"]).reset_index(drop=True)
    assert list(expected["row_number"]) == list(range(1, 2_001))


def test_project_ignores_missing_names(spark):
    # Made-up two-column frame.
    df = spark.createDataFrame([(1, "a")], "k INT, v STRING")
    out = rp.project(df, keep=["k", "v", "absent"], drop=["gone"], rename={"v": "value", "nope": "x"})
    assert out.columns == ["k", "value"]
