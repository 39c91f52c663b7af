"""Table-writing jobs: ingestion with quarantine, partitioned reports, merged scores."""

from __future__ import annotations

import csv
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from evenhand.plans import tables as tb
from evenhand.sources import ingest, read_table
from tests.compare import assert_same_rows, duck_rows, spark_rows

CASES = [
    (tb.ingest_credit_file, tb.INGEST_CREDIT_FILE_SQL, ["file_name", "line_no"]),
    (tb.ingest_income_files, tb.INGEST_INCOME_FILES_SQL, ["file_name", "line_no"]),
    (tb.write_group_report_tables, tb.WRITE_GROUP_REPORT_TABLES_SQL, ["model_id", "metric", "priv"]),
    (tb.merge_scores, tb.MERGE_SCORES_SQL, ["model_id", "record_id"]),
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


def test_every_line_lands_once(spark, root):
    lines = read_table(spark, root, "source_lines")
    for parser, prefix, meta in ((ingest.parse_credit_lines, "credit/", None),
                                 (ingest.parse_income_lines, "income/", F.col("line").startswith("|")),
                                 (ingest.parse_recidivism_lines, "recidivism/", F.col("line_no") == 1)):
        parsed = parser(lines)
        keys = parsed.rows.select("file_name", "line_no").unionByName(
            parsed.quarantine.select("file_name", "line_no"))
        mine = lines.filter(F.col("file_name").startswith(prefix))
        if meta is not None:
            mine = mine.filter(~meta)
        assert keys.count() == mine.count() == keys.distinct().count()
        assert parsed.quarantine.filter(F.col("reason").isNull()).count() == 0


def _brute_recidivism(rows):
    """Recidivism lines parsed with Python's csv module, one file at a time."""
    out = []
    files = {}
    for r in rows:
        files.setdefault(r["file_name"], []).append(r)
    for name, lines in files.items():
        lines.sort(key=lambda r: r["line_no"])
        header = next(csv.reader([lines[0]["line"].rstrip()]))
        for r in lines[1:]:
            text = r["line"].rstrip()
            if not text:
                continue
            fields = next(csv.reader([text]))
            if len(fields) != len(header):
                continue
            rec = dict(zip(header, fields))
            try:
                ints = {c: int(rec[c]) for c in ingest.RECIDIVISM_INTEGERS}
            except ValueError:
                continue
            out.append((name, r["line_no"], *[ints.get(c, rec[c]) for c in ingest.RECIDIVISM_COLUMNS]))
    return out


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
def test_recidivism_ingest_matches_csv_module(spark, where):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    df = tb.ingest_recidivism_file(spark, folder)
    lines = read_table(spark, folder, "source_lines").filter(F.col("file_name").startswith("recidivism/"))
    want = _brute_recidivism(lines.collect())
    cols = ["file_name", "line_no", *ingest.RECIDIVISM_COLUMNS]
    assert_same_rows(spark_rows(df, cols), want, key=[0, 1])


def test_quoted_commas_and_reordered_header(spark):
    # Made-up lines: a file whose header lists the columns in another order.
    header = "is_violent_recid,race,sex,age,priors_count,juv_fel_count,juv_other_count,c_charge_degree"
    rows = [("recidivism/x.csv", 1, header), ("recidivism/x.csv", 2, '0,"Other, mixed",Male,30,1,0,0,F\r'),
            ("recidivism/x.csv", 3, "1,Caucasian,Female,x,1,0,0,M"), ("recidivism/x.csv", 4, "")]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, line string")
    parsed = ingest.parse_recidivism_lines(lines)
    got = parsed.rows.collect()
    assert len(got) == 1 and got[0]["race"] == "Other, mixed" and got[0]["is_violent_recid"] == 0
    reasons = {r["line_no"]: r["reason"] for r in parsed.quarantine.collect()}
    assert reasons == {3: "bad_integer", 4: "empty"}


def test_merge_replay_and_resume(spark, root):
    from evenhand.sources.sinks import merge_score_batches
    scores = read_table(spark, root, "model_scores").select(*tb.CURRENT_SCORE_COLUMNS)
    want = sorted(spark_rows(tb.merge_scores(spark, root, batches_per_merge=1000)))
    out = tempfile.mkdtemp(prefix="merge-test-", dir="/tmp")
    table, log = f"{out}/table", f"{out}/log"
    early = [r["batch_id"] for r in scores.groupBy("batch_id").agg(F.min("loaded_at").alias("t"))
             .orderBy("t", "batch_id").limit(400).collect()]
    # A run that stopped after merging the first 400 batches.
    merge_score_batches(spark, scores.filter(F.col("batch_id").isin(*early)), table, log, 200)
    # Resuming merges only what the log lacks.
    resumed = merge_score_batches(spark, scores, table, log, 300)
    assert sorted(spark_rows(resumed)) == want
    # Replaying batches that are already merged, with a fresh log, changes nothing.
    replayed = merge_score_batches(spark, scores.filter(F.col("batch_id").isin(*early)), table,
                                   f"{out}/other-log", 400)
    assert sorted(spark_rows(replayed)) == want


def test_group_report_rerun_keeps_rows_and_types(spark, small_root, tmp_path):
    first = tb.write_group_report_tables(spark, small_root, str(tmp_path)).collect()
    again = tb.write_group_report_tables(spark, small_root, str(tmp_path))
    assert sorted(map(str, again.collect())) == sorted(map(str, first))
    assert dict(again.dtypes)["model_id"] == "bigint"


def test_stopped_merge_changes_nothing(spark, small_root, tmp_path):
    from evenhand.sources.sinks import merge_score_batches
    from tests.conftest import duck_views
    scores = read_table(spark, small_root, "model_scores").select(*tb.CURRENT_SCORE_COLUMNS)
    table, log = f"{tmp_path}/table", f"{tmp_path}/log"
    merge_score_batches(spark, scores.filter("batch_id % 2 = 0"), table, log, 100, merges_per_compaction=2)
    # A merge that was stopped left rows with a wrong score behind, but no success mark.
    (scores.limit(50).withColumn("scored_at", F.expr("timestamp'2099-01-01'"))
     .write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{table}/merge=90"))
    got = merge_score_batches(spark, scores, table, log, 100, merges_per_compaction=2)
    cols = list(tb.CURRENT_SCORE_COLUMNS)
    assert_same_rows(spark_rows(got, cols), duck_rows(duck_views(small_root), tb.MERGE_SCORES_SQL, cols), key=[0, 1])
