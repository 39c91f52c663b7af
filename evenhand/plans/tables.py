"""Jobs that write tables: file ingestion with quarantine, the partitioned
group-report table, and the current-scores table kept by merging batches.

Each job takes an output folder; when none is given it writes under a new
folder in the session's shared checkpoint folder. The returned DataFrame reads
back what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators import metrics as m
from evenhand.operators.audit import income_audit_rows
from evenhand.session import scratch_folder
from evenhand.sources import ingest, read_lines, read_table
from evenhand.sources.sinks import merge_score_batches, write_partitioned
from evenhand.streaming.monitor import score_stream, start_monitor


def _out(spark: SparkSession, out_dir: str | None, name: str) -> str:
    return (out_dir.rstrip("/") if out_dir else scratch_folder(spark, name))


def write_parsed(spark: SparkSession, parsed: ingest.Parsed, out_dir: str) -> DataFrame:
    """Write parsed rows to ``<out_dir>/rows`` and bad lines to
    ``<out_dir>/quarantine``, replacing earlier runs; return the rows."""
    parsed.rows.write.mode("overwrite").parquet(f"{out_dir}/rows")
    parsed.quarantine.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return spark.read.parquet(f"{out_dir}/rows")


def ingest_credit_file(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed applicant rows from the space-separated credit files."""
    parsed = ingest.parse_credit_lines(read_lines(spark, root))
    return write_parsed(spark, parsed, _out(spark, out_dir, "credit-ingest"))


_CREDIT_SPLIT = "string_split(regexp_replace(line, '[\\s\\r]+$', ''), ' ')"
INGEST_CREDIT_FILE_SQL = f"""
WITH l AS (SELECT file_name, line_no, {_CREDIT_SPLIT} AS f, regexp_replace(line, '[\\s\\r]+$', '') AS s
           FROM source_lines WHERE starts_with(file_name, 'credit/'))
SELECT file_name, line_no, """ + ", ".join(
    (f"TRY_CAST(f[{i + 1}] AS INTEGER) AS {n}" if n in ingest.CREDIT_INTEGERS else f"f[{i + 1}] AS {n}")
    for i, n in enumerate(ingest.CREDIT_FIELDS)) + """
FROM l WHERE len(f) = 21 AND length(s) > 0 AND """ + " AND ".join(
    f"TRY_CAST(f[{ingest.CREDIT_FIELDS.index(n) + 1}] AS INTEGER) IS NOT NULL" for n in ingest.CREDIT_INTEGERS)


def ingest_recidivism_file(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The eight audit columns from the header-bearing recidivism case files."""
    parsed = ingest.parse_recidivism_lines(read_lines(spark, root))
    return write_parsed(spark, parsed, _out(spark, out_dir, "recidivism-ingest"))


def ingest_income_files(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Income train and test files stacked into one table, labels without dots."""
    parsed = ingest.parse_income_lines(read_lines(spark, root))
    return write_parsed(spark, parsed, _out(spark, out_dir, "income-ingest"))


INGEST_INCOME_FILES_SQL = """
WITH l AS (SELECT file_name, line_no,
                  CASE WHEN starts_with(split_part(file_name, '/', -1), 'train') THEN 'train' ELSE 'test' END AS source,
                  string_split(regexp_replace(line, '[\\s\\r]+$', ''), ', ') AS f,
                  regexp_replace(line, '[\\s\\r]+$', '') AS s
           FROM source_lines WHERE starts_with(file_name, 'income/') AND NOT starts_with(line, '|'))
SELECT file_name, line_no, source, """ + ", ".join(
    (f"TRY_CAST(f[{i + 1}] AS INTEGER) AS {n}" if n in ingest.INCOME_INTEGERS
     else ("replace(f[15], '.', '') AS income" if n == "income" else f"f[{i + 1}] AS {n}"))
    for i, n in enumerate(ingest.INCOME_FIELDS)) + """
FROM l WHERE len(f) = 15 AND length(s) > 0 AND replace(f[15], '.', '') IN ('<=50K', '>50K') AND """ + " AND ".join(
    f"TRY_CAST(f[{ingest.INCOME_FIELDS.index(n) + 1}] AS INTEGER) IS NOT NULL" for n in ingest.INCOME_INTEGERS)


# ---------------------------------------------------------------- group report table

GROUP_TABLE_METRICS = ("selection_rate", "tpr", "fpr")


def group_report_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Per income model and gender group: selection rate, TPR and FPR (0 on an
    empty denominator) with the group's row count and the model's name."""
    audit = income_audit_rows(spark, root).filter(F.col("priv").isNotNull())
    counts = m.group_counts(audit, ["model_id", "priv"])
    rates = m.rates_from_long()
    entries = F.array(*[F.struct(F.lit(k).alias("metric"), rates[k].alias("value")) for k in GROUP_TABLE_METRICS])
    long = counts.select("model_id", "priv", "n", F.inline(entries))
    names = read_table(spark, root, "models").select("model_id", F.col("name").alias("model_name"))
    return long.join(names, "model_id", "left").select("model_id", "model_name", "metric", "priv", "value", "n")


def write_group_report_tables(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write the group rates partitioned by model, replacing the partitions of
    the models written; return the stored rows."""
    path = _out(spark, out_dir, "group-report")
    rows = group_report_table_rows(spark, root)
    write_partitioned(rows, path, ["model_id"])
    stored = spark.read.schema(rows.schema).parquet(path)  # a folder name alone would give model_id as INT
    return stored.select("model_id", "model_name", "metric", "priv", "value", "n")


WRITE_GROUP_REPORT_TABLES_SQL = """
WITH latest AS (
  SELECT s.model_id, s.predicted_label AS prediction,
         CASE WHEN trim(replace(c.income, '.', '')) = '>50K' THEN 1
              WHEN trim(replace(c.income, '.', '')) = '<=50K' THEN 0 END AS label,
         CASE WHEN lower(trim(c.gender)) = 'male' THEN 1 WHEN lower(trim(c.gender)) = 'female' THEN 0 END AS priv
  FROM (SELECT * FROM model_scores WHERE dataset = 'income'
        QUALIFY row_number() OVER (PARTITION BY model_id, record_id ORDER BY scored_at DESC, score_id DESC) = 1) s
  JOIN census_income c ON s.record_id = c.person_id),
cells AS (SELECT model_id, priv, count_if(label = 1 AND prediction = 1) AS tp, count_if(label = 0 AND prediction = 1) AS fp,
                 count_if(label = 0 AND prediction = 0) AS tn, count_if(label = 1 AND prediction = 0) AS fn,
                 CAST(count(*) AS BIGINT) AS n
          FROM latest WHERE label IS NOT NULL AND prediction IS NOT NULL AND priv IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, m.name AS model_name FROM cells c LEFT JOIN models m USING (model_id))
SELECT model_id, model_name, 'selection_rate' AS metric, priv, CASE WHEN n = 0 THEN 0.0 ELSE (tp + fp) / n END AS value, n FROM r
UNION ALL SELECT model_id, model_name, 'tpr', priv, CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END, n FROM r
UNION ALL SELECT model_id, model_name, 'fpr', priv, CASE WHEN fp + tn = 0 THEN 0.0 ELSE fp / (fp + tn) END, n FROM r
"""


# ---------------------------------------------------------------- current scores

CURRENT_SCORE_COLUMNS = ("model_id", "record_id", "score_id", "dataset", "split", "score", "predicted_label",
                         "batch_id", "scored_at", "loaded_at")
MERGE_ROUNDS = 8


def merge_scores(spark: SparkSession, root: str, out_dir: str | None = None,
                 batches_per_merge: int | None = None) -> DataFrame:
    """Upsert the score rows, batch by batch in load order, into a table with
    one row per model and record; return the final table.

    Exact repeated rows collapse in the latest-row reduction. Without
    ``batches_per_merge``, the batches are merged in ``MERGE_ROUNDS`` groups."""
    path = _out(spark, out_dir, "current-scores")
    scores = read_table(spark, root, "model_scores").select(*CURRENT_SCORE_COLUMNS)
    if batches_per_merge is None:
        n_batches = scores.select("batch_id").distinct().count()
        batches_per_merge = max(1, -(-n_batches // MERGE_ROUNDS))
    table = merge_score_batches(spark, scores, f"{path}/table", f"{path}/merged_batches", batches_per_merge)
    return table.select(*CURRENT_SCORE_COLUMNS)


MERGE_SCORES_SQL = """
SELECT model_id, record_id, score_id, dataset, split, score, predicted_label, batch_id, scored_at, loaded_at
FROM model_scores
QUALIFY row_number() OVER (PARTITION BY model_id, record_id ORDER BY scored_at DESC, score_id DESC) = 1
"""


# ---------------------------------------------------------------- stream monitor

def score_stream_monitor(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the running-counts monitor over the score table read as a stream until
    it has consumed what is there, then return the counts table."""
    path = _out(spark, out_dir, "score-monitor")
    schema = read_table(spark, root, "model_scores").schema
    stream = score_stream(spark, root, "model_scores*.parquet", schema, files_per_batch=None)
    query = start_monitor(spark, stream, read_table(spark, root, "census_income"),
                          f"{path}/counts", f"{path}/checkpoint")
    query.awaitTermination()
    return spark.read.parquet(f"{path}/counts")


SCORE_STREAM_MONITOR_SQL = """
WITH s AS (SELECT DISTINCT * FROM model_scores WHERE dataset = 'income'),
r AS (SELECT s.model_id, s.predicted_label AS p,
             CASE WHEN trim(replace(c.income, '.', '')) = '>50K' THEN 1
                  WHEN trim(replace(c.income, '.', '')) = '<=50K' THEN 0 END AS label,
             CASE WHEN lower(trim(c.gender)) = 'male' THEN 1 WHEN lower(trim(c.gender)) = 'female' THEN 0 END AS priv
      FROM s JOIN census_income c ON c.person_id = s.record_id)
SELECT model_id, priv, CAST(count(*) AS BIGINT) AS n,
       CAST(count_if(label = 1 AND p = 1) AS BIGINT) AS tp, CAST(count_if(label = 0 AND p = 1) AS BIGINT) AS fp,
       CAST(count_if(label = 0 AND p = 0) AS BIGINT) AS tn, CAST(count_if(label = 1 AND p = 0) AS BIGINT) AS fn,
       count_if(p = 1) / count(*) AS selection_rate
FROM r WHERE label IS NOT NULL AND priv IS NOT NULL AND p IS NOT NULL GROUP BY ALL
"""
