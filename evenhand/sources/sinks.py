"""Writing report tables and keeping a current-scores table up to date.

``write_partitioned`` replaces only the partitions present in the new rows
(dynamic partition overwrite), so rerunning one model's audit rewrites that
model's folder and leaves the others alone.

``merge_score_batches`` keeps one row per (model_id, record_id), the latest
scoring winning. Each merge reduces a group of arriving batches to the latest row
per key and adds it as a folder of its own; nothing that is stored is changed.
A folder counts once its success mark is there, so a merge that was stopped
changes nothing, and its folder is written anew by the next one. Merging a batch
again changes nothing either; the log, written last, only saves that work. Now and
then a merge stores the whole current table, and older folders are no longer read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.operators.audit import latest_per_key


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Write ``df`` under ``path``, replacing only the partitions it contains."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


SCORE_KEY = ("model_id", "record_id")
MERGE_ORDER = ("scored_at", "score_id")


def _complete(spark: SparkSession, table_path: str) -> dict[int, str]:
    """The complete folders of the table by merge number, from the last whole one on."""
    marks = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{table_path}/*/_SUCCESS")
    files = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    names = [f.getPath().getParent().getName() for f in files]
    found = {int(name.partition("=")[2]): name for name in names}
    first = max((n for n, name in found.items() if name.startswith("whole")), default=0)
    return {n: name for n, name in found.items() if n >= first}


def _latest(rows: DataFrame) -> DataFrame:
    payload = [c for c in rows.columns if c not in SCORE_KEY]
    return latest_per_key(rows, SCORE_KEY, payload, MERGE_ORDER).select(*rows.columns)


def current_scores(spark: SparkSession, table_path: str, schema) -> DataFrame:
    """The latest row per key of the table that ``merge_score_batches`` keeps."""
    folders = [f"{table_path}/{name}" for name in _complete(spark, table_path).values()]
    return _latest(spark.read.schema(schema).parquet(*folders)) if folders else spark.createDataFrame([], schema)


def merge_score_batches(spark: SparkSession, arriving: DataFrame, table_path: str, log_path: str,
                        batches_per_merge: int, merges_per_compaction: int = 16) -> DataFrame:
    """Merge ``arriving`` score rows into the current-scores table at ``table_path``.

    Batches (``batch_id``) are taken in order of their first ``loaded_at`` and
    merged ``batches_per_merge`` at a time. Batch ids already listed in the log
    at ``log_path`` are skipped. Returns the current table."""
    order = arriving.groupBy("batch_id").agg(F.min("loaded_at").alias("first_loaded"))
    log = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(log_path)
    if log.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(log):
        order = order.join(spark.read.schema("batch_id BIGINT").parquet(log_path), "batch_id", "left_anti")
    pending = [r["batch_id"] for r in order.orderBy("first_loaded", "batch_id").collect()]
    merge = max(_complete(spark, table_path), default=-1) + 1
    for start in range(0, len(pending), batches_per_merge):
        group = pending[start:start + batches_per_merge]
        rows = arriving.filter(F.col("batch_id").isin(*group))
        whole = merge > 0 and merge % merges_per_compaction == 0
        if whole:
            rows = rows.unionByName(current_scores(spark, table_path, arriving.schema))
        _latest(rows).write.mode("overwrite").parquet(f"{table_path}/{'whole' if whole else 'merge'}={merge}")
        done = spark.createDataFrame([(b,) for b in group], "batch_id BIGINT")
        done.coalesce(1).write.mode("append").parquet(log_path)
        merge += 1
    return current_scores(spark, table_path, arriving.schema)
