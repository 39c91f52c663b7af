"""The score monitor against SQL, and its restart from the checkpoint."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from evenhand.plans import tables as tb
from evenhand.sources import read_table
from evenhand.streaming.monitor import score_stream, start_monitor
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views


def test_monitor_matches_sql(spark, root):
    df = tb.score_stream_monitor(spark, root)
    cols = df.columns
    con = duck_views(root)
    assert_same_rows(spark_rows(df, cols), duck_rows(con, tb.SCORE_STREAM_MONITOR_SQL, cols), key=[0, 1])


def test_restart_counts_each_row_once(spark, root):
    scores = read_table(spark, root, "model_scores")
    census = read_table(spark, root, "census_income")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="monitor-", dir="/tmp")
    # The score rows arrive as four files in load order; the last repeats rows of the third.
    parts = scores.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at", "score_id")))
    for i in (1, 2):
        parts.filter(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/scores-{i}.parquet")
    stream = score_stream(spark, landing, "scores-*.parquet", scores.schema)
    start_monitor(spark, stream, census, f"{out}/counts", f"{out}/ckpt").awaitTermination()
    for i in (3, 4):
        parts.filter(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/scores-{i}.parquet")
    parts.filter(F.col("_part") == 3).drop("_part").limit(50).write.parquet(f"{landing}/scores-5.parquet")
    stream = score_stream(spark, landing, "scores-*.parquet", scores.schema)
    start_monitor(spark, stream, census, f"{out}/counts", f"{out}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{out}/counts")
    cols = got.columns
    con = duck_views(root)
    assert_same_rows(spark_rows(got, cols), duck_rows(con, tb.SCORE_STREAM_MONITOR_SQL, cols), key=[0, 1])
    assert os.path.isdir(f"{out}/ckpt/offsets")


def test_files_in_any_order_count_every_row(spark, small_root):
    scores = read_table(spark, small_root, "model_scores")
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    parts = scores.withColumn("_part", F.ntile(4).over(Window.orderBy(F.desc("loaded_at"), "score_id")))
    for i in range(1, 5):
        parts.filter(F.col("_part") == i).drop("_part").write.parquet(f"{landing}/model_scores-{i}.parquet")
    stream = score_stream(spark, landing, "model_scores-*.parquet", scores.schema)
    census = read_table(spark, small_root, "census_income")
    start_monitor(spark, stream, census, f"{landing}/counts", f"{landing}/ckpt").awaitTermination()
    got = spark.read.parquet(f"{landing}/counts")
    con = duck_views(small_root)
    assert_same_rows(spark_rows(got, got.columns), duck_rows(con, tb.SCORE_STREAM_MONITOR_SQL, got.columns), key=[0, 1])


def test_counted_ids_are_in_few_files(spark, small_root, tmp_path):
    tb.score_stream_monitor(spark, small_root, str(tmp_path))
    files = list((tmp_path / "counts-batches" / "seen").rglob("part-*.parquet"))
    assert 0 < len(files) <= spark.sparkContext.defaultParallelism
