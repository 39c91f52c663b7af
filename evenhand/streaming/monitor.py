"""Running confusion counts per model and gender group over a score stream.

The score rows are read with Structured Streaming, in whatever order their files
arrive. Every micro-batch is compared with the score ids counted before: a repeat
is an identical row and so carries the same load time, which limits the look-up to
the days between the first and the last of the batch itself. The new ids and the counts of a batch are
written under its batch id, and the counts table is the sum over all batches. A
batch that is replayed after a restart replaces its own files, so that no row is
lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.functions import gender_priv, income_label, ratio

COUNTS = ("n", "tp", "fp", "tn", "fn")
#: Files of a batch that isn't counted in files, together.
BATCH_BYTES = 1 << 30
SEEN_SCHEMA = "score_id BIGINT, batch BIGINT, day DATE"


def counted_rows(scores: DataFrame, census: DataFrame) -> DataFrame:
    """Score rows with a census record, valid label, gender group and model call."""
    people = census.select(F.col("person_id").alias("record_id"), income_label("income").alias("label"),
                           gender_priv("gender").alias("priv"))
    rows = scores.join(people, "record_id", "inner")
    return rows.filter(F.col("label").isNotNull() & F.col("priv").isNotNull()
                       & F.col("predicted_label").isNotNull())


def unseen_rows(batch: DataFrame, batch_id: int, seen_path: str) -> DataFrame:
    """Income rows of a micro-batch, each score_id once, that no other batch has counted."""
    rows = (batch.filter(F.col("dataset") == "income").dropDuplicates(["score_id"])
            .withColumn("day", F.to_date("loaded_at")))
    if batch_id == 0:
        return rows
    first, last = rows.agg(F.min("day"), F.max("day")).first()
    seen = batch.sparkSession.read.schema(SEEN_SCHEMA).parquet(seen_path)
    seen = seen.filter((F.col("batch") != batch_id) & F.col("day").between(first, last))
    return rows.join(seen.select("day", "score_id"), ["day", "score_id"], "left_anti")


def running_counts(rows: DataFrame) -> DataFrame:
    """n, tp, fp, tn, fn and selection rate per (model_id, priv)."""
    pred, lab = F.col("predicted_label"), F.col("label")
    counts = rows.groupBy("model_id", "priv").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if((lab == 1) & (pred == 1)).alias("tp"), F.count_if((lab == 0) & (pred == 1)).alias("fp"),
        F.count_if((lab == 0) & (pred == 0)).alias("tn"), F.count_if((lab == 1) & (pred == 0)).alias("fn"))
    return counts.select("model_id", "priv", "n", "tp", "fp", "tn", "fn",
                         ratio(F.col("tp") + F.col("fp"), F.col("n")).alias("selection_rate"))


def start_monitor(spark: SparkSession, scores_stream: DataFrame, census: DataFrame, table_path: str,
                  checkpoint_path: str, available_now: bool = True):
    """Start the streaming query writing the counts table at ``table_path``.

    What the batches have counted is kept beside it, in ``<table_path>-batches``."""
    seen_path, counts_path = f"{table_path}-batches/seen", f"{table_path}-batches/counts"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = unseen_rows(batch, batch_id, seen_path).persist()
        # A stream's shuffles have a fixed number of partitions, most of them tiny.
        ids = rows.select("score_id", "day").coalesce(spark.sparkContext.defaultParallelism).sortWithinPartitions("day")
        ids.write.mode("overwrite").parquet(f"{seen_path}/batch={batch_id}")
        counts = running_counts(counted_rows(rows, census)).drop("selection_rate")
        counts.write.mode("overwrite").parquet(f"{counts_path}/batch={batch_id}")
        rows.unpersist()
        every = batch.sparkSession.read.schema(counts.schema).parquet(counts_path)
        total = every.groupBy("model_id", "priv").agg(*[F.sum(c).alias(c) for c in COUNTS])
        total = total.withColumn("selection_rate", ratio(F.col("tp") + F.col("fp"), F.col("n")))
        total.write.mode("overwrite").parquet(table_path)

    writer = scores_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def score_stream(spark: SparkSession, folder: str, pattern: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """Score files in ``folder`` whose names match the glob ``pattern``, read as
    a stream in arrival order, a few files per micro-batch or, without their number,
    as many as hold ``BATCH_BYTES``."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return (spark.readStream.schema(schema).option(*limit)
            .option("basePath", folder).parquet(f"{folder.rstrip('/')}/{pattern}"))
