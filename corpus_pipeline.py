"""From raw documents to token files for training a language model.

``STAGES`` are applied in order. Each takes the documents that the one before it kept,
works on all of them, and returns the columns of the document table. The mixture adds
the order of training, which the token files follow; the last stage returns what they hold.
Between stages the documents are written as Parquet under the shared folder and read again,
so that no stage repeats another's work and a lost executor costs little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.benchmark_leaks import find_leaks
from evenhand.llm.graphs import saved
from evenhand.llm.languages import fit_languages, held_out, identify_languages
from evenhand.llm.mixing import mix_sources
from evenhand.llm.similar_documents import similar_documents
from evenhand.llm.token_files import tokenized
from evenhand.session import scratch_folder
from evenhand.sources.tables import read_table

#: How often a small source may be repeated. All documents are kept at least once.
MOST_EPOCHS = 1.5
#: Blocks of the same mixture, and a random order within each.
TRAINING_ORDER = ("mix_block", "mix_order")


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row in ``_row``: the id, where it is the only one.

    Rows with repeated, missing or negative ids get negative numbers. These rows are saved, so
    that they keep their numbers.
    """
    repeated = saved(docs.groupBy("doc_id").count().where("count > 1 and doc_id >= 0").select("doc_id"))
    has_id = docs.where("doc_id >= 0")
    single = has_id.join(repeated, "doc_id", "left_anti").select(*docs.columns, F.col("doc_id").cast("long").alias("_row"))
    others = docs.where("doc_id is null or doc_id < 0").union(has_id.join(repeated, "doc_id", "left_semi").select(docs.columns))
    return single.union(saved(others.withColumn("_row", -1 - F.monotonically_increasing_id())))


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents without letters and those that no language model accepts.

    Without any labelled text there is nothing to learn a language from, and all documents stay.
    """
    models = fit_languages(docs.where(~held_out()))
    return docs if models is None else identify_languages(docs, models).where("accepted").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest number."""
    rows = _numbered(docs)
    dropped = similar_documents(rows, "_row").where("_row <> component_id").select("_row")
    return rows.join(dropped, "_row", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents that hold a benchmark item, also with other values in it."""
    rows = _numbered(docs)
    leaks = find_leaks(rows, read_table(spark, root, "benchmark"), "_row").select("_row").distinct()
    return rows.join(leaks, "_row", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat documents of small sources, so that the shares of the sources are more even, and order them in blocks."""
    return mix_sources(docs, most_epochs=MOST_EPOCHS).select(*docs.columns, *TRAINING_ORDER)


def write_tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files in the order of training and list the place, length and checksum of every document in them."""
    return tokenized(docs, order=TRAINING_ORDER)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixture", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the document table under ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        folder = scratch_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, root)
