"""Removal of byte passages that occur more than once in a corpus.

A byte goes when some string of ``length`` bytes that covers it also starts
elsewhere. Sorting all suffixes through their first ``length`` bytes would show
those strings as equal groups. The sort is a radix sort by most significant digit
that goes only as deep as it must, and its digits are chosen so that neighbouring
suffixes move together:

1. The first digit of a suffix is the ``DIGIT`` bytes with the smallest hash in
   its first ``length`` bytes. Suffixes with the same content have the same digit
   at the same distance, and runs of neighbouring suffixes share one occurrence of
   it: about one row for every 75 bytes. A digit that occurs once ends there.
2. The second digit is the content of the whole run. Where all runs of a first
   digit have the same content, all of their suffixes are repeated.
3. Only where contents differ, the suffixes of each different run are compared one
   by one, through ``length`` bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.filters import filter_of, passes
from evenhand.llm.graphs import saved
from evenhand.llm.words import TextChunk, gram_hashes, mix, prefix_hashes, span_hashes, text_chunks
from evenhand.sources.tables import read_table

DIGIT = 48
SLICE_BYTES = 1 << 19
BIN_RUNS = 4096
_PLACE = np.uint64((1 << 20) - 1)


def _runs(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of suffixes with the same first digit: its hash, the run's hash, first suffix, last suffix."""
    wide = length - DIGIT + 1
    prefixes = prefix_hashes(data)
    digits = gram_hashes(prefixes, DIGIT)
    lowest = digits & ~_PLACE | np.arange(len(digits), dtype=np.uint64)
    span = 1
    while span * 2 <= wide:
        lowest = np.minimum(lowest[:-span], lowest[span:])
        span *= 2
    if span < wide:
        lowest = np.minimum(lowest[: span - wide], lowest[wide - span :])
    within = np.ones(len(lowest), bool)
    for end in offsets[1:-1]:
        within[max(0, end - length + 1) : end] = False
    new = np.ones(len(lowest), bool)
    new[1:] = (lowest[1:] != lowest[:-1]) | ~within[:-1]
    first = np.flatnonzero(new & within)
    new[:-1] = new[1:] | ~within[1:]
    new[-1] = True
    last = np.flatnonzero(new & within)
    place = (lowest[first] & _PLACE).astype(np.int64)
    shape = ((place - first) << 20 | (last - first)).astype(np.uint64)
    return digits[place], mix(span_hashes(prefixes, first, last + length) ^ mix(shape)), first, last


def _all_runs(chunk: TextChunk, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``_runs`` of a chunk, a very long text in overlapping slices."""
    for low in range(0, max(0, len(chunk.data) - length + 1), SLICE_BYTES):
        data = chunk.data[low : low + SLICE_BYTES + length - 1]
        offsets = np.unique(np.clip(chunk.offsets - low, 0, len(data)))
        digits, runs, first, last = _runs(data, offsets, length)
        yield digits, runs, first + low, last + low


def _digits(docs: DataFrame, length: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                for digits, runs, _, _ in _all_runs(chunk, length):
                    yield pa.record_batch([pa.array(digits.view(np.int64)), pa.array(runs.view(np.int64))], ["digit", "run"])

    return docs.select("text").mapInArrow(rows, "digit long, run long")


def _repeated_runs(docs: DataFrame, length: int) -> DataFrame:
    """Runs whose first digit occurs more than once, with their bytes where contents may differ."""
    digits = saved(
        _digits(docs, length)
        .groupBy("digit")
        .agg(F.count("*").alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
        .where("n > 1")
        .select("digit", F.expr("low <> high").alias("differ"))
    )
    context = docs.sparkSession.sparkContext
    repeated, differ = context.broadcast(filter_of(digits, "digit")), context.broadcast(filter_of(digits.where("differ"), "digit"))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs = batch.column("doc").to_numpy()
            for chunk in text_chunks(batch):
                for digits, runs, first, last in _all_runs(chunk, length):
                    some = passes(repeated.value, digits)
                    digits, runs, first, last = digits[some], runs[some], first[some], last[some]
                    text = np.searchsorted(chunk.offsets, first, "right") - 1
                    open_runs = passes(differ.value, digits)
                    content = [
                        chunk.data[a : b + length].tobytes() if o else None
                        for a, b, o in zip(first, last, open_runs, strict=True)
                    ]
                    start = first - chunk.offsets[text]
                    yield pa.record_batch(
                        [
                            pa.array(docs[chunk.first + text]),
                            pa.array(digits.view(np.int64)),
                            pa.array(runs.view(np.int64)),
                            pa.array(start),
                            pa.array(start + last - first + length),
                            pa.array(content, pa.binary()),
                        ],
                        ["doc", "digit", "run", "start", "stop", "content"],
                    )

    schema = "doc long, digit long, run long, start long, stop long, content binary"
    return docs.select("doc", "text").mapInArrow(rows, schema)


def _suffixes(contents: pd.Series, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every suffix, through ``length`` bytes, of each content: content's number, distance, hash."""
    sizes = contents.str.len().to_numpy()
    data = np.frombuffer(b"".join(contents), np.uint8)
    counts = sizes - length + 1
    row = np.repeat(np.arange(len(sizes)), counts)
    distance = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = distance + np.repeat(np.cumsum(sizes) - sizes, counts)
    return row, distance, span_hashes(prefix_hashes(data), start, start + length)


def _compared(runs: DataFrame, length: int) -> DataFrame:
    """For each run (run, n, content) the part ``low`` to ``high`` that repeated suffixes cover.

    A digit's runs are compared in one task, many digits at a time. Digits with very
    many different runs are compared by a shuffle of their suffixes instead.
    """
    schema = "run long, low long, high long"
    sizes = runs.groupBy("digit").agg(F.count("*").alias("runs"))
    runs = runs.join(sizes, "digit")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        row, distance, suffix = _suffixes(block["content"], length)
        _, group = np.unique(suffix, return_inverse=True)
        seen = np.bincount(group, weights=block["n"].to_numpy()[row])[group] > 1
        row, distance = row[seen], distance[seen]
        found = pd.DataFrame({"run": block["run"].to_numpy()[row], "low": distance, "high": distance + length})
        return found.groupby("run", as_index=False).agg({"low": "min", "high": "max"})

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), BIN_RUNS):
                part = batch.iloc[low : low + BIN_RUNS]
                row, distance, suffix = _suffixes(part["content"], length)
                run, n = part["run"].to_numpy()[row], part["n"].to_numpy()[row]
                yield pd.DataFrame({"run": run, "n": n, "distance": distance, "suffix": suffix.view(np.int64)})

    bins = max(1, runs.count() // BIN_RUNS)
    few = runs.where(F.col("runs") <= BIN_RUNS).select("run", "n", "content", F.pmod("digit", F.lit(bins)).alias("bin"))
    many = runs.where(F.col("runs") > BIN_RUNS).select("run", "n", "content")
    suffixes = many.mapInPandas(spread, "run long, n long, distance long, suffix long")
    repeated = suffixes.groupBy("suffix").agg(F.sum("n").alias("seen")).where("seen > 1")
    covered = (
        suffixes.join(repeated, "suffix")
        .groupBy("run")
        .agg(F.min("distance").alias("low"), (F.max("distance") + length).alias("high"))
    )
    return few.groupBy("bin").applyInPandas(compare, schema).union(covered)


def _keep_rest(docs: DataFrame) -> DataFrame:
    """What is left of each text without its spans."""

    def rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            texts = batch.column("text").cast(pa.binary())
            for text, spans in zip(texts, batch.column("spans"), strict=True):
                text, kept, end, removed, runs = text.as_py() or b"", [], 0, 0, 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans.as_py() or ()):
                    if start > end or not runs:
                        kept.append(text[end:start])
                        runs += 1
                    removed += max(0, stop - max(start, end))
                    end = max(end, stop)
                kept = b"".join(kept) + text[end:]
                out.append((len(text), removed, runs, kept.decode(errors="replace"), hashlib.sha256(kept).hexdigest()))
            n, removed, runs, kept, digest = zip(*out, strict=True) if out else [()] * 5
            yield pa.record_batch(
                [
                    batch.column("id"),
                    pa.array(n, pa.int64()),
                    pa.array(removed, pa.int64()),
                    pa.array(runs, pa.int64()),
                    pa.array(kept, pa.string()),
                    pa.array(digest, pa.string()),
                ],
                ["id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
            )

    schema = "id long, n_bytes long, n_removed long, n_spans long, kept string, kept_sha256 string"
    return docs.mapInArrow(rest, schema)


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", length: int = 200) -> DataFrame:
    """Each text without the bytes of strings of ``length`` bytes that start more than once.

    Texts are taken as UTF-8; strings do not run across texts, may overlap and may
    repeat within one text. They are judged on the texts as given, so every copy
    goes, the first included.

    Returns a row per row of ``docs``: the key, ``n_bytes``, ``n_removed``,
    ``n_spans`` (maximal removed runs), ``kept`` (what is left, with a replacement
    mark where a cut splits a character) and ``kept_sha256`` of the exact bytes. A
    null text counts as empty. Null or repeated keys are allowed; rows that are
    equal in key and text are copies of each other like any others. Other columns
    are ignored. An empty table gives an empty result.
    """
    if length < 2 * DIGIT:
        raise ValueError(f"length must be at least {2 * DIGIT}")
    docs = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    docs = docs.withColumn("doc", F.xxhash64("id", "text"))
    runs = saved(_repeated_runs(docs, length))
    contents = runs.groupBy("digit", "run").agg(F.count("*").alias("n"), F.first("content").alias("content"))
    digits = contents.groupBy("digit").agg(F.count("*").alias("contents"), F.sum("n").alias("n"))
    whole = digits.where("contents = 1 and n > 1").select("digit")
    differ = contents.join(digits.where("contents > 1").select("digit"), "digit")
    part = saved(_compared(saved(differ), length))
    spans = (
        runs.join(whole, "digit")
        .select("doc", "start", "stop")
        .union(runs.join(part, "run").select("doc", F.expr("start + low"), F.expr("start + high")))
        .groupBy("doc")
        .agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    )
    return _keep_rest(docs.join(spans, "doc", "left").select("id", "text", "spans")).withColumnRenamed("id", key)


def deduplicated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What passages of 200 bytes or more that occur elsewhere take from each document."""
    return remove_repeated_passages(read_table(spark, root, "documents")).drop("kept")
