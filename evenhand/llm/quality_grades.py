"""A quality classifier for graded ratings: ordinal regression with a cumulative link.

One weight for each hashed word or text feature gives a text one number, and ordered
thresholds cut that number into grades. The model is the cumulative logit:
P(grade <= k) = 1 / (1 + exp(number - threshold k)). Hence an expected grade to sort by
and the probability of a good grade to select by.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from evenhand.llm.words import TextChunk, is_gap, mix, text_chunks
from evenhand.sources.tables import read_table

FEATURE_BITS = 20
TRAINING_TEXTS = 8000
LEAST_TEXTS = 8  # that a feature must occur in
PENALTY = 2.0
STEPS = 300

_symbol = np.zeros(256, bool)
_symbol[list(b"#*$%&|<>!{}[]\\^~_=+@")] = True
_upper = np.zeros(256, bool)
_upper[65:91] = True
_SHARES = np.array([0.01, 0.02, 0.04, 0.08, 0.15, 0.3, 0.5, 0.7])


def text_features(chunk: TextChunk) -> tuple[np.ndarray, np.ndarray]:
    """The distinct features of each text as slots, and where each text's part starts.

    Features are the words, without case and punctuation, and in which range the shares
    of symbols, of capitals and of different words lie.
    """
    words = chunk.word_hashes(fold_case=True)
    counts = np.diff(chunk.word_offsets)
    text = np.repeat(np.arange(chunk.size, dtype=np.uint64), counts)
    shift = np.uint64(FEATURE_BITS)
    slots = np.unique(text << shift | words & np.uint64((1 << FEATURE_BITS) - 1))
    different = np.bincount((slots >> shift).astype(np.int64), minlength=chunk.size)
    length = np.maximum(np.diff(chunk.offsets), 1)
    shares = []
    for table in (_symbol, _upper):
        before = np.concatenate([[0], np.cumsum(table[chunk.data])])[chunk.offsets]
        shares.append(np.diff(before) / length)
    shares.append(1 - different / np.maximum(counts, 1))
    kinds = [np.searchsorted(_SHARES, share).astype(np.uint64) + np.uint64(100 * (k + 1)) for k, share in enumerate(shares)]
    texts = np.arange(chunk.size, dtype=np.uint64) << shift
    more = [texts | mix(kind) & np.uint64((1 << FEATURE_BITS) - 1) for kind in kinds]
    slots = np.unique(np.concatenate([slots, *more]))
    starts = np.searchsorted(slots, np.arange(chunk.size + 1, dtype=np.uint64) << shift)
    return (slots & np.uint64((1 << FEATURE_BITS) - 1)).astype(np.int32), starts


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


class GradeModel:
    """Shared weights and ordered thresholds, fitted by proximal gradient steps.

    An absolute penalty keeps the weights of words that say nothing at zero, so that
    long texts don't gather noise.
    """

    def __init__(self, features: list[np.ndarray], grades: np.ndarray, n_grades: int) -> None:
        sizes = np.array([len(f) for f in features])
        columns = np.concatenate(features)
        frequent = np.bincount(columns, minlength=1 << FEATURE_BITS) >= LEAST_TEXTS
        rows, columns = np.repeat(np.arange(len(features)), sizes)[frequent[columns]], columns[frequent[columns]]
        used, columns = np.unique(columns, return_inverse=True)
        row_sizes = np.bincount(rows, minlength=len(features)) + 1
        steps = 4 / (np.bincount(columns, weights=row_sizes[rows], minlength=len(used)) + 1e-9)
        below = np.cumsum(np.bincount(grades, minlength=n_grades) + 1)[:-1] / (len(grades) + n_grades)
        thresholds = np.log(below / (1 - below))
        weights = ahead = np.zeros(len(used))
        pace = 1.0
        for _ in range(STEPS):
            number = np.bincount(rows, weights=ahead[columns], minlength=len(features))
            edges = np.concatenate([[-np.inf], thresholds, [np.inf]])
            low, high = _sigmoid(edges[grades] - number), _sigmoid(edges[grades + 1] - number)
            slope = low + high - 1  # of the log likelihood, by the number
            gradient = np.bincount(columns, weights=slope[rows], minlength=len(used))
            new = ahead + steps * gradient
            new = np.sign(new) * np.maximum(np.abs(new) - steps * PENALTY, 0)
            next_pace = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
            ahead, weights, pace = new + (pace - 1) / next_pace * (new - weights), new, next_pace
            thresholds = self._moved(thresholds, number, grades)
        self.thresholds = thresholds
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.weights[used] = weights

    @staticmethod
    def _moved(thresholds: np.ndarray, number: np.ndarray, grades: np.ndarray) -> np.ndarray:
        """One Newton step for each threshold on the question whether a grade lies above it; order is kept."""
        out = []
        for k, threshold in enumerate(thresholds):
            p = _sigmoid(threshold - number)
            out.append(threshold + ((grades <= k) - p).sum() / ((p * (1 - p)).sum() + 1))
        return np.maximum.accumulate(np.array(out))

    def above(self, features: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """P(grade > k) of each text, a column for each threshold."""
        sums = np.concatenate([[0.0], np.cumsum(self.weights[features], dtype=np.float64)])
        number = sums[starts[1:]] - sums[starts[:-1]]
        return _sigmoid(number[:, None] - self.thresholds)


def _chunks(batch: pa.RecordBatch) -> Iterator[TextChunk]:
    return text_chunks(batch, blanks=is_gap)


def fit_grades(rated: DataFrame, n_grades: int) -> GradeModel | None:
    """A model from rows of ``text`` and ``grade`` (0 to ``n_grades`` - 1), or None without any.

    At most about ``TRAINING_TEXTS`` rows, drawn by a hash of the text, are used. Rows
    without a text or grade are not.
    """
    rated = rated.select("text", F.col("grade").cast("int")).where("text is not null and grade is not null")
    share = min(1.0, TRAINING_TEXTS / max(1, rated.count()))
    rated = rated.where(F.xxhash64("text", F.lit(3)).bitwiseAND((1 << 30) - 1) < int(share * (1 << 30)))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                features, starts = text_features(chunk)
                grades = batch.slice(chunk.first, chunk.size).column("grade")
                yield pa.record_batch([grades, pa.ListArray.from_arrays(starts.astype(np.int32), features)], ["grade", "features"])

    table = rated.mapInArrow(rows, "grade int, features array<int>").toPandas()
    return None if table.empty else GradeModel(table["features"].tolist(), table["grade"].to_numpy(), n_grades)


def grade_documents(
    docs: DataFrame, model: GradeModel | None, key: str = "doc_id", text: str = "text", least: float = 0.5
) -> DataFrame:
    """The expected grade of each text, ``tail_probability`` of the highest grade, and whether that reaches ``least``.

    A null text counts as empty. One row per row of ``docs``, repeated rows and null keys
    included; other columns are ignored. Without a model grades and probabilities are
    null and every text is kept. An empty table gives an empty result.
    """
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch):
                ids = batch.slice(chunk.first, chunk.size).column("id")
                if shared.value is None:
                    expected = tail = pa.nulls(chunk.size, pa.float64())
                else:
                    above = shared.value.above(*text_features(chunk))
                    expected, tail = pa.array(above.sum(axis=1)), pa.array(above[:, -1])
                yield pa.record_batch([ids, expected, tail], ["id", "expected_grade", "tail_probability"])

    graded = rows.mapInArrow(grade, "id long, expected_grade double, tail_probability double")
    kept = F.coalesce(F.col("tail_probability") >= least, F.lit(True))
    return graded.withColumn("kept", kept).withColumnRenamed("id", key)


def rated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Documents with a rating: 0 for poor text, 1 for good text that is toxic, 2 for good clean text."""
    labels = read_table(spark, root, "labels").select("doc_id", "quality", "toxic")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return read_table(spark, root, "documents").select("doc_id", "text").join(labels.withColumn("grade", grade), "doc_id")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """The quality grade of every document, learned from the rated ones."""
    model = fit_grades(rated_documents(spark, root), 3)
    return grade_documents(read_table(spark, root, "documents"), model)
