"""Nearest neighbours of vectors by cross-polytope hashing.

A hash function turns a unit vector by a fast pseudo-rotation (three times random signs and a
Hadamard transform) and takes the nearest signed axis. Larger tables join several hash
functions into one, so that a bucket holds about ``BUCKET_ROWS`` vectors at any size.

A question probes every bucket whose axes are nearly as near as its nearest ones, in each of
``TABLES`` hash tables. How nearly is measured: the true neighbours of a bounded sample of
questions are looked up among all vectors, and the limit is set so that it lets ``RECALL`` of
them through. What the buckets hold is then ranked by its exact distance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from evenhand.llm.graphs import saved
from evenhand.llm.tiles import search_tiles
from evenhand.sources.tables import read_table

TABLES = 2
RECALL = 0.96
#: Questions whose true neighbours set the limit.
SAMPLE = 128
BUCKET_ROWS = 512
TILE_ROWS = 1 << 14
MOST_TILE_ROWS = 1 << 18
#: Distances held at a time.
BLOCK_SIZE = 1 << 22
SEED = 20240229

ANSWERS = "query_id long, vec_id long, score double"


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row, scaled to keep lengths; the width is a power of two."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2)
        half *= 2
    return rows.reshape(count, size) / math.sqrt(size)


@dataclass(frozen=True)
class CrossPolytopes:
    """Hash tables for vectors of ``width`` numbers; ``axes`` has the axes used by each function of a table."""

    width: int
    axes: tuple[int, ...]

    @staticmethod
    def for_table(rows: int, width: int) -> CrossPolytopes:
        """Enough functions for buckets of about ``BUCKET_ROWS`` rows; the last one may use part of the axes."""
        axes, buckets = [], rows / BUCKET_ROWS
        while buckets > 1 or not axes:
            axes.append(max(1, min(width, math.ceil(buckets / 2))))
            buckets /= 2 * axes[-1]
        return CrossPolytopes(width, tuple(axes))

    def similarities(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """For each function, how far every vector points along each signed axis."""
        size = 1 << (self.width - 1).bit_length()
        signs = np.random.default_rng([SEED, table]).choice([-1.0, 1.0], (len(self.axes), 3, size))
        unit = np.zeros((len(vectors), size))
        unit[:, : self.width] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        out = []
        for axes, turns in zip(self.axes, signs, strict=True):
            turned = unit
            for turn in turns:
                turned = hadamard(turned * turn)
            out.append(np.concatenate([turned[:, :axes], -turned[:, :axes]], axis=1))
        return out

    def buckets(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The nearest signed axis of each function, a row per vector."""
        return np.stack([s.argmax(axis=1) for s in self.similarities(vectors, table)], axis=1)

    def gaps(self, vectors: np.ndarray, table: int) -> list[np.ndarray]:
        """For each function, how much farther every signed axis is than the nearest one, squared."""
        return [(s.max(axis=1, keepdims=True) - s) ** 2 for s in self.similarities(vectors, table)]


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows; missing ones at the end count as 0."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _nearest(ids: np.ndarray, vectors: np.ndarray, scores: np.ndarray, asked: np.ndarray, questions: np.ndarray, count: int):
    """Question, row and exact distance of the ``count`` nearest rows of each question, ties to the smaller id.

    ``scores`` has squared distances, but for rounding errors, and infinity for rows to leave out.
    """
    spare = len(ids) - len(np.unique(ids))  # copies of a row that may take the place of others
    scores[asked[:, None] == ids] = np.inf
    most = min(count + spare, len(ids)) - 1
    limit = np.partition(scores, most, axis=1)[:, most : most + 1]
    lengths = (questions**2).sum(axis=1, keepdims=True) + (vectors**2).sum(axis=1).max()
    question, row = np.nonzero((scores <= limit + 1e-9 * lengths) & (scores < np.inf))
    exact = np.empty(len(row))
    step = max(1, BLOCK_SIZE // vectors.shape[1])
    for k in range(0, len(row), step):
        part = slice(k, k + step)
        exact[part] = np.sqrt(((vectors[row[part]] - questions[question[part]]) ** 2).sum(axis=1))
    order = np.lexsort((exact, ids[row], question))
    question, row, exact = question[order], row[order], exact[order]
    first = np.ones(len(row), bool)
    first[1:] = (question[1:] != question[:-1]) | (ids[row[1:]] != ids[row[:-1]])
    question, row, exact = question[first], row[first], exact[first]
    order = np.lexsort((ids[row], exact, question))
    question, row, exact = question[order], row[order], exact[order]
    place = np.arange(len(question)) - np.searchsorted(question, question)
    return question[place < count], row[place < count], exact[place < count]


def _squared_distances(questions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return (questions**2).sum(axis=1, keepdims=True) + (vectors**2).sum(axis=1) - 2 * questions @ vectors.T


def _probe_limit(vectors: DataFrame, questions: DataFrame, hashes: CrossPolytopes, count: int) -> float:
    """The largest gap to probe, so that ``RECALL`` of the sample's true neighbours are found."""
    sample = questions.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).toArrow().combine_chunks()
    if not sample.num_rows:
        return 0.0
    asked, width = sample["id"].to_numpy(), hashes.width
    points = _matrix(sample["vector"].combine_chunks(), width)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gaps = [hashes.gaps(points, table) for table in range(TABLES)]
        for batch in batches:
            ids, rows = batch.column("id").to_numpy(), _matrix(batch.column("vector"), width)
            if not len(ids):
                continue
            question, row, score = _nearest(ids, rows, _squared_distances(points, rows), asked, points, count)
            gap = np.full(len(row), np.inf)
            for table in range(TABLES):
                bucket = hashes.buckets(rows[row], table)
                gap = np.minimum(gap, sum(g[question, bucket[:, k]] for k, g in enumerate(gaps[table])))
            yield pa.record_batch([pa.array(question), pa.array(ids[row]), pa.array(score), pa.array(gap)], ["q", "id", "score", "gap"])

    nearest = Window.partitionBy("q").orderBy("score", "id")
    found = vectors.mapInArrow(compare, "q long, id long, score double, gap double")
    found = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    return found.agg(F.percentile("gap", F.lit(RECALL))).first()[0] or 0.0


def _to_tiles(table: DataFrame, hashes: CrossPolytopes, tiles: int, limit: float | None) -> DataFrame:
    """Rows with the tile of their bucket in every hash table; questions with every tile they probe."""
    schema = f"tile long, hash_table long, id long, vector {table.schema['vector'].dataType.simpleString()}"

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), hashes.width)
            for k in range(TABLES if len(vectors) else 0):
                if limit is None:
                    row, axis = np.arange(len(vectors)), hashes.buckets(vectors, k)[:, 0]
                else:
                    row, axis = np.nonzero(hashes.gaps(vectors, k)[0] <= limit)
                pairs = np.unique(row * tiles + axis % tiles)
                kept = batch.take(pa.array(pairs // tiles))
                places = [pa.array(pairs % tiles + k * tiles), pa.array(np.full(len(pairs), k))]
                yield pa.record_batch([*places, *kept.columns], ["tile", "hash_table", "id", "vector"])

    return table.mapInArrow(place, schema)


def _search(vectors: DataFrame, questions: DataFrame, hashes: CrossPolytopes, tiles: int, limit: float, count: int) -> DataFrame:
    """The nearest rows of each question in every tile, within the buckets it probes."""

    def build(rows: pa.Table) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        table = rows["hash_table"][0].as_py()
        matrix = _matrix(rows["vector"].combine_chunks(), hashes.width)
        buckets, number = np.unique(hashes.buckets(matrix, table), axis=0, return_inverse=True)
        order = np.argsort(number.ravel(), kind="stable")
        ends = np.cumsum(np.bincount(number.ravel()))
        return table, rows["id"].to_numpy()[order], matrix[order], buckets, ends

    def answer(index: tuple, asked: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        table, ids, matrix, buckets, ends = index
        step = max(1, BLOCK_SIZE // len(ids))
        for start in range(0, asked.num_rows, step):
            part = asked.slice(start, step)
            numbers, points = part.column("id").to_numpy(), _matrix(part.column("vector"), hashes.width)
            gaps = sum(gap[:, buckets[:, k]] for k, gap in enumerate(hashes.gaps(points, table)))
            scores = np.full((len(points), len(ids)), np.inf)
            for low, high, probes in zip([0, *ends[:-1]], ends, (gaps <= limit).T, strict=True):
                if probes.any():
                    scores[probes, low:high] = _squared_distances(points[probes], matrix[low:high])
            question, row, score = _nearest(ids, matrix, scores, numbers, points, count)
            yield pa.record_batch(
                [pa.array(numbers[question]), pa.array(ids[row]), pa.array(score)], ["query_id", "vec_id", "score"]
            )

    rows, questions = _to_tiles(vectors, hashes, tiles, None), _to_tiles(questions, hashes, tiles, limit)
    return search_tiles(rows, questions, build, answer, ANSWERS, TABLES * tiles, MOST_TILE_ROWS)


def nearest_vectors(table: DataFrame, questions: str, count: int = 10, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``count`` nearest other rows of every row for which the condition ``questions`` holds.

    Nearness is the Euclidean distance between the vectors as given, in double precision; of
    equally near rows the one with the smaller key comes first. Returns ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score`` (the distance). Some neighbours may be missed, about one in
    25, and a farther row then takes their place; a question that found fewer than ``count`` rows
    is put to all of them.

    Rows without a key, and vectors that are null, hold nothing but zeros, or hold a null or a
    number that is not finite take no part. Missing numbers at the end of a shorter vector count
    as 0. Rows with the same key are one row whose nearest vector counts. Other columns are
    ignored, and an empty table gives an empty result.
    """
    usable = F.expr("forall(vector, x -> x is not null and abs(x) < double('infinity')) and exists(vector, x -> x <> 0)")
    asks = F.coalesce(F.expr(questions), F.lit(False)).alias("asks")
    rows = table.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"), asks)
    rows = rows.where(F.col("id").isNotNull() & usable)
    vectors, asked = rows.select("id", "vector"), rows.where("asks").select("id", "vector")
    n, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not n:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")

    hashes = CrossPolytopes.for_table(n, width)
    tiles = min(2 * hashes.axes[0], math.ceil(n / TILE_ROWS))
    limit = _probe_limit(vectors, asked, hashes, count)
    found = saved(_search(vectors, asked, hashes, tiles, limit, count))
    few = found.groupBy("query_id").agg(F.count_distinct("vec_id").alias("n")).where(F.col("n") >= count)
    short = saved(asked.join(few, asked["id"] == few["query_id"], "left_anti"))
    if not short.isEmpty():
        found = found.union(_search(vectors, short, hashes, tiles, math.inf, count))

    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    ranked = found.withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    return nearest_vectors(read_table(spark, root, "embeddings"), "vec_id % 100 = 0")
