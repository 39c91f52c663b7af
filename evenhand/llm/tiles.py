"""Searches of many questions in many rows, in pieces that fit a task.

The caller gives every row the tile it lies in and every question the tiles it must be
answered from. A task holds one tile's rows at a time as an index and streams the questions
past it, so its memory depends on neither number. Tiles with too many rows are split, and
their questions go to every part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.graphs import saved

#: One tile's rows as a table, to whatever ``answer`` works with.
Build = Callable[[pa.Table], Any]
#: The index and some questions, to batches of answers.
Answer = Callable[[Any, pa.RecordBatch], Iterator[pa.RecordBatch]]


def _pieces(batch: pa.RecordBatch) -> Iterator[tuple[tuple[int, int], bool, pa.RecordBatch]]:
    """Stretches of a sorted batch with the same tile and part, rows and questions apart."""
    marks = np.stack([batch.column(k).to_numpy(zero_copy_only=False).astype(np.int64) for k in range(3)])
    edges = np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1
    for start, end in zip([0, *edges], [*edges, batch.num_rows], strict=True):
        tile, part, asks = marks[:, start]
        yield (int(tile), int(part)), bool(asks), batch.slice(start, end - start).select(batch.schema.names[3:])


def search_tiles(
    rows: DataFrame, questions: DataFrame, build: Build, answer: Answer, schema: str, tiles: int, most_rows: int
) -> DataFrame:
    """All answers to ``questions`` from the rows of their tiles.

    Both tables have a column ``tile`` (long) and otherwise the same columns. ``tiles`` is about
    how many tiles there are, and a task holds at most about ``most_rows`` rows of one.
    """
    columns = [name for name in rows.columns if name != "tile"]
    large = rows.groupBy("tile").count().where(F.col("count") > most_rows)
    large = saved(large.select("tile", F.ceil(F.col("count") / most_rows).cast("int").alias("parts")))
    rows = rows.join(large, "tile", "left").select(
        "tile", F.coalesce(F.pmod(F.xxhash64(*columns), "parts"), F.lit(0)).cast("int").alias("part"), F.lit(0).alias("asks"), *columns
    )
    parts = F.explode(F.sequence(F.lit(0), F.coalesce(F.col("parts") - 1, F.lit(0))))
    questions = questions.join(large, "tile", "left").select("tile", parts.alias("part"), F.lit(1).alias("asks"), *columns)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, index = None, [], None
        for batch in batches:
            for where, asks, piece in _pieces(batch) if batch.num_rows else ():
                if where != place:
                    place, held, index = where, [], None
                if not asks:
                    held.append(piece)
                elif held or index is not None:
                    if index is None:
                        held, index = [], build(pa.Table.from_batches(held))
                    yield from answer(index, piece)

    together = rows.union(questions).repartition(2 * tiles, "tile", "part").sortWithinPartitions("tile", "part", "asks")
    return together.mapInArrow(search, schema)
