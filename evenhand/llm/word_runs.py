"""Stretches of text that repeat the same few words over and over.

A run is a stretch of words with period q: words q apart are identical. It counts when it
repeats its first q words at least ``LEAST_REPEATS`` times. Runs are located by block
convolution at dyadic scales:

1. At each scale the words are cut into blocks of B words, B a power of two. The squared
   differences between a block and every stretch of the words after it come from one exact
   integer convolution, a number-theoretic transform modulo a prime. A sum of zero is an
   occurrence of the block, and its distance is the period of a possible run.
2. Such a pair of block and distance is extended word by word in both directions, which
   also shows whether it is a run at all.

The scale of a period is chosen so that every run holds a whole block and its next
occurrence, wherever the run starts. Blocks that can't occur again nearby, since one of their
words doesn't, and blocks inside a run that is known already need no transform.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenhand.llm.words import TextChunk, text_chunks

LEAST_WORDS = 6
LEAST_REPEATS = 4
#: Transforms are exact modulo this prime, which has roots of unity of every order up to 2**23.
PRIME = 998244353
GENERATOR = 3
LARGEST_BLOCK = 1 << 20
#: Numbers in the transforms of one pass.
PASS_SIZE = 1 << 18
_P = np.uint64(PRIME)

Run = tuple[int, int, int]  # first word, end, period


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    out = np.ones(1, np.uint64)
    while len(out) < size // 2:
        out = np.concatenate([out, out * np.uint64(pow(root, len(out), PRIME)) % _P])
    return out


def transform(rows: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of every row; its values are in bit-reversed order."""
    count, size = rows.shape
    half = size // 2
    while half:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([(low + high) % _P, (low + _P - high) * _roots(2 * half, False) % _P], axis=2)
        half //= 2
    return rows.reshape(count, size)


def inverse_transform(rows: np.ndarray) -> np.ndarray:
    """The rows whose ``transform`` is given."""
    count, size = rows.shape
    half = 1
    while half < size:
        pairs = rows.reshape(count, -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1] * _roots(2 * half, True) % _P
        rows = np.stack([(low + high) % _P, (low + _P - high) % _P], axis=2)
        half *= 2
    return rows.reshape(count, size) * np.uint64(pow(size, -1, PRIME)) % _P


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences, modulo ``PRIME``, of each block and every stretch of its window.

    Column d has the sums for ``windows[:, d : d + block size]``.
    """
    width, reach = blocks.shape[1], windows.shape[1]
    # The transform wraps around; that only spoils the first width - 1 places, which aren't used.
    size = 1 << (reach - 1).bit_length()
    padded = np.zeros((2, len(blocks), size), np.uint64)
    padded[0, :, :width] = blocks[:, ::-1]
    padded[1, :, :reach] = windows
    products = inverse_transform(transform(padded[0]) * transform(padded[1]) % _P)[:, width - 1 : reach]
    sums = np.zeros((len(blocks), reach + 1), np.uint64)
    np.cumsum(windows * windows % _P, axis=1, out=sums[:, 1:])
    squares = sums[:, width:] - sums[:, :-width] + (blocks * blocks % _P).sum(axis=1, keepdims=True)
    return (squares + np.uint64(2) * (_P - products)) % _P


def _scales(longest: int) -> Iterator[tuple[int, int, int]]:
    """Block size, smallest and largest period of each scale, for texts of up to ``longest`` words.

    A run with one of these periods holds a whole block and its next occurrence wherever it starts.
    """
    most = max(longest // LEAST_REPEATS, int(longest >= LEAST_WORDS))
    block, low = 2, 1
    while low <= most:
        high = most if block == LARGEST_BLOCK else min(most, (4 * block - 2) // (LEAST_REPEATS - 1))
        yield block, low, high
        block, low = min(2 * block, LARGEST_BLOCK), high + 1


def _extended(ids: np.ndarray, place: int, period: int) -> tuple[int, int]:
    """Start and end of the longest stretch around ``place`` whose words equal those ``period`` later."""
    start, end, step = place, place, 64
    while end < len(ids) - period:
        part = ids[end : min(end + step, len(ids) - period)]
        other = np.flatnonzero(part != ids[end + period : end + period + len(part)])
        if len(other):
            end += int(other[0])
            break
        end, step = end + len(part), step * 2
    step = 64
    while start > 0:
        low = max(0, start - step)
        other = np.flatnonzero(ids[low:start] != ids[low + period : start + period])
        if len(other):
            start = low + int(other[-1]) + 1
            break
        start, step = low, step * 2
    return start, end + period


def _occurrences(ids: np.ndarray, starts: np.ndarray, block: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Pairs of a block's start and a distance from ``low`` to ``high`` at which the block occurs again."""
    for first in range(low, high + 1, LARGEST_BLOCK):
        reach = min(high + 1 - first, LARGEST_BLOCK) + block - 1
        padded = np.concatenate([ids, np.zeros(first + reach, np.uint64)])  # no word has the number 0
        rows = max(1, PASS_SIZE // reach)
        for k in range(0, len(starts), rows):
            part = starts[k : k + rows, None]
            differences = squared_differences(padded[part + np.arange(block)], padded[part + first + np.arange(reach)])
            row, distance = np.nonzero(differences == 0)
            yield from zip(part[row, 0].tolist(), (distance + first).tolist(), strict=True)


def repeated_word_runs(words: np.ndarray, longest: int) -> list[Run]:
    """All runs of a sequence of word hashes, by start and period; ``longest`` bounds the length of a run."""
    order = np.argsort(words, kind="stable")
    same = words[order[1:]] == words[order[:-1]]
    ids = np.empty(len(words), np.uint64)
    ids[order] = np.cumsum(np.concatenate([[True], ~same]))[: len(words)]
    gap = np.full(len(words), len(words), np.int64)  # to the next place with the same word
    gap[order[:-1][same]] = (order[1:] - order[:-1])[same]
    covered = np.zeros(len(words), np.int64)  # how far known runs that hold this word reach
    found: dict[tuple[int, int], int] = {}
    for block, low, high in _scales(longest):
        count = len(words) // block
        widest = gap[: count * block].reshape(count, block).max(axis=1, initial=0)
        starts = np.arange(count) * block
        starts = starts[(widest <= high) & (covered[starts] < starts + block + high)]
        stretches: dict[int, tuple[int, int]] = {}  # the last one seen of each period
        runs = []
        for place, period in _occurrences(ids, starts, block, low, high):
            if max(covered[place], stretches.get(period, (0, 0))[1]) >= place + block + period:
                continue
            start, end = stretches[period] = _extended(ids, place, period)
            if end - start >= max(LEAST_WORDS, LEAST_REPEATS * period):
                found[start, end] = min(period, found.get((start, end), period))
                runs.append((start, end))
        for start, end in runs:
            np.maximum(covered[start:end], end, out=covered[start:end])
    return sorted((start, end, period) for (start, end), period in found.items())


def _text_runs(chunk: TextChunk) -> Iterator[tuple[int, list[Run]]]:
    """The number of words and the runs of each text of a chunk, numbered within the text."""
    offsets = chunk.word_offsets
    sizes = np.diff(offsets)
    text = np.repeat(np.arange(chunk.size), sizes)
    # A word of its own after each text keeps runs from crossing into the next one.
    words = np.zeros(len(text) + chunk.size, np.uint64)
    words[np.arange(len(text)) + text] = chunk.word_hashes()
    ends = offsets[1:] + np.arange(chunk.size)
    words[ends] = np.arange(chunk.size, dtype=np.uint64)
    runs: list[list[Run]] = [[] for _ in range(chunk.size)]
    for start, end, period in repeated_word_runs(words, int(sizes.max(initial=0))):
        k = int(np.searchsorted(ends, start))
        first = int(offsets[k]) + k
        runs[k].append((start - first, end - first, period))
    return zip(sizes.tolist(), runs, strict=True)


def _collapsed(text: bytes, runs: list[Run]) -> str:
    """The words of a text that no run repeats, joined by one space."""
    words = text.split()
    if runs:
        keep = np.ones(len(words), bool)
        for start, end, period in runs:
            keep[start + period : end] = False
        words = [words[k] for k in np.flatnonzero(keep)]
    return b" ".join(words).decode()


def collapse_word_runs(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each text with its repetitive runs, and the text with every run cut to its first period.

    Words stand between ASCII blanks and are numbered from 0. A run is a stretch whose words
    ``period`` apart are identical, ``period`` being the smallest such number, that has at least
    6 words and 4 periods and that no neighbouring word extends.

    Returns a row per row of ``docs``: the key, ``n_words``, ``runs`` (start, length and period
    of each, by start and period) and ``collapsed`` (the words that no run repeats, joined by one
    space). A null text counts as empty and has no runs. Null or repeated keys and repeated rows
    are allowed; other columns are ignored. An empty table gives an empty result.
    """
    item = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in text_chunks(batch):
                counts, runs, kept = [], [], []
                for k, (n, found) in enumerate(_text_runs(chunk)):
                    counts.append(n)
                    runs.append([{"start": a, "length": b - a, "period": p} for a, b, p in found])
                    text = chunk.data[chunk.offsets[k] : chunk.offsets[k + 1]].tobytes()
                    kept.append(_collapsed(text, found))
                columns = [pa.array(counts, pa.int64()), pa.array(runs, pa.list_(item)), pa.array(kept, pa.string())]
                ids = batch.column("id").slice(chunk.first, chunk.size)
                yield pa.record_batch([ids, *columns], ["id", "n_words", "runs", "collapsed"])

    schema = "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    rows = docs.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(scan, schema).withColumnRenamed("id", key)


def word_run_report(docs: DataFrame) -> DataFrame:
    """The longest run of each document, with digests of all its runs and of its collapsed text."""
    longest = F.expr(
        "array_max(transform(runs, r -> struct(r.length as length, -r.start as start, -r.period as period)))"
    )
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return collapse_word_runs(docs).withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.start")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
