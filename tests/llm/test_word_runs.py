"""Repetitive word runs against a plain search for them, on texts made up for the test."""

from __future__ import annotations

import random

import numpy as np

from evenhand.llm.word_runs import PRIME, collapse_word_runs, repeated_word_runs, squared_differences, word_run_report

SCHEMA = "doc_id long, text string, id long, runs string, n_words string"


def _plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Start, end and smallest period of every run, by trying all periods at all places."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 2):
        i = 0
        while i + q < n:
            j = i
            while j + q < n and words[j] == words[j + q]:
                j += 1
            if j > i and j + q - i >= max(6, 4 * q):
                shorter = any(all(words[k] == words[k + p] for k in range(i, j + q - p)) for p in range(1, q))
                found += [] if shorter else [(i, j + q, q)]
            i = j + 1
    return sorted(found)


def _repetitive_words(rnd: random.Random, letters: int, length: int) -> list[int]:
    words: list[int] = []
    while len(words) < length:
        unit = [rnd.randrange(letters) for _ in range(rnd.randint(1, 20))]
        words += (unit * rnd.randint(1, 7))[: rnd.randint(1, 90)]
    return words


def test_convolution_gives_the_squared_differences():
    rng = np.random.default_rng(4)
    blocks, windows = rng.integers(0, 10**6, (3, 8)), rng.integers(0, 10**6, (3, 21))
    expected = [[int(((b - w[d : d + 8]) ** 2).sum()) % PRIME for d in range(14)] for b, w in zip(blocks, windows, strict=True)]
    assert squared_differences(blocks.astype(np.uint64), windows.astype(np.uint64)).tolist() == expected


def test_runs_of_word_sequences():
    rnd = random.Random(8)
    for k in range(600):
        words = _repetitive_words(rnd, 1 + k % 5, rnd.choice([0, 5, 40, 150]))
        assert repeated_word_runs(np.array(words, np.uint64), len(words)) == _plain_runs(words)


def test_runs_of_documents(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n", "a", "a " * 5, "a " * 6, "a\tb\n" * 4, "É x É x É x É x", "b " * 30_000]
    texts += [" ".join(f"w{w}" for w in _repetitive_words(rnd, 3, 60)) for _ in range(40)]
    rows = [(k % 45 or None, text, 7, "r", "n") for k, text in enumerate(texts)]
    rows += rows[5:8]
    expected = []
    for key, text, *_ in rows:
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(set(words)) == 1 and len(words) > 100 else _plain_runs(words)
        repeated = {k for start, end, q in runs for k in range(start + q, end)}
        kept = " ".join(w for k, w in enumerate(words) if k not in repeated)
        expected.append((key, len(words), [(start, end - start, q) for start, end, q in runs], kept))
    found = collapse_word_runs(spark.createDataFrame(rows, SCHEMA).repartition(3))
    found = [(r.doc_id, r.n_words, [tuple(run) for run in r.runs], r.collapsed) for r in found.collect()]
    assert sorted(found, key=repr) == sorted(expected, key=repr)


def test_report_names_the_longest_run(spark):
    rows = [(1, "a b a b a b a b x y y y y y y y y z", 0, "", ""), (2, "plain words", 0, "", "")]
    first, second = word_run_report(spark.createDataFrame(rows, SCHEMA)).orderBy("doc_id").collect()
    assert first[1:6] == (2, 0, 8, 2, 4000)
    assert second[1:6] == (0, None, None, None, None)
    assert word_run_report(spark.createDataFrame([], SCHEMA)).count() == 0
