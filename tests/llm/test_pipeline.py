"""The corpus pipeline from end to end, on documents made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from evenhand.llm.mixing import mix_sources

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int"


def _prose(rnd: random.Random, words: list[str], n: int) -> str:
    return " ".join(rnd.choices(words, k=n))


def _rows(labelled: bool) -> tuple[list[tuple], str]:
    """Documents with repeated and missing ids, copies, near copies and benchmark passages."""
    rnd = random.Random(7)
    words = ["".join(rnd.choices("aeioulnrst", k=rnd.randint(2, 8))) for _ in range(400)]
    question = _prose(rnd, words, 30)
    texts = [_prose(rnd, words, 80) for _ in range(40)]
    near = [f"{text} {word}" for text, word in zip(texts[:10], words, strict=False)]
    leaks = [f"{_prose(rnd, words, 20)} {question} {_prose(rnd, words, 20)}" for _ in range(3)]
    rows = []
    for k, text in enumerate([*texts, *texts[5:15], *near, *leaks]):
        key = None if k % 9 == 0 else k % 25  # most ids occur two or three times
        rows.append((key, text, "xx" if labelled and k % 2 else None, f"s{k % 3}", len(text)))
    return rows, question


def _kept(rows: list[tuple], question: str) -> set[frozenset]:
    """For each text that should stay, the texts of which exactly one stays."""
    shingles = {}
    for _, text, *_ in rows:
        words = text.split()
        shingles[text] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    groups = {frozenset(b for b in shingles if 100 * len(shingles[a] & shingles[b]) >= 80 * len(shingles[a] | shingles[b])) for a in shingles}
    return {group for group in groups if not any(question in text for text in group)}


@pytest.mark.parametrize("labelled", [True, False])
def test_pipeline_keeps_one_row_of_each_group(spark, tmp_path, monkeypatch, labelled):
    rows, question = _rows(labelled)
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [field.split()[0] for field in COLUMNS.split(", ")]
    kept = [row["text"] for row in docs.collect()]
    groups = _kept(rows, question)
    assert sorted(sum(text in group for text in kept) for group in groups) == [1] * len(groups)
    assert len(kept) == len(groups)

    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert len(tokens) >= len(kept)  # small sources may come twice
    ends = sorted((row["start"], row["start"] + row["n_tokens"]) for row in tokens)
    assert ends[0][0] == 0 and all(a[1] == b[0] for a, b in zip(ends, ends[1:], strict=False))


def test_mixture_with_columns_of_any_name(spark):
    names = ["doc_id", "text", "source", "times", "before", "mix_source", "mix_done", "place", "row"]
    docs = spark.createDataFrame([(k, "a b c", f"s{k % 2}", 1, 2, "x", 3.0, "p", "r") for k in range(20)], names)
    mixed = mix_sources(docs)
    assert mixed.columns == [*names, "mix_epoch", "mix_block", "mix_order"]
    assert mixed.where(F.col("mix_epoch") == 0).select(*names).exceptAll(docs).isEmpty()
    assert mixed.first()["mix_source"] == "x"
