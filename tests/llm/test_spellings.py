"""Spelling groups against a plain comparison of all words, on words made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from evenhand.llm import spellings
from evenhand.llm.spellings import SuffixRanks, group_spellings, words_one_slip_away

SCHEMA = "doc_id long, text string, word string, n string, form string"


def _one_slip(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[k + (len(a) == len(b)) :] == b[k + 1 :]


def _variants(rnd: random.Random, words: int, letters: str) -> list[str]:
    out = []
    for _ in range(words):
        word = list(rnd.choice(out)) if out and rnd.random() < 0.7 else [rnd.choice(letters) for _ in range(rnd.randint(7, 11))]
        k = rnd.randrange(len(word))
        word[k : k + rnd.randint(0, 1)] = rnd.choices(letters, k=rnd.randint(0, 1))
        out.append("".join(word))
    return sorted({word for word in out if len(word) > 2})


def test_index_finds_words_with_a_slip_in_the_first_half():
    rnd = random.Random(1)
    for letters in ("ab", "abcdefgh"):
        words = _variants(rnd, 150, letters)
        asked = [*words, "zzzzzzzz", "a" * 9]
        found = words_one_slip_away(SuffixRanks(words), asked)
        expected = {
            (i, j) for i, a in enumerate(asked) for j, b in enumerate(words)
            if _one_slip(a, b) and b.endswith(a[len(a) - len(a) // 2 :])
        }
        assert set(zip(*(part.tolist() for part in found), strict=True)) == expected


def _plain(texts: list[str | None]) -> list[tuple]:
    runs = re.findall(r"[A-Za-zÀ-ÿ]+", "\n".join(t or "" for t in texts))
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), run) for run in runs)
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {a: sorted((b for b in counts if _one_slip(a, b)), key=lambda b: (-counts[b], b)) for a in counts}
    form = {a: b[0] for a, b in near.items() if b and counts[b[0]] >= 10 * counts[a]}
    out = []
    for word, n in counts.items():
        root = word
        while root in form:
            root = form[root]
        out.append((word, form.get(word), root, n, len(near[word]), counts[form[word]] if word in form else None))
    return sorted(out, key=repr)


@pytest.mark.parametrize("tile_words", [spellings.TILE_WORDS, 8])
def test_group_spellings(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spellings, "TILE_WORDS", tile_words)
    monkeypatch.setattr(spellings, "COUNTED_WORDS", 50)
    rnd = random.Random(6)
    words = [*_variants(rnd, 160, "abÉé"), "Wörterbuch", "wörtexbuch", "x" * 3000, "x" * 3001]
    texts = [None, "", " 12 ", "don't short words", "Z" * 40_000 + " " + "z" * 40_000]
    texts += [f" {word}," * rnd.choice([1, 2, 3, 30, 400]) for word in words] + ["plains1plainsß plainse PLAINSE"]
    rows = [(k, text, "w", "n", None) for k, text in enumerate(texts)]
    rows += rows[-3:]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = _plain([text for _, text, *_ in rows])
    assert any(row[2] != row[1] for row in expected if row[1])  # forms of forms
    assert sorted(map(tuple, group_spellings(docs).collect()), key=repr) == expected


def test_no_words(spark):
    assert group_spellings(spark.createDataFrame([], SCHEMA)).count() == 0
    assert group_spellings(spark.createDataFrame([(1, None, "", "", "")], SCHEMA)).count() == 0
