"""Nearest vectors against all distances, on random vectors."""

from __future__ import annotations

import numpy as np
import pytest

from evenhand.llm import nearest_vectors as nv
from evenhand.llm.nearest_vectors import CrossPolytopes, hadamard, nearest_vectors

SCHEMA = "vec_id long, embedding array<float>, id long, tile string, vector string"


def _rows(vectors) -> list[tuple]:
    return [(k, v if v is None else [None if x is None else float(x) for x in v], 3, "t", "v") for k, v in enumerate(vectors)]


def _expected(rows: list[tuple], every: int, count: int = 10) -> dict[int, list[tuple]]:
    """Neighbours of the rows whose key is divisible by ``every``, from all distances."""
    usable = {}
    for key, v, *_ in rows:
        if v and key is not None and all(x is not None and np.isfinite(x) for x in v) and any(v):
            usable[key] = np.pad(np.array(v, np.float32).astype(float), (0, 20 - len(v)))
    ids = np.array(sorted(usable))
    matrix = np.stack([usable[k] for k in ids])
    out = {}
    for key in ids[ids % every == 0]:
        distance = np.sqrt(((matrix - usable[key]) ** 2).sum(axis=1))
        order = [k for k in np.lexsort((ids, distance)) if ids[k] != key][:count]
        out[int(key)] = [(int(ids[k]), distance[k]) for k in order]
    return out


def _found(df) -> dict[int, list[tuple]]:
    out: dict[int, list[tuple]] = {}
    for row in df.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row.rank == len(out[row.query_id])
    return out


def test_hadamard_keeps_lengths_and_undoes_itself():
    rows = np.random.default_rng(1).normal(size=(4, 32))
    turned = hadamard(rows)
    assert np.allclose((turned**2).sum(axis=1), (rows**2).sum(axis=1))
    assert np.allclose(hadamard(turned), rows)


@pytest.mark.parametrize(("rows", "axes"), [(10, (1,)), (6_400, (7,)), (512 * 40, (20,)), (512 * 40 * 10, (20, 5))])
def test_larger_tables_get_more_buckets(rows, axes):
    assert CrossPolytopes.for_table(rows, 20).axes == axes


def test_most_neighbours_are_found(spark, monkeypatch):
    for name, value in (("BUCKET_ROWS", 20), ("TILE_ROWS", 500), ("MOST_TILE_ROWS", 400)):
        monkeypatch.setattr(nv, name, value)
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 20))
    vectors = centres[rng.integers(0, 8, 3000)] + rng.normal(size=(3000, 20)) * rng.choice([0.05, 1.0], (3000, 1))
    vectors[1000:1900] = vectors[1000]  # a third of the rows are copies of each other
    rows = _rows(vectors)
    found = _found(nearest_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), "vec_id % 20 = 0"))
    expected = _expected(rows, 20)
    assert found.keys() == expected.keys()
    assert all(len(f) == 10 for f in found.values())
    assert found[1000] == expected[1000] == [(k, 0.0) for k in range(1001, 1011)]
    hits = [len(set(found[k]) & set(expected[k])) for k in expected]
    assert sum(hits) >= 0.9 * 10 * len(hits)


def test_odd_vectors_and_small_tables(spark):
    nan, inf = float("nan"), float("inf")
    vectors = [[1, 2], [1, 2, 0], None, [], [0, 0], [1, None], [nan, 1], [1, -inf], [5, 5, 5], [-1, -2], [1, 2.5], [3]]
    rows = _rows(vectors)
    docs = spark.createDataFrame([*rows, rows[1], (None, [1.0, 2.0], 3, "t", "v")], SCHEMA)
    assert _found(nearest_vectors(docs, "vec_id % 2 = 0")) == _expected(rows, 2)
    assert nearest_vectors(docs, "vec_id > 100").count() == 0
    assert nearest_vectors(spark.createDataFrame([], SCHEMA), "vec_id % 2 = 0").count() == 0
