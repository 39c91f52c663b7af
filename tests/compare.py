"""Comparing a Spark result with rows from another engine or a brute-force check."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Sequence

import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, repr(v) if isinstance(v, float) else str(v)) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def rows_of(records: Iterable[Sequence]) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in records]


def assert_same_rows(actual: list[tuple], expected: list[tuple], key: Sequence[int] | None = None,
                     tol: float = 1e-9) -> None:
    """Equal as multisets, floats within ``tol``; rows are matched after sorting by ``key``."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"

    def sort_key(r):
        return _key([r[i] for i in key] if key is not None else [
            round(v, 6) if isinstance(v, float) else v for v in r])

    a = sorted(actual, key=sort_key)
    e = sorted(expected, key=sort_key)
    for ra, re_ in zip(a, e):
        assert _close(ra, re_, tol), f"{ra} != {re_}"


def spark_rows(df, columns: Sequence[str] | None = None) -> list[tuple]:
    cols = list(columns) if columns is not None else df.columns
    return rows_of(tuple(r[c] for c in cols) for r in df.collect())


def duck_rows(con, sql: str, columns: Sequence[str]) -> list[tuple]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    idx = [names.index(c) for c in columns]
    return rows_of(tuple(r[i] for i in idx) for r in res.fetchall())
