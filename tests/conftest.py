"""Shared fixtures: one local Spark session and DuckDB views over the tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from evenhand.session import local_session
from evenhand.sources.tables import TABLES, table_path


def data_root(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = local_session(shuffle_partitions=8, app="evenhand-tests")
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root() -> str:
    return data_root("sf0.01")


@pytest.fixture(scope="session")
def small_root() -> str:
    return data_root("sf0.001")


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    con = duck_views(root)
    yield con
    con.close()


@pytest.fixture(scope="session")
def odd_root() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    con = duck_views(odd_root)
    yield con
    con.close()
