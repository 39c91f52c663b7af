"""Subgroup audits against their SQL statements."""

from __future__ import annotations

import os

import pytest

from evenhand.plans import subgroups
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import duck_views

JOBS = [
    (subgroups.subgroup_audit, subgroups.SUBGROUP_AUDIT_SQL, [0, 1, 2, 3, 4]),
    (subgroups.like_for_like_gap, subgroups.LIKE_FOR_LIKE_GAP_SQL, [0, 1]),
]


@pytest.mark.parametrize("where", ["sf0.01", "odd"])
@pytest.mark.parametrize(("job", "sql", "key"), JOBS, ids=["subgroup_audit", "like_for_like_gap"])
def test_matches_sql(spark, where, job, sql, key):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], where)
    df = job(spark, folder)
    assert_same_rows(spark_rows(df), duck_rows(duck_views(folder), sql, df.columns), key=key)
