"""Estimates and top-k checked against brute-force answers computed in DuckDB."""

import os

import pytest

from tablekit.plans import staff
from tests.compare import duckdb_rows


@pytest.fixture(params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_highest_paid_takes_the_top_salaries(spark, root):
    for k in (1, 5):
        got = sorted((r.salary for r in staff.highest_paid(spark, root, k=k).collect()), reverse=True)
        _, rows = duckdb_rows(f"SELECT salary FROM staff_pay ORDER BY salary DESC NULLS LAST LIMIT {k}", root)
        assert got == [r[0] for r in rows]
