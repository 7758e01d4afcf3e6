"""Every report with DuckDB SQL returns the same rows as DuckDB on the same tables."""

import os

import pytest

from tablekit.plans import companies, labels, layoffs, maintenance, quality, records, staff
from tests.compare import diff

MODULES = [layoffs, companies, labels, staff, records, maintenance, quality]
CASES = [
    (m, name[: -len("_SQL")].lower())
    for m in MODULES
    for name in dir(m)
    if name.endswith("_SQL") and not name.startswith("_") and hasattr(m, name[: -len("_SQL")].lower())
]


@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[-1]}.{n}" for m, n in CASES])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_dir, module, name, scale):
    root = os.path.join(data_dir, scale)
    df = getattr(module, name)(spark, root)
    sql = getattr(module, f"{name.upper()}_SQL")
    problem = diff(df, sql, root)
    assert problem is None, problem
