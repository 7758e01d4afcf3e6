"""The key search finds all smallest keys, as trying every set of columns does."""

from itertools import combinations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tablekit.operators import keys
from tablekit.operators.keys import table_keys

values = st.sampled_from([None, 0, 1])


def every_smallest_key(rows: list[tuple], names: list[str]) -> set[tuple]:
    different = list(set(rows))
    smallest = []
    for size in range(1, len(names) + 1):
        for s in combinations(range(len(names)), size):
            part = [tuple(r[c] for c in s) for r in different]
            if len(set(part)) == len(part) and not any(set(k) < set(s) for k in smallest):
                smallest.append(s)
    nulls = {k: sum(any(r[c] is None for c in k) for r in different) for k in smallest}
    return {("t", ",".join(names[c] for c in k), len(rows) - len(different), nulls[k]) for k in smallest}


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(*[values] * 5), min_size=1, max_size=12))
def test_equals_trying_every_set(spark, rows):
    names = ["a", "b", "c", "_copies", "c0"]
    df = spark.createDataFrame(rows, ", ".join(f"{x} int" for x in names))
    assert {tuple(r) for r in table_keys(df, "t").collect()} == every_smallest_key(rows, names)


@pytest.mark.parametrize("rows", [[], [(None, "x")], [("A", "x"), ("a", "x"), ("a ", "x"), ("a ", "x")]])
def test_few_rows_and_exact_text(spark, rows):
    found = {tuple(r) for r in table_keys(spark.createDataFrame(rows, "a string, b string"), "t").collect()}
    assert found == every_smallest_key(rows, ["a", "b"])


@pytest.mark.parametrize("least", [0, 10_000])
def test_nulls_in_different_columns_differ(spark, monkeypatch, least):
    monkeypatch.setattr(keys, "LEAST_ROWS", least)
    rows = [(None, 1, 0, 0), (1, None, 0, 0), (1, 1, 0, 0), (None, None, 0, 0)]
    found = keys.table_keys(spark.createDataFrame(rows, "a int, b int, c int, d int"), "t").collect()
    assert {tuple(r) for r in found} == {("t", "a,b", 0, 3)}
