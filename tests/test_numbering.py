"""Properties of the skew-safe numbering and ranking operators."""

import os
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import tablekit.sources.tables as tables
from tablekit.functions.text import fold_text
from tablekit.operators.numbering import assign_ids
from tablekit.operators.ranking import global_ranks
from tablekit.plans import layoffs, staff
from tablekit.sources.schemas import LAYOFF_COLUMNS, LAYOFF_TEXT_COLUMNS


@pytest.fixture()
def small_cells(monkeypatch):
    """Make every origin cell a handful of rows so groups span many cells."""
    monkeypatch.setattr(tables, "ORIGIN_CHUNK_ROWS", 7)


def copy_key(row):
    return tuple(fold_text(row[c]) if (c in LAYOFF_TEXT_COLUMNS and row[c] is not None) else row[c] for c in LAYOFF_COLUMNS)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_number_copies_numbers_each_group_1_to_n(spark, data_dir, small_cells, scale):
    root = os.path.join(data_dir, scale)
    raw = tables.read_table(spark, root, "layoff_reports").collect()
    numbered = layoffs.number_layoff_copies(spark, root).collect()
    assert Counter(tuple(r[c] for c in LAYOFF_COLUMNS) for r in numbered) == Counter(tuple(r) for r in raw)
    groups = defaultdict(list)
    for r in numbered:
        groups[copy_key(r)].append(r.row_num)
    for nums in groups.values():
        assert sorted(nums) == list(range(1, len(nums) + 1))
    surplus = layoffs.find_duplicate_layoffs(spark, root)
    assert surplus.count() == len(raw) - len(groups)
    assert surplus.filter(F.col("row_num") < 2).count() == 0


def test_global_ranks_match_window_ranks(spark, data_dir, small_cells):
    root = os.path.join(data_dir, "sf0.01")
    rows = staff.salary_global_ranks(spark, root).collect()
    values = [r.salary for r in rows]
    check_ranks(rows, values)


def check_ranks(rows, values):
    ordered = sorted(values, key=lambda v: (v is None, -(v or 0)))
    n = len(values)
    assert sorted(r.row_num for r in rows) == list(range(1, n + 1))
    distinct = []
    for v in ordered:
        if not distinct or distinct[-1] != v:
            distinct.append(v)
    first = {}
    for i, v in enumerate(ordered):
        first.setdefault(v, i + 1)
    for r in rows:
        v = r.salary
        assert r.rank_num == first[v]
        assert r.dense_rank_num == distinct.index(v) + 1
        assert first[v] <= r.row_num < first[v] + values.count(v)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(min_value=-3, max_value=3)), min_size=1, max_size=40))
def test_global_ranks_on_random_values(spark, values):
    df = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(values)], "id int, salary int, _origin long")
    rows = global_ranks(df, "salary", "_origin").collect()
    assert len(rows) == len(values)
    check_ranks(rows, values)


def test_assign_ids_are_consecutive(spark, data_dir, small_cells):
    root = os.path.join(data_dir, "sf0.01")
    batch = tables.read_table_with_origin(spark, root, "staff_pay")
    ids = [r.log_id for r in assign_ids(batch, "_origin", "log_id", F.lit(4001)).select("log_id").collect()]
    assert sorted(ids) == list(range(4001, 4001 + batch.count()))


def test_balanced_read_keeps_rows(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    balanced = tables.read_table(spark, root, "staff_pay", balance=True)
    plain = tables.read_table(spark, root, "staff_pay", balance=False)
    assert balanced.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert Counter(map(tuple, balanced.collect())) == Counter(map(tuple, plain.collect()))


def test_row_origin_is_stable_across_reads(spark, data_dir, small_cells):
    root = os.path.join(data_dir, "sf0.01")
    first = tables.read_table_with_origin(spark, root, "staff_pay", balance=True)
    second = tables.read_table_with_origin(spark, root, "staff_pay")
    assert Counter(map(tuple, first.collect())) == Counter(map(tuple, second.collect()))
    assert first.select("_origin").distinct().count() > 1


def test_a_larger_table_is_spread_over_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_A_TASK", 100)
    spark.range(2000).selectExpr("CAST(id AS INT) AS employee_id").coalesce(1).write.parquet(f"{scratch}/staff_pay.parquet")
    for read in (tables.read_table, tables.read_table_with_origin):
        assert read(spark, scratch, "staff_pay", balance=True).rdd.getNumPartitions() == 20


def test_numbering_copies_shuffles_each_row_once(spark, data_dir, capsys):
    layoffs.number_layoff_copies(spark, os.path.join(data_dir, "sf0.01")).explain()
    # The cells by place, the cells by group, and the rows.
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 3
