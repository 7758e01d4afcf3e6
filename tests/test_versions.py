"""Stored tables: partial changes, changes to two tables at once, interrupted jobs, and logs between versions."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tablekit.operators.mutate import DeleteRefused, idle_since, periodic_raise, retention_purge
from tablekit.plans import maintenance
from tablekit.sources import versions
from tablekit.sources.schemas import FISCAL_STATUS, STAFF_PAY, USER_SESSIONS
from tablekit.sources.versions import current, read_stored, read_version, store_table

# Invented staff: departments lie in files of their own, some rows are repeated or hold NULLs.
PAY = [(k, f"N{k}", "Okoye", "Clerk" if k % 5 else None, [30000, 1, 0, None, 90010][k % 5], [1, 2, 3, None][k // 10]) for k in range(40)] + [
    (2, "N2", "Okoye", "Clerk", 0, 1),
    (10, "N10", "Okoye", None, 30000, 2),
]


def rows(df):
    return Counter(map(tuple, df.collect()))


def files(spark, path, where="true"):
    return {r[0] for r in read_stored(spark, path).where(where).select("_metadata.file_name").distinct().collect()}


@pytest.fixture()
def pay(spark, scratch):
    table = spark.createDataFrame(PAY, STAFF_PAY).repartitionByRange(4, "dept_id")
    return store_table(table, f"{scratch}/pay")


@pytest.fixture()
def status(spark, scratch):
    return store_table(spark.createDataFrame([(1, "Parks", 2026, 0), (2, "Roads", 2026, None), (3, "Water", 2026, 1)], FISCAL_STATUS), f"{scratch}/status")


def test_a_raise_rewrites_only_the_files_of_its_department(spark, pay):
    before, old, touched = files(spark, pay), read_stored(spark, pay), files(spark, pay, "dept_id = 2")
    full = rows(periodic_raise(old, "salary", "1.05", F.col("dept_id") == 2))
    maintenance.run_raise(spark, pay, dept=2)
    assert rows(read_stored(spark, pay)) == full != rows(old)
    after = files(spark, pay)
    assert before & after == before - touched != set()
    assert rows(old) == Counter(PAY)  # the version before stays readable
    maintenance.run_raise(spark, pay, dept=99)
    assert files(spark, pay) == after


def test_a_delete_leaves_other_files_and_a_refused_one_leaves_all(spark, pay):
    before, touched = files(spark, pay), files(spark, pay, "dept_id = 3")
    maintenance.run_pay_delete(spark, pay, (F.col("dept_id") == 3) & (F.col("salary") == 1))
    assert rows(read_stored(spark, pay)) == Counter(r for r in PAY if not (r[5] == 3 and r[4] == 1))
    assert before & files(spark, pay) == before - touched != set()
    store_table(read_stored(spark, pay).withColumn("salary", F.lit(100001)), pay)
    state = current(spark, pay)
    with pytest.raises(DeleteRefused):
        maintenance.run_pay_delete(spark, pay, F.col("dept_id") == 1)
    assert current(spark, pay) == state


def closed(row):
    raised = None if row[4] is None else (row[4] * 105 + 50) // 100
    return (*row[:4], raised if row[5] == 1 and raised else row[4], row[5])


def test_year_end_close_runs_once(spark, pay, status):
    early = maintenance.run_year_end_close(spark, pay, status, as_of="2026-12-31 23:59:58")
    assert early.count() == 0 and rows(read_stored(spark, pay)) == Counter(PAY)
    changed = maintenance.run_year_end_close(spark, pay, status)
    assert rows(changed) == Counter((*r[:5], closed(r)[4]) for r in PAY if closed(r) != r)
    assert rows(read_stored(spark, pay)) == Counter(map(closed, PAY))
    assert {r.fiscal_year_locked for r in read_stored(spark, status).collect()} == {1}
    assert maintenance.run_year_end_close(spark, pay, status).count() == 0
    assert rows(read_stored(spark, pay)) == Counter(map(closed, PAY))


def test_a_close_that_dies_after_any_write_leaves_both_tables(spark, pay, status, monkeypatch):
    """Each run dies one write later than the one before, until one gets through."""
    locked = lambda: [r.fiscal_year_locked for r in read_stored(spark, status).orderBy("status_id").collect()]
    for survived in range(20):
        left = [survived]

        def dying(write, left=left):
            def run(*args, **kwargs):
                if not left[0]:
                    raise OSError("the job dies here")
                left[0] -= 1
                return write(*args, **kwargs)

            return run

        with monkeypatch.context() as patch:
            for name in ("write_table", "_create"):
                patch.setattr(versions, name, dying(getattr(versions, name)))
            try:
                maintenance.run_year_end_close(spark, pay, status)
                break
            except OSError:
                pass
        assert rows(read_stored(spark, pay)) == Counter(PAY) and locked() == [0, None, 1]
    assert survived == 5  # two tables, their versions, and the marker
    assert rows(read_stored(spark, pay)) == Counter(map(closed, PAY)) and locked() == [1, 1, 1]


def test_the_log_turns_either_version_into_the_other(spark, pay, scratch):
    maintenance.run_raise(spark, pay, dept=1)
    maintenance.run_pay_delete(spark, pay)
    store_table(read_stored(spark, pay).union(read_stored(spark, pay).where("dept_id = 2")), pay)
    found = versions.versions(spark, pay)
    assert len(found) == 4
    for k, (old, new) in enumerate([(found[0], found[1]), (found[1], found[2]), (found[0], found[3]), (found[3], found[0]), (found[2], found[2])]):
        log = maintenance.log_changes(spark, old, new, f"{scratch}/log{k}")
        before, after = read_version(spark, old), read_version(spark, new)
        assert rows(maintenance.apply_log(before, log)) == rows(after)
        back = log.withColumns({"copies_before": F.col("copies_after"), "copies_after": F.col("copies_before")})
        assert rows(maintenance.apply_log(after, back)) == rows(before)
        a, b = rows(before), rows(after)
        assert rows(log) == Counter((*r, a[r], b[r]) for r in a | b if a[r] != b[r])


def test_the_log_reads_no_shared_file(spark, pay):
    maintenance.run_raise(spark, pay, dept=1)
    old, new = versions.changed_rows(spark, *versions.versions(spark, pay))
    assert rows(old) != Counter() and 3 not in {r.dept_id for r in old.union(new).collect()}


@pytest.mark.parametrize("as_of", ["2025-01-15 00:00:00", "2025-01-15 09:30:00", "2030-01-01 00:00:00", "2020-01-01 00:00:00"])
def test_a_purge_reads_one_day(spark, scratch, monkeypatch, as_of):
    start = dt.datetime(2024, 12, 10)
    sessions = [(k, k % 3, start + dt.timedelta(hours=k) if k % 10 else None) for k in range(300)]
    table = spark.createDataFrame(sessions, USER_SESSIONS)
    path = maintenance.store_sessions(table, f"{scratch}/sessions")
    before, read = files(spark, path), []
    monkeypatch.setattr(maintenance, "read_version", lambda spark, version: read.append(version.folders) or read_version(spark, version))
    maintenance.run_session_purge(spark, path, as_of)
    assert rows(read_stored(spark, path)) == rows(retention_purge(table, "last_activity", 30, as_of))
    days = [folder.rpartition("day=")[2] for folders in read for folder in folders]
    assert days == (["2024-12-16"] if as_of.startswith("2025") else [])
    assert len(files(spark, path) - before) <= 1
    maintenance.run_session_purge(spark, path, as_of)
    left = read_stored(spark, path)
    assert left.where(idle_since("last_activity", left, 30, as_of)).isEmpty()


def test_there_is_no_table_before_the_first_commit(spark, scratch):
    versions.replacement(spark.range(3).toDF("id"), f"{scratch}/new")
    with pytest.raises(FileNotFoundError):
        current(spark, f"{scratch}/new")
    assert read_stored(spark, store_table(spark.range(0).toDF("id"), f"{scratch}/new")).count() == 0
