"""Stream jobs equal their batch counterparts, in any batch split and across restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tablekit.plans import layoffs, maintenance
from tablekit.sources.tables import read_table
from tablekit.streaming import industry_stream, layoff_stream, staff_stream
from tests.compare import diff


def split_into(source_file: str, folder: str, parts: int, only: range | None = None) -> None:
    """Copy a table into ``folder`` as ``parts`` files, as if it had arrived in pieces."""
    table = pq.read_table(source_file)
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for k in only or range(parts):
        pq.write_table(table.slice(k * size, size), os.path.join(folder, f"part-{k:03d}.parquet"))


@pytest.fixture()
def root(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_clean_stream_in_pieces_with_restart(spark, root, scratch):
    src = f"{scratch}/incoming"
    paths = layoff_stream.LayoffStreamPaths(src, f"{scratch}/stream")
    split_into(f"{root}/layoff_reports.parquet", src, 4, range(0, 2))
    layoff_stream.ingest_layoffs(spark, paths, max_files_per_trigger=1)
    layoff_stream.refresh_layoffs(spark, paths)
    first = layoff_stream.stored_clean(spark, paths).count()
    # A restart with the same checkpoint picks up only the files that arrived since.
    split_into(f"{root}/layoff_reports.parquet", src, 4, range(2, 4))
    layoff_stream.ingest_layoffs(spark, paths, max_files_per_trigger=1)
    touched = layoff_stream.refresh_layoffs(spark, paths)
    assert touched
    assert diff(layoff_stream.stored_clean(spark, paths), layoffs.CLEAN_LAYOFFS_SQL, root) is None
    assert diff(layoff_stream.stored_monthly(spark, paths), layoffs.MONTHLY_TOTALS_SQL, root) is None
    assert first > 0
    # Running again with nothing new changes nothing and reads no rows twice.
    layoff_stream.ingest_layoffs(spark, paths)
    assert layoff_stream.refresh_layoffs(spark, paths) == []
    assert spark.read.parquet(paths.staged).count() == read_table(spark, root, "layoff_reports").count()


def test_pay_update_stream_matches_batch(spark, root, scratch):
    src = f"{scratch}/requests"
    paths = staff_stream.StreamPaths(src, f"{scratch}/stream")
    base = read_table(spark, root, "staff_pay")
    split_into(f"{root}/pay_updates.parquet", src, 3, range(0, 1))
    staff_stream.ingest_pay_updates(spark, paths)
    staff_stream.refresh_pay_updates(spark, paths, base)
    split_into(f"{root}/pay_updates.parquet", src, 3, range(1, 3))
    staff_stream.ingest_pay_updates(spark, paths, max_files_per_trigger=1)
    result = staff_stream.refresh_pay_updates(spark, paths, base)
    assert diff(result, maintenance.GUARDED_PAY_UPDATE_SQL, root) is None


def test_insert_rule_streams(spark, root, scratch):
    profiles = staff_stream.StreamPaths(f"{scratch}/profiles_in", f"{scratch}/profiles")
    pay = staff_stream.StreamPaths(f"{scratch}/pay_in", f"{scratch}/pay")
    base_log = read_table(spark, root, "pay_audit_log")
    split_into(f"{root}/staff_profiles.parquet", profiles.source, 2)
    staff_stream.ingest_profiles(spark, profiles)
    split_into(f"{root}/staff_pay.parquet", pay.source, 3, range(0, 2))
    staff_stream.ingest_pay_rows(spark, pay)
    staff_stream.refresh_audit_log(spark, pay, base_log)
    split_into(f"{root}/staff_pay.parquet", pay.source, 3, range(2, 3))
    staff_stream.ingest_pay_rows(spark, pay)
    log = staff_stream.refresh_audit_log(spark, pay, base_log)
    n = read_table(spark, root, "staff_pay").count()
    start = base_log.agg(F.max("log_id")).first()[0] + 1
    assert sorted(r.log_id for r in log.collect()) == list(range(start, start + n))
    assert log.filter(F.col("log_date").isNull()).count() == 0
    stored_profiles = spark.read.parquet(profiles.table)
    assert diff(stored_profiles, maintenance.DERIVE_PROFILE_EMAILS_SQL, root) is None


def test_streams_on_odd_rows(spark, data_dir):
    odd = os.path.join(data_dir, "odd")
    assert diff(layoff_stream.stream_clean_layoffs(spark, odd), layoffs.CLEAN_LAYOFFS_SQL, odd) is None
    assert diff(staff_stream.stream_pay_updates(spark, odd), maintenance.GUARDED_PAY_UPDATE_SQL, odd) is None


def test_bucket_count_stays_with_the_stream(spark, root, scratch):
    paths = layoff_stream.LayoffStreamPaths(f"{scratch}/incoming", f"{scratch}/stream")
    split_into(f"{root}/layoff_reports.parquet", f"{scratch}/incoming", 1)
    layoff_stream.ingest_layoffs(spark, paths, buckets=8)
    with pytest.raises(ValueError):
        layoff_stream.ingest_layoffs(spark, paths, buckets=16)
    layoff_stream.run_layoff_stream(spark, paths)
    assert spark.read.parquet(paths.clean).agg(F.max("bucket")).first()[0] < 8


def test_empty_feeds_give_no_rows(spark, root, scratch):
    layoff_paths = layoff_stream.LayoffStreamPaths(f"{scratch}/a-in", f"{scratch}/a")
    pay_paths = staff_stream.StreamPaths(f"{scratch}/b-in", f"{scratch}/b")
    for folder in ("a-in", "b-in"):
        os.makedirs(f"{scratch}/{folder}")
    layoff_stream.run_layoff_stream(spark, layoff_paths)
    assert layoff_stream.stored_clean(spark, layoff_paths).count() == 0
    assert layoff_stream.stored_monthly(spark, layoff_paths).count() == 0
    staff_stream.ingest_pay_rows(spark, pay_paths)
    assert staff_stream.refresh_audit_log(spark, pay_paths, read_table(spark, root, "pay_audit_log")).count() == 0


def test_audit_log_after_a_crash_and_new_rows(spark, root, scratch, monkeypatch):
    """A run dies between writing the log and saving its mark; more rows arrive before the restart."""
    paths = staff_stream.StreamPaths(f"{scratch}/in", f"{scratch}/stream")
    log = read_table(spark, root, "pay_audit_log")
    split_into(f"{root}/staff_pay.parquet", paths.source, 3, range(0, 1))
    staff_stream.ingest_pay_rows(spark, paths)
    with monkeypatch.context() as broken:
        broken.setattr(staff_stream, "save_mark", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            staff_stream.refresh_audit_log(spark, paths, log)
    split_into(f"{root}/staff_pay.parquet", paths.source, 3, range(1, 3))
    staff_stream.ingest_pay_rows(spark, paths)
    rows = staff_stream.refresh_audit_log(spark, paths, log)
    count = read_table(spark, root, "staff_pay").count()
    assert rows.count() == count == rows.select("log_id").distinct().count()


def test_pay_table_after_a_first_write_that_died(spark, root, scratch, monkeypatch):
    paths = staff_stream.StreamPaths(f"{scratch}/in", f"{scratch}/stream")
    pay = read_table(spark, root, "staff_pay")
    split_into(f"{root}/pay_updates.parquet", paths.source, 1)
    staff_stream.ingest_pay_updates(spark, paths)
    os.makedirs(f"{paths.table}/_temporary")
    assert staff_stream.refresh_pay_updates(spark, paths, pay).count() == pay.count()


def test_rows_stamped_after_the_mark_when_the_clock_steps_back(spark, root, scratch):
    import datetime as dt

    from tablekit.streaming.ingest import save_mark

    paths = staff_stream.StreamPaths(f"{scratch}/in", f"{scratch}/stream")
    save_mark(spark, paths.state, dt.datetime(2100, 1, 1))
    split_into(f"{root}/staff_pay.parquet", paths.source, 1)
    staff_stream.ingest_pay_rows(spark, paths)
    rows = staff_stream.refresh_audit_log(spark, paths, read_table(spark, root, "pay_audit_log"))
    assert rows.count() == read_table(spark, root, "staff_pay").count()


def test_industry_totals_after_late_reports_and_a_crash(spark, root, scratch, monkeypatch):
    paths = layoff_stream.LayoffStreamPaths(f"{scratch}/in", f"{scratch}/stream")
    reports = f"{root}/layoff_reports.parquet"
    split_into(reports, paths.source, 3, range(1, 3))
    layoff_stream.run_layoff_stream(spark, paths)
    with monkeypatch.context() as broken:
        broken.setattr(industry_stream, "save_mark", lambda *_: (_ for _ in ()).throw(RuntimeError("lost")))
        with pytest.raises(RuntimeError):
            industry_stream.refresh_industry_sums(spark, paths)
    split_into(reports, paths.source, 3, range(0, 1))
    layoff_stream.run_layoff_stream(spark, paths)
    assert industry_stream.refresh_industry_sums(spark, paths)
    assert industry_stream.refresh_industry_sums(spark, paths) == []
    assert diff(industry_stream.stored_industry_totals(spark, paths), industry_stream.STREAM_INDUSTRY_TOTALS_SQL, root) is None


def test_industry_totals_of_odd_rows_and_none(spark, data_dir, scratch):
    odd = os.path.join(data_dir, "odd")
    assert diff(industry_stream.stream_industry_totals(spark, odd), industry_stream.STREAM_INDUSTRY_TOTALS_SQL, odd) is None
    os.makedirs(f"{scratch}/in")
    paths = layoff_stream.LayoffStreamPaths(f"{scratch}/in", f"{scratch}/stream")
    layoff_stream.run_layoff_stream(spark, paths)
    assert industry_stream.refresh_industry_sums(spark, paths) == []
    assert industry_stream.stored_industry_totals(spark, paths).count() == 0


def test_total_to_date_with_unknown_counts(spark):
    from datetime import date

    days = [("Aero", date(2020, 1, 5), None), ("aero", date(2020, 3, 1), 4), ("Aero", date(2021, 3, 2), 5), (None, date(2021, 3, 2), 1)]
    sums = [(name, level, str(day)[:size], n) for name, day, n in days for level, size in (("year", 4), ("month", 7), ("day", 10))]
    rows = industry_stream.totals_to_date(spark.createDataFrame(sums, industry_stream.PERIOD_SCHEMA)).collect()
    found = {(r.industry, r.period): r.total_to_date for r in rows}
    aero = {"2020": 4, "2021": 9, "2020-01": None, "2020-03": 4, "2021-03": 9, "2020-01-05": None, "2020-03-01": 4, "2021-03-02": 9}
    assert found == {("Aero", k): n for k, n in aero.items()} | {(None, k): 1 for k in ("2021", "2021-03", "2021-03-02")}
