"""Jobs that write: staged copies, reruns, retries and refusals."""

import os

from pyspark.sql import functions as F

from tablekit.plans import layoffs, maintenance, quality, records
from tablekit.sources.schemas import STAFF_PROFILES
from tablekit.sources.tables import read_table, read_table_with_origin, table_path
from tests.compare import diff


def test_yearly_ranking_job_rerun_replaces_outputs(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    raw = table_path(root, "layoff_reports")
    first_run, ranking = layoffs.run_yearly_ranking_job(spark, raw, scratch)
    n_clean, n_rank = spark.read.parquet(first_run.clean_path).count(), spark.read.parquet(ranking).count()
    layoffs.run_yearly_ranking_job(spark, raw, scratch)
    assert spark.read.parquet(first_run.clean_path).count() == n_clean
    assert spark.read.parquet(ranking).count() == n_rank
    assert diff(spark.read.parquet(ranking), layoffs.COMPANY_YEAR_RANK_SQL, root) is None


def test_clean_job_reports_failed_dates(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    run = layoffs.run_clean_job(spark, table_path(root, "layoff_reports"), scratch)
    from tests.compare import duckdb_rows

    _, [(expected,)] = duckdb_rows(
        f"WITH d AS ({layoffs.DEDUP_LAYOFFS_SQL}) SELECT count(*) FROM d "
        f"WHERE \"date\" IS NOT NULL AND NOT regexp_full_match(\"date\", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') "
        f"OR (regexp_full_match(\"date\", '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND try_strptime(\"date\", '%m/%d/%Y') IS NULL)",
        root,
    )
    assert run.failed_dates == expected > 0
    assert spark.read.parquet(run.staged_path).count() == read_table(spark, root, "layoff_reports").count()


def test_audit_inserts_retry_writes_once(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    batch = read_table_with_origin(spark, root, "staff_pay")
    base_log = read_table(spark, root, "pay_audit_log")
    pay_dir, log_dir = f"{scratch}/pay", f"{scratch}/log"
    first = maintenance.run_audit_inserts(spark, batch, base_log, pay_dir, log_dir, 0)
    ids = sorted(r.log_id for r in first.collect())
    again = maintenance.run_audit_inserts(spark, batch, base_log, pay_dir, log_dir, 0)
    assert sorted(r.log_id for r in again.collect()) == ids
    start = base_log.agg(F.max("log_id")).first()[0] + 1
    assert ids == list(range(start, start + batch.count()))
    assert spark.read.parquet(log_dir).count() == batch.count()
    assert spark.read.parquet(pay_dir).count() == batch.count()
    second = maintenance.run_audit_inserts(spark, batch.limit(5), base_log, pay_dir, log_dir, 1)
    assert sorted(r.log_id for r in second.collect()) == list(range(ids[-1] + 1, ids[-1] + 6))


def test_profile_inserts_leave_earlier_rows_without_email(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.01")
    batch = read_table(spark, root, "staff_profiles")
    table_dir = f"{scratch}/profiles"
    earlier = batch.limit(3).drop("email_address")
    earlier.write.parquet(f"{table_dir}/batch_id=0")
    maintenance.run_profile_inserts(spark, batch.limit(10), table_dir, 1)
    stored = spark.read.schema(STAFF_PROFILES).parquet(table_dir)
    assert stored.count() == 13
    old = spark.read.parquet(table_dir).filter(F.col("batch_id") == 0)
    assert old.count() == 3
    new = spark.read.parquet(f"{table_dir}/batch_id=1")
    assert new.filter(F.col("email_address").isNull()).count() == new.filter(
        F.col("first_name").isNull() | F.col("last_name").isNull()
    ).count()
    assert stored.filter(F.col("email_address").isNull()).count() >= 3


def test_intake_retry_inserts_no_line_twice(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    stored, lines = read_table(spark, root, "earlier_profiles"), read_table_with_origin(spark, root, "staff_intake")
    load = lambda batch: sorted(map(str, records.run_staff_intake(spark, stored, lines, scratch, batch).collect()))
    first = load(1)
    assert load(1) == first
    assert diff(spark.read.schema(STAFF_PROFILES).parquet(f"{scratch}/staff_profiles").drop("batch_id"), records.LOAD_STAFF_INTAKE_SQL, root) is None
    rejected = spark.read.parquet(f"{scratch}/rejected")
    assert rejected.where("reason IS NULL").count() == 0 < rejected.count()
    assert rejected.count() + len(first) == stored.count() + lines.count()
    # The next delivery gets ids of its own.
    load(2)
    ids = spark.read.parquet(f"{scratch}/staff_profiles").select("employee_id")
    assert ids.distinct().count() == ids.count() == 2 * len(first) - stored.count()


def test_profile_lists_the_stored_columns(spark, data_dir, scratch):
    root = os.path.join(data_dir, "sf0.001")
    for name in quality.PROFILED_TABLES:
        table = read_table(spark, root, name)
        if name == "departments":
            table = table.drop("department_name").withColumn("floor", F.lit(None).cast("int"))
        table.write.parquet(table_path(scratch, name))
    found = quality.profile_columns(spark, scratch).where("table_name = 'departments'").collect()
    assert {(r.column_name, r.data_type, r.row_count, r.null_count) for r in found} == {("department_id", "int", 40, 0), ("floor", "int", 40, 40)}
