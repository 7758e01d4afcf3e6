"""Write rules and maintenance jobs over the staff tables.

Rules that a database would run as triggers are applied to whole batches:
audit-logging inserted pay rows, deriving e-mail addresses for new profiles,
refusing salary changes to zero or below, and refusing deletes that touch
highly paid staff.  Scheduled jobs (a yearly raise, session retention, a
fiscal-year lock) take their clock time as an argument, so reruns are
reproducible.

Insert jobs append batches to a folder.  The others change stored tables (see
``tablekit.sources.versions``) at the paths they are given: all of a change
takes effect or nothing, and files without a changed row stay.  The
``(spark, root)`` queries store the table in a fresh workspace folder under
``spark.checkpoint.dir``, run the job on it and return what the job returns or
the table as it is then.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.mutate import (
    apply_requests,
    audit_rows,
    check_delete,
    delete_violations,
    delete_where,
    derive_email,
    flag_after_cutoff,
    idle_since,
    periodic_raise,
)
from tablekit.sources.schemas import PAY_AUDIT_LOG, STAFF_PAY, STAFF_PROFILES
from tablekit.sources.tables import ORIGIN, path_exists, read_table, read_table_with_origin, workspace, write_table
from tablekit.sources.versions import (
    Version,
    changed_rows,
    commit,
    current,
    read_stored,
    read_version,
    replacement,
    revision,
    store_table,
    versions,
    write_data,
)

NEW_PAY_ACTION = "New employee salary record created"
DEFAULT_AS_OF = "2025-01-15 00:00:00"
EMAIL_DOMAIN = "staff.example"
PROTECTED_SALARY = 100000
LOCK_CUTOFF = "2026-12-31 23:59:59"
LOCK_AS_OF = "2027-01-01 00:00:00"


def _protected() -> Column:
    return F.col("salary") > PROTECTED_SALARY


def default_delete_target() -> Column:
    """The default rows a pay delete targets: a NULL or zero salary."""
    return F.col("salary").isNull() | (F.col("salary") == 0)


# --------------------------------------------------------------------------
# Jobs
# --------------------------------------------------------------------------


def _stored_batches(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Batches already written under ``table_dir`` (with their ``batch_id``), or None."""
    if not path_exists(spark, table_dir):
        return None
    return spark.read.parquet(table_dir)


def _write_partition(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write one batch as ``<table_dir>/batch_id=<id>``, replacing that batch on a retry."""
    path = f"{table_dir}/batch_id={batch_id}"
    write_table(df, path)
    return path


def run_audit_inserts(
    spark: SparkSession,
    batch: DataFrame,
    base_log: DataFrame,
    pay_dir: str,
    log_dir: str,
    batch_id: int,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Append a pay batch and one audit row per batch row; safe to retry.

    ``batch`` must carry the ``_origin`` cell column.  Log ids continue from
    the largest id in ``base_log`` and in earlier batches under ``log_dir``
    (never the batch being retried), so a retry rewrites the same ids.  Each
    output is written to its ``batch_id`` partition with overwrite, so neither
    is ever written twice.  Returns the new log rows as stored.
    """
    earlier = base_log.select("log_id")
    stored = _stored_batches(spark, log_dir)
    if stored is not None:
        earlier = earlier.unionByName(stored.filter(F.col("batch_id") != batch_id).select("log_id"))
    start = earlier.select(F.coalesce(F.max("log_id"), F.lit(0)) + 1).scalar()
    log_rows = audit_rows(batch, "employee_id", ORIGIN, start, NEW_PAY_ACTION, as_of)
    # Materialise the log rows first: ids depend on the log as it was before this batch.
    log_path = _write_partition(log_rows, log_dir, batch_id)
    _write_partition(batch.select(*STAFF_PAY.fieldNames()), pay_dir, batch_id)
    return spark.read.schema(PAY_AUDIT_LOG).parquet(log_path)


def profiles_with_emails(batch: DataFrame, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """The profile batch with ``email_address`` derived from the names (any supplied value is replaced)."""
    return batch.withColumn("email_address", derive_email("first_name", "last_name", domain)).select(
        *STAFF_PROFILES.fieldNames()
    )


def run_profile_inserts(
    spark: SparkSession, batch: DataFrame, table_dir: str, batch_id: int, domain: str = EMAIL_DOMAIN
) -> DataFrame:
    """Append a profile batch with derived e-mails as ``<table_dir>/batch_id=<id>``.

    Earlier batches written without an ``email_address`` column read back with
    NULL there, because the table is always read with the declared schema.
    """
    path = _write_partition(profiles_with_emails(batch, domain), table_dir, batch_id)
    return spark.read.schema(STAFF_PROFILES).parquet(path)


def run_raise(spark: SparkSession, pay_path: str, dept: int = 1, factor: str = "1.05", periods: int = 1) -> None:
    """Raise one department's salaries in the stored pay table; each run raises again."""
    commit(spark, _raised(spark, current(spark, pay_path), dept, factor, periods))


def _raised(spark: SparkSession, pay: Version, dept: int, factor: str, periods: int = 1) -> Version:
    target = F.col("dept_id") == dept
    return revision(spark, pay, target & F.col("salary").isNotNull(), lambda rows: periodic_raise(rows, "salary", Decimal(factor), target, periods))


def run_pay_requests(spark: SparkSession, pay_path: str, requests: DataFrame) -> None:
    """Apply salary change requests to the stored pay table, refusing 0 or below."""
    updated = apply_requests(
        read_stored(spark, pay_path),
        requests,
        key="employee_id",
        column="salary",
        value="new_salary",
        order=["requested_at", "update_id"],
        accept=lambda v: v.isNull() | (v > 0),
    )
    store_table(updated, pay_path)


def run_pay_delete(spark: SparkSession, pay_path: str, target: Column | None = None) -> None:
    """Delete the targeted rows of the stored pay table; if one of them is protected, nothing changes and the job fails."""
    target = target if target is not None else default_delete_target()
    pay = current(spark, pay_path)
    check_delete(read_version(spark, pay), target, _protected())
    commit(spark, revision(spark, pay, target, lambda rows: delete_where(rows, target)))


def store_sessions(sessions: DataFrame, path: str) -> str:
    """Store sessions with a folder for each day of last activity, as ``run_session_purge`` needs them."""
    return store_table(sessions.withColumn("day", F.to_date("last_activity")).hint("rebalance", "day"), path, partition_by="day")


def run_session_purge(spark: SparkSession, path: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> None:
    """Delete the stored sessions that were idle for more than ``days`` at ``as_of``.

    Whole days go without being read.  Only the day on which the limit falls is rewritten.
    """
    sessions = current(spark, path)
    limit = dt.datetime.fromisoformat(as_of) - dt.timedelta(days=days)
    # Sessions without a last activity lie in a folder whose name is no date.
    day_of = lambda folder: folder.rpartition("day=")[2]
    dated = lambda folder: day_of(folder)[:1].isdigit()
    kept = [x for x in sessions.folders if not dated(x) or day_of(x) > f"{limit:%Y-%m-%d}"]
    edge = [x for x in sessions.folders if day_of(x) == f"{limit:%Y-%m-%d}"]
    if edge:
        rows = read_version(spark, Version(path, sessions.schema, tuple(edge), sessions.without))
        rows = delete_where(rows, idle_since("last_activity", rows, days, as_of))
        kept += write_data(rows.withColumn("day", F.to_date("last_activity")), path, partition_by="day")
    commit(spark, Version(path, sessions.schema, tuple(kept), sessions.without))


def run_fiscal_lock(spark: SparkSession, status_path: str, cutoff: str = LOCK_CUTOFF, as_of: str = LOCK_AS_OF) -> None:
    """Set the fiscal-year lock on every row of the stored status table once ``as_of`` reaches ``cutoff``."""
    store_table(flag_after_cutoff(read_stored(spark, status_path), "fiscal_year_locked", cutoff, as_of), status_path)


def run_year_end_close(
    spark: SparkSession,
    pay_path: str,
    status_path: str,
    as_of: str = LOCK_AS_OF,
    cutoff: str = LOCK_CUTOFF,
    dept: int = 1,
    factor: str = "1.05",
) -> DataFrame:
    """Give one department its yearly raise and lock the fiscal year, both or neither; returns the changed salaries.

    Runs once ``as_of`` reaches ``cutoff``, and only while a status row is not
    locked, so another run for a closed year changes nothing and returns no rows.
    """
    pay, status = current(spark, pay_path), read_stored(spark, status_path)
    unlocked = F.col("fiscal_year_locked").isNull() | (F.col("fiscal_year_locked") != 1)
    due = dt.datetime.fromisoformat(as_of) >= dt.datetime.fromisoformat(cutoff) and not status.where(unlocked).isEmpty()
    if due:
        locked = flag_after_cutoff(status, "fiscal_year_locked", cutoff, as_of)
        commit(spark, _raised(spark, pay, dept, factor), replacement(locked, status_path))
    # The version before the close stays readable, so the list needs no copy of its own.
    before = read_version(spark, pay).where((F.col("dept_id") == dept) & F.lit(due)).withColumn("old_salary", F.col("salary"))
    after = periodic_raise(before, "salary", Decimal(factor), F.lit(True))
    return after.where("salary != old_salary").select(
        "employee_id", "first_name", "last_name", "occupation", "old_salary", F.col("salary").alias("new_salary")
    )


# --------------------------------------------------------------------------
# Logs of what changed
# --------------------------------------------------------------------------


def change_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """Each distinct row that two versions of a table without a key hold a different number of times.

    Returns the row with ``copies_before`` and ``copies_after``.  Both versions
    are counted in one pass, combined before the shuffle, so rows that repeat
    very often meet as one row from each task.
    """
    counted = old.withColumns({"_old": F.lit(1), "_new": F.lit(0)}).unionByName(new.withColumns({"_old": F.lit(0), "_new": F.lit(1)}))
    counts = counted.groupBy(*old.columns).agg(F.sum("_old").alias("copies_before"), F.sum("_new").alias("copies_after"))
    return counts.where("copies_before != copies_after")


def apply_log(old: DataFrame, log: DataFrame) -> DataFrame:
    """The new version of a table from the old one and the log between them; with the two counts exchanged, the reverse."""
    same = [F.col(f"old.{name}").eqNullSafe(F.col(f"log.{name}")) for name in old.columns]
    unchanged = old.alias("old").join(log.alias("log"), same, "left_anti")
    copies = F.explode(F.sequence(F.lit(1), F.col("copies_after").cast("int")))
    return unchanged.unionByName(log.where("copies_after > 0").select(*old.columns, copies.alias("_copy")).drop("_copy"))


def log_changes(spark: SparkSession, old: Version, new: Version, log_path: str) -> DataFrame:
    """Write the change log between two stored versions at ``log_path`` and return it.

    Files that both versions share are not read.
    """
    write_table(change_log(*changed_rows(spark, old, new)), log_path)
    return spark.read.parquet(log_path)


# --------------------------------------------------------------------------
# Queries: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def _stored(spark: SparkSession, root: str, name: str) -> str:
    """A stored copy of a table in a new workspace folder, for a job to change."""
    return store_table(read_table(spark, root, name), f"{workspace(spark, 'maintenance')}/{name}")


def annual_raise(spark: SparkSession, root: str, dept: int = 1, factor: str = "1.05", periods: int = 1) -> DataFrame:
    """The stored pay table after one department's yearly raise."""
    pay = _stored(spark, root, "staff_pay")
    run_raise(spark, pay, dept, factor, periods)
    return read_stored(spark, pay)


def compound_raise(spark: SparkSession, root: str, dept: int = 1, factor: str = "1.05", periods: int = 5) -> DataFrame:
    """One department's pay after several yearly raises, rounded each year."""
    pay = read_table(spark, root, "staff_pay")
    return periodic_raise(pay, "salary", Decimal(factor), F.col("dept_id") == dept, periods)


def year_end_close(spark: SparkSession, root: str, as_of: str = LOCK_AS_OF) -> DataFrame:
    """The salaries that closing the fiscal year changes in the stored pay table."""
    return run_year_end_close(spark, _stored(spark, root, "staff_pay"), _stored(spark, root, "fiscal_status"), as_of)


def guarded_pay_update(spark: SparkSession, root: str) -> DataFrame:
    """The stored pay table after all salary change requests (0 or below is refused)."""
    pay = _stored(spark, root, "staff_pay")
    run_pay_requests(spark, pay, read_table(spark, root, "pay_updates"))
    return read_stored(spark, pay)


def guarded_pay_delete(spark: SparkSession, root: str, target: Column | None = None) -> DataFrame:
    """The stored pay table without the targeted rows, unless one of them is protected."""
    pay = _stored(spark, root, "staff_pay")
    run_pay_delete(spark, pay, target)
    return read_stored(spark, pay)


def pay_change_log(spark: SparkSession, root: str) -> DataFrame:
    """What the salary change requests and the default delete change in the stored pay table."""
    pay = _stored(spark, root, "staff_pay")
    run_pay_requests(spark, pay, read_table(spark, root, "pay_updates"))
    run_pay_delete(spark, pay)
    found = versions(spark, pay)
    return log_changes(spark, found[0], found[-1], f"{workspace(spark, 'pay_changes')}/log")


def pay_delete_violations(spark: SparkSession, root: str, target: Column | None = None) -> DataFrame:
    """The protected pay rows that would make a delete be refused."""
    pay = read_table(spark, root, "staff_pay")
    return delete_violations(pay, target if target is not None else F.col("dept_id") == 1, _protected())


def purge_idle_sessions(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """The stored sessions after those idle for more than ``days`` before ``as_of`` were deleted."""
    path = store_sessions(read_table(spark, root, "user_sessions"), f"{workspace(spark, 'session_purge')}/user_sessions")
    run_session_purge(spark, path, as_of, days)
    return read_stored(spark, path)


def session_activity_by_day(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Sessions per day of last activity and user, and how many of them a purge with these arguments would delete."""
    sessions = read_table(spark, root, "user_sessions")
    return sessions.groupBy(F.to_date("last_activity").alias("activity_date"), "user_id").agg(
        F.count("*").alias("sessions"), F.count_if(idle_since("last_activity", sessions, days, as_of)).alias("purged_sessions")
    )


def lock_fiscal_year(spark: SparkSession, root: str, cutoff: str = LOCK_CUTOFF, as_of: str = LOCK_AS_OF) -> DataFrame:
    """The stored status table after the fiscal-year lock."""
    status = _stored(spark, root, "fiscal_status")
    run_fiscal_lock(spark, status, cutoff, as_of)
    return read_stored(spark, status)


def audit_pay_inserts(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Insert ``staff_pay`` as one batch into a fresh pay table and log it against ``pay_audit_log``."""
    base = workspace(spark, "audit_inserts")
    batch = read_table_with_origin(spark, root, "staff_pay")
    return run_audit_inserts(
        spark, batch, read_table(spark, root, "pay_audit_log"), f"{base}/staff_pay", f"{base}/pay_audit_log", 0, as_of
    ).select("log_id", "employee_id", "action_taken", "log_date")


def derive_profile_emails(spark: SparkSession, root: str, domain: str = EMAIL_DOMAIN) -> DataFrame:
    """Insert the profile rows as one batch with derived e-mail addresses; return the stored batch."""
    batch = read_table(spark, root, "staff_profiles")
    return run_profile_inserts(spark, batch, f"{workspace(spark, 'profile_inserts')}/staff_profiles", 0, domain)


# --------------------------------------------------------------------------
# DuckDB SQL stating what each job returns, for the tests.
# --------------------------------------------------------------------------


def _raise_sql(expr: str, periods: int) -> str:
    for _ in range(periods):
        raised = f"CAST(round({expr} * 1.05) AS BIGINT)"
        expr = f"(CASE WHEN {raised} <= 0 THEN {expr} ELSE {raised} END)"
    return expr


def _raise_table_sql(periods: int) -> str:
    return (
        "SELECT employee_id, first_name, last_name, occupation, "
        f"CAST(CASE WHEN dept_id = 1 THEN {_raise_sql('salary', periods)} ELSE salary END AS INTEGER) AS salary, "
        "dept_id FROM staff_pay"
    )


ANNUAL_RAISE_SQL = _raise_table_sql(1)
COMPOUND_RAISE_SQL = _raise_table_sql(5)

GUARDED_PAY_UPDATE_SQL = """
WITH ranked AS (
  SELECT employee_id, new_salary,
         row_number() OVER (PARTITION BY employee_id ORDER BY requested_at DESC, update_id DESC) AS rn
  FROM pay_updates WHERE new_salary IS NULL OR new_salary > 0
), latest AS (SELECT employee_id, new_salary FROM ranked WHERE rn = 1)
SELECT s.employee_id, s.first_name, s.last_name, s.occupation,
       CASE WHEN l.employee_id IS NOT NULL THEN l.new_salary ELSE s.salary END AS salary, s.dept_id
FROM staff_pay s LEFT JOIN latest l ON s.employee_id = l.employee_id
"""

GUARDED_PAY_DELETE_SQL = "SELECT * FROM staff_pay WHERE NOT coalesce(salary IS NULL OR salary = 0, false)"

PAY_DELETE_VIOLATIONS_SQL = "SELECT * FROM staff_pay WHERE dept_id = 1 AND salary > 100000"

PURGE_IDLE_SESSIONS_SQL = """
SELECT * FROM user_sessions
WHERE last_activity IS NULL OR last_activity >= TIMESTAMP '2025-01-15 00:00:00' - INTERVAL 30 DAY
"""

SESSION_ACTIVITY_BY_DAY_SQL = """
SELECT CAST(last_activity AS DATE) AS activity_date, user_id, count(*) AS sessions,
       count(*) FILTER (WHERE last_activity < TIMESTAMP '2025-01-15 00:00:00' - INTERVAL 30 DAY) AS purged_sessions
FROM user_sessions GROUP BY ALL
"""

YEAR_END_CLOSE_SQL = """
WITH raised AS (SELECT *, CAST(round(salary * 1.05) AS INTEGER) AS new_salary FROM staff_pay WHERE dept_id = 1)
SELECT employee_id, first_name, last_name, occupation, salary AS old_salary, new_salary FROM raised
WHERE new_salary > 0 AND new_salary <> salary AND EXISTS (FROM fiscal_status WHERE fiscal_year_locked IS DISTINCT FROM 1)
"""

PAY_CHANGE_LOG_SQL = f"""
WITH after AS (SELECT * FROM ({GUARDED_PAY_UPDATE_SQL}) WHERE salary <> 0),
counted AS (SELECT *, 1 AS a, 0 AS b FROM staff_pay UNION ALL SELECT *, 0, 1 FROM after)
SELECT employee_id, first_name, last_name, occupation, salary, dept_id,
       CAST(sum(a) AS BIGINT) AS copies_before, CAST(sum(b) AS BIGINT) AS copies_after
FROM counted GROUP BY ALL HAVING sum(a) <> sum(b)
"""

LOCK_FISCAL_YEAR_SQL = """
SELECT status_id, unit_name, fiscal_year,
       CASE WHEN TIMESTAMP '2027-01-01 00:00:00' >= TIMESTAMP '2026-12-31 23:59:59' THEN 1 ELSE fiscal_year_locked END
         AS fiscal_year_locked
FROM fiscal_status
"""

DERIVE_PROFILE_EMAILS_SQL = """
SELECT * REPLACE (lower(first_name) || '.' || lower(last_name) || '@staff.example' AS email_address) FROM staff_profiles
"""
