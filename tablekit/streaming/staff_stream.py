"""Staff-side streams: salary change requests and the insert rules.

Salary requests
    Requests arrive late and may be redelivered.  Refused requests (a new
    salary of 0 or below) are dropped at ingest.  A refresh recomputes, for
    the employee buckets that received requests, the latest accepted request
    per employee (by request time, ties by id) over all staged requests of
    those buckets -- so a late request never overrides a later-timed one and a
    redelivered request counts once -- and rewrites just those buckets of the
    pay table, which is stored partitioned by employee bucket.

Insert rules
    New profile rows get their derived e-mail address in the stream itself
    and land in the profile table exactly once.  New pay rows are appended to
    the pay table in the same file-sink commit that records their batch time,
    so a batch's rows and its audit facts are written together or retried
    together.  A refresh then numbers the audit rows that arrived since the
    last refresh, continuing from the largest existing log id; its output
    partition is overwritten on a rerun, so ids are never issued twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablekit.operators.mutate import apply_requests
from tablekit.plans.maintenance import NEW_PAY_ACTION, profiles_with_emails
from tablekit.sources.schemas import PAY_AUDIT_LOG, PAY_UPDATES, STAFF_PAY, STAFF_PROFILES
from tablekit.sources.tables import (
    origin_column,
    read_table,
    stream_source,
    workspace,
    write_table,
)
from tablekit.operators.numbering import assign_ids
from tablekit.streaming.ingest import (
    BUCKET,
    INGESTED_AT,
    bucket_of,
    ingest,
    last_mark,
    overwrite_buckets,
    pending,
    read_optional,
    save_mark,
    stored_table,
    stream_buckets,
)

REQUEST_ORDER = ["requested_at", "update_id"]


def _accepted(v):
    return v.isNull() | (v > 0)


@dataclass
class StreamPaths:
    """Where a staff stream reads from (``source``) and keeps its tables (under ``base``)."""

    source: str
    base: str

    @property
    def staged(self) -> str:
        """Ingested rows, partitioned by bucket."""
        return f"{self.base}/staged"

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint of the ingest query."""
        return f"{self.base}/checkpoint"

    @property
    def state(self) -> str:
        """The refresh mark."""
        return f"{self.base}/state"

    @property
    def latest(self) -> str:
        """Latest accepted request per employee, partitioned by bucket."""
        return f"{self.base}/latest"

    @property
    def table(self) -> str:
        """The maintained table (pay or profiles)."""
        return f"{self.base}/table"

    @property
    def log(self) -> str:
        """Audit rows, one partition per refresh."""
        return f"{self.base}/log"


# --------------------------------------------------------------------------
# Salary change requests
# --------------------------------------------------------------------------


def ingest_pay_updates(spark: SparkSession, paths: StreamPaths, max_files_per_trigger: int | None = None) -> None:
    """Stage the accepted salary requests that arrived since the last run, exactly once."""
    ingest(
        spark,
        paths.source,
        PAY_UPDATES,
        paths.staged,
        paths.checkpoint,
        bucket_of(F.col("employee_id"), stream_buckets(spark, paths.base)),
        after=last_mark(spark, paths.state),
        transform=lambda s: s.filter(_accepted(F.col("new_salary"))),
        max_files_per_trigger=max_files_per_trigger,
    )


def refresh_pay_updates(spark: SparkSession, paths: StreamPaths, base_pay: DataFrame) -> DataFrame:
    """Bring the pay table up to date with the requests ingested since the last refresh.

    The pay table is stored partitioned by employee bucket.  The first
    refresh writes every bucket; later ones rewrite only the buckets whose
    employees received requests, from the base pay rows of those buckets and
    the latest accepted request per employee.  Returns the whole pay table.
    """
    staged = read_optional(spark, paths.staged)
    # A first write that died leaves a folder behind, but not this mark.
    first = read_optional(spark, f"{paths.state}/complete") is None
    buckets: list[int] = []
    latest_seen = None
    if staged is not None:
        buckets, latest_seen = pending(staged, last_mark(spark, paths.state))
    if buckets:
        touched = staged.filter(F.col(BUCKET).isin(buckets))
        latest = touched.groupBy("employee_id", BUCKET).agg(
            F.max(F.struct(*REQUEST_ORDER, "new_salary")).alias("_latest")
        ).select("employee_id", BUCKET, *[F.col(f"_latest.{c}").alias(c) for c in [*REQUEST_ORDER, "new_salary"]])
        overwrite_buckets(latest, paths.latest)
    if first or buckets:
        base = base_pay.withColumn(BUCKET, bucket_of(F.col("employee_id"), stream_buckets(spark, paths.base)))
        if not first:
            base = base.filter(F.col(BUCKET).isin(buckets))
        stored = read_optional(spark, paths.latest)
        if stored is None:
            updated = base
        else:
            requests = stored if first else stored.filter(F.col(BUCKET).isin(buckets))
            updated = apply_requests(
                base, requests.drop(BUCKET), "employee_id", "salary", "new_salary", REQUEST_ORDER, _accepted
            )
        overwrite_buckets(updated, paths.table)
        if first:
            spark.createDataFrame([(True,)], "complete boolean").write.mode("overwrite").parquet(f"{paths.state}/complete")
    if latest_seen is not None:
        save_mark(spark, paths.state, latest_seen)
    return stored_table(spark, paths.table, STAFF_PAY)


def stream_pay_updates(spark: SparkSession, root: str) -> DataFrame:
    """Run the request stream over ``<root>/pay_updates.parquet`` and return the pay table."""
    paths = StreamPaths(stream_source(root, "pay_updates"), workspace(spark, "pay_update_stream"))
    ingest_pay_updates(spark, paths)
    return refresh_pay_updates(spark, paths, read_table(spark, root, "staff_pay"))


# --------------------------------------------------------------------------
# Insert rules
# --------------------------------------------------------------------------


def ingest_profiles(spark: SparkSession, paths: StreamPaths, domain: str | None = None) -> None:
    """Append arriving profile rows with derived e-mails to the profile table, exactly once."""
    ingest(
        spark,
        paths.source,
        STAFF_PROFILES,
        paths.table,
        paths.checkpoint,
        None,
        transform=(lambda s: profiles_with_emails(s, domain)) if domain else profiles_with_emails,
    )


def ingest_pay_rows(spark: SparkSession, paths: StreamPaths) -> None:
    """Append arriving pay rows, stamped with their batch time, to the pay table, exactly once."""
    ingest(spark, paths.source, STAFF_PAY, paths.table, paths.checkpoint, bucket_of(F.col("employee_id"), stream_buckets(spark, paths.base)), after=last_mark(spark, paths.state))


def _next_range(spark: SparkSession, paths: StreamPaths, staged: DataFrame) -> tuple[dt.datetime | None, dt.datetime] | None:
    """The ingest times to log next: after the first, up to the second.

    A range is saved before any of its rows is logged, so a run that died is
    repeated with the same rows, whatever has arrived since.
    """
    mark = last_mark(spark, paths.state)
    saved = read_optional(spark, f"{paths.state}/ranges")
    begun = None if saved is None else saved.agg(F.max("until")).first()[0]
    if begun is not None and (mark is None or begun > mark):
        return mark, begun
    buckets, newest = pending(staged, mark)
    if not buckets:
        return None
    spark.createDataFrame([(newest,)], "until timestamp_ntz").write.mode("append").parquet(f"{paths.state}/ranges")
    return mark, newest


def refresh_audit_log(spark: SparkSession, paths: StreamPaths, base_log: DataFrame) -> DataFrame:
    """Number the audit rows of pay rows ingested since the last refresh; returns all rows logged so far."""
    staged = read_optional(spark, paths.table)
    while staged is not None and (span := _next_range(spark, paths, staged)) is not None:
        mark, latest_seen = span
        new = staged.filter(F.col(INGESTED_AT) <= F.lit(latest_seen))
        if mark is not None:
            new = new.filter(F.col(INGESTED_AT) > F.lit(mark))
        run_id = latest_seen.strftime("%Y%m%d%H%M%S%f")
        earlier = base_log.select("log_id")
        logged = read_optional(spark, paths.log)
        if logged is not None:
            earlier = earlier.unionByName(logged.filter(F.col("run_id") != run_id).select("log_id"))
        start = earlier.select(F.coalesce(F.max("log_id"), F.lit(0)) + 1).scalar()
        cells = new.select("employee_id", INGESTED_AT, origin_column())
        rows = assign_ids(cells, "_origin", "log_id", start).select(
            "log_id",
            "employee_id",
            F.lit(NEW_PAY_ACTION).alias("action_taken"),
            F.col(INGESTED_AT).alias("log_date"),
        )
        write_table(rows, f"{paths.log}/run_id={run_id}")
        save_mark(spark, paths.state, latest_seen)
    return stored_table(spark, paths.log, PAY_AUDIT_LOG)


def stream_insert_rules(spark: SparkSession, root: str) -> DataFrame:
    """Run both insert streams; return every audit row written."""
    base = workspace(spark, "insert_rules")
    profiles = StreamPaths(stream_source(root, "staff_profiles"), f"{base}/profiles")
    pay = StreamPaths(stream_source(root, "staff_pay"), f"{base}/pay")
    ingest_profiles(spark, profiles)
    ingest_pay_rows(spark, pay)
    return refresh_audit_log(spark, pay, read_table(spark, root, "pay_audit_log"))
