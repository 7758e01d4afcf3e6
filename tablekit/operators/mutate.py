"""Set-based table changes: updates, deletes and the rules that guard them.

Parquet tables cannot be updated in place, so every change returns the
table's new contents as a DataFrame; jobs write it to a new location.  A NULL
predicate is never true: it neither deletes nor guards a row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.numeric import scale_round
from tablekit.operators.numbering import assign_ids


class DeleteRefused(RuntimeError):
    """Raised when a guarded delete targets a protected row; nothing is written."""


def update_where(df: DataFrame, assignments: Mapping[str, Column], where: Column | None = None) -> DataFrame:
    """Assign new values to columns on rows where ``where`` is true (all rows if None)."""
    if where is None:
        return df.withColumns(dict(assignments))
    # A NULL condition falls through to ``otherwise``: the row keeps its value.
    return df.withColumns({c: F.when(where, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, where: Column) -> DataFrame:
    """Remove rows where ``where`` is true; rows where it is NULL stay.

    Written as ``NOT where OR where IS NULL`` rather than with ``coalesce`` so
    simple comparisons still reach the Parquet reader as pushed filters.
    """
    return df.filter(~where | where.isNull())


def guarded_value(old: Column, new: Column, keep_old_if: Callable[[Column], Column]) -> Column:
    """``new`` unless ``keep_old_if(new)`` is true, in which case ``old`` is kept."""
    return F.when(keep_old_if(new), old).otherwise(new)


def delete_violations(df: DataFrame, where: Column, protected: Column) -> DataFrame:
    """Rows a delete would target that are protected; empty means the delete may run."""
    return df.filter(where & protected)


def check_delete(df: DataFrame, where: Column, protected: Column) -> None:
    """Refuse a delete that targets a protected row, by one small job that stops at the first."""
    if not delete_violations(df, where, protected).isEmpty():
        raise DeleteRefused("delete refused: a targeted row is protected")


def guarded_delete(df: DataFrame, where: Column, protected: Column) -> DataFrame:
    """Delete targeted rows, refusing the whole delete if any targeted row is protected.

    The check runs before anything is returned, so a refused delete can never be written.
    """
    check_delete(df, where, protected)
    return delete_where(df, where)


def periodic_raise(
    df: DataFrame,
    column: str,
    factor: Decimal | str,
    where: Column,
    periods: int = 1,
) -> DataFrame:
    """Multiply ``column`` by ``factor`` once per period on rows where ``where`` holds.

    Each period computes the product exactly, rounds half away from zero to a
    whole number, and keeps the previous value if the result is 0 or below;
    NULL stays NULL.  Not idempotent: running it again raises again.
    """
    target_type = df.schema[column].dataType
    # A fold over the periods: the expression stays as large as one period.
    value = F.aggregate(
        F.sequence(F.lit(1), F.lit(periods)) if periods > 0 else F.array().cast("array<int>"),
        F.col(column).cast("bigint"),
        lambda value, _: guarded_value(value, scale_round(value, factor), lambda new: new <= 0),
    )
    return update_where(df, {column: value.cast(target_type)}, where)


def idle_since(ts: str, df: DataFrame, days: int, as_of: str) -> Column:
    """Whether ``ts`` of ``df`` is earlier than ``as_of`` minus ``days``."""
    return F.col(ts) < F.lit(as_of).cast(df.schema[ts].dataType) - F.make_dt_interval(days=F.lit(days))


def retention_purge(df: DataFrame, ts: str, days: int, as_of: str) -> DataFrame:
    """Delete rows whose ``ts`` is earlier than ``as_of`` minus ``days``; NULL times stay."""
    return delete_where(df, idle_since(ts, df, days, as_of))


def flag_after_cutoff(df: DataFrame, column: str, cutoff: str, as_of: str, value: int = 1) -> DataFrame:
    """Set ``column`` to ``value`` on every row once ``as_of`` is at or after ``cutoff``."""
    reached = F.lit(as_of).cast("timestamp_ntz") >= F.lit(cutoff).cast("timestamp_ntz")
    return update_where(df, {column: F.lit(value).cast(df.schema[column].dataType)}, reached)


def latest_accepted(
    requests: DataFrame,
    key: str,
    value: str,
    order: Sequence[str],
    accept: Callable[[Column], Column],
) -> DataFrame:
    """Per ``key``: the ``value`` of the last accepted request in ``order`` (``_applied`` flag).

    Redelivered copies of a request do not change a maximum, so they count once
    without a separate deduplication pass.  ``max(struct(...))`` is combined
    map-side, so a key with very many requests is reduced before the shuffle.
    """
    accepted = requests.filter(accept(F.col(value)))
    latest = accepted.groupBy(key).agg(F.max(F.struct(*order, value)).alias("_latest"))
    return latest.select(key, F.col(f"_latest.{value}").alias("_new"), F.lit(True).alias("_applied"))


def apply_requests(
    table: DataFrame,
    requests: DataFrame,
    key: str,
    column: str,
    value: str,
    order: Sequence[str],
    accept: Callable[[Column], Column],
) -> DataFrame:
    """Set ``column`` on every row of ``table`` whose ``key`` has an accepted request."""
    latest = latest_accepted(requests, key, value, order, accept)
    joined = table.join(latest, key, "left")
    target_type = table.schema[column].dataType
    updated = joined.withColumn(
        column, F.when(F.col("_applied"), F.col("_new").cast(target_type)).otherwise(F.col(column))
    )
    return updated.select(*table.columns)


def audit_rows(
    batch: DataFrame,
    key: str,
    origin: str,
    start_id: Column | int,
    action: str,
    as_of: str | Column,
) -> DataFrame:
    """One log row per batch row: consecutive ids from ``start_id``, the key, a fixed action, a time."""
    numbered = assign_ids(batch.select(key, origin), origin, "log_id", start_id)
    when = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return numbered.select(
        "log_id",
        F.col(key).alias("employee_id"),
        F.lit(action).alias("action_taken"),
        when.cast("timestamp_ntz").alias("log_date"),
    )


def derive_email(first: str, last: str, domain: str) -> Column:
    """``lower(first).lower(last)@domain``; NULL when either name is NULL; no trimming."""
    return F.concat(F.lower(F.col(first)), F.lit("."), F.lower(F.col(last)), F.lit(f"@{domain}"))
