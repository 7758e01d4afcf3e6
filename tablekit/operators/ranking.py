"""Ranks without single-task windows.

* ``dense_rank_within`` ranks distinct values, not rows: the distinct
  ``(partition, value)`` table is small even when a partition (a department,
  a year) holds a third of all rows, and the ranks are joined back.
* ``global_ranks`` gives ``row_number``, ``rank`` and ``dense_rank`` over the
  whole table in one order, with range-bucketed prefix sums instead of a
  window without ``partitionBy``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablekit.operators.numbering import null_safe_join, ordered_offsets


def _value_order(value: str, descending: bool):
    c = F.col(value)
    return c.desc_nulls_last() if descending else c.asc_nulls_first()


def dense_rank_within(
    df: DataFrame,
    partition_by: Sequence[str],
    value: str,
    name: str,
    descending: bool = True,
) -> DataFrame:
    """Dense rank of ``value`` within each ``partition_by`` group (1, 2, 2, 3).

    NULL values share the rank after all others when descending.  NULL
    partition keys form their own partition.
    """
    distinct = df.select(*partition_by, value).distinct()
    window = Window.partitionBy(*partition_by).orderBy(_value_order(value, descending))
    ranked = distinct.withColumn(name, F.dense_rank().over(window).cast("int"))
    return null_safe_join(df, ranked, [*partition_by, value])


def global_ranks(
    df: DataFrame,
    value: str,
    origin: str,
    descending: bool = True,
    row_number: str | None = "row_num",
    rank: str | None = "rank_num",
    dense_rank: str | None = "dense_rank_num",
) -> DataFrame:
    """``row_number`` / ``rank`` / ``dense_rank`` of every row ordered by ``value``.

    Descending puts NULLs last, ascending puts them first; all NULLs share one
    rank.  ``origin`` is the deterministic cell column that splits runs of
    equal values (see ``tablekit.operators.numbering``).
    """
    order_value = _value_order(value, descending)
    # One row per (value, origin) cell, with row counts.
    cells = df.groupBy(value, origin).agg(F.count(F.lit(1)).alias("_cell_rows"))
    cells = ordered_offsets(cells, [order_value, F.col(origin).asc()], "_cell_rows", "_cell_start")
    if rank or dense_rank:
        per_value = cells.groupBy(value).agg(F.min("_cell_start").alias("_rows_before"))
        if dense_rank:
            per_value = ordered_offsets(
                per_value.withColumn("_one", F.lit(1)), [order_value], "_one", "_values_before"
            ).drop("_one")
        cells = null_safe_join(cells, per_value, [value])
    # One struct key (NULL-safe equality) so the join's partitioning serves the local window too.
    cells = cells.withColumn("_value_key", F.struct(value)).drop(value)
    joined = df.withColumn("_value_key", F.struct(value)).join(cells, ["_value_key", origin])
    out = joined
    if row_number:
        local = Window.partitionBy("_value_key", origin).orderBy(*[c for c in df.columns if c != origin])
        out = out.withColumn(row_number, (F.col("_cell_start") + F.row_number().over(local)).cast("bigint"))
    if rank:
        out = out.withColumn(rank, (F.col("_rows_before") + 1).cast("int"))
    if dense_rank:
        out = out.withColumn(dense_rank, (F.col("_values_before") + 1).cast("int"))
    return out.drop("_cell_rows", "_cell_start", "_rows_before", "_values_before", "_value_key")
