"""Skew-safe numbering of rows: within groups, in a global order, and fresh ids.

``row_number()`` over a window puts every row of a partition key in one task,
and a window without ``partitionBy`` puts the whole table in one task.  These
helpers instead split work into *cells* -- a group (or a value) crossed with
the row-origin column from ``tablekit.sources.read_table_with_origin`` -- so
that no task sees more than one origin block of any key:

1. count rows per cell (hash aggregation, combined map-side);
2. turn the counts into starting offsets with prefix sums over the small cell
   table (range-bucketed, see ``ordered_offsets``);
3. join the offsets back and number rows locally inside each cell; the local
   window reuses the join's partitioning, so it adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import checkpointed

# Least number of range buckets used for distributed prefix sums; a larger
# cluster uses one bucket per core.  The per-bucket totals table has one row
# per bucket, which bounds what is broadcast.
PREFIX_BUCKETS = 64


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key."""
    if not keys:
        raise ValueError("null_safe_join needs at least one key")
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


def ordered_offsets(frame: DataFrame, order: Sequence[Column], weight: str, name: str) -> DataFrame:
    """Add ``name`` = total ``weight`` of all rows strictly before each row in ``order``.

    A distributed prefix sum: rows are range-partitioned into buckets (Spark
    samples the bounds), summed per bucket and within bucket, and the bucket
    totals -- one row per bucket -- are broadcast as offsets.  The bucket
    count is ``max(PREFIX_BUCKETS, defaultParallelism)``.  ``order`` must be
    a total order over the rows of ``frame``.  ``frame`` is a small table of
    cells or values, never raw rows.
    """
    buckets = max(PREFIX_BUCKETS, frame.sparkSession.sparkContext.defaultParallelism)
    # The bucketed rows are read twice (per-bucket totals, then the offsets
    # join).  Checkpointing them fixes each row's bucket once, in shared
    # storage, so both reads -- and any recomputation after a lost executor --
    # agree even if sampling the range bounds again would pick other bounds.
    bucketed = checkpointed(
        frame.repartitionByRange(buckets, *order).withColumn("_bucket", F.spark_partition_id())
    )
    within = Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    bucketed = bucketed.withColumn("_before", F.coalesce(F.sum(weight).over(within), F.lit(0)))
    totals = bucketed.groupBy("_bucket").agg(F.sum(weight).alias("_bucket_weight"))
    # At most PREFIX_BUCKETS rows: a single ordered window here is bounded.
    offsets = totals.select(
        "_bucket",
        F.coalesce(
            F.sum("_bucket_weight").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_bucket_offset"),
    )
    out = bucketed.join(F.broadcast(offsets), "_bucket")
    return out.withColumn(name, (F.col("_bucket_offset") + F.col("_before")).cast("bigint")).drop(
        "_bucket", "_before", "_bucket_offset"
    )


def value_name(columns: Sequence[str], name: str) -> dict[str, Column]:
    """Two 64-bit hashes that together name the values of ``columns``.

    Hashes pass over NULLs, so it is also hashed whether each value is one.
    """
    parts = [part for c in columns for part in (F.col(c).isNull(), F.col(c))]
    return {f"{name}{seed}": F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)}


def number_within_groups(
    df: DataFrame,
    keys: Sequence[str],
    origin: str,
    name: str,
    order_within: Sequence[str | Column] | None = None,
) -> DataFrame:
    """Number the rows of each group of ``keys`` 1..n (which row gets which number is open).

    ``keys`` are column names (NULL is a key value).  ``origin`` is a
    deterministic cell column that splits hot groups.  A group travels as a
    128-bit name made of its values, not as the values, and each row is
    shuffled once: the local numbering window reuses the partitioning of the
    join with the cells.  The result keeps all columns of ``df``.
    """
    named = df.withColumns(value_name(keys, "_group"))
    group = list(value_name(keys, "_group"))
    cells = named.groupBy(*group, origin).agg(F.count(F.lit(1)).alias("_cell_rows"))
    before = Window.partitionBy(*group).orderBy(origin).rowsBetween(Window.unboundedPreceding, -1)
    # Most groups lie in one cell, which starts at 0; only later cells are joined.
    cells = cells.select(*group, origin, F.sum("_cell_rows").over(before).alias("_cell_start")).where("_cell_start > 0")
    joined = named.join(cells, [*group, origin], "left")
    local_order = list(order_within) if order_within else [c for c in df.columns if c != origin]
    local = Window.partitionBy(*group, origin).orderBy(*local_order)
    number = F.coalesce("_cell_start", F.lit(0)) + F.row_number().over(local)
    return joined.select(*df.columns, number.cast("int").alias(name))


def assign_ids(df: DataFrame, origin: str, name: str, start: Column | int = 1) -> DataFrame:
    """Give every row a distinct consecutive id ``start, start + 1, ...`` (assignment order open)."""
    cells = df.groupBy(origin).agg(F.count(F.lit(1)).alias("_cell_rows"))
    cells = ordered_offsets(cells, [F.col(origin)], "_cell_rows", "_cell_start").drop("_cell_rows")
    joined = df.join(cells, origin)
    local = Window.partitionBy(origin).orderBy(*[c for c in df.columns if c != origin])
    base = start if isinstance(start, Column) else F.lit(start)
    return joined.withColumn(
        name, (base.cast("bigint") + F.col("_cell_start") + F.row_number().over(local) - F.lit(1)).cast("bigint")
    ).drop("_cell_start")


def assign_keys(
    df: DataFrame,
    order_by: Sequence[str],
    origin: str,
    name: str,
    start: Column | int = 1,
) -> DataFrame:
    """Consecutive keys ``start, start + 1, ...`` following ``order_by`` (ascending, NULLs first).

    Rows equal in every ``order_by`` column get consecutive keys in an open
    order.  Built on the same cells and range-bucketed prefix sums as
    ``global_ranks``, so no task sees more than a bucket of the order.
    """
    from tablekit.operators.ranking import global_ranks

    keyed = df.withColumn("_order_key", F.struct(*order_by))
    numbered = global_ranks(keyed, "_order_key", origin, descending=False, row_number="_pos", rank=None, dense_rank=None)
    base = start if isinstance(start, Column) else F.lit(start)
    return numbered.withColumn(name, (base.cast("bigint") + F.col("_pos") - F.lit(1)).cast("bigint")).drop(
        "_pos", "_order_key"
    )
