"""Data-quality checks: declared-rule violations and column profiles.

Each table is scanned once: all NULL and length checks are conditional counts
in one aggregation; key uniqueness is one extra grouping on the key whose
total comes back as a scalar subquery.  Results are exploded into one row per
rule or column.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_key_rows(df: DataFrame, key: str) -> DataFrame:
    """One value: the number of rows whose non-NULL ``key`` occurs on more than one row."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") > 1).select(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint"))


def constraint_violations(
    df: DataFrame,
    table_name: str,
    not_null: Sequence[str] = (),
    unique_key: str | None = None,
    max_lengths: Mapping[str, int] | None = None,
) -> DataFrame:
    """Rows ``(table_name, column_name, rule, violations)``, one per rule, zeros included."""
    rules: list[tuple[str, str]] = []
    aggs = []
    for c in not_null:
        rules.append((c, "not_null"))
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"v{len(aggs)}"))
    for c, n in (max_lengths or {}).items():
        rules.append((c, "max_length"))
        aggs.append(F.count_if(F.length(F.col(c)) > n).alias(f"v{len(aggs)}"))
    counted = df.agg(*aggs) if aggs else df.limit(1).select()
    items = [
        F.struct(F.lit(c).alias("column_name"), F.lit(r).alias("rule"), F.col(f"v{i}").cast("bigint").alias("violations"))
        for i, (c, r) in enumerate(rules)
    ]
    if unique_key is not None:
        dup = duplicate_key_rows(df, unique_key).scalar()
        items.append(
            F.struct(F.lit(unique_key).alias("column_name"), F.lit("unique").alias("rule"), dup.alias("violations"))
        )
    exploded = counted.select(F.explode(F.array(*items)).alias("_r"))
    return exploded.select(F.lit(table_name).alias("table_name"), "_r.column_name", "_r.rule", "_r.violations")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, column_name, data_type, row_count, null_count)`` for every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [
        F.count_if(F.col(c).isNull()).alias(f"n{i}") for i, c in enumerate(df.columns)
    ]
    counted = df.agg(*aggs)
    items = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").cast("bigint").alias("null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ]
    exploded = counted.select("_rows", F.explode(F.array(*items)).alias("_c"))
    return exploded.select(
        F.lit(table_name).alias("table_name"),
        "_c.column_name",
        "_c.data_type",
        F.col("_rows").cast("bigint").alias("row_count"),
        "_c.null_count",
    )
