"""Grouping on case- and accent-insensitive text keys.

A folded group is shown by its code-point-smallest spelling.  Taking ``min``
of a string forces Spark into sort-based aggregation, so we aggregate in two
stages:

1. group by the *raw* spellings (plus any plain keys) with hash aggregation,
   which also combines map-side and collapses hot keys before the shuffle;
2. group the much smaller per-spelling table by the fold key, take the
   smallest spelling and merge the partial measures.

Measures are decomposable: ``sum``, ``count`` (non-NULL), ``rows`` (all rows),
``min``, ``max`` and ``avg`` (carried as sum and count, divided at the end).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.functions.text import fold

Measure = tuple[str, str, "str | Column | None"]


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def folded_aggregate(
    df: DataFrame,
    text_keys: Mapping[str, str | Column],
    measures: Sequence[Measure],
    plain_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``df`` grouped by folded ``text_keys`` and raw ``plain_keys``.

    ``text_keys`` maps output names to text expressions; each output column
    holds the group's smallest spelling (NULL text is one group).
    ``measures`` are ``(name, kind, column)`` with kind one of ``sum``,
    ``count``, ``rows``, ``min``, ``max``, ``avg``.
    """
    raw = {f"_raw_{name}": _c(expr) for name, expr in text_keys.items()}
    first: list[Column] = []
    second: list[Column] = []
    for name, kind, expr in measures:
        if kind == "sum":
            first.append(F.sum(_c(expr)).alias(f"_p_{name}"))
            second.append(F.sum(f"_p_{name}").alias(name))
        elif kind == "count":
            first.append(F.count(_c(expr)).alias(f"_p_{name}"))
            second.append(F.sum(f"_p_{name}").cast("bigint").alias(name))
        elif kind == "rows":
            first.append(F.count(F.lit(1)).alias(f"_p_{name}"))
            second.append(F.sum(f"_p_{name}").cast("bigint").alias(name))
        elif kind in ("min", "max"):
            fn = F.min if kind == "min" else F.max
            first.append(fn(_c(expr)).alias(f"_p_{name}"))
            second.append(fn(f"_p_{name}").alias(name))
        elif kind == "avg":
            first.append(F.sum(_c(expr)).alias(f"_ps_{name}"))
            first.append(F.count(_c(expr)).alias(f"_pc_{name}"))
            second.append(
                F.try_divide(F.sum(f"_ps_{name}").cast("double"), F.sum(f"_pc_{name}").cast("double")).alias(name)
            )
        else:
            raise ValueError(f"unknown measure kind {kind!r}")

    spelled = [e.alias(n) for n, e in raw.items()]
    if first:
        per_spelling = df.groupBy(*spelled, *plain_keys).agg(*first)
    else:
        per_spelling = df.select(*spelled, *plain_keys).distinct()
    keys = [fold(n).alias(f"_key_{n}") for n in raw]
    merged = per_spelling.groupBy(*keys, *plain_keys).agg(*[F.min(n).alias(n) for n in raw], *second)
    return merged.select(
        *[F.col(f"_raw_{name}").alias(name) for name in text_keys],
        *plain_keys,
        *[name for name, _, _ in measures],
    )


def folded_distinct(df: DataFrame, name: str, expr: str | Column | None = None) -> DataFrame:
    """Distinct values of a text column, folded; each shown by its smallest spelling."""
    return folded_aggregate(df, {name: expr if expr is not None else name}, [])
