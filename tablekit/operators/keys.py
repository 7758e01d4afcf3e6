"""Search a table for the column sets that could serve as its key.

A set of columns is a key if no two different rows agree in all of them.  Only
smallest keys are of interest: those that are no longer one without any of
their columns.  The search tests the smallest and the largest sets in turn:
whatever holds a key is one, and no part of a set with repeated values is, so
few sets in between are left to test.  Of the small sets, a sketch of their
distinct values rules out most in one pass that shuffles only sketches.
Grouping decides on the rest.  What is grouped are 128-bit names of the values,
first only those in a small part of the range of names: a set with repeats
there is no key, and only sets without any are grouped in full.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.numbering import value_name
from tablekit.sources.tables import checkpointed

# Sketches of 2^12 registers have a standard error of 1.6 %.  A set whose estimate lies more than twelve of
# these below the number of rows is no key.
SKETCH_BITS = 12
LEAST_DISTINCT = 0.8
# Column sets looked at in one job: bounds the sketches of a task, and how often a row is sent for grouping.
SETS_A_JOB = 36
# Parts of the range of names that are searched for repeats in turn, each as one part in so many; the last is the whole.
SHARES = (1024, 32, 1)
# A part is searched on its own if it holds about this many rows.
LEAST_ROWS = 10_000


def _batches(sets: Sequence[tuple[int, ...]]) -> Iterator[Sequence[tuple[int, ...]]]:
    return (sets[k : k + SETS_A_JOB] for k in range(0, len(sets), SETS_A_JOB))


def _name(columns: Sequence[int]) -> dict[str, Column]:
    return value_name([f"c{c}" for c in columns], "v")


def _likely(rows: DataFrame, total: int, sets: Sequence[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets that have about as many distinct values as there are rows."""
    sketches = [F.hll_sketch_estimate(F.hll_sketch_agg(_name(s)["v1"], F.lit(SKETCH_BITS))) for s in sets]
    estimates = rows.agg(*[x.alias(f"e{k}") for k, x in enumerate(sketches)]).first()
    return [s for s, estimate in zip(sets, estimates, strict=True) if (estimate or 0) >= LEAST_DISTINCT * total]


def _repeating(rows: DataFrame, total: int, sets: Sequence[tuple[int, ...]]) -> set[tuple[int, ...]]:
    """The sets in which two rows agree, by one grouping for all sets that are still open."""
    found: set[tuple[int, ...]] = set()
    for share in SHARES:
        left = [s for s in sets if s not in found]
        if not left or share > 1 and total < share * LEAST_ROWS:
            continue
        names = [F.struct(F.lit(k).alias("set"), *[x.alias(n) for n, x in _name(s).items()]) for k, s in enumerate(left)]
        named = rows.select(F.inline(F.array(*names))).where(F.pmod("v1", F.lit(share)) == 0)
        repeated = named.groupBy("set", "v1", "v2").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
        found |= {left[r[0]] for r in repeated.select("set").distinct().collect()}
    return found


def smallest_keys(rows: DataFrame, total: int) -> list[tuple[int, ...]]:
    """Column numbers of all smallest keys of ``rows``: ``total`` different rows with columns c0, c1 and so on."""
    width = len(rows.columns)
    keys, others = [tuple(range(width))], []
    # 1, width - 1, 2, width - 2 and so on.
    sizes = sorted(range(1, width), key=lambda size: (min(size, width - size), size))
    for size in sizes:
        small = 2 * size <= width
        for batch in _batches(list(combinations(range(width), size))):
            open_sets = [s for s in batch if not any(set(k) <= set(s) for k in keys) and not any(set(s) <= set(o) for o in others)]
            # Large sets are seldom far from unique, so a sketch would tell little.
            likely = _likely(rows, total, open_sets) if open_sets and small else open_sets
            repeating = _repeating(rows, total, likely) if likely else set()
            found = [s for s in likely if s not in repeating]
            keys += found
            others += [s for s in open_sets if s not in set(found)]
    return sorted((k for k in keys if not any(set(x) < set(k) for x in keys)), key=lambda k: (len(k), k))


def table_keys(df: DataFrame, table_name: str) -> DataFrame:
    """Rows ``(table_name, key_columns, surplus_rows, null_rows)``, one for each smallest key of ``df``.

    Repeated rows count once; ``surplus_rows`` says how many there are beyond
    the first.  Values are compared exactly and NULL equals NULL; ``null_rows``
    counts the different rows that have a NULL in the key.  In a table without
    rows each column is a key.  Map columns cannot be compared.
    """
    names = df.columns
    numbered = df.toDF(*[f"c{k}" for k in range(len(names))])
    counted = checkpointed(numbered.groupBy(*numbered.columns).agg(F.count(F.lit(1)).alias("_copies")))
    total, stored = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("_copies"), F.lit(0))).first()
    rows = counted.drop("_copies")
    keys = smallest_keys(rows, total)
    with_null = [F.greatest(*[F.col(f"c{c}").isNull() for c in k], F.lit(False)) for k in keys]
    nulls = rows.agg(*[F.count_if(x) for x in with_null]).first()
    found = [(table_name, ",".join(names[c] for c in k), stored - total, n) for k, n in zip(keys, nulls, strict=True)]
    return df.sparkSession.createDataFrame(found, "table_name string, key_columns string, surplus_rows bigint, null_rows bigint")
