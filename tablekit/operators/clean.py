"""Cleaning operators for a raw feed: find and remove copies, standardise, repair, prune.

Each operator returns a new DataFrame; nothing is updated in place.  Text
comparisons ignore case and accents (``tablekit.functions.text.fold``) and
NULL equals NULL when deciding whether two rows are copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.dates import parse_mdy
from tablekit.functions.text import fold, fold_text
from tablekit.operators.numbering import number_within_groups
from tablekit.sources.tables import task_count

# Rows are dealt to tasks in this many cells for each task, which evens out the tasks' sizes.
CELLS_A_TASK = 64


def _text_columns(df: DataFrame, columns: Sequence[str]) -> set[str]:
    types = {f.name: f.dataType for f in df.schema.fields}
    return {c for c in columns if isinstance(types[c], T.StringType)}


def copy_keys(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Add ``_k0.._kN``: the comparison key of each column (folded text, raw otherwise)."""
    cols = list(columns or df.columns)
    text = _text_columns(df, cols)
    return df.select("*", *[(fold(c) if c in text else F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)])


def number_copies(
    df: DataFrame, origin: str, columns: Sequence[str] | None = None, name: str = "row_num"
) -> DataFrame:
    """Number the rows of each group of copies 1..n; every input row is kept.

    ``origin`` is a deterministic cell column that lets a group holding a
    large share of all rows be numbered by many tasks.
    """
    cols = [c for c in (columns or df.columns) if c != origin]
    keyed = copy_keys(df, cols)
    keys = [f"_k{i}" for i in range(len(cols))]
    numbered = number_within_groups(keyed, keys, origin, name, order_within=cols)
    return numbered.select(*cols, name)


def find_duplicates(
    df: DataFrame, origin: str, columns: Sequence[str] | None = None, name: str = "row_num"
) -> DataFrame:
    """The surplus copies only: rows numbered 2..n within their group of copies."""
    return number_copies(df, origin, columns, name).filter(F.col(name) > 1)


def deduplicate(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per group of copies: the member smallest column by column (NULL first).

    Members of a group share their non-text values, so only the text columns go
    into the ``min(struct(...))``; the rest come from the grouping key.  Rows
    that are exactly equal are first collapsed where their place in ``df`` puts
    them, so a group of copies holding a large share of the rows is small before
    its members meet.  Both steps have as many tasks as the number of rows asks
    for, so a larger table needs more tasks, not larger ones.  ``df`` is counted
    first; it should be a stored table, whose rows keep their places when a task
    is repeated.
    """
    cols = list(columns or df.columns)
    text = _text_columns(df, cols)
    keys = [(fold(c) if c in text else F.col(c)).alias(f"_k{i}") for i, c in enumerate(cols)]
    text_cols = [c for c in cols if c in text]
    if not text_cols:
        return df.select(*cols).distinct()
    names, parts = [f"_k{i}" for i in range(len(cols))], task_count(df, df.count())
    place = F.pmod(F.monotonically_increasing_id(), F.lit(CELLS_A_TASK * parts)).alias("_cell")
    spellings = df.select(*cols, place).repartition(parts, "_cell").distinct()
    keyed = spellings.select(*keys, *text_cols).repartition(parts, *names)
    kept = keyed.groupBy(*names).agg(F.min(F.struct(*text_cols)).alias("_kept"))
    return kept.select(
        *[F.col(f"_kept.{c}").alias(c) if c in text else F.col(f"_k{i}").alias(c) for i, c in enumerate(cols)]
    )


def trim_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Strip leading and trailing spaces (U+0020 only) from ``columns``."""
    return df.withColumns({c: F.trim(F.col(c)) for c in columns})


def canonicalize(df: DataFrame, column: str, rules: Sequence[tuple[str, str]]) -> DataFrame:
    """Replace values of ``column`` matching a case- and accent-insensitive LIKE pattern.

    ``rules`` are ``(pattern, label)`` pairs applied in order; the first match
    wins, and values matching no rule (including NULL) are unchanged.
    """
    folded = fold(column)
    expr: Column | None = None
    for pattern, label in rules:
        cond = folded.like(fold_text(pattern))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return df
    return df.withColumn(column, expr.otherwise(F.col(column)))


def parse_date_column(df: DataFrame, column: str) -> DataFrame:
    """Turn ``M/d/yyyy`` text in ``column`` into a date; unparseable text becomes NULL."""
    return df.withColumn(column, parse_mdy(column))


def blank_to_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Turn the empty string into NULL; a value of only spaces stays."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def is_missing_text(c: str | Column, blank_is_missing: bool = False) -> Column:
    """NULL, or also the empty string when ``blank_is_missing``."""
    col = F.col(c) if isinstance(c, str) else c
    return (col.isNull() | (col == "")) if blank_is_missing else col.isNull()


def donor_values(df: DataFrame, key: str, column: str, blank_is_missing: bool = False) -> DataFrame:
    """Per folded ``key``: the smallest present ``column`` value (``_donor_key``, ``_donor``)."""
    present = df.filter(F.col(key).isNotNull() & ~is_missing_text(column, blank_is_missing))
    pairs = present.select(fold(key).alias("_donor_key"), F.col(column).alias("_value")).distinct()
    return pairs.groupBy("_donor_key").agg(F.min("_value").alias("_donor"))


def backfill_by_key(df: DataFrame, key: str, column: str, blank_is_missing: bool = False) -> DataFrame:
    """Fill a missing ``column`` from another row with the same folded ``key``.

    The donor is the code-point-smallest present value among rows of the key;
    NULL keys never match; a missing value without donor stays as it was.
    The row count never changes.  Only rows that need a value take part in
    the join; the donor table has one row per key.
    """
    missing = is_missing_text(column, blank_is_missing)
    donors = donor_values(df, key, column, blank_is_missing)
    complete = df.filter(~missing)
    needs = df.filter(missing).withColumn("_donor_key", fold(key))
    filled = needs.join(donors, "_donor_key", "left").withColumn(
        column, F.coalesce(F.col("_donor"), F.col(column))
    )
    return complete.unionByName(filled.select(*df.columns))


def drop_unusable_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Remove rows where every one of ``columns`` is NULL (an empty string is a value)."""
    keep = None
    for c in columns:
        keep = F.col(c).isNotNull() if keep is None else keep | F.col(c).isNotNull()
    return df.filter(keep)
