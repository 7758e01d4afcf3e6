"""Table shape: declared schemas, positional inserts, appends, defaults and column changes.

Rows enter tables by name or by position and must end up in the table's
declared schema; columns are added, retyped and dropped as tables evolve.
Each operator returns a new DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select ``schema``'s columns by name, cast to their declared types.

    Columns the frame lacks become NULL of the declared type; columns the
    schema does not declare are rejected.  ISO text becomes dates and times.
    """
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns not in the declared schema: {extra}")
    return df.select(
        *[
            (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def insert_select(rows: DataFrame, schema: T.StructType, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows of a query inserted by position into ``columns`` of a table (all columns if None)."""
    target = list(columns or schema.fieldNames())
    if len(target) != len(rows.columns):
        raise ValueError(f"{len(rows.columns)} values for {len(target)} columns")
    return conform(rows.toDF(*target), schema)


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """The table followed by ``rows`` matched by column name; omitted columns are NULL."""
    return table.unionByName(conform(rows, table.schema), allowMissingColumns=False)


def with_defaults(df: DataFrame, defaults: Mapping[str, Column]) -> DataFrame:
    """Add columns that are absent with their default; a column that is present, even NULL, is kept."""
    return df.withColumns({name: value for name, value in defaults.items() if name not in df.columns})


def add_column(df: DataFrame, name: str, data_type: T.DataType) -> DataFrame:
    """A new column that is NULL for every existing row."""
    if name in df.columns:
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def retype_column(df: DataFrame, name: str, data_type: T.DataType) -> DataFrame:
    """Convert a column to ``data_type``; a value that does not convert fails the job."""
    return df.withColumn(name, F.col(name).cast(data_type))


@contextmanager
def temp_result(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Expose ``df`` to SQL as the temporary view ``name`` for the duration of a block.

    The view is a name for the lazy plan, not a copy; it is dropped when the
    block ends, even on error.
    """
    df.createOrReplaceTempView(name)
    try:
        yield df
    finally:
        df.sparkSession.catalog.dropTempView(name)
