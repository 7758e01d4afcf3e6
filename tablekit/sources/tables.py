"""Reading and writing tables.

Tables live as one Parquet dataset per name under a root folder
(``<root>/<name>.parquet``).  Jobs never modify their inputs: they work on a
staged copy or on the lazy plan and write results to a new location inside a
*workspace* folder under the session's ``spark.checkpoint.dir``, which on a
cluster names shared storage every executor can reach.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.schemas import SCHEMAS

# Name of the row-origin column (see ``read_table_with_origin``).
ORIGIN = "_origin"
# Rows of one source file are grouped into origin cells of this many rows.
ORIGIN_CHUNK_ROWS = 1 << 20
# Rows of a table that one task folds, sorts and combines at most.
ROWS_A_TASK = 1 << 18


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the Hadoop file system that serves it (local, HDFS, S3 ...)."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hadoop_path))


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_source(root: str, name: str) -> str:
    """Path for ``readStream`` over ``<root>/<name>.parquet``.

    File stream sources take a folder or a glob.  Bracketing the first letter
    turns the table path into a glob that matches exactly that file or folder;
    glob characters already in the path are escaped so they match literally.
    """
    escaped = "".join("\\" + ch if ch in "\\[]{}*?" else ch for ch in root.rstrip("/"))
    return f"{escaped}/[{name[0]}]{name[1:]}.parquet"


def task_count(df: DataFrame, rows: int) -> int:
    """Tasks for heavy work on ``rows`` rows: one for each core at least, and none with much more than ``ROWS_A_TASK``."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_A_TASK))


def balance_input(df: DataFrame, rows: int = 0) -> DataFrame:
    """Spread an input that arrives in fewer splits than the cluster has cores.

    A table stored as a few large row groups is scanned by a few tasks, and
    every map-side step after the scan (text folding, partial aggregation,
    sorting) would run on those tasks alone.  When the scan yields fewer
    partitions than ``defaultParallelism`` the rows are spread round-robin
    over that many partitions; a large, well-split input passes through
    unchanged.  Where the number of ``rows`` is given, there are also enough
    partitions that none holds much more than ``ROWS_A_TASK``: a task that
    sorts its rows then needs no more memory for a larger table.
    """
    parts = task_count(df, rows)
    if df.rdd.getNumPartitions() < parts:
        return df.repartition(parts)
    return df


def read_table(
    spark: SparkSession,
    root: str,
    name: str,
    schema: T.StructType | None = None,
    balance: bool = False,
) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    ``balance=True`` spreads an under-split input (see ``balance_input``); use
    it where heavy map-side work such as folding and partial aggregation of
    every row follows the scan, not for plain projections and filters.
    """
    df = spark.read.schema(schema or SCHEMAS[name]).parquet(table_path(root, name))
    return balance_input(df, df.count()) if balance else df


def origin_column() -> Column:
    """A deterministic cell id for each source row: source file plus a block of row positions.

    It depends only on where a row is stored, never on how Spark partitions or
    retries the work, so it can split a hot key into bounded cells and still
    give the same answer when a lost executor's tasks are recomputed.
    """
    return F.xxhash64(
        F.col("_metadata.file_path"),
        F.floor(F.col("_metadata.row_index") / F.lit(ORIGIN_CHUNK_ROWS)),
    ).alias(ORIGIN)


def read_table_with_origin(spark: SparkSession, root: str, name: str, balance: bool = False) -> DataFrame:
    """``read_table`` plus the ``_origin`` cell column."""
    df = read_table(spark, root, name)
    tagged = df.select(*df.columns, origin_column())
    return balance_input(tagged, df.count()) if balance else tagged


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by the session's ``spark.checkpoint.dir``; where that is unset, one in the warehouse."""
    base = spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints"
    return base.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's checkpoint folder (reliable, survives executor loss)."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(df.sparkSession))
    return df.checkpoint(eager=True)


def workspace(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the session's checkpoint folder."""
    return f"{checkpoint_base(spark)}/tablekit/{job}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list[str] | None = None) -> None:
    """Write ``df`` as Parquet at ``path`` (overwrite by default, optionally partitioned)."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def stage_copy(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write a working copy of ``df`` and read it back, cutting the lineage."""
    write_table(df, path)
    return spark.read.schema(df.schema).parquet(path)
