"""Exactly-once ingest of arriving files and bookkeeping for incremental refreshes.

Every stream job has two steps:

1. **Ingest** -- ``readStream`` with the declared schema, stateless
   per-row work, and a Parquet file sink with a checkpoint, run with
   ``trigger(availableNow=True)``.  The sink's commit log makes each
   micro-batch's files appear exactly once, also after a crash and restart.
   Rows are stamped with their micro-batch time (``ingested_at``) and a hash
   ``bucket`` of the key that every later step groups by.
2. **Refresh** -- batch work over the staged rows, limited to the buckets that
   received rows since the last refresh.  Outputs are partitioned by bucket
   and written with dynamic partition overwrite, so a refresh interrupted
   half way is simply run again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.sources.tables import path_exists

# Hash buckets of a new stream; they bound the work of one refresh.  Choose so many that one batch touches a small share.
BUCKETS = 64
INGESTED_AT = "ingested_at"
BUCKET = "bucket"


def bucket_of(key: Column, buckets: int) -> Column:
    """Hash bucket (0..buckets-1) of a key column."""
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def stream_buckets(spark: SparkSession, base: str, wanted: int | None = None) -> int:
    """The bucket count of the stream whose tables lie under ``base``.

    It is chosen once, when the stream is created (``wanted``, else
    ``BUCKETS``), and stored with it, because stored rows keep their bucket.
    Asking for another count later is refused.
    """
    stored = read_optional(spark, f"{base}/buckets")
    if stored is None:
        count = wanted or BUCKETS
        spark.createDataFrame([(count,)], "buckets int").write.mode("overwrite").parquet(f"{base}/buckets")
        return count
    count = stored.first()["buckets"]
    if wanted not in (None, count):
        raise ValueError(f"this stream was created with {count} buckets, not {wanted}; copy its rows into a new stream to change that")
    return count


def ingest(
    spark: SparkSession,
    source: str,
    schema: T.StructType,
    staged_dir: str,
    checkpoint_dir: str,
    bucket: Column | None,
    after: dt.datetime | None = None,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Drain everything that arrived under ``source`` into ``staged_dir`` exactly once.

    With a ``bucket`` the rows are stamped with ``ingested_at`` and partitioned
    by it for later refreshes; without one they land as they are (a plain
    append-only table).  Stamps are later than ``after``, the mark of the last
    refresh, even if the clock has stepped back.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if transform is not None:
        stream = transform(stream)
    writer = stream.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir)
    if bucket is not None:
        now = F.current_timestamp().cast("timestamp_ntz")
        if after is not None:
            now = F.greatest(now, F.lit(after + dt.timedelta(microseconds=1)).cast("timestamp_ntz"))
        stamped = stream.withColumn(INGESTED_AT, now).withColumn(BUCKET, bucket)
        writer = stamped.writeStream.format("parquet").option("checkpointLocation", checkpoint_dir).partitionBy(
            BUCKET
        )
    query = writer.outputMode("append").trigger(availableNow=True).start(staged_dir)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def read_optional(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    if not path_exists(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as exc:
        # A stream sink folder that exists but has committed no file yet.
        if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA") or "Unable to infer schema" in str(exc):
            return None
        raise


def stored_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The columns of ``schema`` of the table at ``path``, or no rows when nothing has been written there yet."""
    table = read_optional(spark, path)
    return spark.createDataFrame([], schema) if table is None else table.select(*schema.fieldNames())


def last_mark(spark: SparkSession, state_dir: str) -> dt.datetime | None:
    """Ingest time up to which the previous refresh has processed the staged rows."""
    marks = read_optional(spark, f"{state_dir}/mark")
    return None if marks is None else marks.agg(F.max("mark")).first()[0]


def save_mark(spark: SparkSession, state_dir: str, mark: dt.datetime) -> None:
    """Record ``mark`` as the ingest time the latest refresh has processed; earlier marks stay readable meanwhile."""
    schema = T.StructType([T.StructField("mark", T.TimestampNTZType())])
    spark.createDataFrame([(mark,)], schema).write.mode("append").parquet(f"{state_dir}/mark")


def pending(staged: DataFrame, mark: dt.datetime | None) -> tuple[list[int], dt.datetime | None]:
    """Buckets with rows ingested after ``mark`` (all buckets if None), and the newest ingest time.

    Micro-batches run one after another and each stamps its rows with its own
    start time, so a later batch always carries a later time than ``mark``.
    Returns at most one number for each bucket.
    """
    new = staged if mark is None else staged.filter(F.col(INGESTED_AT) > F.lit(mark))
    rows = new.groupBy(BUCKET).agg(F.max(INGESTED_AT).alias("_latest")).collect()
    buckets = sorted(r[BUCKET] for r in rows)
    latest = max((r["_latest"] for r in rows), default=None)
    return buckets, latest


def overwrite_buckets(df: DataFrame, path: str) -> None:
    """Replace only the bucket partitions present in ``df``.

    The ``rebalance`` hint lets adaptive execution gather each bucket's rows
    into partitions of the advisory size -- one for a small bucket, several
    for a large one -- so every bucket is written as a few well-sized files.
    """
    (
        df.hint("rebalance", BUCKET)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .parquet(path)
    )
