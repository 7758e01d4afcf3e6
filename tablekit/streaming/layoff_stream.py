"""Keep the clean layoff table and monthly totals current while raw reports arrive.

Rows are bucketed by their trimmed, folded company name.  Every cleaning step
stays inside one bucket: copies share the company, the industry backfill looks
only at rows of the same company.  A refresh therefore recleans just the
buckets that received rows -- with *all* their staged rows, so copies across
micro-batches are removed and a late industry fills earlier rows -- and
rewrites those bucket partitions of the clean table and of the per-bucket
monthly partial sums.  The monthly report sums the small partial table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.text import fold
from tablekit.functions.dates import month_text
from tablekit.plans.layoffs import clean_layoff_rows
from tablekit.sources.schemas import CLEAN_LAYOFFS, LAYOFF_COLUMNS, LAYOFF_REPORTS
from tablekit.sources.tables import stream_source, workspace
from tablekit.streaming.ingest import (
    BUCKET,
    bucket_of,
    ingest,
    last_mark,
    overwrite_buckets,
    pending,
    read_optional,
    save_mark,
    stored_table,
    stream_buckets,
)


MONTHLY_SCHEMA = T.StructType([T.StructField("month", T.StringType()), T.StructField("sum_of_layoffs", T.LongType())])


@dataclass
class LayoffStreamPaths:
    source: str
    base: str

    @property
    def staged(self) -> str:
        """Ingested raw rows, partitioned by bucket."""
        return f"{self.base}/staged"

    @property
    def checkpoint(self) -> str:
        """Streaming checkpoint of the ingest query."""
        return f"{self.base}/checkpoint"

    @property
    def state(self) -> str:
        """The refresh mark."""
        return f"{self.base}/state"

    @property
    def clean(self) -> str:
        """The clean layoff table, partitioned by bucket."""
        return f"{self.base}/clean"

    @property
    def monthly_parts(self) -> str:
        """Monthly partial sums per bucket."""
        return f"{self.base}/monthly_parts"


def company_key():
    """Key every cleaning step stays within: the trimmed, folded company name."""
    return fold(F.trim(F.col("company")))


def company_bucket(buckets: int):
    """Bucket of the trimmed, folded company name."""
    return bucket_of(company_key(), buckets)


def ingest_layoffs(
    spark: SparkSession, paths: LayoffStreamPaths, max_files_per_trigger: int | None = None, buckets: int | None = None
) -> None:
    """Stage all raw layoff files that arrived since the last run, exactly once; a new stream gets ``buckets``."""
    ingest(
        spark,
        paths.source,
        LAYOFF_REPORTS,
        paths.staged,
        paths.checkpoint,
        company_bucket(stream_buckets(spark, paths.base, buckets)),
        after=last_mark(spark, paths.state),
        max_files_per_trigger=max_files_per_trigger,
    )


def refresh_layoffs(spark: SparkSession, paths: LayoffStreamPaths) -> list[int]:
    """Reclean the buckets that received rows since the last refresh; returns them."""
    staged = read_optional(spark, paths.staged)
    if staged is None:
        return []
    buckets, latest = pending(staged, last_mark(spark, paths.state))
    if not buckets:
        return []
    touched = staged.filter(F.col(BUCKET).isin(buckets))
    clean = clean_layoff_rows(touched.select(*LAYOFF_COLUMNS)).withColumn(
        BUCKET, company_bucket(stream_buckets(spark, paths.base))
    )
    overwrite_buckets(clean, paths.clean)
    stored = spark.read.parquet(paths.clean).filter(F.col(BUCKET).isin(buckets))
    parts = (
        stored.filter(F.col("date").isNotNull())
        .groupBy(BUCKET, month_text("date").alias("month"))
        .agg(F.sum("total_laid_off").alias("sum_of_layoffs"))
    )
    overwrite_buckets(parts, paths.monthly_parts)
    save_mark(spark, paths.state, latest)
    return buckets


def stored_clean(spark: SparkSession, paths: LayoffStreamPaths) -> DataFrame:
    """The maintained clean layoff table."""
    return stored_table(spark, paths.clean, CLEAN_LAYOFFS)


def stored_monthly(spark: SparkSession, paths: LayoffStreamPaths) -> DataFrame:
    """Monthly head count from the per-bucket partial sums."""
    parts = stored_table(spark, paths.monthly_parts, MONTHLY_SCHEMA)
    return parts.groupBy("month").agg(F.sum("sum_of_layoffs").alias("sum_of_layoffs"))


def run_layoff_stream(spark: SparkSession, paths: LayoffStreamPaths) -> None:
    """Ingest what has arrived, then refresh the touched buckets."""
    ingest_layoffs(spark, paths)
    refresh_layoffs(spark, paths)


def stream_clean_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Run the layoff stream over ``<root>/layoff_reports.parquet`` and return the clean table."""
    paths = LayoffStreamPaths(stream_source(root, "layoff_reports"), workspace(spark, "layoff_stream"))
    run_layoff_stream(spark, paths)
    return stored_clean(spark, paths)


def stream_monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the layoff stream over ``<root>/layoff_reports.parquet`` and return monthly totals."""
    paths = LayoffStreamPaths(stream_source(root, "layoff_reports"), workspace(spark, "layoff_stream"))
    run_layoff_stream(spark, paths)
    return stored_monthly(spark, paths)
