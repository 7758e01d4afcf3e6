"""Keep each industry's layoffs per day, month and year current while reports arrive.

The layoff stream keeps the clean rows current by company bucket.  From each
bucket that changed, this job stores the sums of its days, months and years
anew, so a late report corrects one day, one month and one year and leaves the
others as they are.  Totals to date are not stored, as a late report would
change all that follow: they are put together from the years before, the months
before in the same year and the days before in the same month.  No industry,
however large, is ever sorted as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablekit.functions.text import fold
from tablekit.operators.joins import small_side
from tablekit.operators.numbering import null_safe_join
from tablekit.plans.layoffs import CLEAN_LAYOFFS_SQL
from tablekit.sources.tables import checkpointed, stream_source, workspace
from tablekit.streaming.ingest import BUCKET, INGESTED_AT, last_mark, overwrite_buckets, pending, read_optional, save_mark, stored_table
from tablekit.streaming.layoff_stream import LayoffStreamPaths, run_layoff_stream

# Formats of the periods; each begins with the one before.
LEVELS = {"year": "yyyy", "month": "yyyy-MM", "day": "yyyy-MM-dd"}
PERIOD_SCHEMA = T.StructType(
    [
        T.StructField("industry", T.StringType()),
        T.StructField("level", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("sum_of_layoffs", T.LongType()),
    ]
)


def _sums_path(paths: LayoffStreamPaths) -> str:
    return f"{paths.base}/industry_sums"


def _state_path(paths: LayoffStreamPaths) -> str:
    return f"{paths.base}/industry_state"


def _plus(a: Column, b: Column) -> Column:
    """Sum that leaves out NULLs, NULL if there is nothing else."""
    return F.coalesce(a + b, a, b)


def refresh_industry_sums(spark: SparkSession, paths: LayoffStreamPaths) -> list[int]:
    """Store the sums of the buckets that the layoff stream has cleaned anew since the last call; returns them.

    Sums are replaced bucket by bucket and the mark is saved last, so a call
    that stopped half way is simply repeated.
    """
    staged, cleaned_until = read_optional(spark, paths.staged), last_mark(spark, paths.state)
    if staged is None or cleaned_until is None:
        return []
    buckets, latest = pending(staged.where(F.col(INGESTED_AT) <= F.lit(cleaned_until)), last_mark(spark, _state_path(paths)))
    clean = read_optional(spark, paths.clean)
    if not buckets or clean is None:
        return []
    days = (
        clean.where(F.col(BUCKET).isin(buckets) & F.col("date").isNotNull())
        .groupBy(BUCKET, "industry", "date")
        .agg(F.sum("total_laid_off").alias("_sum"))
    )
    periods = F.array(*[F.struct(F.lit(name).alias("level"), F.date_format("date", form).alias("period")) for name, form in LEVELS.items()])
    sums = days.select(BUCKET, "industry", "_sum", F.explode(periods).alias("_at"))
    overwrite_buckets(sums.groupBy(BUCKET, "industry", "_at.level", "_at.period").agg(F.sum("_sum").alias("sum_of_layoffs")), _sums_path(paths))
    save_mark(spark, _state_path(paths), latest)
    return buckets


def totals_to_date(sums: DataFrame) -> DataFrame:
    """(industry, level, period, sum_of_layoffs, total_to_date) from partial sums with the columns of ``PERIOD_SCHEMA``.

    Industries group ignoring case and accents and show their smallest
    spelling; NULL is one of them.  Sums leave out NULLs and are NULL while
    there is nothing else.
    """
    per_spelling = sums.groupBy("industry", "level", "period").agg(F.sum("sum_of_layoffs").alias("_sum"))
    keyed = per_spelling.withColumn("_key", fold("industry"))
    merged = checkpointed(keyed.groupBy("_key", "level", "period").agg(F.sum("_sum").alias("sum_of_layoffs")))
    names = keyed.where("level = 'year'").groupBy("_key").agg(F.min("industry").alias("industry"))
    found, coarser, shared = [], None, 0
    for level, form in LEVELS.items():
        # A year's months and a month's days are few; so are an industry's years.
        rows = merged.where(F.col("level") == level).withColumn("_within", F.left("period", F.lit(shared)))
        before = Window.partitionBy("_key", "_within").orderBy("period").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("_before", F.sum("sum_of_layoffs").over(before))
        if coarser is not None:
            start = coarser.select("_key", F.col("period").alias("_within"), F.col("_before").alias("_start"))
            rows = null_safe_join(rows, start, ["_key", "_within"]).withColumn("_before", _plus(F.col("_before"), F.col("_start"))).drop("_start")
        found.append(rows)
        coarser, shared = rows, len(form)
    years, months, days = found
    rows = null_safe_join(years.unionByName(months).unionByName(days), small_side(names), ["_key"])
    return rows.select("industry", "level", "period", "sum_of_layoffs", _plus(F.col("_before"), F.col("sum_of_layoffs")).alias("total_to_date"))


def stored_industry_totals(spark: SparkSession, paths: LayoffStreamPaths) -> DataFrame:
    """``totals_to_date`` of all reports taken in so far."""
    return totals_to_date(stored_table(spark, _sums_path(paths), PERIOD_SCHEMA))


def stream_industry_totals(spark: SparkSession, root: str) -> DataFrame:
    """Run the layoff stream over ``<root>/layoff_reports.parquet`` and return each industry's totals per period and to date."""
    paths = LayoffStreamPaths(stream_source(root, "layoff_reports"), workspace(spark, "layoff_stream"))
    run_layoff_stream(spark, paths)
    refresh_industry_sums(spark, paths)
    return stored_industry_totals(spark, paths)


# DuckDB SQL stating what the report returns.
STREAM_INDUSTRY_TOTALS_SQL = f"""
WITH dated AS (
    SELECT *, strip_accents(lower(industry)) AS key FROM ({CLEAN_LAYOFFS_SQL}) WHERE date IS NOT NULL
), names AS (
    SELECT key, min(industry) AS industry FROM dated GROUP BY key
), sums AS (
    SELECT key, level, period, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs
    FROM (
        SELECT key, 'day' AS level, strftime(date, '%Y-%m-%d') AS period, total_laid_off FROM dated
        UNION ALL
        SELECT key, 'month', strftime(date, '%Y-%m'), total_laid_off FROM dated
        UNION ALL
        SELECT key, 'year', strftime(date, '%Y'), total_laid_off FROM dated
    )
    GROUP BY key, level, period
)
SELECT industry, level, period, sum_of_layoffs,
    CAST(sum(sum_of_layoffs) OVER (PARTITION BY sums.key, level ORDER BY period) AS BIGINT) AS total_to_date
FROM sums JOIN names ON sums.key IS NOT DISTINCT FROM names.key
"""
