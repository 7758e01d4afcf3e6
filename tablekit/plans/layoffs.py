"""Cleaning and exploring a raw feed of company layoff reports.

The cleaning pipeline (``clean_layoff_rows``) runs, in this order:

1. remove copies -- rows equal in all nine columns, text compared ignoring
   case and accents, NULL equal to NULL -- keeping each group's smallest member;
2. trim spaces around the company name;
3. map industry spellings containing ``crypto`` to ``Crypto`` and country
   spellings ``united ... states`` to ``United States``;
4. parse the ``M/d/yyyy`` date text to a date (invalid text gives NULL);
5. turn an empty industry into NULL;
6. fill a NULL industry from another row of the same company;
7. drop rows with neither a head count nor a percentage.

The order matters: copies are removed before trimming (so ``' Alder'`` and
``'Alder'`` both survive), blanks are nulled before the backfill, and rows
about to be dropped can still donate an industry.

Exploration reports take the cleaned rows.  Groupings on text ignore case and
accents and show each group's code-point-smallest spelling.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.dates import month_text, parse_mdy
from tablekit.functions.numeric import percent_of
from tablekit.functions.text import equals_ci, fold
from tablekit.operators.clean import (
    backfill_by_key,
    blank_to_null,
    canonicalize,
    deduplicate,
    drop_unusable_rows,
    find_duplicates,
    number_copies,
    trim_columns,
)
from tablekit.operators.grouping import folded_aggregate
from tablekit.operators.joins import small_side
from tablekit.operators.numbering import null_safe_join
from tablekit.operators.ranking import dense_rank_within
from tablekit.sources.schemas import LAYOFF_COLUMNS, LAYOFF_REPORTS
from tablekit.sources.tables import (
    checkpointed,
    ORIGIN,
    read_table,
    read_table_with_origin,
    stage_copy,
    table_path,
    workspace,
    write_table,
)

log = logging.getLogger(__name__)

RAW = "layoff_reports"
# Label rules: (case- and accent-insensitive LIKE pattern, label).
INDUSTRY_RULES = [("%crypto%", "Crypto")]
COUNTRY_RULES = [("%united%states%", "United States")]
MEASURES = ["total_laid_off", "percentage_laid_off"]


# --------------------------------------------------------------------------
# Cleaning steps
# --------------------------------------------------------------------------


def standardize_labels(df: DataFrame) -> DataFrame:
    """Map crypto spellings of industry to Crypto and united...states spellings of country to United States."""
    df = canonicalize(df, "industry", INDUSTRY_RULES)
    return canonicalize(df, "country", COUNTRY_RULES)


def count_unparsed_dates(df: DataFrame) -> int:
    """Number of non-NULL date texts that do not parse (one aggregate over the date column)."""
    failed = F.count_if(F.col("date").isNotNull() & parse_mdy("date").isNull())
    return int(df.select(failed).first()[0])


def parse_dates_observed(df: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Parse the date text; if given, ``observation`` counts non-NULL texts that failed."""
    parsed = df.withColumn("_date_text", F.col("date")).withColumn("date", parse_mdy("date"))
    if observation is not None:
        failed = F.count_if(F.col("_date_text").isNotNull() & F.col("date").isNull())
        parsed = parsed.observe(observation, failed.alias("failed_dates"))
    return parsed.drop("_date_text")


def clean_layoff_rows(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """The full cleaning pipeline over raw layoff rows (nine declared columns).

    The rows without copies are checkpointed, because the backfill reads them
    three times.
    """
    df = checkpointed(deduplicate(raw.select(*LAYOFF_COLUMNS)))
    df = trim_columns(df, ["company"])
    df = standardize_labels(df)
    df = parse_dates_observed(df, observation)
    df = blank_to_null(df, ["industry"])
    df = backfill_by_key(df, "company", "industry")
    df = drop_unusable_rows(df, MEASURES)
    return df.select(*LAYOFF_COLUMNS)


def _raw(spark: SparkSession, root: str, balance: bool = False) -> DataFrame:
    return read_table(spark, root, RAW, balance=balance)


def cleaned(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned layoff rows of ``<root>/layoff_reports.parquet`` (only a checkpoint is written)."""
    return clean_layoff_rows(_raw(spark, root))


# --------------------------------------------------------------------------
# Jobs that write
# --------------------------------------------------------------------------


@dataclass
class CleanRun:
    staged_path: str
    clean_path: str
    failed_dates: int


def run_clean_job(spark: SparkSession, raw_path: str, out_dir: str) -> CleanRun:
    """Clean ``raw_path`` into ``<out_dir>/clean``; the raw table is never touched.

    The raw rows are read with the declared schema and staged to
    ``<out_dir>/staged`` first; cleaning reads the staged copy.  The number of
    non-NULL date texts that failed to parse is observed during the write and
    stored as ``<out_dir>/report``.
    """
    raw = spark.read.schema(LAYOFF_REPORTS).parquet(raw_path)
    staged = stage_copy(spark, raw, f"{out_dir}/staged")
    observation = Observation("layoff_dates")
    clean = clean_layoff_rows(staged, observation)
    write_table(clean, f"{out_dir}/clean")
    failed = int(observation.get.get("failed_dates", 0) or 0)
    write_table(spark.createDataFrame([(failed,)], "failed_dates bigint"), f"{out_dir}/report")
    log.log(logging.WARNING if failed else logging.INFO, "clean layoffs: %d non-NULL date texts did not parse", failed)
    return CleanRun(f"{out_dir}/staged", f"{out_dir}/clean", failed)


def run_yearly_ranking_job(spark: SparkSession, raw_path: str, out_dir: str) -> tuple[CleanRun, str]:
    """Clean the raw feed, then store the yearly company ranking next to it.

    Both outputs are overwritten, so a rerun over the same input replaces them.
    """
    run = run_clean_job(spark, raw_path, out_dir)
    clean = spark.read.parquet(run.clean_path)
    ranking_path = f"{out_dir}/ranking"
    write_table(rank_company_years(clean), ranking_path)
    return run, ranking_path


# --------------------------------------------------------------------------
# Exploration over cleaned rows
# --------------------------------------------------------------------------


def max_values(clean: DataFrame) -> DataFrame:
    """Largest head count, and the largest percentage text compared as text ignoring case and accents."""
    top_pct = F.max(F.struct(fold("percentage_laid_off").alias("k"), F.col("percentage_laid_off").alias("v")))
    return clean.agg(
        F.max("total_laid_off").alias("max_total_laid_off"),
        top_pct.getField("v").alias("max_percentage_laid_off"),
    )


def shutdown_rows(clean: DataFrame) -> DataFrame:
    """Rows whose percentage text reads as exactly 1 (``'1'``, ``'1.0'``), however many digits it has."""
    return clean.filter(F.col("percentage_laid_off").rlike(r"\A\s*\+?0*1(\.0*)?\s*\z"))


def totals_by_company(clean: DataFrame) -> DataFrame:
    """Laid-off head count per folded company, shown by its smallest spelling."""
    return folded_aggregate(clean, {"company": "company"}, [("sum_of_layoffs", "sum", "total_laid_off")])


def grand_total(clean: DataFrame) -> DataFrame:
    """One row: the sum of all head counts."""
    return clean.agg(F.sum("total_laid_off").alias("total_layoffs"))


def date_range(clean: DataFrame) -> DataFrame:
    """One row: the earliest and latest date."""
    return clean.agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def totals_by_year(clean: DataFrame) -> DataFrame:
    """Head count per calendar year; rows without a date form the NULL year."""
    return clean.groupBy(F.year("date").alias("year")).agg(F.sum("total_laid_off").alias("sum_of_layoffs"))


def totals_by_month(clean: DataFrame, total_name: str = "sum_of_layoffs") -> DataFrame:
    """Head count per ``yyyy-MM`` month of dated rows."""
    dated = clean.filter(F.col("date").isNotNull())
    return dated.groupBy(month_text("date").alias("month")).agg(F.sum("total_laid_off").alias(total_name))


def rolling_by_month(clean: DataFrame) -> DataFrame:
    """Monthly totals with their running total over months."""
    monthly = totals_by_month(clean, "tot_off")
    # One row per calendar month: the single ordered window is bounded by the calendar.
    running = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("rol_total", F.sum("tot_off").over(running))


def running_total_in_group(clean: DataFrame, group: str, order: str, value: str, name: str) -> DataFrame:
    """Cumulative ``value`` per folded ``group`` up to each row's ``order`` (ties share a total).

    Accumulates over one row per (group, order value) instead of over the raw
    rows, so a hot group is never sorted in one task; NULL order values come
    first.  The running totals are joined back to every row.
    """
    keyed = clean.withColumn("_group", fold(group))
    per_step = keyed.groupBy("_group", order).agg(F.sum(value).alias("_step"))
    frame = (
        Window.partitionBy("_group")
        .orderBy(F.col(order).asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = per_step.select("_group", order, F.sum("_step").over(frame).alias(name))
    return null_safe_join(keyed, small_side(running), ["_group", order]).drop("_group")


def industry_running(clean: DataFrame) -> DataFrame:
    """Every row with the running head count of its industry up to its date."""
    out = running_total_in_group(clean, "industry", "date", "total_laid_off", "industry_running_total")
    return out.select("company", "industry", "date", "total_laid_off", "industry_running_total")


def share_of_group(clean: DataFrame, group: str, value: str, drop_nulls: bool = False) -> DataFrame:
    """Each row's ``value`` with its folded group's total and its percent share (2 places)."""
    if drop_nulls:
        clean = clean.filter(F.col(group).isNotNull() & F.col(value).isNotNull())
    keyed = clean.withColumn("_group", fold(group))
    totals = keyed.groupBy("_group").agg(F.sum(value).alias("sum_layoff"))
    joined = null_safe_join(keyed, small_side(totals), ["_group"])
    return joined.select(
        "company",
        group,
        value,
        "sum_layoff",
        percent_of(value, "sum_layoff").alias("percentage"),
    )


def totals_by_label(clean: DataFrame, column: str) -> DataFrame:
    """Head count, report count and companies per folded label (country, stage, ...)."""
    return folded_aggregate(
        clean,
        {column: column},
        [("sum_of_layoffs", "sum", "total_laid_off"), ("reports", "rows", None)],
    )


def totals_by_company_year(clean: DataFrame) -> DataFrame:
    """Head count per folded company and calendar year."""
    with_year = clean.withColumn("year", F.year("date"))
    return folded_aggregate(
        with_year, {"company": "company"}, [("sum_layoff", "sum", "total_laid_off")], plain_keys=["year"]
    )


def rank_company_years(clean: DataFrame) -> DataFrame:
    """Company-year totals with the dense rank of the total within each year, largest first."""
    totals = totals_by_company_year(clean)
    ranked = dense_rank_within(totals, ["year"], "sum_layoff", "year_rank")
    return ranked.select("company", "year", "sum_layoff", "year_rank")


# --------------------------------------------------------------------------
# Raw-feed inspection
# --------------------------------------------------------------------------


def donor_candidates(raw: DataFrame) -> DataFrame:
    """Per company with industry-less rows: each industry that could fill them, with row counts."""
    df = raw.withColumn("industry", F.nullif(F.col("industry"), F.lit(""))).filter(F.col("company").isNotNull())
    per_spelling = df.groupBy("company", "industry").agg(F.count(F.lit(1)).alias("_rows"))
    keyed = per_spelling.withColumn("_key", fold("company"))
    groups = (
        keyed.groupBy("_key")
        .agg(
            F.min("company").alias("company"),
            F.sum(F.when(F.col("industry").isNull(), F.col("_rows")).otherwise(0)).cast("bigint").alias("missing_rows"),
        )
        .filter(F.col("missing_rows") > 0)
    )
    donors = (
        keyed.filter(F.col("industry").isNotNull())
        .groupBy("_key", F.col("industry").alias("donor_industry"))
        .agg(F.sum("_rows").cast("bigint").alias("donor_rows"))
    )
    return groups.join(donors, "_key").select("company", "donor_industry", "missing_rows", "donor_rows")


def spelling_variants(raw: DataFrame) -> DataFrame:
    """Companies whose trimmed, folded name appears under more than one raw spelling."""
    per_spelling = (
        raw.filter(F.col("company").isNotNull()).groupBy("company").agg(F.count(F.lit(1)).alias("_rows"))
    )
    grouped = per_spelling.groupBy(fold(F.trim("company")).alias("_key")).agg(
        F.min(F.trim("company")).alias("company"),
        F.count(F.lit(1)).alias("spellings"),
        F.sum("_rows").cast("bigint").alias("row_count"),
    )
    return grouped.filter(F.col("spellings") > 1).select("company", "spellings", "row_count")


# --------------------------------------------------------------------------
# Queries: (spark, root) -> DataFrame
# --------------------------------------------------------------------------


def clean_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Run the cleaning job into a fresh workspace folder and return the stored clean table."""
    run = run_clean_job(spark, table_path(root, RAW), workspace(spark, "clean_layoffs"))
    return spark.read.parquet(run.clean_path)


def find_duplicate_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """The surplus copies of the raw feed (numbers 2..n of each group), the preview before removing them."""
    return find_duplicates(read_table_with_origin(spark, root, RAW, balance=True), ORIGIN)


def number_layoff_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every raw row with its number 1..n inside its group of copies."""
    return number_copies(read_table_with_origin(spark, root, RAW, balance=True), ORIGIN)


def dedup_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with one row (the smallest member) per group of copies."""
    return deduplicate(_raw(spark, root))


def trim_company(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with spaces stripped around company names."""
    return trim_columns(read_table(spark, root, RAW), ["company"])


def canonicalize_layoff_labels(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with industry and country spellings mapped to one label each."""
    return standardize_labels(read_table(spark, root, RAW))


def parse_layoff_dates(spark: SparkSession, root: str) -> DataFrame:
    """Raw rows with the date parsed; logs how many non-NULL date texts gave NULL."""
    raw = read_table(spark, root, RAW)
    failed = count_unparsed_dates(raw)
    log.log(logging.WARNING if failed else logging.INFO, "layoff_reports: %d non-NULL date texts did not parse", failed)
    return parse_dates_observed(raw)


def blank_industry_to_null(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with empty industry text turned into NULL."""
    return blank_to_null(read_table(spark, root, RAW), ["industry"])


def backfill_industry(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed with missing (NULL or empty) industries filled from the same company."""
    raw = _raw(spark, root, balance=True)
    return backfill_by_key(raw, "company", "industry", blank_is_missing=True).select(*LAYOFF_COLUMNS)


def drop_unusable_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """The raw feed without rows that carry neither a head count nor a percentage."""
    return drop_unusable_rows(read_table(spark, root, RAW), MEASURES)


def industry_donor_candidates(spark: SparkSession, root: str) -> DataFrame:
    """Per company with industry-less rows, the industries that could fill them."""
    return donor_candidates(_raw(spark, root, balance=True))


def layoffs_for_company(spark: SparkSession, root: str, name: str = "orvanta") -> DataFrame:
    """All raw rows of one company, matched ignoring case and accents."""
    return read_table(spark, root, RAW).filter(equals_ci("company", name))


def layoff_max_values(spark: SparkSession, root: str) -> DataFrame:
    """Largest head count and percentage text over the cleaned rows."""
    return max_values(cleaned(spark, root))


def full_shutdowns(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned rows where the whole company was laid off."""
    return shutdown_rows(cleaned(spark, root))


def company_totals(spark: SparkSession, root: str) -> DataFrame:
    """Head count per company, largest first."""
    return totals_by_company(cleaned(spark, root)).orderBy(F.col("sum_of_layoffs").desc_nulls_last())


def grand_total_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Total laid-off head count over the cleaned rows."""
    return grand_total(cleaned(spark, root))


def layoff_date_range(spark: SparkSession, root: str) -> DataFrame:
    """Earliest and latest layoff date over the cleaned rows."""
    return date_range(cleaned(spark, root))


def yearly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Head count per year, largest first."""
    return totals_by_year(cleaned(spark, root)).orderBy(F.col("sum_of_layoffs").desc_nulls_last())


def monthly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Head count per month, in calendar order."""
    return totals_by_month(cleaned(spark, root)).orderBy("month")


def rolling_monthly_total(spark: SparkSession, root: str) -> DataFrame:
    """Monthly totals and their running total over the cleaned rows, in calendar order."""
    return rolling_by_month(cleaned(spark, root)).orderBy("month")


def industry_running_total(spark: SparkSession, root: str) -> DataFrame:
    """Running head count within each industry by date, on every cleaned row."""
    return industry_running(cleaned(spark, root))


def industry_share(spark: SparkSession, root: str) -> DataFrame:
    """Each cleaned row's percent share of its industry's head count."""
    return share_of_group(cleaned(spark, root), "industry", "total_laid_off")


def industry_share_nonnull(spark: SparkSession, root: str) -> DataFrame:
    """Percent shares over cleaned rows that have both an industry and a head count."""
    return share_of_group(cleaned(spark, root), "industry", "total_laid_off", drop_nulls=True)


def company_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Head count per company and year over the cleaned rows."""
    return totals_by_company_year(cleaned(spark, root))


def company_year_rank(spark: SparkSession, root: str) -> DataFrame:
    """Companies ranked by yearly head count within each year over the cleaned rows."""
    return rank_company_years(cleaned(spark, root))


def layoff_yearly_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    """Run clean-then-rank into a fresh workspace folder and return the stored ranking."""
    _, ranking_path = run_yearly_ranking_job(spark, table_path(root, RAW), workspace(spark, "yearly_ranking"))
    return spark.read.parquet(ranking_path)


def totals_by_industry_year(clean: DataFrame) -> DataFrame:
    """Head count and report count per folded industry and calendar year (NULL year kept)."""
    with_year = clean.withColumn("year", F.year("date"))
    return folded_aggregate(
        with_year,
        {"industry": "industry"},
        [("sum_of_layoffs", "sum", "total_laid_off"), ("reports", "rows", None)],
        plain_keys=["year"],
    )


def industry_year_totals(spark: SparkSession, root: str) -> DataFrame:
    """Laid-off head count per industry and year in the cleaned rows, to follow sectors over time."""
    return totals_by_industry_year(cleaned(spark, root))


def country_totals(spark: SparkSession, root: str) -> DataFrame:
    """Laid-off head count and number of reports per country in the cleaned rows."""
    return totals_by_label(cleaned(spark, root), "country")


def stage_totals(spark: SparkSession, root: str) -> DataFrame:
    """Laid-off head count and number of reports per funding stage in the cleaned rows."""
    return totals_by_label(cleaned(spark, root), "stage")


def company_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Companies appearing under several spellings that differ by case, accents or padding."""
    return spelling_variants(_raw(spark, root, balance=True))


# --------------------------------------------------------------------------
# DuckDB SQL stating what each report returns.  The tests
# run these over the same Parquet tables, registered as views by table name,
# and compare them with the Spark results.  Text keys are folded with
# strip_accents(lower(...)).
# --------------------------------------------------------------------------


def _fold_sql(column: str) -> str:
    return f"strip_accents(lower({column}))"


_RAW_TEXT = {"company", "location", "industry", "percentage_laid_off", "date", "stage", "country"}
_Q = {c: (f'"{c}"' if c == "date" else c) for c in LAYOFF_COLUMNS}
_COPY_KEYS_SQL = ", ".join(_fold_sql(_Q[c]) if c in _RAW_TEXT else _Q[c] for c in LAYOFF_COLUMNS)
_ORDER_ALL_SQL = ", ".join(f"{_Q[c]} NULLS FIRST" for c in LAYOFF_COLUMNS)
_PARSE_DATE_SQL = (
    "CASE WHEN regexp_full_match(\"date\", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') "
    "THEN CAST(try_strptime(\"date\", '%m/%d/%Y') AS DATE) END"
)
_CRYPTO_SQL = f"CASE WHEN {_fold_sql('industry')} LIKE '%crypto%' THEN 'Crypto' ELSE industry END"
_COUNTRY_SQL = f"CASE WHEN {_fold_sql('country')} LIKE '%united%states%' THEN 'United States' ELSE country END"

DEDUP_LAYOFFS_SQL = f"""
SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY {_COPY_KEYS_SQL} ORDER BY {_ORDER_ALL_SQL}) AS _rn
  FROM layoff_reports
) WHERE _rn = 1
"""

CLEAN_LAYOFFS_CTE = f"""
_dedup AS ({DEDUP_LAYOFFS_SQL}),
_std AS (
  SELECT trim(company, ' ') AS company, location,
         NULLIF({_CRYPTO_SQL}, '') AS industry,
         total_laid_off, percentage_laid_off,
         {_PARSE_DATE_SQL} AS "date",
         stage, {_COUNTRY_SQL} AS country, funds_raised_millions
  FROM _dedup
),
_donors AS (
  SELECT {_fold_sql('company')} AS _k, min(industry) AS _d
  FROM _std WHERE company IS NOT NULL AND industry IS NOT NULL GROUP BY 1
),
clean AS (
  SELECT s.company, s.location, coalesce(s.industry, d._d) AS industry, s.total_laid_off,
         s.percentage_laid_off, s."date", s.stage, s.country, s.funds_raised_millions
  FROM _std s LEFT JOIN _donors d ON {_fold_sql('s.company')} = d._k
  WHERE s.total_laid_off IS NOT NULL OR s.percentage_laid_off IS NOT NULL
)
"""


def _over_clean(body: str) -> str:
    return f"WITH {CLEAN_LAYOFFS_CTE} {body}"


def _percent_sql(part: str, whole: str) -> str:
    magnitude = f"((abs({part})::HUGEINT * 20000 + abs({whole})) // (2 * abs({whole})))"
    return (
        f"CASE WHEN {part} IS NULL OR {whole} IS NULL OR {whole} = 0 THEN NULL "
        f"ELSE CAST(sign({part}) * sign({whole}) * {magnitude} AS DOUBLE) / 100 END"
    )


CLEAN_LAYOFFS_SQL = _over_clean("SELECT * FROM clean")

TRIM_COMPANY_SQL = "SELECT * REPLACE (trim(company, ' ') AS company) FROM layoff_reports"

CANONICALIZE_LAYOFF_LABELS_SQL = (
    f"SELECT * REPLACE ({_CRYPTO_SQL} AS industry, {_COUNTRY_SQL} AS country) FROM layoff_reports"
)

PARSE_LAYOFF_DATES_SQL = f'SELECT * REPLACE ({_PARSE_DATE_SQL} AS "date") FROM layoff_reports'

BLANK_INDUSTRY_TO_NULL_SQL = "SELECT * REPLACE (NULLIF(industry, '') AS industry) FROM layoff_reports"

BACKFILL_INDUSTRY_SQL = f"""
WITH donors AS (
  SELECT {_fold_sql('company')} AS _k, min(industry) AS _d FROM layoff_reports
  WHERE company IS NOT NULL AND industry IS NOT NULL AND industry <> '' GROUP BY 1
)
SELECT r.company, r.location,
       CASE WHEN r.industry IS NULL OR r.industry = '' THEN coalesce(d._d, r.industry) ELSE r.industry END AS industry,
       r.total_laid_off, r.percentage_laid_off, r."date", r.stage, r.country, r.funds_raised_millions
FROM layoff_reports r LEFT JOIN donors d ON {_fold_sql('r.company')} = d._k
"""

DROP_UNUSABLE_LAYOFFS_SQL = (
    "SELECT * FROM layoff_reports WHERE total_laid_off IS NOT NULL OR percentage_laid_off IS NOT NULL"
)

INDUSTRY_DONOR_CANDIDATES_SQL = f"""
WITH r AS (
  SELECT company, NULLIF(industry, '') AS industry, {_fold_sql('company')} AS _k
  FROM layoff_reports WHERE company IS NOT NULL
),
g AS (
  SELECT _k, min(company) AS company, CAST(count(*) FILTER (WHERE industry IS NULL) AS BIGINT) AS missing_rows
  FROM r GROUP BY _k HAVING count(*) FILTER (WHERE industry IS NULL) > 0
),
d AS (SELECT _k, industry AS donor_industry, CAST(count(*) AS BIGINT) AS donor_rows
      FROM r WHERE industry IS NOT NULL GROUP BY _k, industry)
SELECT g.company, d.donor_industry, g.missing_rows, d.donor_rows FROM g JOIN d USING (_k)
"""

LAYOFFS_FOR_COMPANY_SQL = f"SELECT * FROM layoff_reports WHERE {_fold_sql('company')} = 'orvanta'"

LAYOFF_MAX_VALUES_SQL = _over_clean(
    "SELECT max(total_laid_off) AS max_total_laid_off, "
    f"(max(struct_pack(k := {_fold_sql('percentage_laid_off')}, v := percentage_laid_off))"
    " FILTER (WHERE percentage_laid_off IS NOT NULL)).v AS max_percentage_laid_off FROM clean"
)

FULL_SHUTDOWNS_SQL = _over_clean("SELECT * FROM clean WHERE TRY_CAST(percentage_laid_off AS DECIMAL(38,10)) = 1")

COMPANY_TOTALS_SQL = _over_clean(
    f"SELECT min(company) AS company, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs "
    f"FROM clean GROUP BY {_fold_sql('company')}"
)

GRAND_TOTAL_LAYOFFS_SQL = _over_clean("SELECT CAST(sum(total_laid_off) AS BIGINT) AS total_layoffs FROM clean")

LAYOFF_DATE_RANGE_SQL = _over_clean('SELECT min("date") AS first_date, max("date") AS last_date FROM clean')

YEARLY_TOTALS_SQL = _over_clean(
    'SELECT CAST(year("date") AS INTEGER) AS year, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs '
    "FROM clean GROUP BY 1"
)

MONTHLY_TOTALS_SQL = _over_clean(
    "SELECT strftime(\"date\", '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs "
    'FROM clean WHERE "date" IS NOT NULL GROUP BY 1'
)

ROLLING_MONTHLY_TOTAL_SQL = _over_clean(
    ", m AS (SELECT strftime(\"date\", '%Y-%m') AS month, CAST(sum(total_laid_off) AS BIGINT) AS tot_off "
    'FROM clean WHERE "date" IS NOT NULL GROUP BY 1) '
    "SELECT month, tot_off, CAST(sum(tot_off) OVER (ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING "
    "AND CURRENT ROW) AS BIGINT) AS rol_total FROM m"
)

INDUSTRY_RUNNING_TOTAL_SQL = _over_clean(
    'SELECT company, industry, "date", total_laid_off, '
    f"CAST(sum(total_laid_off) OVER (PARTITION BY {_fold_sql('industry')} ORDER BY \"date\" ASC NULLS FIRST "
    "RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS industry_running_total FROM clean"
)

_SHARE_BODY = (
    "SELECT company, industry, total_laid_off, sum_layoff, "
    + _percent_sql("total_laid_off", "sum_layoff")
    + " AS percentage FROM (SELECT company, industry, total_laid_off, "
    f"CAST(sum(total_laid_off) OVER (PARTITION BY {_fold_sql('industry')}) AS BIGINT) AS sum_layoff FROM clean"
)
INDUSTRY_SHARE_SQL = _over_clean(_SHARE_BODY + ")")
INDUSTRY_SHARE_NONNULL_SQL = _over_clean(
    _SHARE_BODY + " WHERE industry IS NOT NULL AND total_laid_off IS NOT NULL)"
)

_COMPANY_YEAR_SQL = (
    'SELECT min(company) AS company, CAST(year("date") AS INTEGER) AS year, '
    f"CAST(sum(total_laid_off) AS BIGINT) AS sum_layoff FROM clean GROUP BY {_fold_sql('company')}, 2"
)
COMPANY_YEAR_TOTALS_SQL = _over_clean(_COMPANY_YEAR_SQL)
COMPANY_YEAR_RANK_SQL = _over_clean(
    f", t AS ({_COMPANY_YEAR_SQL}) SELECT company, year, sum_layoff, "
    "CAST(dense_rank() OVER (PARTITION BY year ORDER BY sum_layoff DESC NULLS LAST) AS INTEGER) AS year_rank FROM t"
)
LAYOFF_YEARLY_RANKING_JOB_SQL = COMPANY_YEAR_RANK_SQL

INDUSTRY_YEAR_TOTALS_SQL = _over_clean(
    'SELECT min(industry) AS industry, CAST(year("date") AS INTEGER) AS year, '
    "CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs, CAST(count(*) AS BIGINT) AS reports "
    f"FROM clean GROUP BY {_fold_sql('industry')}, 2"
)

COUNTRY_TOTALS_SQL = _over_clean(
    "SELECT min(country) AS country, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs, "
    f"CAST(count(*) AS BIGINT) AS reports FROM clean GROUP BY {_fold_sql('country')}"
)

STAGE_TOTALS_SQL = _over_clean(
    "SELECT min(stage) AS stage, CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs, "
    f"CAST(count(*) AS BIGINT) AS reports FROM clean GROUP BY {_fold_sql('stage')}"
)

COMPANY_SPELLING_VARIANTS_SQL = f"""
SELECT min(trim(company, ' ')) AS company, CAST(count(DISTINCT company) AS BIGINT) AS spellings,
       CAST(count(*) AS BIGINT) AS row_count
FROM layoff_reports WHERE company IS NOT NULL
GROUP BY {_fold_sql("trim(company, ' ')")} HAVING count(DISTINCT company) > 1
"""
