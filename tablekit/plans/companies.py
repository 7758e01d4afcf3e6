"""Follow companies through their layoffs, repair their names, and account for the cleaning of the feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.dates import parse_mdy
from tablekit.functions.text import fold
from tablekit.operators.clean import backfill_by_key, blank_to_null, copy_keys, deduplicate, drop_unusable_rows, trim_columns
from tablekit.plans.layoffs import CLEAN_LAYOFFS_CTE, DEDUP_LAYOFFS_SQL, MEASURES, cleaned, standardize_labels
from tablekit.sources.schemas import LAYOFF_COLUMNS
from tablekit.sources.tables import checkpointed, read_table, stage_copy, task_count, workspace


def layoff_rounds(clean: DataFrame) -> DataFrame:
    """One row per company and layoff date: its number, head count, days since the round before, and total so far.

    Rows are summed by spelling and date first, so a window holds one row for
    each date of a company, however many reports it has.
    """
    dated = clean.where("company IS NOT NULL AND date IS NOT NULL")
    spelled = dated.groupBy("company", "date").agg(F.sum("total_laid_off").alias("laid_off"))
    rounds = spelled.groupBy(fold("company").alias("_key"), "date").agg(F.min("company").alias("company"), F.sum("laid_off").alias("laid_off"))
    by_date = Window.partitionBy("_key").orderBy("date")
    return rounds.select(
        F.min("company").over(Window.partitionBy("_key")).alias("company"),
        "date",
        F.row_number().over(by_date).alias("round_no"),
        "laid_off",
        F.date_diff("date", F.lag("date").over(by_date)).alias("days_since_previous"),
        F.sum("laid_off").over(by_date.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("total_so_far"),
    )


def _without_each_letter(name: Column) -> Column:
    """Hashes of ``name`` without its first, second ... character."""
    rest = lambda k: F.concat(name.substr(F.lit(1), k - 1), name.substr(k + 1, F.length(name)))
    return F.when(F.length(name) > 0, F.transform(F.sequence(F.lit(1), F.length(name)), lambda k: F.xxhash64(rest(k)))).otherwise(F.array().cast("array<bigint>"))


def typo_suggestions(clean: DataFrame) -> DataFrame:
    """For each company, the most frequent company of the same place whose name differs by one character.

    Names that differ by one character are equal once that character is left
    out, so they meet in joins on hashes of the shortened names.  Of names with
    a replaced character no more meet than there are characters.
    """
    spelled = clean.where("company IS NOT NULL").groupBy("company", "location").agg(F.count("*").alias("rows"))
    placed = checkpointed(
        spelled.groupBy(fold("company").alias("name"), fold("location").alias("place")).agg(F.min("company").alias("company"), F.sum("rows").alias("rows"))
    )
    names = checkpointed(placed.groupBy("name").agg(F.min("company").alias("company"), F.sum("rows").alias("rows")))
    whole = names.select("name", "rows", F.xxhash64("name").alias("hash"))
    shorter = names.select("name", "rows", F.posexplode(_without_each_letter(F.col("name"))).alias("at", "hash"))

    def near(rare: DataFrame, frequent: DataFrame, keys: list[str]) -> DataFrame:
        frequent = frequent.select(*keys, F.col("name").alias("other"), F.col("rows").alias("other_rows"))
        met = rare.join(frequent, keys).where("rows < other_rows").select("name", "other")
        return met.where(F.levenshtein("name", "other", 1) == 1)

    pairs = near(shorter, shorter, ["at", "hash"]).union(near(shorter, whole, ["hash"])).union(near(whole, shorter, ["hash"])).distinct()
    places = placed.where("place IS NOT NULL").select("name", "place")
    shared = pairs.join(places, "name").join(places.withColumnRenamed("name", "other"), ["other", "place"]).select("name", "other").distinct()
    others = names.select(F.col("name").alias("other"), F.struct((-F.col("rows")).alias("less"), F.col("company").alias("company")).alias("found"))
    best = shared.join(others, "other").groupBy("name").agg(F.min("found").alias("found"))
    return names.join(best, "name").select(
        "company",
        F.col("rows").alias("row_count"),
        F.col("found.company").alias("suggested_company"),
        (-F.col("found.less")).alias("suggested_row_count"),
    )


def filled_history(clean: DataFrame) -> DataFrame:
    """``clean`` with missing stages and funds filled from what the company's other reports say.

    The value comes from the latest date up to the report's own that has one,
    or else from the earliest date after it: of several on a day the smallest
    stage and the largest funds.  Reports without a company or a date neither
    give nor get values.

    The history has one row for each company and day, so a company with very
    many reports has no more rows there than days, and the reports are joined
    to it by company and day.
    """
    keyed = clean.withColumn("_company", fold("company"))
    days = keyed.where("_company IS NOT NULL AND date IS NOT NULL").groupBy("_company", "date")
    days = days.agg(F.min("stage").alias("stage"), F.max("funds_raised_millions").alias("funds_raised_millions"))
    by_date = Window.partitionBy("_company").orderBy("date")
    until, since = by_date.rowsBetween(Window.unboundedPreceding, 0), by_date.rowsBetween(0, Window.unboundedFollowing)
    gaps = ["stage", "funds_raised_millions"]
    known = days.select("_company", "date", *(F.coalesce(F.last(c, True).over(until), F.first(c, True).over(since)).alias(f"_{c}") for c in gaps))
    filled = keyed.join(known, ["_company", "date"], "left").withColumns({c: F.coalesce(c, f"_{c}") for c in gaps})
    return filled.select(*clean.columns)


def company_records(clean: DataFrame) -> DataFrame:
    """One record for each company: what most of its reports say, what was last known, and its layoffs in all.

    Industry, location and country are those on the most reports, the smallest
    of equals.  Stage and funds are those of the latest date that has them,
    undated reports counting as oldest.  Reports are counted by value and summed
    by company before they meet, so no company is gathered row by row.
    """
    keyed = clean.where("company IS NOT NULL").withColumn("_company", fold("company"))
    usual = ["industry", "location", "country"]
    named = F.explode(F.array(*(F.struct(F.lit(c).alias("name"), F.col(c).alias("value")) for c in usual)))
    counts = keyed.select("_company", named.alias("x")).where("x.value IS NOT NULL").groupBy("_company", "x").agg((-F.count("*")).alias("less"))
    most = counts.groupBy("_company").agg(*(F.min(F.when(F.col("x.name") == c, F.struct("less", "x.value"))).getField("value").alias(c) for c in usual))
    day = F.coalesce(F.unix_date("date"), F.lit(-(1 << 30)))
    known = lambda c, sign: F.when(F.col(c).isNotNull(), F.struct((sign * day).alias("day"), F.col(c).alias("value")))
    totals = keyed.groupBy("_company").agg(
        F.min("company").alias("company"),
        F.min(known("stage", -1)).getField("value").alias("stage"),
        F.max(known("funds_raised_millions", 1)).getField("value").alias("funds_raised_millions"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("row_count"),
        F.sum("total_laid_off").alias("sum_of_layoffs"),
    )
    return totals.join(most, "_company", "left").select(
        "company", *usual, "stage", "funds_raised_millions", "first_date", "last_date", "row_count", "sum_of_layoffs"
    )


def cleaning_steps(raw: DataFrame) -> DataFrame:
    """Rows before, affected by and after each step of the layoff cleaning, and the copies that survive it."""
    raw = raw.select(*LAYOFF_COLUMNS)
    unique = checkpointed(deduplicate(raw))
    kept = ["company", "industry", "country", "date"]
    changed = lambda name: ~F.col(name).eqNullSafe(F.col(f"_{name}"))
    labelled = standardize_labels(trim_columns(unique.withColumns({f"_{name}": F.col(name) for name in kept}), ["company"]))
    parsed = labelled.withColumn("date", parse_mdy("date"))
    first = parsed.agg(
        F.count("*").alias("rows"),
        F.count_if(changed("company")).alias("trimmed"),
        F.count_if(changed("industry") | changed("country")).alias("labelled"),
        F.count_if(F.col("_date").isNotNull() & F.col("date").isNull()).alias("undated"),
        F.count_if(F.col("industry") == "").alias("blank"),
        F.count_if(F.nullif("industry", F.lit("")).isNull()).alias("missing"),
    ).first()
    filled = checkpointed(backfill_by_key(blank_to_null(parsed.select(*LAYOFF_COLUMNS), ["industry"]), "company", "industry"))
    missing = filled.where("industry IS NULL").count()
    clean = drop_unusable_rows(filled, MEASURES)
    left = clean.count()
    keys = [f"_k{k}" for k in range(len(LAYOFF_COLUMNS))]
    groups = copy_keys(clean).select(*keys).repartition(task_count(clean, left), *keys).distinct().count()
    total, rows = raw.count(), first["rows"]
    steps = [
        ("deduplicate", total, total - rows, rows),
        ("trim_company", rows, first["trimmed"], rows),
        ("canonicalize_labels", rows, first["labelled"], rows),
        ("parse_dates", rows, first["undated"], rows),
        ("blank_industry", rows, first["blank"], rows),
        ("backfill_industry", rows, first["missing"] - missing, rows),
        ("drop_unusable", rows, rows - left, left),
        ("remaining_copies", left, left - groups, left),
    ]
    numbered = [(k, *step) for k, step in enumerate(steps, 1)]
    return raw.sparkSession.createDataFrame(numbered, "step_no int, step string, rows_in bigint, affected_rows bigint, rows_out bigint")


def company_layoff_rounds(spark: SparkSession, root: str) -> DataFrame:
    """How soon each company laid off again, and how many people in all so far."""
    return layoff_rounds(cleaned(spark, root))


def company_typo_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """Likely right names of companies that a typing error splits, so that totals and ranks can be repaired."""
    return typo_suggestions(cleaned(spark, root))


def fill_funding_history(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned reports with stage and funds filled from the company's history."""
    return filled_history(cleaned(spark, root))


def company_master(spark: SparkSession, root: str) -> DataFrame:
    """Write the company table and return it."""
    return stage_copy(spark, company_records(cleaned(spark, root)), f"{workspace(spark, 'companies')}/company_master")


def layoff_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """What each step of the cleaning does to the raw feed."""
    return cleaning_steps(read_table(spark, root, "layoff_reports"))


# --------------------------------------------------------------------------
# DuckDB SQL stating what each report returns, for the tests.
# --------------------------------------------------------------------------

COMPANY_LAYOFF_ROUNDS_SQL = f"""
WITH {CLEAN_LAYOFFS_CTE}, r AS (
  SELECT strip_accents(lower(company)) AS k, "date", min(company) AS c, sum(total_laid_off) AS s
  FROM clean WHERE company IS NOT NULL AND "date" IS NOT NULL GROUP BY 1, 2
)
SELECT min(c) OVER (PARTITION BY k) AS company, "date", CAST(row_number() OVER w AS INTEGER) AS round_no,
       CAST(s AS BIGINT) AS laid_off, date_diff('day', lag("date") OVER w, "date") AS days_since_previous,
       CAST(sum(s) OVER w AS BIGINT) AS total_so_far
FROM r WINDOW w AS (PARTITION BY k ORDER BY "date")
"""

COMPANY_TYPO_SUGGESTIONS_SQL = f"""
WITH {CLEAN_LAYOFFS_CTE},
g AS (SELECT strip_accents(lower(company)) AS k, min(company) AS company, count(*) AS n FROM clean WHERE company IS NOT NULL GROUP BY 1),
p AS (SELECT DISTINCT strip_accents(lower(company)) AS k, strip_accents(lower(location)) AS l FROM clean WHERE company IS NOT NULL AND location IS NOT NULL),
near AS (
  SELECT DISTINCT a.k, b.k AS o FROM p a JOIN p b ON a.l = b.l AND abs(length(a.k) - length(b.k)) <= 1 AND a.k <> b.k
  WHERE levenshtein(a.k, b.k) = 1
),
ranked AS (
  SELECT s.company, s.n AS row_count, t.company AS suggested_company, t.n AS suggested_row_count,
         row_number() OVER (PARTITION BY s.k ORDER BY t.n DESC, t.company) AS place
  FROM near JOIN g s ON s.k = near.k JOIN g t ON t.k = near.o WHERE t.n > s.n
)
SELECT * EXCLUDE (place) FROM ranked WHERE place = 1
"""

LAYOFF_CLEANING_REPORT_SQL = f"""
WITH {CLEAN_LAYOFFS_CTE},
d AS ({DEDUP_LAYOFFS_SQL}),
labels AS (
  SELECT *, CASE WHEN strip_accents(lower(industry)) LIKE '%crypto%' THEN 'Crypto' ELSE industry END AS i,
         CASE WHEN strip_accents(lower(country)) LIKE '%united%states%' THEN 'United States' ELSE country END AS c FROM d
),
n AS (
  SELECT (SELECT count(*) FROM layoff_reports) AS raw, (SELECT count(*) FROM d) AS uniq, (SELECT count(*) FROM clean) AS clean,
    (SELECT count(*) FROM d WHERE company <> trim(company, ' ')) AS trimmed,
    (SELECT count(*) FROM labels WHERE i IS DISTINCT FROM industry OR c IS DISTINCT FROM country) AS labelled,
    (SELECT count("date") FROM d) - (SELECT count("date") FROM _std) AS undated,
    (SELECT count(*) FROM labels WHERE i = '') AS blank,
    (SELECT count(*) FROM _std JOIN _donors ON strip_accents(lower(company)) = _k WHERE industry IS NULL) AS filled,
    (SELECT count(*) FROM (SELECT DISTINCT lower(strip_accents(company)), lower(strip_accents(location)), lower(strip_accents(industry)),
       total_laid_off, lower(percentage_laid_off), "date", lower(strip_accents(stage)), lower(strip_accents(country)), funds_raised_millions FROM clean)) AS sets
)
SELECT 1 AS step_no, 'deduplicate' AS step, raw AS rows_in, raw - uniq AS affected_rows, uniq AS rows_out FROM n
UNION ALL SELECT 2, 'trim_company', uniq, trimmed, uniq FROM n
UNION ALL SELECT 3, 'canonicalize_labels', uniq, labelled, uniq FROM n
UNION ALL SELECT 4, 'parse_dates', uniq, undated, uniq FROM n
UNION ALL SELECT 5, 'blank_industry', uniq, blank, uniq FROM n
UNION ALL SELECT 6, 'backfill_industry', uniq, filled, uniq FROM n
UNION ALL SELECT 7, 'drop_unusable', uniq, uniq - clean, clean FROM n
UNION ALL SELECT 8, 'remaining_copies', clean, clean - sets, clean FROM n
"""

_SOURCE_SQL = "SELECT {pick} FROM days d WHERE d.k = r.k AND d.\"date\" {side} r.\"date\" AND d.{column} IS NOT NULL"


def _known_sql(column: str) -> str:
    before = _SOURCE_SQL.format(pick=f'arg_max(d.{column}, d."date")', side="<=", column=column)
    after = _SOURCE_SQL.format(pick=f'arg_min(d.{column}, d."date")', side=">", column=column)
    return f"coalesce(r.{column}, ({before}), ({after})) AS {column}"


FILL_FUNDING_HISTORY_SQL = f"""
WITH {CLEAN_LAYOFFS_CTE}, keyed AS (SELECT *, strip_accents(lower(company)) AS k FROM clean),
days AS (SELECT k, "date", min(stage) AS stage, max(funds_raised_millions) AS funds_raised_millions FROM keyed GROUP BY ALL)
SELECT company, location, industry, total_laid_off, percentage_laid_off, "date",
       {_known_sql("stage")}, country, {_known_sql("funds_raised_millions")}
FROM keyed r
"""

COMPANY_MASTER_SQL = f"""
WITH {CLEAN_LAYOFFS_CTE}, keyed AS (
  SELECT *, strip_accents(lower(company)) AS k, coalesce("date", DATE '0001-01-01') AS day FROM clean WHERE company IS NOT NULL
), {", ".join(f"_{c} AS (SELECT k, {c} FROM keyed WHERE {c} IS NOT NULL GROUP BY k, {c} QUALIFY row_number() OVER (PARTITION BY k ORDER BY count(*) DESC, {c}) = 1)" for c in ("industry", "location", "country"))},
_stage AS (SELECT k, stage FROM keyed WHERE stage IS NOT NULL QUALIFY row_number() OVER (PARTITION BY k ORDER BY day DESC, stage) = 1),
_funds AS (SELECT k, funds_raised_millions FROM keyed WHERE funds_raised_millions IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY k ORDER BY day DESC, funds_raised_millions DESC) = 1),
totals AS (SELECT k, min(company) AS company, min("date") AS first_date, max("date") AS last_date, count(*) AS row_count,
                  CAST(sum(total_laid_off) AS BIGINT) AS sum_of_layoffs FROM keyed GROUP BY k)
SELECT company, industry, location, country, stage, funds_raised_millions, first_date, last_date, row_count, sum_of_layoffs
FROM totals LEFT JOIN _industry USING (k) LEFT JOIN _location USING (k) LEFT JOIN _country USING (k)
LEFT JOIN _stage USING (k) LEFT JOIN _funds USING (k)
"""
