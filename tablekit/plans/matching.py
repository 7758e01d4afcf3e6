"""Find layoff reports that describe one layoff twice, so that totals do not count it twice.

No column tells that two reports mean the same layoff.  Reports that agree in
company, place and either head count or date are neighbours, and a model learns
from all neighbours which further agreements speak for one layoff.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.functions.text import fold
from tablekit.plans.layoffs import cleaned
from tablekit.sources.tables import workspace, write_table

# Least probability of one layoff for a pair to be reported.
CERTAIN = 0.9
# Steps of expectation maximisation; the patterns of agreement are few, so each takes no time.
STEPS = 200
# Agreement of two values, from 0 (close) to 2 (far apart); 1 also stands for a missing value.
LEVELS = 3
# How often each level occurs in reports of one layoff and of different ones, before anything is learned.
SAME, DIFFERENT = (0.8, 0.15, 0.05), (0.2, 0.3, 0.5)


def _agreement(name: str) -> Column:
    """How well two reports agree in a column in which reports of one layoff should be equal."""
    own, other = F.col(name), F.col(f"other.{name}")
    return F.when(own.isNull() | other.isNull(), 1).when(own == other, 0).otherwise(2)


def _days_apart() -> Column:
    days = F.abs(F.datediff("date", "other.date"))
    return F.when(days <= 7, 0).when(days <= 30, 1).otherwise(2)


def _counts_apart() -> Column:
    own, other = F.col("total_laid_off").cast("double"), F.col("other.total_laid_off").cast("double")
    ratio = F.least(own, other) / F.greatest(own, other, F.lit(1.0))
    return F.when(ratio.isNull(), 1).when(ratio >= 0.8, 0).when(ratio >= 0.5, 1).otherwise(2)


def learn_matches(patterns: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The probability that pairs with each pattern of agreement are matches, learned without examples.

    ``patterns`` has a row of levels for each pattern and ``counts`` its pairs.
    Expectation maximisation finds how often matches and others show each
    level, and the share of matches, that explain the counts best.
    """
    same, different = (np.tile(x, (patterns.shape[1], 1)) for x in (SAME, DIFFERENT))
    share, fields = 0.5, np.arange(patterns.shape[1])
    for _ in range(STEPS):
        match, other = share * same[fields, patterns].prod(1), (1 - share) * different[fields, patterns].prod(1)
        found = match / (match + other)
        share = np.clip((found * counts).sum() / counts.sum(), 0.001, 0.999)
        for weights, levels in ((found * counts, same), (counts - found * counts, different)):
            for k in fields:
                # The first guess counts as one pair, so no level becomes impossible.
                levels[k] = np.bincount(patterns[:, k], weights, LEVELS) + (SAME if levels is same else DIFFERENT)
            levels /= levels.sum(1, keepdims=True)
    return found


def _neighbours(reports: DataFrame, block: list[str], order: str, agreements: list[Column]) -> DataFrame:
    """Each report with the one before it by ``order`` among those equal in ``block``: one pair for a report, not all pairs of a block."""
    columns = [name for name in reports.columns if name != "_company"]
    known = reduce(Column.__and__, (F.col(name).isNotNull() for name in [*block, order] if name != "location"))
    before = F.lag(F.struct(*columns)).over(Window.partitionBy(*block).orderBy(order, *columns))
    pairs = reports.where(known).withColumn("other", before).where("other IS NOT NULL")
    return pairs.withColumn("pattern", F.array(*(level.cast("int") for level in agreements)))


def repeated_reports(clean: DataFrame, path: str, certain: float = CERTAIN) -> DataFrame:
    """Pairs of reports in ``clean`` that tell of one layoff with another date or head count.

    Returns company, location, date and total_laid_off of the later or larger
    report, the same two of the other one, and the probability that both mean
    one layoff.  Equal rows count once: removing copies is a step of its own.
    Reports without a company are never paired.  ``path`` keeps the pairs
    between learning and answering.
    """
    spark = clean.sparkSession
    reports = clean.distinct().withColumn("_company", fold("company"))
    others = [_agreement(name) for name in ("percentage_laid_off", "industry", "stage", "funds_raised_millions")]
    found = []
    for name, block, order, apart in (
        ("date", ["_company", "location", "total_laid_off"], "date", _days_apart()),
        ("count", ["_company", "location", "date"], "total_laid_off", _counts_apart()),
    ):
        write_table(_neighbours(reports, block, order, [apart, *others]), f"{path}/{name}")
        pairs = spark.read.parquet(f"{path}/{name}").where(~F.col(order).eqNullSafe(F.col(f"other.{order}")))
        # At most one row for each combination of levels.
        counted = pairs.groupBy("pattern").count().collect()
        if not counted:
            continue
        chances = learn_matches(np.array([r["pattern"] for r in counted]), np.array([r["count"] for r in counted], float))
        table = spark.createDataFrame([(r["pattern"], float(p)) for r, p in zip(counted, chances, strict=True) if p >= certain], "pattern array<int>, probability double")
        found.append(pairs.join(F.broadcast(table), "pattern"))
    columns = ["company", "location", "date", "total_laid_off", "other_date", "other_total_laid_off", "probability"]
    if not found:
        return clean.select("company", "location", "date", "total_laid_off", F.col("date").alias("other_date"), F.col("total_laid_off").alias("other_total_laid_off"), F.lit(1.0).alias("probability")).limit(0)
    return reduce(DataFrame.unionByName, found).withColumns({"other_date": F.col("other.date"), "other_total_laid_off": F.col("other.total_laid_off")}).select(*columns)


def match_repeated_layoffs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of cleaned layoff reports that likely describe one layoff."""
    return repeated_reports(cleaned(spark, root), workspace(spark, "repeated_layoffs"))
