"""Mix sources to target weights by Poisson replication.

Each source has a mean repetition rate: its target share of the output over
its share of the input.  A document's number of copies is drawn from the
Poisson distribution with that mean by inverting its cumulative distribution
at a number hashed from the seed and the document, so a rerun or a recomputed
task draws the same copies.  Copies are then shuffled globally by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablekit.sources.tables import table_path

SEED = 17
# Weight of a source when none are given: its size to this power, which damps large sources.
TEMPER = 0.5
# Mean copies of a document at most; a few texts repeated more often would be learned by heart.
MOST = 16.0


def _uniform(*parts: Column) -> Column:
    """A number from 0 to 1 (exclusive) from 52 hashed bits."""
    return (F.shiftrightunsigned(F.xxhash64(*parts), 12) + F.lit(0.5)) / F.lit(float(1 << 52))


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2 ... events at a mean of ``rate``, as far as doubles tell them from 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 40).cast("int")
    start = F.struct((-rate).alias("log"), F.exp(-rate).alias("sum"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log = state["log"] + F.ln(rate) - F.ln(k.cast("double"))
        total = state["sum"] + F.exp(log)
        return F.struct(log.alias("log"), total.alias("sum"), F.concat(state["steps"], F.array(total)).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda state: state["steps"])).otherwise(F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, most: float = MOST) -> DataFrame:
    """Mean copies of a document by source: (source, share, target, rate).

    Shares are of characters.  ``weights`` names the target weight of each
    source, and sources it leaves out get none; without it a source weighs its
    size to the power ``TEMPER``.  The output is ``epochs`` times the input, or
    less where a source is so small that it would need a rate above ``most``.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.length(F.coalesce("text", F.lit(""))) + F.lit(1)).cast("double").alias("size"))
    if weights is None:
        weight = F.pow("size", F.lit(TEMPER))
    else:
        named = [F.when(F.col("source") == name, F.lit(float(value))) for name, value in weights.items()]
        weight = F.coalesce(*named, F.lit(0.0))
    sizes = sizes.withColumn("weight", weight)
    everywhere = Window.partitionBy()  # over one row for each source
    share = F.col("size") / F.sum("size").over(everywhere)
    target = F.col("weight") / F.nullif(F.sum("weight").over(everywhere), F.lit(0.0))
    return sizes.select(
        "source", share.alias("share"), F.coalesce(target, F.lit(0.0)).alias("target"), F.least(F.coalesce(epochs * target / share, F.lit(0.0)), F.lit(float(most))).alias("rate")
    )


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, epochs: float = 1.0, seed: int = SEED) -> DataFrame:
    """Copies of ``docs`` in the target mixture, in random order, with their number as ``copy`` from 1.

    A null source is a source of its own.  Rows with the same id and text draw
    the same number of copies.  A column of ``docs`` named ``copy`` is replaced.
    """
    rates = source_rates(docs, weights, epochs).select(F.col("source").alias("_source"), poisson_steps(F.col("rate")).alias("_steps"))
    draw = _uniform(F.lit(seed), F.col("doc_id"), F.col("text"))
    copies = F.size(F.filter("_steps", lambda step: step <= F.col("_draw")))
    mixed = (
        docs.withColumn("_draw", draw)
        .join(rates, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_copies", copies)
        .where("_copies > 0")
        .select(*[name for name in docs.columns if name != "copy"], F.explode(F.sequence(F.lit(1), F.col("_copies"))).alias("copy"))
    )
    place = F.xxhash64(F.lit(seed + 1), F.col("doc_id"), F.col("copy"), F.length("text"))
    return mixed.withColumn("_place", place).orderBy("_place").drop("_place")


def corpus_mixture(spark: SparkSession, root: str) -> DataFrame:
    """``mix_sources`` of ``<root>/documents.parquet`` with weights damped by size, as large as the input."""
    return mix_sources(spark.read.parquet(table_path(root, "documents")))
