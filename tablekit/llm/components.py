"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.sources.tables import stage_copy


def connected(links: DataFrame, folder: str) -> DataFrame:
    """(id, component) of every node of ``links`` (a, b), with the smallest id of its component.

    Each round hangs the neighbours of a node on the smallest one among them,
    first the larger neighbours and then the smaller ones, which turns every
    component into a star in a number of rounds that grows with the logarithm
    of its size.  Rounds are written below ``folder``.
    """
    spark = links.sparkSession
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before, number = stage_copy(spark, edges, f"{folder}/0"), None, 0
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
        large = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a != b").distinct()
        number += 1
        edges = stage_copy(spark, small, f"{folder}/{number}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
        before = now
