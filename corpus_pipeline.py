"""Prepare a corpus for language-model training: ``run(spark, root)`` applies ``STAGES`` in order.

Each stage is a function of (spark, docs, root).  Its result is written as
Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablekit.llm.stages import keep_first_copies, keep_known_languages, keep_one_of_near_copies, mix_to_targets, pack_sequences
from tablekit.sources.tables import stage_copy, table_path, workspace

STAGES = [
    ("language", keep_known_languages),
    ("exact copies", keep_first_copies),
    ("near copies", keep_one_of_near_copies),
    ("mixture", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to ``<root>/documents.parquet``; returns the packed pieces."""
    docs = spark.read.parquet(table_path(root, "documents"))
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage_copy(spark, stage(spark, docs, root), f"{folder}/{number}")
    return docs
