"""Operators for preparing large text corpora for language-model training.

Each module holds one operator with a general interface on DataFrames and a
thin function of ``(spark, root)`` that applies it to ``<root>/documents.parquet``.
Spark partitions and shuffles the work; numpy or Arrow code runs inside tasks
on bounded slices.
"""
