"""tablekit: Spark-native operators and jobs for cleaning, exploring and maintaining tables.

The package is organised by layer:

* ``functions`` -- column expressions (case- and accent-insensitive text keys,
  strict date parsing, exact decimal arithmetic).
* ``sources`` -- declared table schemas, readers, staged copies and the job workspace.
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (deduplication,
  folded grouping, skew-safe numbering and ranking, guarded mutations, checks).
* ``plans`` -- the reports and jobs themselves, each taking ``(spark, root)``
  where ``root`` is a folder of Parquet tables.
* ``streaming`` -- Structured Streaming versions of the ingest-side jobs.
"""

__version__ = "0.1.0"
