"""Reports and jobs.  Each public query takes ``(spark, root)``, where ``root``
is a folder holding the tables as ``<name>.parquet``, and returns a DataFrame."""
