"""Ready-made jobs over a folder of project tables.

Every job is ``job(spark, data_dir) -> DataFrame``: it reads the tables it
needs from ``<data_dir>/<table>.parquet`` and returns its result lazily
(jobs that store tables write them first and return what they read back).
Constants ending in ``_SQL`` state the same result in standard SQL over the
same tables; the test-suite runs them in DuckDB and compares.
"""
