"""starloom: raw music-activity and border-arrival files turned into star schemas with Spark.

The package is a set of DataFrame -> DataFrame functions (``functions``,
``operators``, ``plans``) with I/O at the edges (``sources``, ``sinks``,
``streaming``).  ``jobs`` holds ready-made jobs that read the project tables
from a folder of Parquet files and return a result DataFrame.
"""

__all__ = ["functions", "operators", "plans", "sources", "sinks", "streaming", "jobs"]
