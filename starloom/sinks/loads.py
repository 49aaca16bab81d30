"""Load policies for star tables stored as Parquet.

Plain Parquet has no MERGE, and a job cannot overwrite a path it reads.  So
merges are pure functions of (stored, incoming) and their result goes to a
new snapshot folder; ``Snapshots`` finds the newest complete one.  Appends
and insert-only loads add files next to the stored ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.operators.selection import first_and_last_by, first_by
from starloom.session import list_dirs, path_exists


def load_append(df: DataFrame, path: str, target_schema: StructType | None = None) -> None:
    """Append ``df`` to the table at ``path``, matching columns by position, keeping every row.

    Columns take the stored table's names and types in order (the incoming
    names do not matter).
    """
    spark = df.sparkSession
    schema = target_schema or spark.read.parquet(path).schema
    if len(schema.fields) != len(df.columns):
        raise ValueError(f"append needs {len(schema.fields)} columns, got {len(df.columns)}")
    aligned = df.toDF(*schema.fieldNames()).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
    aligned.write.mode("append").parquet(path)


def load_replace(df: DataFrame, path: str) -> None:
    """Empty the table at ``path`` and load ``df`` into it (truncate, then insert)."""
    df.write.mode("overwrite").parquet(path)


def insert_new_keys(batch: DataFrame, path: str, keys: list[str], order_cols: list,
                    columns: list[str] | None = None) -> None:
    """Insert the first row of each key of ``batch`` whose key is not stored yet.

    ``order_cols`` order the rows inside the batch (they need not be stored);
    ``columns`` are the stored columns (default: all of the batch).  Stored rows
    never change, so per key the stored row is the first one of the earliest
    batch holding it, and reloading a batch adds nothing.  Rows with a NULL key
    are left out.
    """
    spark = batch.sparkSession
    columns = columns or batch.columns
    values = [c for c in columns if c not in keys]
    first = first_by(batch.dropna(subset=keys), keys, list(order_cols) + values, values).select(*columns)
    if path_exists(spark, path):
        stored = spark.read.parquet(path).select(*keys)
        first = first.join(stored, keys, "left_anti")
    first.write.mode("append").parquet(path)


def merge_keep_and_update(stored: DataFrame | None, batch: DataFrame, keys: list[str],
                          order_cols: list, kept: list[str], updated: list[str]) -> DataFrame:
    """Insert new keys; for stored keys update only the ``updated`` columns.

    Within the batch, ``kept`` columns come from each key's first row and
    ``updated`` columns from its last row (by ``order_cols``).  Presence in the
    batch, not a non-NULL value, decides an update, so an incoming NULL also
    overwrites.  Both sides are one row per key, so the full outer join never
    sees a skewed key.
    """
    incoming = first_and_last_by(batch, keys, order_cols, kept, updated).withColumn("_in", F.lit(True))
    if stored is None:
        return incoming.select(*keys, *kept, *updated)
    s = stored.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in kept + updated],
                      F.lit(True).alias("_st"))
    merged = s.join(incoming, keys, "full_outer")
    has_stored, has_in = F.col("_st").isNotNull(), F.col("_in").isNotNull()
    out = [F.when(has_stored, F.col(f"_s_{c}")).otherwise(F.col(c)).alias(c) for c in kept]
    out += [F.when(has_in, F.col(c)).otherwise(F.col(f"_s_{c}")).alias(c) for c in updated]
    return merged.select(*keys, *out)


def merge_replace_rows(stored: DataFrame | None, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``batch`` replace stored rows with the same key; other stored rows stay.

    Rows sharing a key inside the batch are copies of one event, so any one
    of them is kept.
    """
    incoming = batch.dropDuplicates(keys)
    if stored is None:
        return incoming
    return stored.join(incoming.select(*keys), keys, "left_anti").unionByName(incoming)


def committed_runs(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the ``run=<n>`` folders below ``root`` that were written to the end."""
    return sorted(int(name[4:]) for name in list_dirs(spark, root)
                  if name.startswith("run=") and path_exists(spark, f"{root}/{name}/_SUCCESS"))


class Snapshots:
    """Versioned snapshots of one table under ``root/v=<n>``; the newest committed one is current."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def versions(self) -> list[int]:
        """Numbers of the committed snapshots (those with a success marker), ascending."""
        out = []
        for name in list_dirs(self.spark, self.root):
            if name.startswith("v=") and path_exists(self.spark, f"{self.root}/{name}/_SUCCESS"):
                out.append(int(name[2:]))
        return sorted(out)

    def current_version(self) -> int | None:
        """The newest committed snapshot number, or None before the first commit."""
        v = self.versions()
        return v[-1] if v else None

    def path(self, version: int) -> str:
        """Folder of snapshot ``version``."""
        return f"{self.root}/v={version}"

    def read(self, version: int | None = None) -> DataFrame | None:
        """Rows of snapshot ``version`` (default: the current one), or None when there is none."""
        version = self.current_version() if version is None else version
        return None if version is None else self.spark.read.parquet(self.path(version))

    def commit(self, df: DataFrame, version: int | None = None) -> int:
        """Write ``df`` as snapshot ``version`` (default: next) and return its number.

        Rewriting an existing version with the same input gives the same rows,
        which makes a replayed commit harmless.
        """
        if version is None:
            cur = self.current_version()
            version = 0 if cur is None else cur + 1
        df.write.mode("overwrite").parquet(self.path(version))
        return version
