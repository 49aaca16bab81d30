"""Tables in Spark's catalog: a namespace that is created, emptied and described from one specification.

All tables made here are external and lie in fresh folders of the scratch space.  Dropping one takes it out of the
catalog and leaves its files to the storage's own retention, so readers that still hold it finish undisturbed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.session import scratch_path


def create_namespace(spark: SparkSession, name: str) -> None:
    """Create a namespace unless it is there."""
    if not spark.catalog.databaseExists(name):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{scratch_path(spark, name)}'")


def store_table(df: DataFrame, namespace: str, name: str) -> None:
    """Store ``df`` as a table of the namespace, in place of one that has the same name."""
    df.write.mode("overwrite").option("path", scratch_path(df.sparkSession, name)).saveAsTable(f"{namespace}.{name}")


def held_tables(spark: SparkSession, namespace: str) -> dict[str, DataFrame]:
    """All tables and views of a namespace by name."""
    return {t.name: spark.table(f"{namespace}.`{t.name}`") for t in spark.catalog.listTables(namespace) if not t.isTemporary}


def reset_namespace(spark: SparkSession, namespace: str, tables: dict[str, str]) -> None:
    """Drop everything that a namespace holds and create its tables anew, without rows.

    ``tables`` has the columns and types of each table.  Tables that it doesn't name are dropped like the others.
    """
    create_namespace(spark, namespace)
    for held in spark.catalog.listTables(namespace):
        if not held.isTemporary:
            spark.sql(f"DROP {'VIEW' if held.tableType == 'VIEW' else 'TABLE'} IF EXISTS {namespace}.`{held.name}`")
    for name, columns in tables.items():
        spark.sql(f"CREATE TABLE {namespace}.{name} ({columns}) USING parquet LOCATION '{scratch_path(spark, name)}'")


def describe_namespace(spark: SparkSession, namespace: str) -> DataFrame:
    """Rows (table, column, type, rows) for every column found in a namespace."""
    empty = spark.createDataFrame([], "`table` string, column string, type string, rows long")
    found = []
    for name, table in held_tables(spark, namespace).items():
        columns = [F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type")) for f in table.schema]
        found.append(table.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table"), F.explode(F.array(*columns)).alias("x"), "rows")
                     .select("table", "x.column", "x.type", "rows"))
    return reduce(DataFrame.unionByName, found, empty)
