"""Groups of items that are linked through shared keys, directly or through chains of any length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import scratch_path


def linked_groups(links: DataFrame, item: str, keys: list[str]) -> DataFrame:
    """Rows (item, first) with the lowest item that each one is linked to, itself included.

    ``links`` has a row for each item and key it holds; items with an equal key belong together, and NULL keys link
    nothing.  In every round an item takes the lowest name known to any item of its keys, and then the name that this
    one has found, so names travel ever longer steps and long chains need few rounds.  All steps are minima per item or
    key, so a key shared by very many items is reduced before it is shuffled.  Each round is written as a table.
    """
    spark = links.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = scratch_path(spark, name)
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    key = F.when(F.forall(F.array(*[F.col(k).isNotNull() for k in keys]), lambda x: x), F.struct(*keys))
    edges = stored(links.select(F.col(item).alias("item"), key.alias("key")).distinct(), "group-edges")
    names = edges.select("item", F.col("item").alias("first")).distinct()
    # Only keys that several items hold can link anything.
    shared = edges.where("key is not null").groupBy("key").agg(F.min("item").alias("a"), F.max("item").alias("b")).where("a < b").select("key")
    edges = stored(edges.join(shared, "key"), "group-links")
    names = stored(names, "group-names")
    while True:
        lowest = edges.join(names, "item").groupBy("key").agg(F.min("first").alias("first"))
        taken = edges.join(lowest, "key").groupBy("item").agg(F.min("first").alias("taken"))
        now = names.join(taken, "item", "left").select("item", F.least("first", "taken").alias("first"), F.col("first").alias("before"))
        now = stored(now, "group-names")
        onward = now.select(F.col("item").alias("first"), F.col("first").alias("onward"))
        jumped = now.join(onward, "first").select("item", F.col("onward").alias("first"), "before")
        now = stored(jumped, "group-names")
        if now.where("first != before").isEmpty():
            return now.select("item", "first")
        names = now.drop("before")
