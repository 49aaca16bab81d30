"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.session import checkpoint_root


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Rows (node, root) with the smallest node of each component; roots themselves have no row.

    Large-star and small-star steps alternate until every node points at its root.  Both shrink each
    neighbourhood to its minimum, so a node with very many edges stays an ordinary join key.
    """
    checkpoint_root(edges.sparkSession)
    stars = (edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
             .where("u != v").distinct().checkpoint())
    before = None
    while True:
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = stars.union(stars.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).union(least)
        stars = small.where("u != v").distinct().checkpoint()
