"""What exact and approximate vector search share: distinct vectors, balanced cells, merged results."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL_VECTORS = 8192
CELL_QUERIES = 4096
FOUND = "query long, id long, score double"


def valid_vectors(rows: DataFrame, key: str, vector: str) -> DataFrame:
    """Rows (id, vector), one per id: of several vectors under one id the smallest counts.

    Null vectors and vectors holding null or non-finite components are left out.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.select(F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite)
            .groupBy("id").agg(F.min("vector").alias("vector")))


def distinct_vectors(vectors: DataFrame, keep: int) -> DataFrame:
    """Each different vector with its ``keep`` smallest ids, however many rows repeat it.

    Equal vectors score alike, so no more than ``keep`` of them can be among the ``keep`` best.
    """
    by_id = Window.partitionBy("vector").orderBy("id")
    return (vectors.withColumn("place", F.row_number().over(by_id)).where(F.col("place") <= keep)
            .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))


def matrix(column) -> np.ndarray:
    """Rows of an Arrow list column as a matrix; all lists are of one length."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 0))


def search_cells(candidates: DataFrame, queries: DataFrame, keys: list[str],
                 search: Callable[[np.ndarray, list, np.ndarray, np.ndarray], Iterator[tuple]]) -> DataFrame:
    """Run ``search`` on every cell of candidates (keys, vector, ids) and queries (keys, vector, query).

    Rows with equal keys meet.  A key with many rows is cut into several cells of bounded size on both
    sides, so neither a hot key nor the set of queries has to fit one task.  There must be few keys: their
    counts are broadcast.  ``search`` gets (vectors, ids, query vectors, query ids) and yields
    (query id, ids, scores).
    """
    sizes = (candidates.groupBy(*keys).agg(F.ceil(F.count("*") / CELL_VECTORS).cast("int").alias("rows_in"))
             .join(queries.groupBy(*keys).agg(F.ceil(F.count("*") / CELL_QUERIES).cast("int").alias("columns_in")), keys))

    def dealt(side: DataFrame, own: str, other: str) -> DataFrame:
        cell = F.pmod(F.xxhash64("vector"), F.col(own)).cast("int")
        return (side.join(F.broadcast(sizes), keys).withColumn(own, cell)
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def cell(table):
        import pyarrow as pa
        import pyarrow.compute as pc
        left, right = table.filter(pc.is_null(table["query"])), table.filter(pc.is_valid(table["query"]))
        owners, ids, scores = [], [], []
        if left.num_rows and right.num_rows:
            for query, found, score in search(matrix(left["vector"]), left["ids"].to_pylist(),
                                              matrix(right["vector"]), right["query"].to_numpy()):
                owners += [query] * len(found)
                ids += found
                scores += score
        return pa.table({"query": pa.array(owners, pa.int64()), "id": pa.array(ids, pa.int64()),
                         "score": pa.array(scores, pa.float64())})

    both = dealt(candidates, "rows_in", "columns_in").unionByName(
        dealt(queries, "columns_in", "rows_in"), allowMissingColumns=True)
    return both.groupBy(*keys, "rows_in", "columns_in").applyInArrow(cell, FOUND)


def best_ids(rows: np.ndarray, scores: np.ndarray, ids: list, keep: int) -> tuple[list[int], list[float]]:
    """The ``keep`` best (id, score) among the vectors ``rows``, ties to the smaller id."""
    if len(rows) > keep:
        least = np.partition(scores, len(scores) - keep)[len(scores) - keep]
        rows, scores = rows[scores >= least], scores[scores >= least]
    pairs = sorted((-s, i) for r, s in zip(rows.tolist(), scores.tolist()) for i in ids[r])[:keep]
    return [i for _, i in pairs], [-s for s, _ in pairs]


def ranked(found: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best of ``found`` (query, id, score) for every row of ``queries`` (id, vector, query).

    ``query`` names a vector, which several ids may share; each of them leaves itself out.
    """
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    lists = (found.groupBy("query", "id").agg(F.max("score").alias("score"))
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1)
             .groupBy("query").agg(F.sort_array(F.collect_list(F.struct("place", "id", "score"))).alias("best")))
    others: Column = F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k)
    return (queries.select(F.col("id").alias("query_id"), "query").join(lists, "query")
            .select("query_id", F.posexplode(others).alias("rank", "x"))
            .select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("x.id").alias("id"), "x.score"))


def named_queries(vectors: DataFrame, chosen: Column) -> DataFrame:
    """Rows (id, vector, query) of the ids that ``chosen`` picks; ``query`` is the vector's smallest such id."""
    rows = vectors.where(chosen)
    names = rows.groupBy("vector").agg(F.min("id").alias("query"))
    return rows.join(names, "vector")
