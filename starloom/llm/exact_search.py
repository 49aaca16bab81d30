"""Exact top-k inner products by reading sorted lists, without random access to single vectors.

Every dimension is a list of the candidates in order of their component.  All lists are read to the same
depth from both ends.  What was read gives a candidate's partial score; the last values read bound what
was not.  A candidate whose upper bound lies below the k-th best lower bound is out.  Reading goes deeper
until few remain, whose scores are then resolved.  Several queries share one pass over the lists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import vectors as v

DEPTHS = (0.7, 0.85)
FEW = 0.1
QUERY_BLOCK = 256


def survivors(candidates: np.ndarray, order: np.ndarray, queries: np.ndarray, depth: float, keep: int) -> np.ndarray:
    """Candidates (rows) that can still be among the ``keep`` best of each query (columns).

    ``order`` has each dimension's candidates by rising component.
    """
    n, dimensions = candidates.shape
    each = int(n * depth / 2)
    seen = np.zeros(candidates.shape, bool)
    for ends in (order[:each], order[n - each:]):
        seen[ends, np.arange(dimensions)] = True
    at = np.arange(dimensions)
    low = candidates[order[each], at][:, None] * queries.T
    high = candidates[order[n - each - 1], at][:, None] * queries.T
    partial, unread = np.where(seen, candidates, 0.0) @ queries.T, (~seen).astype(float)
    least = partial + unread @ np.minimum(low, high)
    most = partial + unread @ np.maximum(low, high)
    return most >= np.partition(least, n - keep, axis=0)[n - keep]


def best_by_sorted_lists(keep: int):
    """Search function for one cell: the ``keep`` best ids of each query, exactly."""

    def search(candidates: np.ndarray, ids: list, queries: np.ndarray, names: np.ndarray) -> Iterator[tuple]:
        n = len(candidates)
        order = np.argsort(candidates, axis=0, kind="stable")
        for at in range(0, len(queries), QUERY_BLOCK):
            block = queries[at:at + QUERY_BLOCK]
            alive = np.ones((n, len(block)), bool)
            for depth in DEPTHS if n > 10 * keep and candidates.shape[1] else ():
                alive = survivors(candidates, order, block, depth, keep)
                if alive.mean() <= FEW:
                    break
            for column, (name, query) in enumerate(zip(names[at:].tolist(), block)):
                rows = np.flatnonzero(alive[:, column])
                yield name, *v.best_ids(rows, candidates[rows] @ query, ids, keep)

    return search


def exact_top_k(rows: DataFrame, chosen: Column, k: int, key: str = "vec_id", vector: str = "embedding",
                scale: int = 256) -> DataFrame:
    """The ``k`` rows with the largest integer inner product for every row that ``chosen`` (over ``id``) picks.

    Components x count as floor(scale * x).  Columns: query_id, rank (from 1), id, score (long); ties go to
    the smaller id, a row is no candidate of its own, and only vectors of equal length meet.  Null vectors
    and vectors with null or non-finite components take no part.  An id that comes twice counts once.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale).cast("double"))
    table = v.valid_vectors(rows, key, vector).withColumn("vector", whole)
    queries = v.named_queries(table, chosen)
    candidates = v.distinct_vectors(table, k + 1).withColumn("length", F.size("vector"))
    asked = (queries.where(F.col("id") == F.col("query")).select("vector", "query")
             .withColumn("length", F.size("vector")))
    found = v.search_cells(candidates, asked, ["length"], best_by_sorted_lists(k + 1))
    return v.ranked(found, queries, k).withColumn("score", F.col("score").cast("long"))
