"""Approximate nearest neighbours through cross-polytope hashing.

A pseudo-rotation (random signs and a fast Hadamard transform, three times) turns a unit vector; its hash
is the signed axis nearest to it.  Each table has a rotation of its own.  A query looks into the buckets
of its nearest axes in every table, and the candidates found there are ranked by their exact score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm import vectors as v
from starloom.session import checkpoint_root

TABLES = 6
PROBES = 22
SEED = 11
ALL_AXES = 1 << 20


def rotated(vectors: np.ndarray, table: int) -> np.ndarray:
    """Unit vectors after the pseudo-rotation of ``table``, padded to a power of two."""
    width = 1 << max(0, vectors.shape[1] - 1).bit_length()
    signs = np.random.Generator(np.random.PCG64([SEED, table])).choice([-1.0, 1.0], (3, width))
    out = np.zeros((len(vectors), width))
    out[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for flip in signs:
        out *= flip
        half = 1
        while half < width:
            pairs = out.reshape(len(out), -1, 2, half)
            out = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], 2).reshape(len(out), width)
            half *= 2
    return out


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """The ``probes`` nearest signed axes of each vector: 2 * axis, plus 1 for the negative side."""
    turned = rotated(vectors, table)
    sides = np.stack([-turned, turned], 2).reshape(len(turned), -1)
    return np.argsort(sides, axis=1, kind="stable")[:, :probes]


def buckets(vector: Column, tables: int, probes: int) -> Column:
    """Array of table * 2^20 + axis for the ``probes`` nearest axes in each table."""

    @F.pandas_udf("array<int>")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            out = np.empty(len(batch), object)
            lengths = batch.map(len).to_numpy()
            for length in np.unique(lengths):
                rows = np.flatnonzero(lengths == length)
                block = np.stack(batch.iloc[rows].to_list())
                found = np.hstack([nearest_axes(block, t, probes) + (t << 20) for t in range(tables)])
                for row, values in zip(rows, found):
                    out[row] = values.astype(np.int32)
            yield pd.Series(out)

    return hashed(vector)


def best_in_bucket(keep: int):
    """Search function for one cell: exact scores of all its candidates."""

    def search(candidates: np.ndarray, ids: list, queries: np.ndarray, names: np.ndarray) -> Iterator[tuple]:
        rows = np.arange(len(candidates))
        for at in range(0, len(queries), 256):
            scores = queries[at:at + 256] @ candidates.T
            for name, own in zip(names[at:].tolist(), scores):
                yield name, *v.best_ids(rows, own, ids, keep)

    return search


def nearest_neighbours(rows: DataFrame, chosen: Column, k: int, key: str = "vec_id", vector: str = "embedding",
                       tables: int = TABLES, probes: int = PROBES) -> DataFrame:
    """The ``k`` nearest rows found for every row that ``chosen`` (over ``id``) picks, by inner product.

    Columns: query_id, rank (from 1), id, score (double, of the original vectors); ties go to the smaller
    id, a row is no candidate of its own, and only vectors of equal length meet.  Null and zero vectors and
    vectors with null or non-finite components take no part.  An id that comes twice counts once.

    A query whose buckets hold fewer than ``k`` others looks into all buckets of one table, which together hold every
    vector of its length.  So a query has ``k`` rows, or all others if there are fewer.
    """
    table = v.valid_vectors(rows, key, vector).where(F.exists("vector", lambda x: x != 0))
    queries = v.named_queries(table, chosen)
    candidates = (v.distinct_vectors(table, k + 1).withColumn("length", F.size("vector"))
                  .withColumn("bucket", F.explode(buckets(F.col("vector"), tables, 1))))
    named = queries.where(F.col("id") == F.col("query")).select("vector", "query").withColumn("length", F.size("vector"))

    def search(asked: DataFrame, tables: int, probes: int) -> DataFrame:
        places = asked.withColumn("bucket", F.explode(buckets(F.col("vector"), tables, probes)))
        return v.search_cells(candidates.where(F.col("bucket") < tables << 20), places, ["length", "bucket"], best_in_bucket(k + 1))

    checkpoint_root(rows.sparkSession)
    found = search(named, tables, probes).checkpoint()
    enough = found.groupBy("query").agg(F.count_distinct("id").alias("n")).where(F.col("n") > k)
    short = named.join(enough, "query", "left_anti").select(named.columns).checkpoint()
    if not short.isEmpty():
        found = found.union(search(short, 1, ALL_AXES))
    return v.ranked(found, queries, k)
