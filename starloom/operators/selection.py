"""Per-key selection: first, last or any row of each key, and whole-row distinct.

All of these are aggregations (``min``/``max`` of a struct whose leading
fields are the ordering columns), so Spark combines partial results on the
map side.  A key holding a large share of the rows (a very active user, a
popular song) is reduced before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.util import as_col


def _pick(df: DataFrame, keys: list[str], order_cols: list, value_cols: list[str], fn) -> DataFrame:
    order = [as_col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    packed = fn(F.struct(*order, *[F.col(c) for c in value_cols])).alias("_p")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_p.{c}").alias(c) for c in value_cols])


def first_by(df: DataFrame, keys: list[str], order_cols: list, value_cols: list[str]) -> DataFrame:
    """One row per key: ``value_cols`` of the row that comes first by ``order_cols``.

    Ties on the ordering columns are broken by the value columns, so the pick
    is deterministic.
    """
    return _pick(df, keys, order_cols, value_cols, F.min)


def last_by(df: DataFrame, keys: list[str], order_cols: list, value_cols: list[str]) -> DataFrame:
    """One row per key: ``value_cols`` of the row that comes last by ``order_cols``."""
    return _pick(df, keys, order_cols, value_cols, F.max)


def first_and_last_by(df: DataFrame, keys: list[str], order_cols: list, first_cols: list[str],
                      last_cols: list[str], count_col: str | None = None) -> DataFrame:
    """One row per key: ``first_cols`` from its first row and ``last_cols`` from its last row.

    Both picks, and the number of rows if ``count_col`` names a column for it,
    come from one aggregation, so the rows are shuffled once.
    """
    order = [as_col(c).alias(f"_o{i}") for i, c in enumerate(order_cols)]
    first = F.min(F.struct(*order, *[F.col(c) for c in first_cols])).alias("_f")
    last = F.max(F.struct(*order, *[F.col(c) for c in last_cols])).alias("_l")
    counts = [F.count(F.lit(1)).alias(count_col)] if count_col else []
    return df.groupBy(*keys).agg(first, last, *counts).select(
        *keys, *[F.col(f"_f.{c}").alias(c) for c in first_cols], *[F.col(f"_l.{c}").alias(c) for c in last_cols],
        *([count_col] if count_col else []))


def any_by(df: DataFrame, keys: list[str], value_cols: list[str]) -> DataFrame:
    """One row per key with all ``value_cols`` taken from one single input row."""
    return df.groupBy(*keys).agg(F.any_value(F.struct(*value_cols)).alias("_p")) \
        .select(*keys, *[F.col(f"_p.{c}").alias(c) for c in value_cols])


def distinct_rows(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Each distinct (projected) row once; NULL equals NULL, text compares exactly."""
    return (df.select(*cols) if cols else df).distinct()


def keyed_positions(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """Number the rows of a small, already reduced result 1..N in ``order``.

    Used only on grouped results whose size is bounded by the number of groups
    (ports, states, modes); fact rows are numbered with ``functions.dense_ids``.
    """
    from pyspark.sql import Window
    return df.withColumn(position_col, F.row_number().over(Window.orderBy(*order)))
