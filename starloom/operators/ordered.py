"""Changes between consecutive rows of each key, without a window per key.

A window partitioned by key sorts all rows of a key in one task, which fails
when one key (a very active user) holds a large share of the rows.  Here rows
are numbered globally in (key, order) sequence with ``dense_ids`` (range
partitions, split even inside one key), and each row is joined to the row
numbered just before it.  That join is on a unique id, so its partitions are
even whatever the key distribution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.keys import dense_ids


def value_changes(df: DataFrame, key: str, order_cols: list[str], value: str,
                  carry: list[str] | None = None) -> DataFrame:
    """Rows whose ``value`` differs from the previous row of the same ``key``.

    Returns ``key``, the ordering columns, ``carry`` columns, ``previous_<value>``
    and ``value``.  A key's first row is never a change; NULL compares as a value.
    """
    carry = carry or []
    rows = df.select(key, *order_cols, value, *carry)
    numbered = dense_ids(rows, [key, *order_cols], id_col="_seq", base=0)
    before = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_prev_key"),
                             F.col(value).alias(f"previous_{value}"))
    joined = numbered.join(before, "_seq")
    same_key = F.col(key).eqNullSafe(F.col("_prev_key"))
    return (joined.where(same_key & ~F.col(value).eqNullSafe(F.col(f"previous_{value}")))
            .select(key, *order_cols, *carry, f"previous_{value}", value))


def with_previous(df: DataFrame, key: str, order_cols: list[str], cols: list[str]) -> DataFrame:
    """Each row with ``previous_<col>`` for ``cols`` taken from the previous row of the same key.

    A key's first row gets NULLs.  Same numbering and unique-id join as
    ``value_changes``, so a key holding most rows is still split over tasks.
    """
    numbered = dense_ids(df, [key, *order_cols], id_col="_seq", base=0)
    before = numbered.select((F.col("_seq") + 1).alias("_seq"), F.col(key).alias("_prev_key"),
                             *[F.col(c).alias(f"previous_{c}") for c in cols])
    joined = numbered.join(before, "_seq", "left")
    same = F.col(key).eqNullSafe(F.col("_prev_key"))
    return joined.select(*df.columns, *[F.when(same, F.col(f"previous_{c}")).alias(f"previous_{c}") for c in cols])
