"""Small helpers shared by the column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(c) -> Column:
    """Accept a column name or a Column."""
    return F.col(c) if isinstance(c, str) else c


def int_div(c, n: int) -> Column:
    """SQL integral division (``c div n``) as bigint, exact for any bigint."""
    return F.call_function("div", as_col(c), F.lit(n))
