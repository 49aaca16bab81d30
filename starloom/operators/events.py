"""Row filters on activity events and arrival records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"  # page value of a song play in the app's JSON logs


def plays(log: DataFrame) -> DataFrame:
    """Song-play events of a JSON activity log: page exactly ``NextSong``."""
    return log.where(F.col("page") == F.lit(PLAY_PAGE))


def csv_plays(events: DataFrame, require_user: bool = False) -> DataFrame:
    """Plays of the text-file events, which mark a play by a non-empty artist.

    With ``require_user`` the logged-out plays (empty ``userId``) are dropped too.
    """
    cond = F.col("artist") != F.lit("")
    if require_user:
        cond = cond & (F.col("userId") != F.lit(""))
    return events.where(cond)


def drop_null_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Drop rows in which any of ``keys`` is NULL; present but odd values stay."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys]))


def where_equal(df: DataFrame, values: dict) -> DataFrame:
    """Rows matching a conjunction of exact equalities, one per column in ``values``.

    Literal equalities reach the Parquet scan as pushed filters.
    """
    conds = [F.col(c) == F.lit(v) for c, v in values.items()]
    return df.where(reduce(lambda a, b: a & b, conds))


def log_file_date(log_file_col: str = "log_file"):
    """The ``yyyy-MM-dd`` date in a day file's name, as a date."""
    return F.to_date(F.regexp_extract(F.col(log_file_col), r"(\d{4}-\d{2}-\d{2})-events", 1))
