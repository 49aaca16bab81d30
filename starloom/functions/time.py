"""Event-time conversion and calendar parts.

All expressions assume a UTC session (``starloom.session.use_utc``): epoch
values are UTC instants and the resulting ``TIMESTAMP_NTZ`` values are UTC
wall-clock times.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col, int_div


def epoch_millis(ts) -> Column:
    """Epoch milliseconds -> timestamp without zone, keeping the milliseconds."""
    return F.timestamp_millis(as_col(ts)).cast("timestamp_ntz")


def epoch_seconds(ts) -> Column:
    """Epoch milliseconds -> timestamp without zone, truncated to whole seconds.

    Integer division drops the milliseconds, so ``...999`` stays in its second.
    """
    return F.timestamp_seconds(int_div(ts, 1000)).cast("timestamp_ntz")


def calendar_parts(t) -> dict[str, Column]:
    """hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    t = as_col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def weekday_monday0(t) -> Column:
    """Weekday numbered Monday 0 ... Sunday 6."""
    return F.weekday(as_col(t))


def weekday_sunday0(t) -> Column:
    """Weekday numbered Sunday 0 ... Saturday 6."""
    return F.dayofweek(as_col(t)) - 1


def weekday_sunday1(t) -> Column:
    """Weekday numbered Sunday 1 ... Saturday 7."""
    return F.dayofweek(as_col(t))


# English day names for weekday numbers counted from Monday = 0.
DAY_NAMES = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def weekday_label(n, monday_first: bool = True) -> Column:
    """Day name of a weekday number (Monday = 0 by default); anything else is NULL."""
    n = as_col(n)
    names = DAY_NAMES if monday_first else DAY_NAMES[-1:] + DAY_NAMES[:-1]
    expr = F.when(n == 0, F.lit(names[0]))
    for i, name in enumerate(names[1:], start=1):
        expr = expr.when(n == i, F.lit(name))
    return expr
