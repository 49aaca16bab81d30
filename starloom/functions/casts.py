"""Casts for text and statistical-package fields that never raise.

ANSI mode stays on for the session; these expressions use ``try_cast`` and
``try_to_date`` so malformed input becomes NULL instead of failing a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

SAS_EPOCH = "1960-01-01"


def sas_date(days) -> Column:
    """Day count since 1960-01-01 -> date; the fraction is dropped first, NULL stays NULL."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), as_col(days).try_cast("int"))


def parse_mmddyyyy(text) -> Column:
    """``MMddyyyy`` text -> date; NULL unless exactly eight digits forming a real date."""
    text = as_col(text)
    return F.when(text.rlike("^[0-9]{8}$"), F.try_to_date(text, "MMddyyyy"))


def text_to_long(text) -> Column:
    """Decimal text, plain or scientific (``1.73569E+12``), -> bigint; '' and junk give NULL."""
    return as_col(text).try_cast("decimal(38,6)").try_cast("long")


def text_to_int(text) -> Column:
    """Integer text -> int; '' and junk give NULL."""
    return as_col(text).try_cast("int")


def text_to_double(text) -> Column:
    """Decimal text -> double; '' and junk give NULL."""
    return as_col(text).try_cast("double")


def whole_int(x) -> Column:
    """A double holding an integer -> int, dropping any fraction."""
    return as_col(x).try_cast("int")


def whole_long(x) -> Column:
    """A double holding an integer -> bigint, dropping any fraction."""
    return as_col(x).try_cast("long")


def user_id(text) -> Column:
    """Text user id -> bigint; the empty id of logged-out events gives NULL."""
    return as_col(text).try_cast("long")


def exact_duration(x) -> Column:
    """Song duration as ``decimal(18,5)``: the catalog stores five decimal places."""
    return as_col(x).cast("decimal(18,5)")
