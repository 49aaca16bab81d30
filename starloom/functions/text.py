"""Text cleaning for the code-label description file."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.util import as_col

# Blanks and tabs around a value (Spark's trim() only removes spaces).
_EDGE_BLANKS = r"^[ \t]+|[ \t]+$"


def strip_blanks(text) -> Column:
    """Remove leading and trailing blanks and tabs, keeping inner ones."""
    return F.regexp_replace(as_col(text), _EDGE_BLANKS, "")


def clean_label_part(text) -> Column:
    """Strip blanks, then single quotes and ';', then blanks again."""
    once = strip_blanks(text)
    return strip_blanks(F.regexp_replace(once, "[';]", ""))


def unquote_label(text) -> Column:
    """A quoted label's inner text with doubled single quotes made single, outer blanks removed."""
    return strip_blanks(F.replace(as_col(text), F.lit("''"), F.lit("'")))
