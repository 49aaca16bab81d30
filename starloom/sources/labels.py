"""Code tables held in the arrivals' code-label description file.

The file is a sequence of blocks.  A block starts at ``value NAME`` or at a
comment ``/* NAME`` and holds entry lines ``code = label``, where the code is
digits or text in single quotes and the label is quoted (with doubled quotes
inside) or bare text; a ``;`` may end the line.

The file arrives as rows ``(line_no, line)`` (see ``read_label_file`` for a
text file).  Blocks are found with window functions over the line order of
each file: the name of the last block start is carried down, and so are the
line numbers of the end markers some blocks use (a line holding only ``;``,
a ``*/`` line, a blank line).  The file is fixed reference data, so a window
partition per file stays small whatever the size of the arrivals data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import clean_label_part, strip_blanks

# Names of the code blocks: countries, ports, travel modes, states, visa categories.
COUNTRY, PORT, MODE, STATE, VISA = "i94cntyl", "$i94prtl", "i94model", "i94addrl", "I94VISA"
BLOCK_NAMES = [COUNTRY, PORT, MODE, STATE, VISA]

_HEADER = r"^\s*(?:value\s+|/\*\s*)(\S+)"
# code: 'quoted text' or digits; label: 'quoted text with doubled quotes' or bare text.
_ENTRY = r"^\s*(?:'([^']*)'|([0-9]+))\s*=\s*(?:'((?:[^']|'')*)'|([^';]*?))\s*;?\s*$"


def read_label_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a label description text file into ``(file, line_no, line)`` rows.

    The whole file is one value, split into numbered lines; the file is small
    fixed reference data, and several files are read in parallel.
    """
    raw = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file"), F.col("value"))
    lines = raw.select("file", F.posexplode(F.split("value", r"\r?\n")).alias("pos", "line"))
    return lines.select("file", (F.col("pos") + 1).cast("long").alias("line_no"), "line")


def annotate(lines: DataFrame) -> DataFrame:
    """Add the enclosing block and the latest end markers to each label line.

    Output columns: file, line_no, line, block, block_line (the line number of
    the block start), last_semicolon, last_close, last_blank.
    """
    if "file" not in lines.columns:
        lines = lines.withColumn("file", F.lit(""))
    name = F.regexp_extract("line", _HEADER, 1)
    marks = lines.select(
        "file", "line_no", "line",
        F.when(F.col("line").rlike(_HEADER) & name.isin(BLOCK_NAMES), name).alias("_start"),
        F.when(F.col("line").rlike(r"^\s*;\s*$"), F.col("line_no")).alias("_semi"),
        F.when(F.col("line").contains("*/"), F.col("line_no")).alias("_close"),
        F.when(F.col("line").rlike(r"^[ \t]*$"), F.col("line_no")).alias("_blank"))
    w = Window.partitionBy("file").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    return marks.select(
        "file", "line_no", "line",
        F.last("_start", ignorenulls=True).over(w).alias("block"),
        F.last(F.when(F.col("_start").isNotNull(), F.col("line_no")), ignorenulls=True).over(w)
        .alias("block_line"),
        F.last("_semi", ignorenulls=True).over(w).alias("last_semicolon"),
        F.last("_close", ignorenulls=True).over(w).alias("last_close"),
        F.last("_blank", ignorenulls=True).over(w).alias("last_blank"))


def _entries(annotated: DataFrame) -> DataFrame:
    line = F.col("line")
    quoted_label = line.rlike(r"=\s*'")
    return annotated.where(line.rlike(_ENTRY)).select(
        "file", "block", "line_no", "block_line", "last_semicolon", "last_close", "last_blank",
        F.when(line.rlike(r"^\s*'"), F.regexp_extract(line, _ENTRY, 1))
        .otherwise(F.regexp_extract(line, _ENTRY, 2)).alias("code"),
        strip_blanks(F.when(quoted_label, F.replace(F.regexp_extract(line, _ENTRY, 3), F.lit("''"), F.lit("'")))
                     .otherwise(F.regexp_extract(line, _ENTRY, 4))).alias("label"))


def code_labels(lines: DataFrame) -> DataFrame:
    """Every entry line inside one of the five blocks: (block, line_no, code, label).

    A block lasts until the next block start; a code listed twice gives two rows.
    """
    e = _entries(annotate(lines)).where(F.col("block").isNotNull())
    return e.select("block", "line_no", "code", "label")


def _ended_before(marker: str):
    # No end marker of this kind between the block start and the line.
    return F.col(marker).isNull() | (F.col(marker) < F.col("block_line"))


def _dimension(lines: DataFrame, block: str, end_marker: str | None, code_type: str | None,
               code_name: str, label_name: str) -> DataFrame:
    e = _entries(annotate(lines)).where(F.col("block") == F.lit(block))
    if end_marker:
        e = e.where(_ended_before(end_marker))
    code = F.col("code").try_cast(code_type) if code_type else F.col("code")
    latest = (e.select(code.alias(code_name), "line_no", "label")
              .groupBy(code_name).agg(F.max_by("label", "line_no").alias(label_name)))
    return latest


def countries(lines: DataFrame) -> DataFrame:
    """(cod_country int, country): the country block, invalid-country labels included."""
    return _dimension(lines, COUNTRY, None, "int", "cod_country", "country")


def ports(lines: DataFrame) -> DataFrame:
    """(cod_port, port): every port entry up to the line holding only ';'.

    Codes keep the exact text between their quotes (leading zeros, dots,
    trailing blanks); a code listed twice keeps its later label.
    """
    return _dimension(lines, PORT, "last_semicolon", None, "cod_port", "port")


def modes(lines: DataFrame) -> DataFrame:
    """(cod_mode int, mode): the travel mode block; 9 means not reported."""
    return _dimension(lines, MODE, None, "int", "cod_mode", "mode")


def visas(lines: DataFrame) -> DataFrame:
    """(cod_visa int, visa): the visa categories listed inside a comment, up to ``*/``."""
    return _dimension(lines, VISA, "last_close", "int", "cod_visa", "visa")


def states(lines: DataFrame) -> DataFrame:
    """(cod_state, state): the state block."""
    return _dimension(lines, STATE, None, None, "cod_state", "state")


def split_clean(lines: DataFrame) -> DataFrame:
    """Mode and visa lines split at their single '=' into cleaned code and label text.

    Mode lines run from ``value i94model`` to the next blank line; visa lines
    from the ``/* I94VISA`` comment to its ``*/``.  Each side is stripped of
    blanks and tabs, then of single quotes and ';', then of blanks again.
    """
    a = annotate(lines)
    in_mode = (F.col("block") == F.lit(MODE)) & _ended_before("last_blank")
    in_visa = (F.col("block") == F.lit(VISA)) & _ended_before("last_close")
    one_eq = F.size(F.split("line", "=")) == 2
    parts = F.split("line", "=")
    return (a.where((in_mode | in_visa) & one_eq)
            .select("line_no", clean_label_part(parts[0]).alias("code"),
                    clean_label_part(parts[1]).alias("label")))
