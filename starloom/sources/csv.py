"""Delimited text files: event CSV day files, staging files, headed single files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starloom.sources.paths import relative_path


def _text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_text(spark: SparkSession, paths, columns: list[str], sep: str = ",",
                  header_lines: int = 1, keep_empty: bool = True, recursive: bool = False,
                  file_col: str | None = None, root: str | None = None,
                  multiline: bool = True) -> DataFrame:
    """Read quoted CSV files as text columns, skipping ``header_lines`` lines of each file.

    Quoted fields may hold the separator, line breaks and doubled quotes;
    leading and trailing blanks are kept.  With ``keep_empty`` an empty field
    is ``''`` (never NULL), otherwise it is NULL.  With ``multiline`` (the safe
    default) quoted fields may hold line breaks, so each file is read whole by
    one task and files are read in parallel; when fields never hold line
    breaks, ``multiline=False`` lets Spark split large files across tasks.
    With more than one header line any of them may be blank; a single one may not.
    With ``file_col``, the file's path relative to ``root`` is added.
    """
    reader = (spark.read.schema(_text_schema(columns))
              .option("sep", sep).option("quote", '"').option("escape", '"')
              .option("multiLine", multiline).option("mode", "PERMISSIVE")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if header_lines <= 1:
        df = reader.option("header", header_lines == 1).csv(paths)
    else:
        lines = spark.read.option("recursiveFileLookup", recursive).text(paths)
        text = F.col("value") if multiline else F.trim("value")
        df = _skip_header(reader.option("header", False).csv(paths), lines.where(_file_head()), text != "", header_lines)
    if file_col:
        df = df.withColumn(file_col, relative_path(F.col("_metadata.file_path"), root))
    if keep_empty:
        df = df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns],
                       *([file_col] if file_col else []))
    return df


def _file_head():
    """Whether a row comes from the first split of its file."""
    return F.col("_metadata.file_block_start") == 0


def _skip_header(df: DataFrame, lines: DataFrame, gives_record, n: int) -> DataFrame:
    """Drop the records that the first ``n`` lines of each file gave; the CSV reader skips blank lines.

    The first split of a file is read in order by one task, so its ascending ids
    are consecutive and the header has the smallest.  What is joined is one row
    per file.
    """
    in_file = Window.partitionBy("_file").orderBy("_at")
    header = (lines.select(F.col("_metadata.file_path").alias("_file"), gives_record.alias("_record"),
                           F.monotonically_increasing_id().alias("_at"))
              .withColumn("_line", F.row_number().over(in_file)).where(F.col("_line") <= n)
              .groupBy("_file").agg(F.count_if("_record").alias("_skipped")))
    tagged = df.withColumns({"_file": F.col("_metadata.file_path"), "_head": _file_head(),
                             "_id": F.monotonically_increasing_id()})
    firsts = tagged.where("_head").groupBy("_file").agg(F.min("_id").alias("_first")).join(header, "_file")
    return (tagged.join(firsts, "_file").where(~F.col("_head") | (F.col("_id") >= F.col("_first") + F.col("_skipped")))
            .drop("_file", "_head", "_id", "_first", "_skipped"))


def read_delimited(spark: SparkSession, path: str, sep: str) -> DataFrame:
    """One headed delimited file, values as text, columns named exactly as the header.

    An empty field gives NULL; blanks inside values are kept.
    """
    return (spark.read.option("header", True).option("sep", sep).option("quote", '"')
            .option("escape", '"').option("inferSchema", False)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(path))
