"""File writers for the star tables."""

from __future__ import annotations

import re

from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starloom.session import arrow_path, on_local_disk, path_exists

#: Characters that the names of partition folders hold as %XX, besides those that part names and values.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#'*:?\\{\[\]^]""")

CONCURRENT_FILES = "spark.sql.maxConcurrentOutputFileWriters"
OPEN_FILES = 16              # of one task
OPEN_FILE_BYTES = 32 << 20   # that each of them holds in memory at most


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace whatever ``path`` holds with ``df`` as unpartitioned Parquet."""
    df.write.mode("overwrite").parquet(path)


def write_partitioned(df: DataFrame, path: str, cols: list[str], replaced: list[tuple] | None = None,
                      fine_grained: bool = False, in_place: bool = False) -> None:
    """Write ``df`` as Parquet in one folder per value of ``cols``.

    Coarse folders (such as year and month) are filled through a rebalance on
    the partition columns: AQE splits a folder holding a very large share of
    the rows into several files and merges small ones.  Fine-grained folders
    (``fine_grained``, such as one per artist) are hash-partitioned on the
    columns instead, so each folder is written by exactly one task and the
    many small folders are spread over all tasks.  With ``in_place`` no row is
    moved or sorted: each task writes a file to every folder it has rows for, which
    suits very many rows that are spread evenly and few folders.  ``replaced`` lists the
    partitions (values of ``cols``) that ``df`` holds anew: one without rows in
    ``df`` ends up empty, and all others stay as they were.  Without it the
    whole table is replaced.
    """
    if fine_grained and replaced is None and on_local_disk(df.sparkSession, path):
        _write_small_folders(df, path, cols)
        return
    if fine_grained:
        n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        spread = df.repartition(n, *[F.col(c) for c in cols])
    elif in_place:
        spread = df
    else:
        spread = df.hint("rebalance", *cols)
    writer = spread.write.mode("overwrite").partitionBy(*cols)
    if replaced is None:
        if in_place:
            _write_to_open_files(df.sparkSession, writer, path)
        else:
            writer.parquet(path)
        return
    writer.option("partitionOverwriteMode", "dynamic").parquet(path)
    filled = {tuple(r) for r in df.select(*cols).distinct().collect()}
    for values in set(replaced) - filled:
        folder = "/".join([path.rstrip("/"), *(f"{c}={v}" for c, v in zip(cols, values))])
        if path_exists(df.sparkSession, folder):
            df.drop(*cols).limit(0).write.mode("overwrite").parquet(folder)


def _write_to_open_files(spark: SparkSession, writer: DataFrameWriter, path: str) -> None:
    """Write with a file open for each folder; beyond ``OPEN_FILES`` folders a task sorts the rest of its rows."""
    before = spark.conf.get(CONCURRENT_FILES)
    spark.conf.set(CONCURRENT_FILES, str(OPEN_FILES))
    try:
        writer.option("parquet.block.size", OPEN_FILE_BYTES).parquet(path)
    finally:
        spark.conf.set(CONCURRENT_FILES, before)


def _write_small_folders(df: DataFrame, path: str, cols: list[str]) -> None:
    """Replace ``path`` with one Parquet file for each value of ``cols``, on a local or mounted file system.

    Where Hadoop's native library is missing, Spark's writer starts two processes for each such file to set
    permissions, which takes far longer than writing a few rows.  Here the tasks write the files with Arrow.
    """
    import pyarrow as pa
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    def write(batches):
        fs, root = arrow_path(path)
        task = TaskContext.get()
        name = f"part-{task.partitionId():05d}.parquet"
        folder = unfinished = writer = None

        def finish():
            if writer:
                writer.close()
                fs.move(unfinished, f"{folder}/{name}")   # a repeated task replaces its file

        for batch in batches:
            runs = pc.run_end_encode(batch.column(0))
            rows, start = batch.select(batch.schema.names[1:]), 0
            for values, end in zip(runs.values.to_pylist(), runs.run_ends.to_pylist()):
                found = f"{root.rstrip('/')}/{ESCAPED.sub(lambda m: f'%{ord(m[0]):02X}', values)}"
                if found != folder:
                    finish()
                    folder, unfinished = found, f"{found}/.{name}.{task.taskAttemptId()}"
                    fs.create_dir(folder, recursive=True)
                    writer = pq.ParquetWriter(unfinished, rows.schema, filesystem=fs, store_schema=False)
                writer.write_batch(rows.slice(start, end - start))
                start = end
        finish()
        yield pa.RecordBatch.from_pydict({"done": [True]})

    def named(c):
        value = F.col(c).cast("string")
        for sign in "%/=":
            value = F.replace(value, F.lit(sign), F.lit(f"%{ord(sign):02X}"))
        return F.concat(F.lit(f"{c}="), F.coalesce(F.nullif(value, F.lit("")), F.lit("__HIVE_DEFAULT_PARTITION__")))

    nothing = df.limit(0)
    nothing.write.mode("overwrite").partitionBy(*cols).option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False).parquet(path)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders = df.select(F.concat_ws("/", *[named(c) for c in cols]).alias("_folder"), *[c for c in df.columns if c not in cols])
    folders.repartition(n, "_folder").sortWithinPartitions("_folder").mapInArrow(write, "done boolean").count()
    nothing.write.mode("append").partitionBy(*cols).parquet(path)   # marks the table as complete


def read_partitioned(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a folder-partitioned Parquet table, partition columns recovered from folder names.

    With a schema the partition columns take its types (and its column order
    is restored), so values such as ``year=0`` or codes of digits keep their types.
    """
    if schema is None:
        return spark.read.parquet(path)
    df = spark.read.schema(schema).parquet(path)
    return df.select(*schema.fieldNames())


def write_clustered(df: DataFrame, path: str, partition_key: list[str], sort_key: list[str],
                    buckets: int | None = None) -> None:
    """Lay a keyed table out by its partition key and sort it by its clustering key.

    Rows are hash-partitioned on ``partition_key`` (so every key value lives in
    exactly one file) and sorted inside each file by ``sort_key``; Parquet
    min/max statistics then let a lookup by key skip most row groups.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(n, *[F.col(c) for c in partition_key])
     .sortWithinPartitions(*sort_key)
     .write.mode("overwrite").parquet(path))


def write_csv_quoted(df: DataFrame, path: str) -> None:
    """UTF-8 CSV with a header line and every field in double quotes.

    Inner quotes are doubled and leading or trailing blanks are kept.
    """
    (df.write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("encoding", "UTF-8")
     .csv(path))


def write_many(tables: dict[str, DataFrame], root: str, threads: int | None = None) -> dict[str, str]:
    """Write several independent tables as Parquet under ``root/<name>``, as concurrent jobs.

    Small tables each use a fraction of the cluster; submitting their jobs
    from several threads lets the scheduler run them side by side.
    """
    from concurrent.futures import ThreadPoolExecutor
    paths = {name: f"{root.rstrip('/')}/{name}" for name in tables}
    with ThreadPoolExecutor(max_workers=threads or max(1, len(tables))) as pool:
        for f in [pool.submit(lambda n=n, df=df: df.write.mode("overwrite").parquet(paths[n]))
                  for n, df in tables.items()]:
            f.result()
    return paths
