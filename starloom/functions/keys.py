"""Generated keys for fact rows: dense sequence ids, unique ids and hashed ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.util import as_col

_POS_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits
ROWS_PER_RANGE = 2_000_000


def dense_ids(df: DataFrame, order_cols: list, id_col: str = "id", base: int = 1,
              partitions: int | None = None, rows: int | None = None) -> DataFrame:
    """Number rows ``base, base+1, ...`` without gaps in the order of ``order_cols``.

    A global ``row_number()`` would pull every row into one task.  Instead the
    rows are range-partitioned on the ordering columns and sorted inside each
    partition, and ``monotonically_increasing_id`` records (partition, position)
    in one column.  The numbered rows are written once as a table in the shared
    checkpoint folder, so the per-partition counts and the ids are read from the
    same stored rows even if executors are lost.  A running sum over the
    counts (one row per partition, so the window and the broadcast stay tiny
    however large the data is) gives each partition its offset.

    Identical rows (copies of one event) share a sort key; a per-row
    tiebreaker taken before the shuffle is the last sort column, so even a
    group of copies holding a large share of the rows is split over ranges.

    Without ``partitions``, a range gets about ``ROWS_PER_RANGE`` rows, with at
    least as many ranges as a shuffle has partitions.  The rows are counted
    first unless ``rows`` gives their number, which saves running a join for it.
    Number rows before joining them where the ids allow it.
    """
    from starloom.session import scratch_path
    spark = df.sparkSession
    if partitions is None:
        rows = df.count() if rows is None else rows
        partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), rows // ROWS_PER_RANGE + 1)
    order = [as_col(c) for c in order_cols] + [F.col("_tie")]
    path = scratch_path(spark, "numbered")
    (df.withColumn("_tie", F.monotonically_increasing_id())
     .repartitionByRange(partitions, *order).sortWithinPartitions(*order)
     .withColumn("_mid", F.monotonically_increasing_id()).drop("_tie")
     .write.mode("overwrite").parquet(path))
    numbered = spark.read.parquet(path)
    part = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = numbered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    pos = F.col("_mid") - F.shiftleft(F.col("_part"), _POS_BITS)
    return (numbered.withColumn("_part", part)
            .join(F.broadcast(offsets), "_part")
            .withColumn(id_col, F.lit(base).cast("long") + F.col("_offset") + pos)
            .drop("_mid", "_part", "_offset"))


def unique_ids(id_col: str = "id") -> Column:
    """A unique non-negative 64-bit id per row; values have gaps and depend on partitioning."""
    return F.monotonically_increasing_id().alias(id_col)


def play_hash_id(session_id, start_time) -> Column:
    """Lower-case hex MD5 of the session id in decimal followed by ``yyyy-MM-dd HH:mm:ss``."""
    return F.md5(F.concat(as_col(session_id).cast("string"),
                          F.date_format(as_col(start_time), "yyyy-MM-dd HH:mm:ss")))
