"""Dense ids have no gaps, follow the order, and do not depend on partitioning."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.functions import dense_ids


def _rows(spark, parts):
    data = [(ts % 97, ts % 5, ts) for ts in range(500)] + [(3, 3, 3)] * 4   # repeated identical rows
    return spark.createDataFrame(data, "ts long, sid long, item long").repartition(parts)


def test_dense_ids_are_gapless_and_ordered(spark):
    out = dense_ids(_rows(spark, 7), ["ts", "sid", "item"], base=1).collect()
    ids = sorted(r["id"] for r in out)
    assert ids == list(range(1, len(out) + 1))
    ordered = sorted(out, key=lambda r: r["id"])
    keys = [(r["ts"], r["sid"], r["item"]) for r in ordered]
    assert keys == sorted(keys)


def test_dense_ids_independent_of_partition_count(spark):
    a = {(r["ts"], r["sid"], r["item"], r["id"]) for r in dense_ids(_rows(spark, 1), ["ts", "sid", "item"], base=0, partitions=3).collect()}
    b = {(r["ts"], r["sid"], r["item"], r["id"]) for r in dense_ids(_rows(spark, 11), ["ts", "sid", "item"], base=0, partitions=13).collect()}
    assert a == b
    assert min(x[3] for x in a) == 0


def test_dense_ids_do_not_count_rows_whose_number_is_given(spark, monkeypatch):
    df = _rows(spark, 3)

    def count(self):
        raise AssertionError("the rows were counted")

    with monkeypatch.context() as m:
        m.setattr(type(df), "count", count)
        out = dense_ids(df, ["ts", "sid", "item"], rows=504).collect()
    assert sorted(r["id"] for r in out) == list(range(1, 505))


def test_dense_ids_empty_input(spark):
    empty = spark.createDataFrame([], "ts long, sid long, item long")
    assert dense_ids(empty, ["ts", "sid", "item"]).count() == 0


def test_unique_ids_distinct(spark):
    from starloom.functions import unique_ids
    df = spark.range(1000).repartition(5).select(unique_ids("id"))
    assert df.select(F.count_distinct("id")).first()[0] == 1000


def test_shuffle_partitions_are_sized_from_input(spark, data_root):
    from starloom.session import input_bytes, size_shuffle_partitions
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        path = f"{data_root}/sf0.01/listen_log.parquet"
        assert input_bytes(spark, [path]) > 0
        n = size_shuffle_partitions(spark, [path], bytes_per_partition=1 << 16)
        assert n >= input_bytes(spark, [path]) * 2 // (1 << 16)
        assert size_shuffle_partitions(spark, [path], bytes_per_partition=1 << 40) == n   # never lowered
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_dense_ids_split_a_large_group_of_copies(spark):
    # A third of the rows are copies of one event.
    rows = [(5, 1, 1)] * 300 + [(ts, 2, ts) for ts in range(600)]
    df = spark.createDataFrame(rows, "ts long, sid long, item long").repartition(3)
    out = dense_ids(df, ["ts", "sid", "item"], partitions=6)
    ids = sorted(r["id"] for r in out.collect())
    assert ids == list(range(1, 901))
    spread = (df.withColumn("_tie", F.monotonically_increasing_id())
              .repartitionByRange(6, "ts", "sid", "item", "_tie")
              .where("ts = 5 AND sid = 1").select(F.spark_partition_id().alias("p")).distinct().count())
    assert spread > 1
