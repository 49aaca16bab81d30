"""Load policies: idempotent reruns, first-wins inserts, level-only updates, replacements."""

from __future__ import annotations

import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from starloom.sinks import files, loads


def test_insert_new_keys_first_wins_and_rerun_adds_nothing(spark, tmp_dir):
    path = f"{tmp_dir}/songs"
    b1 = spark.createDataFrame([("S1", "a/2", "late"), ("S1", "a/1", "early"), ("S2", "a/1", "two")],
                               "song_id string, f string, title string")
    b2 = spark.createDataFrame([("S1", "b/0", "second batch"), ("S3", "b/1", "three")],
                               "song_id string, f string, title string")
    for batch in (b1, b2, b1, b2):
        loads.insert_new_keys(batch, path, ["song_id"], ["f"], ["song_id", "title"])
    got = dict(spark.read.parquet(path).collect())
    assert got == {"S1": "early", "S2": "two", "S3": "three"}
    assert spark.read.parquet(path).count() == 3


def test_merge_keep_and_update(spark):
    cols = "user_id long, ts long, first_name string, last_name string, level string"
    b1 = spark.createDataFrame([(1, 10, "Ann", "Lee", "free"), (1, 20, "Ann", "Lee-Wu", "paid")], cols)
    b2 = spark.createDataFrame([(1, 5, "Anne", "X", "free"), (2, 1, "Bo", "Ng", None)], cols)
    m1 = loads.merge_keep_and_update(None, b1, ["user_id"], ["ts"], ["first_name", "last_name"], ["level"])
    assert [tuple(r) for r in m1.collect()] == [(1, "Ann", "Lee", "paid")]
    m2 = loads.merge_keep_and_update(m1, b2, ["user_id"], ["ts"], ["first_name", "last_name"], ["level"])
    got = {r["user_id"]: tuple(r)[1:] for r in m2.collect()}
    # Known user keeps names, takes the batch's last level; a new user is inserted even with NULL level.
    assert got == {1: ("Ann", "Lee", "free"), 2: ("Bo", "Ng", None)}
    m3 = loads.merge_keep_and_update(m2, b2, ["user_id"], ["ts"], ["first_name", "last_name"], ["level"])
    assert sorted(map(tuple, m3.collect())) == sorted(map(tuple, m2.collect()))


def test_merge_replace_rows(spark):
    cols = "k long, v string"
    stored = spark.createDataFrame([(1, "old"), (2, "keep")], cols)
    batch = spark.createDataFrame([(1, "new"), (1, "new"), (3, "add")], cols)
    got = dict(loads.merge_replace_rows(stored, batch, ["k"]).collect())
    assert got == {1: "new", 2: "keep", 3: "add"}


def test_snapshots_pick_newest_committed(spark, tmp_dir):
    snaps = loads.Snapshots(spark, f"{tmp_dir}/t")
    assert snaps.read() is None
    snaps.commit(spark.createDataFrame([(1,)], "x int"))
    snaps.commit(spark.createDataFrame([(2,)], "x int"))
    os.makedirs(f"{tmp_dir}/t/v=9")           # an unfinished write: no _SUCCESS marker
    assert snaps.current_version() == 1
    assert snaps.read().first()["x"] == 2


def test_load_append_by_position(spark, tmp_dir):
    path = f"{tmp_dir}/t"
    spark.createDataFrame([(1, "a")], "start_ms long, user_key string").write.parquet(path)
    loads.load_append(spark.createDataFrame([("b", 2)], "other string, n int").select("n", "other"), path)
    loads.load_append(spark.createDataFrame([(2, "b")], "n int, other string"), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b"), (2, "b")]


def test_partitioned_refresh_leaves_other_partitions(spark, tmp_dir):
    path = f"{tmp_dir}/fact"
    df = spark.createDataFrame([(1, 2025, 1), (2, 2025, 2), (3, 2025, 3)], "id int, year int, month int")
    files.write_partitioned(df, path, ["year", "month"])
    before = sorted(glob.glob(f"{path}/year=2025/month=1/*.parquet"))
    files.write_partitioned(spark.createDataFrame([(20, 2025, 2)], "id int, year int, month int"), path,
                            ["year", "month"], replaced=[(2025, 2)])
    assert sorted(glob.glob(f"{path}/year=2025/month=1/*.parquet")) == before
    got = sorted(map(tuple, spark.read.parquet(path).collect()))
    assert got == [(1, 2025, 1), (3, 2025, 3), (20, 2025, 2)]
    # Partition filters prune folders.
    plan = spark.read.parquet(path).where("month = 2")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan


def test_fine_grained_folders_hold_one_file_each_and_are_named_like_sparks(spark, tmp_dir):
    artists = ["AR1", "a/b=c%20", "q'\"x\" {1}[2]^:#?*\\", "Bj\u00f6rk \u6771", "", None]   # made up for the test
    df = spark.createDataFrame([(f"SO{i}", 1.5 * i, i % 3 or None, a) for i, a in enumerate(artists * 50)],
                               "song_id string, duration double, year int, artist_id string")
    plain, path, cols = f"{tmp_dir}/plain", f"{tmp_dir}/fine", ["year", "artist_id"]
    df.write.partitionBy(*cols).parquet(plain)
    files.write_partitioned(df.withColumn("year", F.lit(1900)), path, cols, fine_grained=True)
    files.write_partitioned(df, path, cols, fine_grained=True)

    def folders(root):
        return {os.path.relpath(d, root): names for d, _, names in os.walk(root) if "artist_id=" in d}

    assert folders(path).keys() == folders(plain).keys()
    assert all(len(names) == 1 for names in folders(path).values())
    assert os.path.exists(f"{path}/_SUCCESS")
    stored, expected = (files.read_partitioned(spark, p, df.schema) for p in (path, plain))
    assert sorted(stored.collect(), key=str) == sorted(expected.collect(), key=str)


def test_write_clustered_one_file_per_key_sorted(spark, tmp_dir):
    path = f"{tmp_dir}/clustered"
    rows = [(u, s, i) for u in range(5) for s in range(3) for i in (2, 0, 1)]
    df = spark.createDataFrame(rows, "user_id long, session_id long, item_in_session int").repartition(4)
    files.write_clustered(df, path, ["user_id", "session_id"], ["user_id", "session_id", "item_in_session"], buckets=4)
    seen = {}
    for f in glob.glob(f"{path}/*.parquet"):
        t = pq.read_table(f).to_pylist()
        keys = [(r["user_id"], r["session_id"], r["item_in_session"]) for r in t]
        assert keys == sorted(keys)
        for k in {(u, s) for u, s, _ in keys}:
            assert k not in seen
            seen[k] = f
    assert len(seen) == 15


def test_csv_quoted_round_trip(spark, tmp_dir):
    from starloom.sources.csv import read_csv_text
    # Invented rows with quotes, commas, blanks and an empty value.
    rows = [('He said "hi"', "a,b", "  pad  ", ""), ("Été", "x", "y", "z")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string")
    path = f"{tmp_dir}/csv"
    files.write_csv_quoted(df, path)
    text = "".join(open(f, encoding="utf-8").read() for f in glob.glob(f"{path}/*.csv"))
    assert text.splitlines()[0] == '"a","b","c","d"'
    assert '"He said ""hi"""' in text
    back = read_csv_text(spark, path, ["a", "b", "c", "d"])
    assert sorted(map(tuple, back.collect())) == sorted(rows)


def test_reloaded_partition_without_rows_ends_up_empty(spark, tmp_dir):
    path = f"{tmp_dir}/months"
    df = spark.createDataFrame([(1, 2025, 1), (2, 2025, 2)], "id int, year int, month int")
    files.write_partitioned(df, path, ["year", "month"])
    files.write_partitioned(df.where("month > 2"), path, ["year", "month"], replaced=[(2025, 2)])
    assert [r["id"] for r in spark.read.parquet(path).collect()] == [1]


def test_append_by_position_takes_repeated_names(spark, tmp_dir):
    path = f"{tmp_dir}/pairs"
    spark.createDataFrame([(1, 2)], "x int, y int").write.parquet(path)
    loads.load_append(spark.sql("SELECT 3 a, 4 a"), path)
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, 2), (3, 4)]


def test_rows_written_in_place_stay_in_their_tasks(spark, tmp_dir):
    path = f"{tmp_dir}/places"
    df = spark.range(0, 6000, 1, 3).selectExpr("id", "2000 + id % 20 as year")
    for _ in range(2):
        files.write_partitioned(df, path, ["year"], in_place=True)   # more folders than a task keeps open
    assert [len(glob.glob(f"{path}/year={y}/*.parquet")) for y in range(2000, 2020)] == [3] * 20
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == sorted(map(tuple, df.collect()))
