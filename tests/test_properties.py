"""Properties: batch loads compose, results ignore partitioning, ordered questions come sorted."""

from __future__ import annotations

import pytest

from starloom.jobs import arrivals, keyed, music
from starloom.sinks import loads


def test_two_ordered_batches_equal_one(spark):
    cols = "user_id long, ts long, first_name string, level string"
    b1 = spark.createDataFrame([(1, 1, "A", "free"), (2, 2, "B", "free"), (1, 3, "A2", "paid")], cols)
    b2 = spark.createDataFrame([(1, 10, "A3", "free"), (3, 11, "C", "paid"), (2, 12, "B", "paid")], cols)
    merge = lambda stored, batch: loads.merge_keep_and_update(stored, batch, ["user_id"], ["ts"],
                                                              ["first_name"], ["level"])
    two = sorted(map(tuple, merge(merge(None, b1), b2).collect()))
    one = sorted(map(tuple, merge(None, b1.unionByName(b2)).collect()))
    assert two == one


@pytest.mark.parametrize("job", [music.plays_by_gender_level, music.users_latest_level, music.play_sequence_ids,
                                 arrivals.country_dimension, keyed.listeners_by_song_table,
                                 music.plays_first_song_match])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    data_dir = f"{data_root}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for n in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted(map(lambda r: tuple(str(v) for v in r), job(spark, data_dir).collect())))
        assert results[0] == results[1]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_ordered_questions_come_sorted(spark, data_root):
    d = f"{data_root}/sf0.01"
    modes = arrivals.arrivals_by_mode(spark, d).collect()
    assert [(-r["total"], r["mode"]) for r in modes] == sorted((-r["total"], r["mode"]) for r in modes)
    visas = arrivals.arrivals_by_visa(spark, d).collect()
    assert [r["total"] for r in visas] == sorted((r["total"] for r in visas), reverse=True)
    states = arrivals.arrivals_by_state(spark, d).collect()
    assert [r["rank"] for r in states] == list(range(1, len(states) + 1))
    assert [(-r["total"], r["state_code"]) for r in states] == sorted((-r["total"], r["state_code"]) for r in states)
    days = music.plays_by_weekday(spark, d).collect()
    assert [r["weekday_number"] for r in days] == sorted(r["weekday_number"] for r in days)
    assert days[0]["weekday"] == "Monday"
    ports = arrivals.arrivals_by_port(spark, d).collect()
    assert [(-r["n"], r["i94port"]) for r in ports] == sorted((-r["n"], r["i94port"]) for r in ports)
    playlist = keyed.longest_session_playlist(spark, d).collect()
    assert [r["item_in_session"] for r in playlist] == sorted(r["item_in_session"] for r in playlist)
    listeners = keyed.top_song_listeners(spark, d).collect()
    assert [r["user_id"] for r in listeners] == sorted(r["user_id"] for r in listeners)
