"""Listener and catalog plans: recommendations, unmatched songs, co-located joins, namespaces."""

from __future__ import annotations

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.jobs import listeners as jobs
from starloom.plans import listeners, unmatched
from starloom.sinks import catalog


def _plain(text):
    if text is None:
        return None
    try:
        text = text.encode("latin-1").decode("utf-8")
    except UnicodeError:
        pass
    return text.strip(" ").upper()


def _unmatched(plays, songs):
    """A plain search of the whole catalog for every play; ``songs`` are (title, artist, duration, id)."""
    exact = {s[:3] for s in songs}
    found = {}
    for song, artist, length in plays:
        if (song, artist, length) not in exact:
            found[song, artist] = found.get((song, artist), 0) + 1
    by_text, by_plain = {}, {}
    for title, artist, _, song_id in songs:
        for ids, key in ((by_text, (title, artist)), (by_plain, (_plain(title), _plain(artist)))):
            if None not in key:
                ids[key] = min(song_id, ids.get(key, song_id))
    out = set()
    for (song, artist), n in found.items():
        text, plain = by_text.get((song, artist)), by_plain.get((_plain(song), _plain(artist)))
        out.add((song, artist, n, "length" if text else "text" if plain else "absent", text or plain))
    return out


def test_unmatched_songs_with_odd_letters(spark):
    songs = [("Straße", "Beyoncé", 1.0, "S2"), ("STRASSE", "Beyoncé", 2.0, "S1"), ("Ünder", "名前", 3.0, "S3"), ("Ã", "x", 4.0, "S4"), ("", "", 5.0, "S5")]
    plays = [("Straße", "Beyoncé", 1.0), ("Straße", "Beyoncé", 9.0), ("Straße", "Beyoncé", None), (" strasse ", "BeyoncÃ©", 1.0),
             ("ünder", "名前", 3.0), ("Ünder ", "名前\t", 3.0), ("ã", "X", 4.0), (None, "x", 4.0), ("Ã", None, None), (" ", "", 5.0), ("gone", "x", 1.0)]
    log = spark.createDataFrame([("NextSong", *p) for p in plays] + [("Home", "gone", "x", 1.0)], "page string, song string, artist string, length double")
    table = spark.createDataFrame([(*s, "A") for s in songs], "title string, artist_name string, duration double, song_id string, artist_id string")
    assert {tuple(r) for r in unmatched.unmatched_songs(log, table).collect()} == _unmatched(plays, songs)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_unmatched_songs_of_the_tables(spark, data_root, folder):
    log = pq.read_table(f"{data_root}/{folder}/listen_log.parquet", columns=["page", "song", "artist", "length"]).to_pylist()
    songs = pq.read_table(f"{data_root}/{folder}/song_catalog.parquet", columns=["title", "artist_name", "duration", "song_id"]).to_pylist()
    expected = _unmatched([tuple(r.values())[1:] for r in log if r["page"] == "NextSong"], [tuple(s.values()) for s in songs if s["song_id"]])
    found = jobs.songs_without_match(spark, f"{data_root}/{folder}").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    assert {r["reason"] for r in found} == {"length", "text", "absent"}


def test_recommendations_are_new_and_as_good_as_the_charts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    found = jobs.recommended_songs(spark, folder).cache()
    plays = (spark.read.parquet(f"{folder}/listen_log.parquet").where("page = 'NextSong' and userId != '' and song is not null and artist is not null")
             .select(F.col("userId").cast("long").alias("user_id"), "song", "artist", (F.col("ts") < jobs.LEARN_BEFORE).alias("early")).cache())
    song = ["user_id", "song", "artist"]
    early, late = plays.where("early").select(song).distinct(), plays.where("not early").select(song).distinct()
    per_user = found.groupBy("user_id").agg(F.sort_array(F.collect_list("rank")).alias("ranks"), F.count_distinct("song", "artist").alias("n"),
                                            F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("s"))
    rows = per_user.collect()
    assert {r["user_id"] for r in rows} == {r[0] for r in early.select("user_id").distinct().collect()}
    assert all(r["ranks"] == list(range(1, 11)) and r["n"] == 10 for r in rows)
    assert all(a["score"] >= b["score"] for r in rows for a, b in zip(r["s"], r["s"][1:]))
    assert found.join(early, song).count() == 0 and found.join(early.select("song", "artist").distinct(), ["song", "artist"], "left_anti").count() == 0
    # The charts: the ten most played songs that a user hadn't played.
    top = [tuple(r)[:2] for r in plays.where("early").groupBy("song", "artist").count().orderBy(F.desc("count"), "song", "artist").collect()]
    known, later = {}, {}
    for table, of_user in ((early, known), (late, later)):
        for user, *key in table.collect():
            of_user.setdefault(user, set()).add(tuple(key))
    active = known.keys() & later.keys()
    charts = 0
    for user in active:
        new = (s for s in top if s not in known[user])
        charts += any(s in later[user] for s, _ in zip(new, range(10)))
    assert found.join(late, song).select("user_id").distinct().count() >= 0.7 * charts > 0


def test_listeners_who_know_nearly_all_songs(spark):
    rows = [("NextSong", str(u), f"s{i:03}", "a", u, i, 1) for u, n in ((1, 150), (2, 147), (3, 1)) for i in range(n)]
    log = spark.createDataFrame(rows, "page string, userId string, song string, artist string, sessionId long, itemInSession int, ts long")
    found = listeners.recommend_songs(log, 10, pool=12).groupBy("user_id").count().collect()
    assert {tuple(r) for r in found} == {(2, 3), (3, 10)}


def test_candidates_are_never_broadcast(spark):
    rows = [("NextSong", str(u), f"s{i}", "a", u, i, 1) for u in range(1, 4) for i in range(u)]
    log = spark.createDataFrame(rows, "page string, userId string, song string, artist string, sessionId long, itemInSession int, ts long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = listeners.recommend_songs(log, 10)._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    depth = [len(re.match(r"[ :+\-|*]*", line)[0]) for line in plan]
    explode = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    above = [line for i, line in enumerate(plan[:explode]) if all(d > depth[i] for d in depth[i + 1:explode + 1])]
    assert any("SortMergeJoin" in line for line in above) and not any("BroadcastExchange" in line for line in above)


def test_colocated_tables_join_without_moving_rows(spark, data_root):
    joined = jobs.colocated_plays(spark, f"{data_root}/sf0.01")
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" in plan
    again = jobs.colocated_plays(spark, f"{data_root}/sf0.01")
    assert again.count() == joined.count() > 0


def test_a_reset_drops_everything_and_can_be_repeated(spark):
    tables = {"a": "x bigint, y decimal(18,5)", "b": "t timestamp_ntz"}
    catalog.reset_namespace(spark, "reset_test", tables)
    spark.sql("INSERT INTO reset_test.a VALUES (1, 2.5)")
    catalog.store_table(spark.range(3), "reset_test", "older")
    spark.sql("CREATE VIEW reset_test.seen AS SELECT * FROM reset_test.older")
    expected = [("a", "x", "bigint", 0), ("a", "y", "decimal(18,5)", 0), ("b", "t", "timestamp_ntz", 0)]
    assert {r["table"]: r["rows"] for r in catalog.describe_namespace(spark, "reset_test").collect()} == {"a": 1, "b": 0, "older": 3, "seen": 3}
    for _ in range(2):
        catalog.reset_namespace(spark, "reset_test", tables)
        assert sorted(map(tuple, catalog.describe_namespace(spark, "reset_test").collect())) == expected
