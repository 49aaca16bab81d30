"""Canonical songs, reactions, late song links and quarantined arrivals on small made-up rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starloom.operators.groups import linked_groups
from starloom.plans import music, upkeep
from starloom.schemas import read_table
from tests.oracle import canon


def test_groups_follow_long_chains_and_ignore_missing_keys(spark):
    rng = random.Random(3)
    names = rng.sample(range(1000), 61)
    rows = [(names[i], i // 2 if i % 2 else (i + 1) // 2 + 100, "k") for i in range(60)] + [(names[i], (i + 1) // 2 + 100 if i % 2 else i // 2, "k") for i in range(60)]
    rows += [(2000, None, "k"), (2001, None, "k"), (2002, 1, None), (names[60], 7777, "k"), (2001, 8888, "k")]
    parent = {r[0]: r[0] for r in rows}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    by_key = {}
    for item, *key in rows:
        if None not in key:
            a, b = root(item), root(by_key.setdefault(tuple(key), item))
            parent[max(a, b)] = min(a, b)
    found = linked_groups(spark.createDataFrame(rows, "id long, a long, b string"), "id", ["a", "b"]).collect()
    assert sorted(map(tuple, found)) == sorted((x, root(x)) for x in parent)


def test_a_second_run_finds_no_doubles(spark, data_root):
    catalog = read_table(spark, f"{data_root}/sf0.01", "song_catalog")
    found = upkeep.canonical_songs(catalog)
    assert found.where("copies > 1").count() > 0
    merged = catalog.join(found, "song_id").drop("song_id").withColumnRenamed("canonical_id", "song_id")
    assert upkeep.canonical_songs(merged).where("copies > 1 or song_id != canonical_id").count() == 0


def test_links_changed_by_late_songs_are_worked_out_once(spark, tmp_dir):
    log = spark.createDataFrame([("NextSong", i, 1, i, "7", "free", "Song", "Band", 200.2, "Town", "Browser") for i in range(3)],
                                "page string, ts long, sessionId long, itemInSession int, userId string, level string, song string, "
                                "artist string, length double, location string, userAgent string")
    late = spark.createDataFrame([("S1", "Song", "A1", "Band", 2001, 200.2, "song_data/A/1.json", None, None, None)],
                                 "song_id string, title string, artist_id string, artist_name string, year int, duration double, "
                                 "source_file string, artist_location string, artist_latitude double, artist_longitude double")
    stored = upkeep.LinkedFact(spark, tmp_dir)
    stored.store(log, late.limit(0))
    changes = stored.add_songs(late)
    assert "Join" not in changes._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, changes.collect())) == [(i, None, None, "S1", "A1") for i in (1, 2, 3)]


def test_late_songs_leave_the_fact_as_if_they_had_been_there(spark, data_root, tmp_dir):
    folder = f"{data_root}/sf0.001"
    log, catalog = read_table(spark, folder, "listen_log"), read_table(spark, folder, "song_catalog")
    late = F.col("source_file") < "song_data/M"
    whole = canon(map(tuple, music.songplays_relational(log, catalog).collect()))
    for i, now in enumerate((~late, late)):
        stored = upkeep.LinkedFact(spark, f"{tmp_dir}/{i}")
        stored.store(log, catalog.where(now))
        before = stored.tables["songplays"].read()
        changes = stored.add_songs(catalog.where(~now))
        after = stored.tables["songplays"].read()
        assert canon(map(tuple, after.select(music.FACT_COLUMNS).collect())) == whole
        different = before.join(after.select("songplay_id", F.col("song_id").alias("s"), F.col("artist_id").alias("a")), "songplay_id").where(
            "not (song_id <=> s and artist_id <=> a)")
        assert changes.count() == different.count() > 0
        assert stored.add_songs(catalog.where(~now)).count() == 0
        assert stored.tables["songs"].read().count() == catalog.select("song_id").distinct().count()


def test_quarantine_keeps_every_row_and_can_be_repeated(spark, data_root, tmp_dir):
    raw, lines, cities = (read_table(spark, f"{data_root}/odd", t) for t in ("arrivals_raw", "label_lines", "city_demographics"))
    results = []
    for _ in range(2):
        aside = upkeep.load_with_quarantine(raw, lines, cities, tmp_dir)
        loaded = spark.read.parquet(f"{tmp_dir}/immigration")
        results.append((loaded.count(), canon(map(tuple, aside.select("cicid", F.array_join("broken", ",")).collect()))))
        assert loaded.select("id_cic").distinct().count() == loaded.count()
    assert results[0] == results[1] and results[0][0] + len(results[0][1]) == raw.count()
