"""Song matching joins on invented plays and catalog rows with duplicates and NULLs."""

from __future__ import annotations

from pyspark.sql import functions as F

from starloom.operators import matching

CATALOG = [
    # song_id, artist_id, artist_name, title, duration
    ("SO2", "AR2", "Band", "Song", 200.2),
    ("SO1", "AR9", "Band", "Song", 200.2),     # same key, lower song_id wins
    ("SO1", "AR1", "Band", "Song", 200.2),     # same song_id, lower artist_id wins
    ("SO3", "AR3", "Band", "Song", 200.7),     # same whole second as 200.2
    ("SO4", "AR4", "Band", "Other", 100.0),
    ("SO5", "AR5", "Solo", "Song", 200.2),
    ("SO6", "AR6", "Band", "Song ", 200.2),    # trailing blank: another title
]
PLAYS = [
    # sessionId, itemInSession, artist, song, length
    (1, 0, "Band", "Song", 200.2),
    (1, 0, "Band", "Song", 200.2),           # delivered twice
    (1, 1, "Band", "Song", 200.9),
    (1, 2, "Band", "Song", None),
    (1, 3, None, "Song", 200.2),
    (1, 4, "band", "Song", 200.2),           # case differs
    (1, 5, "Band", "Other", 100.0),
]


def _frames(spark):
    cat = spark.createDataFrame(CATALOG, "song_id string, artist_id string, artist_name string, title string, duration double")
    plays = spark.createDataFrame(PLAYS, "sessionId long, itemInSession int, artist string, song string, length double")
    return plays, cat


def _pairs(df):
    return sorted((r["itemInSession"], r["song_id"], r["artist_id"]) for r in df.collect())


def test_lookup_first_keeps_one_row_per_play(spark):
    plays, cat = _frames(spark)
    out = matching.lookup_first_song(plays, cat)
    assert out.count() == len(PLAYS)
    assert _pairs(out) == sorted([(0, "SO1", "AR1"), (0, "SO1", "AR1"), (1, None, None), (2, None, None),
                                  (3, None, None), (4, None, None), (5, "SO4", "AR4")])


def test_title_artist_inner_join_fans_out(spark):
    plays, cat = _frames(spark)
    got = _pairs(matching.join_title_artist(plays, cat))
    per_play = {0: 4 * 2, 1: 4, 2: 4, 5: 1}
    assert len(got) == sum(per_play.values())
    assert {g[0] for g in got} == set(per_play)


def test_title_artist_rows_are_counted_without_joining_plays(spark):
    plays, cat = _frames(spark)
    assert matching.count_title_artist(plays, cat) == matching.join_title_artist(plays, cat).count() == 17
    assert matching.count_title_artist(plays, cat.where("artist_name = 'Solo'")) == 0


def test_whole_second_left_join(spark):
    plays, cat = _frames(spark)
    got = _pairs(matching.join_title_artist_seconds(plays, cat))
    # 200.2 and 200.7 share second 200; 200.9 matches them too; NULL length keeps one NULL row.
    assert got.count((0, "SO3", "AR3")) == 2
    assert (1, "SO3", "AR3") in got and (1, "SO1", "AR1") in got
    assert (2, None, None) in got and (3, None, None) in got and (4, None, None) in got


def test_artist_only_join_distinct_pairs(spark):
    plays, cat = _frames(spark)
    got = matching.join_artist_only(plays.select("sessionId", "itemInSession", "artist"), cat).collect()
    band_songs = {(s, a) for s, a, n, _, _ in CATALOG if n == "Band"}
    band_plays = {(p[0], p[1]) for p in PLAYS if p[2] == "Band"}
    assert len(got) == len(band_songs) * len(band_plays)


def test_pairs_of_a_popular_artist_are_spread_over_tasks(spark):
    """Invented plays: one artist has nearly all pairs, every play is delivered twice."""
    plays = spark.range(40_000).selectExpr("id div 2 as sessionId", "0 as itemInSession", "if(id < 30000, 'Band', concat('Solo ', id div 2)) as artist")
    songs = spark.range(200).selectExpr("concat('SO', id) as song_id", "'AR1' as artist_id", "if(id < 190, 'Band', concat('Solo ', 15000 + id)) as artist_name")
    pairs = matching.join_artist_only(plays, songs, [(F.col("sessionId") * 2).alias("twice")])
    assert pairs.columns == ["twice", "song_id", "artist_id"]
    sizes = [r["count"] for r in pairs.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == pairs.distinct().count() == 15_000 * 190 + 10
    assert len(sizes) > 4 and max(sizes) < sum(sizes) / 2
