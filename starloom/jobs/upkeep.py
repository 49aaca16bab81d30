"""Jobs that keep stored stars right: late songs, songs with several ids, reactions, arrivals that break a key, and users who leave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import user_id
from starloom.jobs.arrivals import LABEL_ENTRIES_CTE
from starloom.jobs.listeners import LEARN_BEFORE
from starloom.plans import cancellations, erasure, upkeep
from starloom.schemas import read_table
from starloom.session import checkpoint_root, scratch_path, use_utc


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each song id with the lowest id of its recording and the number of ids that the recording has."""
    return upkeep.canonical_songs(*_inputs(spark, data_dir, "song_catalog"))


RECORDINGS_SQL = """
WITH RECURSIVE r AS (SELECT DISTINCT song_id, title, artist_name, floor(duration) AS seconds FROM song_catalog),
pairs AS (SELECT DISTINCT a.song_id AS a, b.song_id AS b FROM r a JOIN r b USING (title, artist_name, seconds)),
reached AS (SELECT DISTINCT song_id AS a, song_id AS b FROM r UNION SELECT x.a, p.b FROM reached x JOIN pairs p ON x.b = p.a)
SELECT a AS song_id, min(b) AS canonical_id, count(*) AS copies FROM reached GROUP BY a
"""


def reactions_to_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thumbs up, thumbs down and playlist additions per song, each counted for the play before it."""
    return upkeep.song_reactions(*_inputs(spark, data_dir, "listen_log"))


REACTIONS_TO_SONGS_SQL = """
WITH e AS (SELECT sessionId, itemInSession, any_value(page) AS page, any_value({'s': song, 'a': artist}) AS v
           FROM listen_log GROUP BY sessionId, itemInSession),
p AS (SELECT page, last_value(CASE WHEN page = 'NextSong' THEN v END IGNORE NULLS)
        OVER (PARTITION BY sessionId ORDER BY itemInSession) AS v FROM e)
SELECT v.s AS song, v.a AS artist, count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (page = 'Thumbs Up') AS thumbs_up,
  count(*) FILTER (page = 'Thumbs Down') AS thumbs_down, count(*) FILTER (page = 'Add to Playlist') AS playlist_adds
FROM p WHERE v IS NOT NULL GROUP BY ALL
"""


def links_of_late_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays whose song links change when the song files of the folders up to L arrive after all others."""
    log, catalog = _inputs(spark, data_dir, "listen_log", "song_catalog")
    late = F.col("source_file") < "song_data/M"
    stored = upkeep.LinkedFact(spark, scratch_path(spark, "linked-fact"))
    stored.store(log, catalog.where(~late))
    return stored.add_songs(catalog.where(late))


LINKS_OF_LATE_SONGS_SQL = """
WITH best AS (
  SELECT title, artist_name, duration, min({'s': song_id, 'a': artist_id}) AS v,
    min({'s': song_id, 'a': artist_id}) FILTER (source_file >= 'song_data/M') AS old FROM song_catalog GROUP BY ALL),
p AS (SELECT *, row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS songplay_id FROM listen_log WHERE page = 'NextSong')
SELECT songplay_id, old.s AS old_song_id, old.a AS old_artist_id, v.s AS song_id, v.a AS artist_id
FROM p JOIN best ON song = title AND artist = artist_name AND length = duration WHERE v IS DISTINCT FROM old
"""


def arrivals_set_aside(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrivals that break a declared key, with the columns concerned; all others are loaded."""
    raw, lines, cities = _inputs(spark, data_dir, "arrivals_raw", "label_lines", "city_demographics")
    aside = upkeep.load_with_quarantine(raw, lines, cities, scratch_path(spark, "checked-arrivals"))
    return aside.select(F.col("cicid").try_cast("long").alias("id_cic"), "broken")


ARRIVALS_SET_ASIDE_SQL = f"""
WITH {LABEL_ENTRIES_CTE},
codes AS (SELECT block, code FROM entries),
r AS (SELECT *, row_number() OVER (PARTITION BY cicid) AS n FROM arrivals_raw),
b AS (SELECT CAST(trunc(cicid) AS BIGINT) AS id_cic, concat_ws(',', CASE WHEN n > 1 THEN 'cicid' END,
  CASE WHEN i94cit IS NOT NULL AND trunc(i94cit) NOT IN (SELECT CAST(code AS INT) FROM codes WHERE block = 'i94cntyl') THEN 'i94cit' END,
  CASE WHEN i94res IS NOT NULL AND trunc(i94res) NOT IN (SELECT CAST(code AS INT) FROM codes WHERE block = 'i94cntyl') THEN 'i94res' END,
  CASE WHEN i94port NOT IN (SELECT code FROM codes WHERE block = '$i94prtl') THEN 'i94port' END,
  CASE WHEN i94mode IS NOT NULL AND trunc(i94mode) NOT IN (SELECT CAST(code AS INT) FROM codes WHERE block = 'i94model') THEN 'i94mode' END,
  CASE WHEN i94visa IS NOT NULL AND trunc(i94visa) NOT IN (SELECT CAST(code AS INT) FROM codes WHERE block = 'I94VISA') THEN 'i94visa' END,
  CASE WHEN i94addr NOT IN (SELECT state_code FROM city_demographics WHERE state_code IS NOT NULL) THEN 'i94addr' END) AS broken FROM r)
SELECT id_cic, string_split(broken, ',') AS broken FROM b WHERE broken <> ''
"""


def erased_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Proof that everyone who cancelled is gone from all five stored tables that held their listening."""
    log, csv_events = _inputs(spark, data_dir, "listen_log", "activity_csv")
    stored = erasure.ListeningStore(spark, scratch_path(spark, "listening"))
    stored.store(erasure.listening_tables(log, csv_events))
    gone = log.where((F.col("page") == cancellations.CANCELLED_PAGE) & (F.col("userId") != "")).select(user_id("userId").alias("user_id"))
    return stored.erase(gone, "cancelled")


ERASED_USERS_SQL = """
WITH gone AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id FROM listen_log WHERE page = 'Cancellation Confirmation' AND userId <> ''),
p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
c AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, TRY_CAST(sessionId AS BIGINT) AS s, TRY_CAST(itemInSession AS BIGINT) AS i, song
      FROM activity_csv WHERE artist <> '' AND userId <> ''),
held AS (
  SELECT user_id, 'songplays' AS t, count(*) AS n FROM p GROUP BY user_id
  UNION ALL SELECT DISTINCT user_id, 'users', 1 FROM p
  UNION ALL SELECT user_id, 'plays_by_session', count(DISTINCT (s, i)) FROM c GROUP BY user_id
  UNION ALL SELECT user_id, 'plays_by_user_session', count(DISTINCT (s, i)) FROM c GROUP BY user_id
  UNION ALL SELECT user_id, 'listeners_by_song', count(DISTINCT song) FROM c GROUP BY user_id),
t AS (SELECT unnest(['songplays', 'users', 'plays_by_session', 'plays_by_user_session', 'listeners_by_song']) AS t)
SELECT g.user_id, t.t AS "table", coalesce(n, 0) AS erased, 0 AS remaining
FROM gone g CROSS JOIN t LEFT JOIN held h ON h.user_id = g.user_id AND h.t = t.t WHERE g.user_id IS NOT NULL
"""


def cancellation_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's probability to cancel in June 2025, learned from the months before."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    checkpoint_root(spark)
    return cancellations.cancellation_risk(log, LEARN_BEFORE)
