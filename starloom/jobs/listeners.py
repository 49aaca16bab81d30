"""Jobs about listeners, their songs and the checks and catalog of the music star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators import events as ev
from starloom.plans import history, listeners, music, quality, unmatched
from starloom.schemas import read_table
from starloom.session import scratch_path, use_utc
from starloom.sinks import catalog

#: 2025-06-01 00:00 UTC in epoch milliseconds: plays before it teach, later ones show how good the result is.
LEARN_BEFORE = 1_748_736_000_000


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def user_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension with its history: a row per period in which a user's name and level stayed the same.

    The odd days' log files are loaded first and the others after them, so most periods are split and joined again;
    loading the second half once more changes nothing.
    """
    (log,) = _inputs(spark, data_dir, "listen_log")
    odd_day = F.dayofmonth(ev.log_file_date()) % 2 == 1
    stored = history.UserHistory(spark, scratch_path(spark, "user-history"))
    for batch, half in enumerate((odd_day, ~odd_day)):
        stored.load(log.where(half), batch)
    stored.load(log.where(~odd_day), batch)
    return stored.read()


USER_PERIODS_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession,
             {'a': firstName, 'b': lastName, 'c': gender, 'd': level} AS v
           FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
o AS (SELECT *, row_number() OVER w AS n, lag(v) OVER w AS before FROM p WHERE user_id IS NOT NULL
      WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)),
starts AS (SELECT * FROM o WHERE n = 1 OR v.a IS DISTINCT FROM before.a OR v.b IS DISTINCT FROM before.b
             OR v.c IS DISTINCT FROM before.c OR v.d IS DISTINCT FROM before.d)
SELECT user_id, CAST(row_number() OVER w AS INT) AS version, v.a AS first_name, v.b AS last_name, v.c AS gender,
  v.d AS level, make_timestamp(ts * 1000) AS valid_from, make_timestamp(lead(ts) OVER w * 1000) AS valid_to
FROM starts WINDOW w AS (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession)
"""


def listener_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners per starting month, and how many of them still play songs in each month after it."""
    return listeners.retention(*_inputs(spark, data_dir, "listen_log"))


LISTENER_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS u, CAST(date_trunc('month', make_timestamp(ts * 1000)) AS DATE) AS m
           FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
c AS (SELECT u, min(m) AS cohort FROM p GROUP BY u),
sizes AS (SELECT cohort, count(*) AS listeners FROM c GROUP BY cohort),
grid AS (SELECT cohort, listeners, CAST(unnest(generate_series(cohort, (SELECT max(m) FROM p), INTERVAL 1 MONTH)) AS DATE) AS m FROM sizes),
active AS (SELECT cohort, m, count(*) AS active FROM p JOIN c USING (u) GROUP BY cohort, m)
SELECT cohort, CAST(datediff('month', cohort, m) AS INT) AS months_since, listeners, coalesce(active, 0) AS active,
  coalesce(active, 0) / listeners AS retention
FROM grid LEFT JOIN active USING (cohort, m)
"""


def colocated_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays beside their user's names and current level, from two tables stored in the same parts by user."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return listeners.colocated_history(log, "listening")


COLOCATED_PLAYS_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, * FROM listen_log WHERE page = 'NextSong' AND userId <> ''),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts, sessionId, itemInSession, firstName, lastName, gender) AS a,
        row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC, level DESC) AS z FROM p)
SELECT p.user_id, make_timestamp(p.ts * 1000) AS start_time, p.sessionId AS session_id, p.level,
  a.firstName AS first_name, a.lastName AS last_name, a.gender, z.level AS current_level
FROM p JOIN o a ON a.user_id = p.user_id AND a.a = 1 JOIN o z ON z.user_id = p.user_id AND z.z = 1
"""


def recommended_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten songs for each listener that they haven't played yet, learned from the plays before June 2025."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return listeners.recommend_songs(log, LEARN_BEFORE)


def songs_without_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Played songs that the catalog doesn't match, with the reason and the song probably meant."""
    return unmatched.unmatched_songs(*_inputs(spark, data_dir, "listen_log", "song_catalog"))


def checks_of_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of four data-quality checks on the raw tables, failed ones included."""
    tables = ("listen_log", "song_catalog", "arrivals_raw")
    for name, table in zip(tables, _inputs(spark, data_dir, *tables)):
        table.createOrReplaceTempView(name)
    # The checks run now, so other jobs may give the views another meaning later.
    report = quality.check_all(spark, [
        ("events_loaded", "SELECT count(*) FROM listen_log", lambda v: v > 0),
        ("plays_without_length", "SELECT count(*) FROM listen_log WHERE page = 'NextSong' AND length IS NULL", lambda v: v == 0),
        ("plays_off_catalog", """
            SELECT sum(if(c.title IS NULL, plays, 0)) / sum(plays)
            FROM (SELECT song, artist, count(*) AS plays FROM listen_log WHERE page = 'NextSong' GROUP BY song, artist) p
            LEFT JOIN (SELECT DISTINCT title, artist_name FROM song_catalog) c ON c.title = p.song AND c.artist_name = p.artist
            """, lambda v: v <= 0.25),
        ("departures_before_arrival", "SELECT count(*) FROM arrivals_raw WHERE depdate < arrdate", lambda v: v == 0)])
    return spark.createDataFrame(report.collect(), report.schema)


CHECKS_OF_INPUTS_SQL = """
WITH v AS (
  SELECT 'events_loaded' AS name, CAST(count(*) AS DOUBLE) AS observed FROM listen_log
  UNION ALL SELECT 'plays_without_length', count(*) FROM listen_log WHERE page = 'NextSong' AND length IS NULL
  UNION ALL SELECT 'plays_off_catalog', avg(CASE WHEN EXISTS (SELECT 1 FROM song_catalog c
      WHERE c.title = l.song AND c.artist_name = l.artist) THEN 0.0 ELSE 1.0 END) FROM listen_log l WHERE page = 'NextSong'
  UNION ALL SELECT 'departures_before_arrival', count(*) FROM arrivals_raw WHERE depdate < arrdate)
SELECT name AS "check", observed, CASE name WHEN 'events_loaded' THEN observed > 0
  WHEN 'plays_off_catalog' THEN observed <= 0.25 ELSE observed = 0 END AS passed FROM v
"""


def emptied_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the music star's namespace, reset it twice, and list its tables and columns with their rows before and after."""
    log, songs = _inputs(spark, data_dir, "listen_log", "song_catalog")
    namespace = "music_star"
    catalog.create_namespace(spark, namespace)
    filled = {"songplays": music.songplays_relational(log, songs), "users": music.users_latest_level(log),
              "time": music.time_dimension(music.play_start_times(log)), "songs": music.songs_first(songs),
              "artists": music.artists_first(songs), "staged_songs": songs}
    for name, table in filled.items():
        catalog.store_table(table, namespace, name)
    before = catalog.describe_namespace(spark, namespace).select("table", F.col("rows").alias("rows_before")).distinct()
    before = spark.createDataFrame(before.collect(), before.schema)
    for _ in range(2):
        catalog.reset_namespace(spark, namespace, music.STAR_SCHEMAS)
    after = catalog.describe_namespace(spark, namespace)
    return (after.join(before, "table", "left")
            .select("table", "column", "type", F.coalesce("rows_before", F.lit(0)).alias("rows_before"), F.col("rows").alias("rows_after")))


EMPTIED_STAR_SQL = """
WITH specification(t, columns) AS (VALUES
  ('songplays', 'songplay_id bigint,start_time timestamp_ntz,user_id bigint,level string,song_id string,artist_id string,session_id bigint,location string,user_agent string'),
  ('users', 'user_id bigint,first_name string,last_name string,gender string,level string'),
  ('songs', 'song_id string,title string,artist_id string,year int,duration decimal(18;5)'),
  ('artists', 'artist_id string,name string,location string,latitude double,longitude double'),
  ('time', 'start_time timestamp_ntz,hour int,day int,week int,month int,year int,weekday int')),
counts AS (
  SELECT 'songplays' AS t, count(*) AS n FROM listen_log WHERE page = 'NextSong'
  UNION ALL SELECT 'users', count(DISTINCT TRY_CAST(userId AS BIGINT)) FROM listen_log WHERE page = 'NextSong' AND userId <> ''
  UNION ALL SELECT 'time', count(DISTINCT ts) FROM listen_log WHERE page = 'NextSong'
  UNION ALL SELECT 'songs', count(DISTINCT song_id) FROM song_catalog
  UNION ALL SELECT 'artists', count(DISTINCT artist_id) FROM song_catalog),
columns AS (SELECT t, unnest(string_split(columns, ',')) AS c FROM specification)
SELECT t AS "table", split_part(c, ' ', 1) AS "column", replace(split_part(c, ' ', 2), ';', ',') AS type, n AS rows_before, 0 AS rows_after
FROM columns JOIN counts USING (t)
"""
