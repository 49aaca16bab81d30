"""Jobs over the song catalog and the JSON activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts, dense_ids, epoch_millis, epoch_seconds, play_hash_id, unique_ids,
    weekday_label, weekday_monday0, weekday_sunday0, weekday_sunday1,
)
from starloom.operators import events as ev
from starloom.operators import matching
from starloom.operators.selection import any_by, distinct_rows as _distinct
from starloom.plans import music, quality
from starloom.schemas import read_table
from starloom.session import scratch_path, use_utc
from starloom.sinks import loads


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, data_dir, n) for n in names]


def _play_keys(df: DataFrame) -> list:
    return [F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session")]


# ------------------------------------------------------------ filters and projections

def filter_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every song-play event (page exactly 'NextSong'), all columns, repeats kept."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return ev.plays(log)


FILTER_PLAYS_SQL = "SELECT * FROM listen_log WHERE page = 'NextSong'"


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """One play row per userId, all four other values from one single play."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    rows = ev.plays(log).select("userId", "firstName", "lastName", "gender", "level")
    return any_by(rows, ["userId"], ["firstName", "lastName", "gender", "level"])


def distinct_artist_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct artist projections of the catalog, as a distinct-row dimension load does."""
    (cat,) = _inputs(spark, data_dir, "song_catalog")
    return _distinct(cat, ["artist_id", "artist_name", "artist_location", "artist_latitude",
                           "artist_longitude"])


DISTINCT_ARTIST_ROWS_SQL = """
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog
"""


def count_log_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the activity log and the number of day files holding them."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return log.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("log_file").alias("files"))


COUNT_LOG_ROWS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT log_file) AS BIGINT) AS files
FROM listen_log
"""


def events_by_page_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log rows counted per (page, level)."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return log.groupBy("page", "level").agg(F.count(F.lit(1)).alias("n"))


EVENTS_BY_PAGE_LEVEL_SQL = """
SELECT page, level, CAST(count(*) AS BIGINT) AS n FROM listen_log GROUP BY page, level
"""


# ------------------------------------------------------------ questions

def plays_by_gender_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays counted by the user dimension's gender and latest level."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return music.plays_by_gender_level(log)


# Users: first play gives gender, last play gives level; ordered by (ts, sessionId, itemInSession).
_USERS_LATEST_CTE = """
plays AS (SELECT *, TRY_CAST(userId AS BIGINT) AS uid FROM listen_log
          WHERE page = 'NextSong' AND userId <> ''),
ranked AS (
  SELECT uid, firstName, lastName, gender, level,
         row_number() OVER (PARTITION BY uid ORDER BY ts, sessionId, itemInSession) AS rf,
         row_number() OVER (PARTITION BY uid ORDER BY ts DESC, sessionId DESC, itemInSession DESC) AS rl
  FROM plays),
users AS (
  SELECT f.uid AS user_id, f.firstName AS first_name, f.lastName AS last_name, f.gender, l.level
  FROM ranked f JOIN ranked l ON f.uid = l.uid AND f.rf = 1 AND l.rl = 1)
"""

PLAYS_BY_GENDER_LEVEL_SQL = f"""
WITH {_USERS_LATEST_CTE}
SELECT u.gender, u.level, CAST(count(*) AS BIGINT) AS total
FROM plays p JOIN users u ON p.uid = u.user_id
GROUP BY u.gender, u.level
"""


def plays_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC weekday, named and listed Monday first."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return music.plays_by_weekday(log)


_DAY_CASE = """CASE {x} WHEN 0 THEN 'Monday' WHEN 1 THEN 'Tuesday' WHEN 2 THEN 'Wednesday'
  WHEN 3 THEN 'Thursday' WHEN 4 THEN 'Friday' WHEN 5 THEN 'Saturday' WHEN 6 THEN 'Sunday' END"""

PLAYS_BY_WEEKDAY_SQL = f"""
SELECT weekday_number, {_DAY_CASE.format(x='weekday_number')} AS weekday, total FROM (
  SELECT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INT) AS weekday_number,
         CAST(count(*) AS BIGINT) AS total
  FROM listen_log WHERE page = 'NextSong' GROUP BY 1)
ORDER BY weekday_number
"""


# ------------------------------------------------------------ dimensions

def songs_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored song dimension: one row per song id from its first record, duration as decimal(18,5)."""
    (cat,) = _inputs(spark, data_dir, "song_catalog")
    path = scratch_path(spark, "songs")
    loads.insert_new_keys(music.songs_first(cat), path, ["song_id"], [])
    return spark.read.parquet(path)


SONGS_DIMENSION_SQL = """
SELECT song_id, title, artist_id, year, CAST(duration AS DECIMAL(18,5)) AS duration FROM (
  SELECT *, row_number() OVER (PARTITION BY song_id
             ORDER BY source_file, year, duration, title, artist_id) AS r
  FROM song_catalog) WHERE r = 1
"""


def artists_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored artist dimension: one row per artist id from its first record."""
    (cat,) = _inputs(spark, data_dir, "song_catalog")
    path = scratch_path(spark, "artists")
    loads.insert_new_keys(music.artists_first(cat), path, ["artist_id"], [])
    return spark.read.parquet(path)


ARTISTS_DIMENSION_SQL = """
SELECT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS latitude, artist_longitude AS longitude FROM (
  SELECT *, row_number() OVER (PARTITION BY artist_id
             ORDER BY source_file, year, duration, artist_name NULLS FIRST,
                      artist_location NULLS FIRST, artist_latitude NULLS FIRST,
                      artist_longitude NULLS FIRST) AS r
  FROM song_catalog) WHERE r = 1
"""


def users_latest_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension: first-seen names and gender, latest level, one row per user."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return music.users_latest_level(log)


USERS_LATEST_LEVEL_SQL = f"WITH {_USERS_LATEST_CTE} SELECT * FROM users WHERE user_id IS NOT NULL"


def users_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """User dimension as distinct rows: a user repeats per level or name they had."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return music.users_distinct(log)


USERS_DISTINCT_SQL = """
SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName AS first_name,
       lastName AS last_name, gender, level
FROM listen_log WHERE page = 'NextSong' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
"""


def time_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time dimension of play timestamps (milliseconds), weekday Monday = 0."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return music.time_dimension(music.play_start_times(log), "monday0")


_PLAY_TIMES = "(SELECT DISTINCT make_timestamp(ts * 1000) AS start_time FROM listen_log WHERE page = 'NextSong')"
_PARTS = """CAST(hour(start_time) AS INT) AS hour, CAST(day(start_time) AS INT) AS day,
  CAST(week(start_time) AS INT) AS week, CAST(month(start_time) AS INT) AS month,
  CAST(year(start_time) AS INT) AS year"""

TIME_DIMENSION_SQL = f"""
SELECT start_time, {_PARTS}, CAST(isodow(start_time) - 1 AS INT) AS weekday FROM {_PLAY_TIMES}
"""


# ------------------------------------------------------------ time and calendar

def event_times_millis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's time as a timestamp keeping milliseconds."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return log.select(*_play_keys(log), "ts", epoch_millis("ts").alias("start_time")).distinct()


EVENT_TIMES_MILLIS_SQL = """
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, ts,
       make_timestamp(ts * 1000) AS start_time FROM listen_log
"""


def event_times_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each event's time as a timestamp truncated to whole seconds."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return log.select(*_play_keys(log), "ts", epoch_seconds("ts").alias("start_time")).distinct()


EVENT_TIMES_SECONDS_SQL = """
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, ts,
       make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_log
"""


def play_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour, day, ISO week, month and year of each distinct play time."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    parts = calendar_parts("start_time")
    return music.play_start_times(log).distinct().select(
        "start_time", *[c.alias(n) for n, c in parts.items()])


PLAY_CALENDAR_PARTS_SQL = f"SELECT start_time, {_PARTS} FROM {_PLAY_TIMES}"


def play_weekday_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday of each distinct play time in the three numberings of the star variants."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    t = F.col("start_time")
    return music.play_start_times(log).distinct().select(
        "start_time", weekday_monday0(t).alias("monday0"), weekday_sunday0(t).alias("sunday0"),
        weekday_sunday1(t).alias("sunday1"))


PLAY_WEEKDAY_NUMBERS_SQL = f"""
SELECT start_time, CAST(isodow(start_time) - 1 AS INT) AS monday0,
       CAST(dayofweek(start_time) AS INT) AS sunday0, CAST(dayofweek(start_time) + 1 AS INT) AS sunday1
FROM {_PLAY_TIMES}
"""


def weekday_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day names of the Monday-first weekday numbers of plays, plus 7, -1 and NULL."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    observed = ev.plays(log).select(weekday_monday0(epoch_millis("ts")).alias("weekday"))
    extra = spark.createDataFrame([(7,), (-1,), (None,)], "weekday int")
    values = observed.unionByName(extra).distinct()
    return values.select("weekday", weekday_label("weekday").alias("label"))


WEEKDAY_LABELS_SQL = f"""
SELECT weekday, {_DAY_CASE.format(x='weekday')} AS label FROM (
  SELECT DISTINCT CAST(isodow(make_timestamp(ts * 1000)) - 1 AS INT) AS weekday
  FROM listen_log WHERE page = 'NextSong'
  UNION SELECT 7 UNION SELECT -1 UNION SELECT CAST(NULL AS INT))
"""


# ------------------------------------------------------------ ids

def play_sequence_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense play ids 1..N in (ts, sessionId, itemInSession) order."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    rows = ev.plays(log).select(*music.EVENT_ORDER)
    numbered = dense_ids(rows, music.EVENT_ORDER, id_col="id", base=1)
    return numbered.select("id", *_play_keys(numbered))


PLAY_SEQUENCE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts, sessionId, itemInSession) AS BIGINT) AS id,
       sessionId AS session_id, itemInSession AS item_in_session
FROM listen_log WHERE page = 'NextSong'
"""


def play_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """A unique non-negative id per play, repeats included; values have gaps."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return ev.plays(log).select(unique_ids("id"), *_play_keys(log))


def play_hash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play id as MD5 of session id and whole-second start time text."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    start = epoch_seconds("ts")
    return ev.plays(log).select(*_play_keys(log), start.alias("start_time"),
                                play_hash_id("sessionId", start).alias("playid")).distinct()


PLAY_HASH_IDS_SQL = """
SELECT DISTINCT sessionId AS session_id, itemInSession AS item_in_session, start_time,
       md5(CAST(sessionId AS VARCHAR) || strftime(start_time, '%Y-%m-%d %H:%M:%S')) AS playid
FROM (SELECT *, make_timestamp((ts // 1000) * 1000000) AS start_time FROM listen_log
      WHERE page = 'NextSong')
"""


# ------------------------------------------------------------ song matching

def _match_out(df: DataFrame) -> DataFrame:
    return df.select(*_play_keys(df), "song_id", "artist_id")


def plays_first_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each play with its first exact (title, artist, duration) catalog match, or NULL ids."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return _match_out(matching.lookup_first_song(ev.plays(log), cat))


# Catalog reduced to its first match per (title, artist_name, duration): lowest song_id, then artist_id.
_FIRST_MATCH_CTE = """
best AS (
  SELECT title, artist_name, duration, min(song_id) AS song_id FROM song_catalog
  GROUP BY title, artist_name, duration),
best2 AS (
  SELECT b.title, b.artist_name, b.duration, b.song_id, min(c.artist_id) AS artist_id
  FROM best b JOIN song_catalog c ON c.title = b.title AND c.artist_name = b.artist_name
       AND c.duration = b.duration AND c.song_id = b.song_id
  GROUP BY ALL)"""

PLAYS_FIRST_SONG_MATCH_SQL = f"""
WITH {_FIRST_MATCH_CTE}
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, b.song_id, b.artist_id
FROM listen_log p LEFT JOIN best2 b
  ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
WHERE p.page = 'NextSong'
"""


def plays_title_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays paired with every catalog row of equal title and artist (fan-out, unmatched dropped)."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return _match_out(matching.join_title_artist(ev.plays(log), cat))


PLAYS_TITLE_ARTIST_MATCH_SQL = """
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, c.song_id, c.artist_id
FROM listen_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
"""


def plays_whole_second_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays left-joined to catalog rows on title, artist and whole-second duration."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return _match_out(matching.join_title_artist_seconds(ev.plays(log), cat))


PLAYS_WHOLE_SECOND_MATCH_SQL = """
SELECT p.sessionId AS session_id, p.itemInSession AS item_in_session, c.song_id, c.artist_id
FROM (SELECT * FROM listen_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  AND floor(p.length) = floor(c.duration)
"""


def plays_artist_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct plays paired with every catalog song by an artist of the same name.

    Copies of one event are identical, so the plays are reduced to their key
    and artist before de-duplication.
    """
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    plays = ev.plays(log).select("sessionId", "itemInSession", "artist")
    return _match_out(matching.join_artist_only(plays, cat))


PLAYS_ARTIST_MATCH_SQL = """
SELECT DISTINCT p.sessionId AS session_id, p.itemInSession AS item_in_session, s.song_id, s.artist_id
FROM (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong') p
JOIN (SELECT DISTINCT song_id, artist_id, artist_name FROM song_catalog) s ON s.artist_name = p.artist
"""


def catalog_rows_for_top_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog ids equal to the most played (song, artist, length), as a keyed lookup.

    The parameters come from the data (a one-row job); the lookup itself is a
    conjunction of literal equalities that reaches the Parquet scan.
    """
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    top = (ev.plays(log).where(F.col("song").isNotNull() & F.col("artist").isNotNull()
                               & F.col("length").isNotNull())
           .groupBy("song", "artist", "length").count()
           .orderBy(F.desc("count"), "song", "artist", "length").first())
    if top is None:
        return cat.select("song_id", "artist_id").limit(0)
    return ev.where_equal(cat, {"title": top["song"], "artist_name": top["artist"],
                                "duration": top["length"]}).select("song_id", "artist_id")


CATALOG_ROWS_FOR_TOP_PLAY_SQL = """
WITH p AS (
  SELECT song, artist, length, count(*) AS n FROM listen_log
  WHERE page = 'NextSong' AND song IS NOT NULL AND artist IS NOT NULL AND length IS NOT NULL
  GROUP BY song, artist, length ORDER BY n DESC, song, artist, length LIMIT 1)
SELECT c.song_id, c.artist_id FROM song_catalog c
JOIN p ON c.title = p.song AND c.artist_name = p.artist AND c.duration = p.length
"""


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five catalog rows in key order, numbered 1..5 (a top-k, not a full sort)."""
    (cat,) = _inputs(spark, data_dir, "song_catalog")
    order = ["song_id", "source_file", "year", "duration"]
    top = cat.select(*order, "title", "artist_id").orderBy(*order).limit(5)
    from starloom.operators.selection import keyed_positions
    return keyed_positions(top, [F.col(c) for c in order]).select(
        F.col("position").cast("int"), "song_id", "title", "artist_id", "year", "duration")


CATALOG_PREVIEW_SQL = """
SELECT CAST(row_number() OVER (ORDER BY song_id, source_file, year, duration) AS INT) AS position,
       song_id, title, artist_id, year, duration
FROM song_catalog ORDER BY song_id, source_file, year, duration LIMIT 5
"""


def plays_through_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL text over the log registered as the view ``events``, with a derived start time."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    log.createOrReplaceTempView("events")
    return spark.sql("""
        SELECT CAST(start_time AS TIMESTAMP_NTZ) AS start_time, userId, level, sessionId, song, artist
        FROM (SELECT *, timestamp_seconds(ts DIV 1000) AS start_time FROM events) e
        WHERE page = 'NextSong'
    """)


PLAYS_THROUGH_SQL_SQL = """
SELECT make_timestamp((ts // 1000) * 1000000) AS start_time, userId, level, sessionId, song, artist
FROM listen_log WHERE page = 'NextSong'
"""


# ------------------------------------------------------------ checks

def plays_without_length_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A caller's SQL check: plays without a length must be none."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    log.createOrReplaceTempView("listen_log")
    return quality.check_sql(
        spark, "plays_without_length",
        "SELECT count(*) FROM listen_log WHERE page = 'NextSong' AND length IS NULL",
        lambda v: v == 0)


PLAYS_WITHOUT_LENGTH_CHECK_SQL = """
SELECT 'plays_without_length' AS "check", CAST(count(*) AS BIGINT) AS observed, count(*) = 0 AS passed
FROM listen_log WHERE page = 'NextSong' AND length IS NULL
"""


def relational_star(log: DataFrame, cat: DataFrame, with_ids: bool = True) -> dict[str, DataFrame]:
    """The five tables of the relational music star, built lazily (ids force one job)."""
    fact = (music.songplays_relational(log, cat) if with_ids else
            music.fact_columns(matching.lookup_first_song(ev.plays(log), cat), epoch_millis("ts")))
    return {
        "songplays": fact,
        "users": music.users_latest_level(log),
        "songs": music.songs_first(cat),
        "artists": music.artists_first(cat),
        "time": music.time_dimension(music.play_start_times(log), "monday0"),
    }


def star_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts of the five relational star tables, each required to be non-zero."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return quality.enforce(quality.non_empty(relational_star(log, cat, with_ids=False)), "non-empty tables")


STAR_NON_EMPTY_SQL = """
SELECT t AS "table", n AS observed, n > 0 AS passed FROM (
  SELECT 'songplays' AS t, CAST(count(*) AS BIGINT) AS n FROM listen_log WHERE page = 'NextSong'
  UNION ALL SELECT 'users', CAST(count(DISTINCT TRY_CAST(userId AS BIGINT)) AS BIGINT) FROM listen_log
    WHERE page = 'NextSong' AND userId <> ''
  UNION ALL SELECT 'songs', CAST(count(DISTINCT song_id) AS BIGINT) FROM song_catalog
  UNION ALL SELECT 'artists', CAST(count(DISTINCT artist_id) AS BIGINT) FROM song_catalog
  UNION ALL SELECT 'time', CAST(count(DISTINCT ts) AS BIGINT) FROM listen_log WHERE page = 'NextSong')
"""


def fact_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULLs in each column the play fact requires."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    fact = ev.plays(log).select(
        epoch_millis("ts").alias("start_time"), F.col("userId").try_cast("long").alias("user_id"),
        "level", F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    return quality.null_counts(fact, fact.columns)


FACT_NULL_COUNTS_SQL = """
WITH f AS (SELECT ts AS start_time, TRY_CAST(userId AS BIGINT) AS user_id, level,
                  sessionId AS session_id, location, userAgent AS user_agent
           FROM listen_log WHERE page = 'NextSong')
SELECT c AS "column", n AS observed, n = 0 AS passed FROM (
  SELECT 'start_time' AS c, CAST(count(*) FILTER (WHERE start_time IS NULL) AS BIGINT) AS n FROM f
  UNION ALL SELECT 'user_id', CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) FROM f
  UNION ALL SELECT 'level', CAST(count(*) FILTER (WHERE level IS NULL) AS BIGINT) FROM f
  UNION ALL SELECT 'session_id', CAST(count(*) FILTER (WHERE session_id IS NULL) AS BIGINT) FROM f
  UNION ALL SELECT 'location', CAST(count(*) FILTER (WHERE location IS NULL) AS BIGINT) FROM f
  UNION ALL SELECT 'user_agent', CAST(count(*) FILTER (WHERE user_agent IS NULL) AS BIGINT) FROM f)
"""


def distinct_dimension_key_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values found on more than one row of the distinct-row user, song and artist dimensions."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    users = (ev.plays(log).where(F.col("userId") != F.lit(""))
             .select(F.col("userId").try_cast("long").alias("user_id"), "firstName", "lastName",
                     "gender", "level").distinct())
    songs = cat.select("song_id", "title", "artist_id", "year", "duration").distinct()
    artists = cat.select("artist_id", "artist_name", "artist_location", "artist_latitude",
                         "artist_longitude").distinct()
    return quality.duplicate_keys({"users": (users, ["user_id"]), "songs": (songs, ["song_id"]),
                                   "artists": (artists, ["artist_id"])})


DISTINCT_DIMENSION_KEY_REPEATS_SQL = """
SELECT t AS "table", n AS observed, n = 0 AS passed FROM (
  SELECT 'users' AS t, CAST(count(*) AS BIGINT) AS n FROM (
    SELECT user_id FROM (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, firstName, lastName,
                         gender, level FROM listen_log WHERE page = 'NextSong' AND userId <> '')
    GROUP BY user_id HAVING count(*) > 1)
  UNION ALL SELECT 'songs', CAST(count(*) AS BIGINT) FROM (
    SELECT song_id FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
    GROUP BY song_id HAVING count(*) > 1)
  UNION ALL SELECT 'artists', CAST(count(*) AS BIGINT) FROM (
    SELECT artist_id FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude,
                           artist_longitude FROM song_catalog)
    GROUP BY artist_id HAVING count(*) > 1))
"""


def store_star(spark: SparkSession, star: dict[str, DataFrame], name: str,
               materialized: tuple[str, ...] = ("songplays",)) -> dict[str, DataFrame]:
    """Write the star's dimensions once to the scratch folder (as concurrent jobs) and
    return the stored tables; tables in ``materialized`` are already checkpointed.

    Checks then scan compact, column-pruned Parquet instead of recomputing
    each dimension once per check.
    """
    from starloom.session import scratch_path
    from starloom.sinks.files import write_many
    to_write = {t: df for t, df in star.items() if t not in materialized}
    paths = write_many(to_write, scratch_path(spark, name))
    return {t: (star[t] if t in materialized else spark.read.parquet(paths[t])) for t in star}


def star_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty, not-NULL, unique-key and fact-reference checks of the stored relational star."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return quality.star_report(store_star(spark, relational_star(log, cat), "relational-star"))


def _not_null_rows(table: str, source: str, cols: list[str]) -> str:
    return "\n".join(
        f"  UNION ALL SELECT 'not_null', '{table}', '{c}', CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) FROM {source}"
        for c in cols)


STAR_QUALITY_REPORT_SQL = f"""
WITH {_USERS_LATEST_CTE},
fact AS (
  SELECT row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS songplay_id,
         make_timestamp(p.ts * 1000) AS start_time, p.uid AS user_id, p.level, b.song_id, b.artist_id,
         p.sessionId AS session_id, p.location, p.userAgent AS user_agent
  FROM (SELECT *, TRY_CAST(userId AS BIGINT) AS uid FROM listen_log WHERE page = 'NextSong') p
  LEFT JOIN (
    SELECT title, artist_name, duration, min(song_id) AS song_id,
           min(artist_id) FILTER (WHERE r = 1) AS artist_id
    FROM (SELECT *, rank() OVER (PARTITION BY title, artist_name, duration ORDER BY song_id) AS r
          FROM song_catalog) GROUP BY title, artist_name, duration) b
    ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration),
u AS (SELECT * FROM users WHERE user_id IS NOT NULL),
s AS (SELECT song_id, title, artist_id, year, duration FROM (
        SELECT *, row_number() OVER (PARTITION BY song_id ORDER BY source_file, year, duration, title, artist_id) AS r
        FROM song_catalog) WHERE r = 1),
a AS (SELECT artist_id, artist_name AS name FROM (
        SELECT *, row_number() OVER (PARTITION BY artist_id ORDER BY source_file, year, duration) AS r
        FROM song_catalog) WHERE r = 1),
t AS (SELECT DISTINCT start_time, hour(start_time) AS hour, day(start_time) AS day, week(start_time) AS week,
                      month(start_time) AS month, year(start_time) AS year,
                      isodow(start_time) - 1 AS weekday FROM fact),
r AS (
  SELECT 'non_empty' AS c, 'songplays' AS t, '' AS col, CAST(count(*) AS BIGINT) AS n FROM fact
  UNION ALL SELECT 'non_empty', 'users', '', CAST(count(*) AS BIGINT) FROM u
  UNION ALL SELECT 'non_empty', 'songs', '', CAST(count(*) AS BIGINT) FROM s
  UNION ALL SELECT 'non_empty', 'artists', '', CAST(count(*) AS BIGINT) FROM a
  UNION ALL SELECT 'non_empty', 'time', '', CAST(count(*) AS BIGINT) FROM t
{_not_null_rows('songplays', 'fact', ['start_time', 'user_id', 'level', 'session_id', 'location', 'user_agent'])}
{_not_null_rows('users', 'u', ['user_id', 'first_name', 'last_name', 'gender', 'level'])}
{_not_null_rows('songs', 's', ['title', 'artist_id', 'year', 'duration'])}
{_not_null_rows('artists', 'a', ['name'])}
{_not_null_rows('time', 't', ['start_time', 'hour', 'day', 'week', 'month', 'year', 'weekday'])}
  UNION ALL SELECT 'primary_key', 'songplays', '', CAST(count(*) AS BIGINT) FROM (SELECT songplay_id FROM fact GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'users', '', CAST(count(*) AS BIGINT) FROM (SELECT user_id FROM u GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'songs', '', CAST(count(*) AS BIGINT) FROM (SELECT song_id FROM s GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'artists', '', CAST(count(*) AS BIGINT) FROM (SELECT artist_id FROM a GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'primary_key', 'time', '', CAST(count(*) AS BIGINT) FROM (SELECT start_time FROM t GROUP BY 1 HAVING count(*) > 1)
  UNION ALL SELECT 'foreign_key', 'songplays', 'start_time', CAST(count(*) AS BIGINT) FROM fact
    WHERE start_time IS NOT NULL AND start_time NOT IN (SELECT start_time FROM t)
  UNION ALL SELECT 'foreign_key', 'songplays', 'user_id', CAST(count(*) AS BIGINT) FROM fact
    WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM u)
  UNION ALL SELECT 'foreign_key', 'songplays', 'song_id', CAST(count(*) AS BIGINT) FROM fact
    WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM s)
  UNION ALL SELECT 'foreign_key', 'songplays', 'artist_id', CAST(count(*) AS BIGINT) FROM fact
    WHERE artist_id IS NOT NULL AND artist_id NOT IN (SELECT artist_id FROM a))
SELECT c AS "check", t AS "table", col AS "column", n AS observed,
       CASE WHEN c = 'non_empty' THEN n > 0 ELSE n = 0 END AS passed
FROM r
"""


# ------------------------------------------------------------ listening questions

def top_played_songs(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most played catalog songs (first exact match per play) with title and artist name.

    Plays are counted per song first; only those counts meet the song and
    artist dimensions, and the top ``k`` is taken without a full sort.
    """
    from starloom.operators.selection import keyed_positions
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    matched = matching.lookup_first_song(ev.plays(log), cat).where(F.col("song_id").isNotNull())
    counts = matched.groupBy("song_id").agg(F.count(F.lit(1)).alias("plays"))
    songs = music.songs_first(cat).select("song_id", "title", "artist_id")
    artists = music.artists_first(cat).select("artist_id", F.col("name").alias("artist_name"))
    top = (counts.join(songs, "song_id").join(artists, "artist_id", "left")
           .orderBy(F.desc("plays"), "song_id").limit(k))
    ranked = keyed_positions(top, [F.desc("plays"), F.asc("song_id")], "rank")
    return ranked.select(F.col("rank").cast("int"), "song_id", "title", "artist_name", "plays")


TOP_PLAYED_SONGS_SQL = f"""
WITH {_FIRST_MATCH_CTE},
counts AS (
  SELECT b.song_id, CAST(count(*) AS BIGINT) AS plays
  FROM listen_log p JOIN best2 b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
  WHERE p.page = 'NextSong' GROUP BY b.song_id),
songs AS ({SONGS_DIMENSION_SQL}),
artists AS ({ARTISTS_DIMENSION_SQL})
SELECT CAST(row_number() OVER (ORDER BY c.plays DESC, c.song_id) AS INT) AS rank, c.song_id, s.title,
       a.name AS artist_name, c.plays
FROM counts c JOIN songs s ON s.song_id = c.song_id LEFT JOIN artists a ON a.artist_id = s.artist_id
ORDER BY c.plays DESC, c.song_id LIMIT 10
"""


def plays_by_hour_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays per UTC hour of day and level at play time."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    return (ev.plays(log).groupBy(F.hour(epoch_millis("ts")).alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("plays")).orderBy("hour", "level"))


PLAYS_BY_HOUR_LEVEL_SQL = """
SELECT CAST(hour(make_timestamp(ts * 1000)) AS INT) AS hour, level, CAST(count(*) AS BIGINT) AS plays
FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2 ORDER BY 1, 2
"""


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: plays and distinct songs (copies of one event count once), first and last event time."""
    (log,) = _inputs(spark, data_dir, "listen_log")
    is_play = F.col("page") == F.lit(ev.PLAY_PAGE)
    return log.groupBy(F.col("sessionId").alias("session_id")).agg(
        F.count_distinct(F.when(is_play, F.col("itemInSession"))).alias("plays"),
        F.count_distinct(F.when(is_play, F.col("song"))).alias("distinct_songs"),
        epoch_millis(F.min("ts")).alias("first_event"), epoch_millis(F.max("ts")).alias("last_event"))


SESSION_SUMMARY_SQL = """
SELECT sessionId AS session_id,
  CAST(count(DISTINCT itemInSession) FILTER (WHERE page = 'NextSong') AS BIGINT) AS plays,
  CAST(count(DISTINCT song) FILTER (WHERE page = 'NextSong') AS BIGINT) AS distinct_songs,
  make_timestamp(min(ts) * 1000) AS first_event, make_timestamp(max(ts) * 1000) AS last_event
FROM listen_log GROUP BY sessionId
"""


# ------------------------------------------------------------ the fact in each load style

def songplays_relational_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relational fact: one row per play, first exact match, dense ids 1..N in event order."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return music.songplays_relational(log, cat)


SONGPLAYS_RELATIONAL_FACT_SQL = f"""
WITH {_FIRST_MATCH_CTE}
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession) AS BIGINT) AS songplay_id,
  make_timestamp(p.ts * 1000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
  b.song_id, b.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p LEFT JOIN best2 b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
WHERE p.page = 'NextSong'
"""


def songplays_warehouse_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warehouse fact: plays paired with every (title, artist) catalog row, ids 0..N-1, second times."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return music.songplays_warehouse(log, cat)


SONGPLAYS_WAREHOUSE_FACT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY p.ts, p.sessionId, p.itemInSession, c.song_id, c.artist_id) - 1
         AS BIGINT) AS songplay_id,
  make_timestamp((p.ts // 1000) * 1000000) AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level,
  c.song_id, c.artist_id, p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM listen_log p JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
WHERE p.page = 'NextSong'
"""


def songplays_daily_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily-load fact over all plays: whole-second duration match, MD5 ids."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return music.songplays_daily(log, cat)


SONGPLAYS_DAILY_FACT_SQL = """
SELECT md5(CAST(p.sessionId AS VARCHAR) || strftime(p.st, '%Y-%m-%d %H:%M:%S')) AS songplay_id,
  p.st AS start_time, TRY_CAST(p.userId AS BIGINT) AS user_id, p.level, c.song_id, c.artist_id,
  p.sessionId AS session_id, p.location, p.userAgent AS user_agent
FROM (SELECT *, make_timestamp((ts // 1000) * 1000000) AS st FROM listen_log WHERE page = 'NextSong') p
LEFT JOIN song_catalog c ON p.song = c.title AND p.artist = c.artist_name
  AND floor(p.length) = floor(c.duration)
"""


def songplays_lake_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lake fact: each distinct play with every song by an artist of that name; ids unique with gaps."""
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    return music.songplays_lake(log, cat)


def level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every switch of a user's level between consecutive plays, with its time.

    Plays are ordered per user by (ts, sessionId, itemInSession); copies of one
    event are adjacent and never count as a change.
    """
    from starloom.operators.ordered import value_changes
    (log,) = _inputs(spark, data_dir, "listen_log")
    rows = ev.plays(log).where(F.col("userId") != F.lit("")).select(
        F.col("userId").try_cast("long").alias("user_id"), *music.EVENT_ORDER, "level")
    changes = value_changes(rows.where(F.col("user_id").isNotNull()), "user_id", music.EVENT_ORDER, "level")
    return changes.select("user_id", epoch_millis("ts").alias("changed_at"),
                          F.col("sessionId").alias("session_id"), F.col("itemInSession").alias("item_in_session"),
                          F.col("previous_level").alias("from_level"), F.col("level").alias("to_level"))


LEVEL_CHANGES_SQL = """
SELECT user_id, make_timestamp(ts * 1000) AS changed_at, sessionId AS session_id,
       itemInSession AS item_in_session, prev AS from_level, level AS to_level
FROM (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level,
             lag(level) OVER (PARTITION BY TRY_CAST(userId AS BIGINT) ORDER BY ts, sessionId, itemInSession) AS prev
      FROM listen_log WHERE page = 'NextSong' AND userId <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> level
"""


def listening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user the longest run of consecutive UTC days with at least one play.

    Plays are first reduced to distinct (user, day) pairs, so the per-user
    window below holds at most one row per day of the data, however many
    plays a user has.  Consecutive days share ``day - position``.
    """
    from pyspark.sql import Window
    (log,) = _inputs(spark, data_dir, "listen_log")
    days = (ev.plays(log).where(F.col("userId") != F.lit(""))
            .select(F.col("userId").try_cast("long").alias("user_id"),
                    F.to_date(epoch_millis("ts")).alias("day"))
            .where(F.col("user_id").isNotNull()).distinct())
    position = F.row_number().over(Window.partitionBy("user_id").orderBy("day"))
    islands = days.withColumn("_island", F.date_sub(F.col("day"), position))
    runs = islands.groupBy("user_id", "_island").agg(F.count(F.lit(1)).alias("days"),
                                                     F.min("day").alias("first_day"))
    best = runs.groupBy("user_id").agg(F.max(F.struct("days", F.col("first_day"))).alias("_b"))
    return best.select("user_id", F.col("_b.days").cast("long").alias("longest_streak_days"),
                       F.col("_b.first_day").alias("streak_start"))


LISTENING_STREAKS_SQL = """
WITH d AS (SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id, CAST(make_timestamp(ts * 1000) AS DATE) AS day
           FROM listen_log WHERE page = 'NextSong' AND userId <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL),
i AS (SELECT user_id, day, day - CAST(row_number() OVER (PARTITION BY user_id ORDER BY day) AS INTEGER) AS island FROM d),
r AS (SELECT user_id, island, count(*) AS days, min(day) AS first_day FROM i GROUP BY user_id, island)
SELECT user_id, CAST(days AS BIGINT) AS longest_streak_days, first_day AS streak_start FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY days DESC, first_day DESC) AS k FROM r) WHERE k = 1
"""


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user, idle time between consecutive sessions: number of gaps and min / mean / max seconds.

    A session spans its logged-in events' first to last ``ts``; sessions are
    ordered per user by start.  Events are reduced to one row per session
    first, and consecutive sessions are paired by global numbering and a join
    on unique ids, so a user with very many sessions is still split over tasks.
    A negative gap means two sessions overlapped.
    """
    from starloom.operators.ordered import with_previous
    (log,) = _inputs(spark, data_dir, "listen_log")
    sessions = (log.where(F.col("userId") != F.lit(""))
                .select(F.col("userId").try_cast("long").alias("user_id"), "sessionId", "ts")
                .where(F.col("user_id").isNotNull())
                .groupBy("user_id", "sessionId").agg(F.min("ts").alias("start_ms"), F.max("ts").alias("end_ms")))
    paired = with_previous(sessions, "user_id", ["start_ms", "sessionId"], ["end_ms"])
    gaps = paired.where(F.col("previous_end_ms").isNotNull()).select(
        "user_id", ((F.col("start_ms") - F.col("previous_end_ms")) / 1000.0).alias("gap_s"))
    return gaps.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("gaps"), F.min("gap_s").alias("min_gap_s"),
        F.round(F.avg("gap_s"), 3).alias("mean_gap_s"), F.max("gap_s").alias("max_gap_s"))


SESSION_GAPS_SQL = """
WITH s AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, sessionId, min(ts) AS start_ms, max(ts) AS end_ms
           FROM listen_log WHERE userId <> '' AND TRY_CAST(userId AS BIGINT) IS NOT NULL
           GROUP BY 1, 2),
g AS (SELECT user_id, (start_ms - lag(end_ms) OVER (PARTITION BY user_id ORDER BY start_ms, sessionId)) / 1000.0 AS gap_s
      FROM s)
SELECT user_id, CAST(count(*) AS BIGINT) AS gaps, min(gap_s) AS min_gap_s, round(avg(gap_s), 3) AS mean_gap_s,
       max(gap_s) AS max_gap_s
FROM g WHERE gap_s IS NOT NULL GROUP BY user_id
"""


def artist_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per artist and month: plays matched to the artist's songs and distinct logged-in listeners.

    Songs are matched as in the relational star (first exact title, artist and
    duration match); the distinct count groups by (artist, month, user) first,
    so a very popular artist is reduced before its final group.
    """
    log, cat = _inputs(spark, data_dir, "listen_log", "song_catalog")
    matched = matching.lookup_first_song(ev.plays(log), cat).where(F.col("artist_id").isNotNull())
    rows = matched.select("artist_id", F.date_format(epoch_millis("ts"), "yyyy-MM").alias("month"),
                          F.col("userId").try_cast("long").alias("user_id"))
    per_user = rows.groupBy("artist_id", "month", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("artist_id", "month").agg(
        F.sum("n").cast("long").alias("plays"), F.count("user_id").alias("listeners"))


ARTIST_REACH_SQL = f"""
WITH {_FIRST_MATCH_CTE}
SELECT b.artist_id, strftime(make_timestamp(p.ts * 1000), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT TRY_CAST(p.userId AS BIGINT)) AS BIGINT) AS listeners
FROM listen_log p JOIN best2 b ON p.song = b.title AND p.artist = b.artist_name AND p.length = b.duration
WHERE p.page = 'NextSong'
GROUP BY 1, 2
"""


def churned_paid_users(spark: SparkSession, data_dir: str, quiet_days: int = 30) -> DataFrame:
    """Paid users whose last play is followed by at least ``quiet_days`` without any play
    before the data ends, counted per month of that last play.

    Each user's last play (by ts, sessionId, itemInSession) comes from one
    aggregation; the data's end is a one-row aggregate used as a literal.
    """
    from starloom.operators.selection import last_by
    (log,) = _inputs(spark, data_dir, "listen_log")
    plays = ev.plays(log).where(F.col("userId") != F.lit("")).select(
        F.col("userId").try_cast("long").alias("user_id"), *music.EVENT_ORDER, "level")
    last = last_by(plays.where(F.col("user_id").isNotNull()), ["user_id"], music.EVENT_ORDER, ["ts", "level"])
    end = plays.agg(F.max("ts")).first()[0]
    if end is None:
        return spark.createDataFrame([], "month string, churned_paid_users bigint")
    cutoff = end - quiet_days * 86_400_000
    churned = last.where((F.col("level") == "paid") & (F.col("ts") <= F.lit(cutoff)))
    return churned.groupBy(F.date_format(epoch_millis("ts"), "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("churned_paid_users"))


CHURNED_PAID_USERS_SQL = """
WITH p AS (SELECT TRY_CAST(userId AS BIGINT) AS user_id, ts, sessionId, itemInSession, level FROM listen_log
           WHERE page = 'NextSong' AND userId <> ''),
last AS (SELECT user_id, ts, level FROM (
           SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, sessionId DESC, itemInSession DESC,
                                        level DESC) AS r
           FROM p WHERE user_id IS NOT NULL) WHERE r = 1)
SELECT strftime(make_timestamp(ts * 1000), '%Y-%m') AS month, CAST(count(*) AS BIGINT) AS churned_paid_users
FROM last WHERE level = 'paid' AND ts <= (SELECT max(ts) FROM p) - 2592000000
GROUP BY 1
"""
