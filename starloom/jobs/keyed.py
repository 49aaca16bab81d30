"""Jobs over the daily event CSV rows (all text): keyed lookup tables and casts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import text_to_double, text_to_int, text_to_long
from starloom.operators import events as ev
from starloom.plans import keyed
from starloom.schemas import read_table
from starloom.session import scratch_path
from starloom.sinks import files


def _events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "activity_csv")


def csv_play_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event CSV rows whose artist is not empty (how that source marks a play)."""
    return ev.csv_plays(_events(spark, data_dir))


CSV_PLAY_ROWS_SQL = "SELECT * FROM activity_csv WHERE artist <> ''"


def typed_csv_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text event fields cast to numbers; '' gives NULL, scientific notation is accepted."""
    e = _events(spark, data_dir)
    return e.select(text_to_long("sessionId").alias("session_id"),
                    text_to_int("itemInSession").alias("item_in_session"),
                    text_to_int("status").alias("status"), text_to_double("length").alias("length"),
                    text_to_long("ts").alias("ts"), text_to_long("registration").alias("registration"),
                    text_to_long("userId").alias("user_id"))


TYPED_CSV_EVENTS_SQL = """
SELECT TRY_CAST(sessionId AS BIGINT) AS session_id, TRY_CAST(itemInSession AS INT) AS item_in_session,
       TRY_CAST(status AS INT) AS status, TRY_CAST(length AS DOUBLE) AS length,
       CAST(TRY_CAST(ts AS DOUBLE) AS BIGINT) AS ts,
       CAST(TRY_CAST(registration AS DOUBLE) AS BIGINT) AS registration,
       TRY_CAST(userId AS BIGINT) AS user_id
FROM activity_csv
"""

_CSV_PLAYS = """(SELECT DISTINCT TRY_CAST(sessionId AS BIGINT) AS session_id,
   TRY_CAST(itemInSession AS INT) AS item_in_session, artist, song AS song_title,
   TRY_CAST(length AS DOUBLE) AS song_length FROM activity_csv WHERE artist <> '')"""


def plays_by_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays keyed by (session_id, item_in_session)."""
    return keyed.plays_by_session(_events(spark, data_dir))


PLAYS_BY_SESSION_TABLE_SQL = f"SELECT * FROM {_CSV_PLAYS}"


def plays_by_user_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged-in plays keyed by (user_id, session_id, item_in_session)."""
    path = scratch_path(spark, "plays-by-user-session")
    files.write_clustered(keyed.plays_by_user_session(_events(spark, data_dir)), path,
                          ["user_id", "session_id"], keyed.USER_SESSION_KEY)
    return spark.read.parquet(path)


_USER_PLAYS = """(SELECT DISTINCT TRY_CAST(userId AS BIGINT) AS user_id,
   TRY_CAST(sessionId AS BIGINT) AS session_id, TRY_CAST(itemInSession AS INT) AS item_in_session,
   artist, song AS song_title, firstName AS user_first_name, lastName AS user_last_name
   FROM activity_csv WHERE artist <> '' AND userId <> '')"""

PLAYS_BY_USER_SESSION_TABLE_SQL = f"SELECT * FROM {_USER_PLAYS}"


def listeners_by_song_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (song_title, user_id) with the names of the user's latest play of it."""
    path = scratch_path(spark, "listeners-by-song")
    files.write_clustered(keyed.listeners_by_song(_events(spark, data_dir)), path, ["song_title"], keyed.LISTENER_KEY)
    return spark.read.parquet(path)


_LISTENERS = """(SELECT song_title, user_id, user_first_name, user_last_name FROM (
  SELECT song AS song_title, TRY_CAST(userId AS BIGINT) AS user_id, firstName AS user_first_name,
         lastName AS user_last_name,
         row_number() OVER (PARTITION BY song, TRY_CAST(userId AS BIGINT)
           ORDER BY CAST(TRY_CAST(ts AS DOUBLE) AS BIGINT) DESC, TRY_CAST(sessionId AS BIGINT) DESC,
                    TRY_CAST(itemInSession AS INT) DESC, firstName DESC, lastName DESC) AS r
  FROM activity_csv WHERE artist <> '' AND userId <> '') WHERE r = 1)"""

LISTENERS_BY_SONG_TABLE_SQL = f"SELECT * FROM {_LISTENERS}"


def first_session_song(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song at the first position of the lowest session id, as a keyed lookup.

    The key is picked from the data by a one-row job; the lookup filters the
    session-keyed table by literal key values.
    """
    table = keyed.plays_by_session(_events(spark, data_dir))
    key = table.select(F.min(F.struct("session_id", "item_in_session")).alias("k")).first()["k"]
    if key is None:
        return table.select("artist", "song_title", "song_length").limit(0)
    return keyed.song_at_session_item(table, key["session_id"], key["item_in_session"])


FIRST_SESSION_SONG_SQL = f"""
WITH p AS (SELECT * FROM {_CSV_PLAYS}),
k AS (SELECT session_id, item_in_session FROM p ORDER BY session_id, item_in_session LIMIT 1)
SELECT artist, song_title, song_length FROM p JOIN k USING (session_id, item_in_session)
"""


def longest_session_playlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """The playlist of the user session with the most plays (ties: lowest user, then session)."""
    table = keyed.plays_by_user_session(_events(spark, data_dir))
    top = (table.groupBy("user_id", "session_id").count()
           .orderBy(F.desc("count"), "user_id", "session_id").first())
    if top is None:
        return table.select("item_in_session", "artist", "song_title", "user_first_name",
                            "user_last_name").limit(0)
    return keyed.user_session_playlist(table, top["user_id"], top["session_id"])


LONGEST_SESSION_PLAYLIST_SQL = f"""
WITH p AS (SELECT * FROM {_USER_PLAYS}),
k AS (SELECT user_id, session_id FROM p GROUP BY user_id, session_id
      ORDER BY count(*) DESC, user_id, session_id LIMIT 1)
SELECT item_in_session, artist, song_title, user_first_name, user_last_name
FROM p JOIN k USING (user_id, session_id) ORDER BY item_in_session
"""


def top_song_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners of the title with the most distinct listeners (ties: lowest title), by user id."""
    table = keyed.listeners_by_song(_events(spark, data_dir))
    top = table.groupBy("song_title").count().orderBy(F.desc("count"), "song_title").first()
    if top is None:
        return table.select("user_id", "user_first_name", "user_last_name").limit(0)
    return keyed.song_listeners(table, top["song_title"])


TOP_SONG_LISTENERS_SQL = f"""
WITH l AS (SELECT * FROM {_LISTENERS}),
k AS (SELECT song_title FROM l GROUP BY song_title ORDER BY count(*) DESC, song_title LIMIT 1)
SELECT user_id, user_first_name, user_last_name FROM l JOIN k USING (song_title) ORDER BY user_id
"""
