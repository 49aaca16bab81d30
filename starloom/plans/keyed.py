"""Query-first tables over the daily event CSV files, one table per lookup.

Each table is keyed for one question: the song at a position of a session,
a user's session playlist, and the listeners of a song title.  Inputs are
all text; numbers are cast without raising.  Rows sharing a key are copies of
one event, so one row per key is kept with a partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import text_to_double, text_to_int, text_to_long
from starloom.operators import events as ev
from starloom.operators.selection import last_by

SESSION_KEY = ["session_id", "item_in_session"]
USER_SESSION_KEY = ["user_id", "session_id", "item_in_session"]
LISTENER_KEY = ["song_title", "user_id"]


def plays_by_session(events: DataFrame) -> DataFrame:
    """One row per (session_id, item_in_session) of plays: artist, song_title, song_length."""
    rows = ev.csv_plays(events).select(
        text_to_long("sessionId").alias("session_id"), text_to_int("itemInSession").alias("item_in_session"),
        "artist", F.col("song").alias("song_title"), text_to_double("length").alias("song_length"))
    return rows.dropDuplicates(SESSION_KEY)


def plays_by_user_session(events: DataFrame) -> DataFrame:
    """One row per (user_id, session_id, item_in_session) of logged-in plays."""
    rows = ev.csv_plays(events, require_user=True).select(
        text_to_long("userId").alias("user_id"), text_to_long("sessionId").alias("session_id"),
        text_to_int("itemInSession").alias("item_in_session"), "artist",
        F.col("song").alias("song_title"), F.col("firstName").alias("user_first_name"),
        F.col("lastName").alias("user_last_name"))
    return rows.dropDuplicates(USER_SESSION_KEY)


def listeners_by_song(events: DataFrame) -> DataFrame:
    """One row per (song_title, user_id) with the names of the user's latest play of the title.

    Latest by (ts, sessionId, itemInSession) read as numbers.  Repeat plays and
    same-titled songs by different artists collapse into one row.
    """
    rows = ev.csv_plays(events, require_user=True).select(
        F.col("song").alias("song_title"), text_to_long("userId").alias("user_id"),
        text_to_long("ts").alias("_ts"), text_to_long("sessionId").alias("_sid"),
        text_to_int("itemInSession").alias("_item"),
        F.col("firstName").alias("user_first_name"), F.col("lastName").alias("user_last_name"))
    return last_by(rows, LISTENER_KEY, ["_ts", "_sid", "_item"], ["user_first_name", "user_last_name"])


def song_at_session_item(table: DataFrame, session_id: int, item: int) -> DataFrame:
    """The artist, title and length of the play at one position of one session."""
    return (table.where((F.col("session_id") == F.lit(session_id))
                        & (F.col("item_in_session") == F.lit(item)))
            .select("artist", "song_title", "song_length"))


def user_session_playlist(table: DataFrame, user: int, session_id: int) -> DataFrame:
    """A user's plays in one session in play order, with the user's name."""
    return (table.where((F.col("user_id") == F.lit(user)) & (F.col("session_id") == F.lit(session_id)))
            .select("item_in_session", "artist", "song_title", "user_first_name", "user_last_name")
            .orderBy("item_in_session"))


def song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Every user who played a title (exact text), once per user id, ordered by user id."""
    return (table.where(F.col("song_title") == F.lit(title))
            .select("user_id", "user_first_name", "user_last_name").orderBy("user_id"))
