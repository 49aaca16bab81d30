"""The music star: songplays fact with songs, artists, users and time dimensions.

Four load styles give different rows from the same inputs and are kept as
named functions:

* relational: one fact row per play, first exact (title, artist, duration)
  match, millisecond times, dense ids from 1, users keep first names and the
  latest level, dimensions keep the first record per key.
* warehouse: inner (title, artist) match that fans out, second-precision
  times, ids 0..N-1, distinct-row dimensions, time from the fact.
* daily: left (title, artist, whole-second duration) match, MD5 ids.
* lake: artist-only match, millisecond times, unique ids with gaps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions import (
    calendar_parts, dense_ids, epoch_millis, epoch_seconds, exact_duration, play_hash_id,
    unique_ids, user_id, weekday_label, weekday_monday0, weekday_sunday0, weekday_sunday1,
)
from starloom.operators import events as ev
from starloom.operators import matching
from starloom.operators.selection import any_by, first_and_last_by, first_by

# Total order of events inside the logs (copies of one event are identical).
EVENT_ORDER = ["ts", "sessionId", "itemInSession"]
# Order of song records: the file they came from, then year and duration.
RECORD_ORDER = ["source_file", "year", "duration"]

FACT_COLUMNS = ["songplay_id", "start_time", "user_id", "level", "song_id", "artist_id",
                "session_id", "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]

# Table schemas of the star, for creating empty tables before append loads.
FACT_SCHEMA = ("songplay_id bigint, start_time timestamp_ntz, user_id bigint, level string, song_id string, "
               "artist_id string, session_id bigint, location string, user_agent string")
USERS_SCHEMA = "user_id bigint, first_name string, last_name string, gender string, level string"
SONGS_SCHEMA = "song_id string, title string, artist_id string, year int, duration double"
ARTISTS_SCHEMA = "artist_id string, name string, location string, latitude double, longitude double"
TIME_SCHEMA = "start_time timestamp_ntz, hour int, day int, week int, month int, year int, weekday int"
#: The five tables of a star that starts empty; durations keep five decimals.
STAR_SCHEMAS = {"songplays": FACT_SCHEMA, "users": USERS_SCHEMA, "artists": ARTISTS_SCHEMA, "time": TIME_SCHEMA,
                "songs": SONGS_SCHEMA.replace("duration double", "duration decimal(18,5)")}
WEEKDAYS = {"monday0": weekday_monday0, "sunday0": weekday_sunday0, "sunday1": weekday_sunday1}


def fact_columns(df: DataFrame, start_time, id_col=None) -> DataFrame:
    """Project matched plays to the fact's columns; ``id_col`` becomes ``songplay_id``."""
    cols = [
        start_time.alias("start_time"), user_id("userId").alias("user_id"), F.col("level"),
        F.col("song_id"), F.col("artist_id"), F.col("sessionId").cast("long").alias("session_id"),
        F.col("location"), F.col("userAgent").alias("user_agent"),
    ]
    if id_col is not None:
        cols = [id_col.alias("songplay_id")] + cols
    return df.select(*cols)


# ---------------------------------------------------------------- facts

def songplays_relational(log: DataFrame, catalog: DataFrame, base: int = 1,
                         keep: list[str] | None = None) -> DataFrame:
    """One fact row per play with dense ids ``base..`` in (ts, sessionId, itemInSession) order.

    ``keep`` lists extra play columns carried through (such as ``log_file``).
    """
    keep = keep or []
    rows = ev.plays(log).select(*EVENT_ORDER, "userId", "level", "song", "artist", "length",
                                "location", "userAgent", *keep)
    numbered = dense_ids(rows, EVENT_ORDER, id_col="songplay_id", base=base)
    return matching.lookup_first_song(numbered, catalog).select(
        "songplay_id", epoch_millis("ts").alias("start_time"), user_id("userId").alias("user_id"),
        "level", "song_id", "artist_id", F.col("sessionId").alias("session_id"), "location",
        F.col("userAgent").alias("user_agent"), *keep)


def songplays_warehouse(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays inner-joined to catalog rows on (title, artist); ids 0..N-1; whole-second times."""
    plays = ev.plays(log)
    rows = matching.join_title_artist(plays, catalog).select(
        *EVENT_ORDER, "userId", "level", "song_id", "artist_id", "location", "userAgent")
    numbered = dense_ids(rows, EVENT_ORDER + ["song_id", "artist_id"], id_col="songplay_id", base=0,
                         rows=matching.count_title_artist(plays, catalog))
    return fact_columns(numbered, epoch_seconds("ts"), F.col("songplay_id"))


def songplays_daily(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays left-joined on (title, artist, whole seconds); MD5 ids shared by fan-out and copies."""
    matched = matching.join_title_artist_seconds(ev.plays(log), catalog)
    start = epoch_seconds("ts")
    return fact_columns(matched, start, play_hash_id("sessionId", start))


def songplays_lake(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Distinct plays paired with every song by an artist of that name; ids unique with gaps.

    Copies of one event are identical, so plays are reduced to the fact's
    columns (and the event key) before de-duplication.
    """
    plays = ev.plays(log).select("ts", "userId", "level", "sessionId", "itemInSession", "location",
                                 "userAgent", "artist")
    start = epoch_millis("ts")
    paired = matching.join_artist_only(plays, catalog, [
        start.alias("start_time"), user_id("userId").alias("user_id"), "level", F.col("sessionId").cast("long").alias("session_id"),
        "location", F.col("userAgent").alias("user_agent"), F.year(start).alias("year"), F.month(start).alias("month")])
    return paired.select(unique_ids().alias("songplay_id"), *FACT_COLUMNS[1:], "year", "month")


# ---------------------------------------------------------------- dimensions

def songs_first(catalog: DataFrame, decimal_duration: bool = True) -> DataFrame:
    """One row per song_id from its first record by (source_file, year, duration)."""
    out = first_by(catalog, ["song_id"], RECORD_ORDER + ["title", "artist_id"],
                   ["title", "artist_id", "year", "duration"])
    if decimal_duration:
        out = out.withColumn("duration", exact_duration("duration"))
    return out.select("song_id", "title", "artist_id", "year", "duration")


def artists_first(catalog: DataFrame) -> DataFrame:
    """One row per artist_id from its first record by (source_file, year, duration)."""
    renamed = catalog.select(
        *RECORD_ORDER, "artist_id", F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"), F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"))
    return first_by(renamed, ["artist_id"], RECORD_ORDER + ["name", "location", "latitude", "longitude"],
                    ["name", "location", "latitude", "longitude"])


def songs_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct (song_id, title, artist_id, year, duration) rows; an id may repeat."""
    return catalog.select("song_id", "title", "artist_id", "year", "duration").distinct()


def artists_distinct(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows under the dimension's names; an id may repeat."""
    return catalog.select(
        "artist_id", F.col("artist_name").alias("name"), F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"), F.col("artist_longitude").alias("longitude"),
    ).distinct()


def user_rows(log: DataFrame) -> DataFrame:
    """Plays of named users under the user dimension's column names, with their event order."""
    return ev.plays(log).where(F.col("userId") != F.lit("")).select(
        *EVENT_ORDER, user_id("userId").alias("user_id"), F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"), "gender", "level")


def users_latest_level(log: DataFrame) -> DataFrame:
    """One row per user: names and gender from the earliest play, level from the latest."""
    rows = user_rows(log).where(F.col("user_id").isNotNull())
    return first_and_last_by(rows, ["user_id"], EVENT_ORDER, ["first_name", "last_name", "gender"], ["level"])


def users_distinct(log: DataFrame) -> DataFrame:
    """Distinct user rows of plays: a user repeats once per level or name they had."""
    return user_rows(log).where(F.col("user_id").isNotNull()).select(*USER_COLUMNS).distinct()


def users_any(log: DataFrame) -> DataFrame:
    """One row per userId of plays, all values from one single play."""
    rows = ev.plays(log).select("userId", "firstName", "lastName", "gender", "level")
    picked = any_by(rows, ["userId"], ["firstName", "lastName", "gender", "level"])
    return picked.select(user_id("userId").alias("user_id"), F.col("firstName").alias("first_name"),
                         F.col("lastName").alias("last_name"), "gender", "level")


def time_dimension(start_times: DataFrame, weekday: str = "monday0") -> DataFrame:
    """One row per distinct ``start_time`` with hour, day, ISO week, month, year and weekday."""
    t = F.col("start_time")
    parts = calendar_parts(t)
    return (start_times.select("start_time").distinct()
            .select("start_time", *[c.alias(n) for n, c in parts.items()],
                    WEEKDAYS[weekday](t).alias("weekday")))


def play_start_times(log: DataFrame, seconds: bool = False) -> DataFrame:
    """``start_time`` of every play, in milliseconds or truncated to seconds."""
    conv = epoch_seconds if seconds else epoch_millis
    return ev.plays(log).select(conv("ts").alias("start_time"))


# ---------------------------------------------------------------- questions

def plays_by_gender_level(log: DataFrame) -> DataFrame:
    """Plays counted by the user dimension's gender and current (latest) level.

    One aggregation per user gives the gender, the level and the number of plays,
    so the log is read once and nothing is joined.
    """
    rows = user_rows(log).where(F.col("user_id").isNotNull())
    users = first_and_last_by(rows, ["user_id"], EVENT_ORDER, ["gender"], ["level"], count_col="n")
    return users.groupBy("gender", "level").agg(F.sum("n").cast("long").alias("total"))


def plays_by_weekday(log: DataFrame) -> DataFrame:
    """Plays per UTC weekday, Monday first, with day names."""
    wd = weekday_monday0(epoch_millis("ts"))
    counts = ev.plays(log).groupBy(wd.alias("weekday_number")).agg(F.count(F.lit(1)).alias("total"))
    return (counts.select(F.col("weekday_number").cast("int").alias("weekday_number"),
                          weekday_label("weekday_number").alias("weekday"), "total")
            .orderBy("weekday_number"))
