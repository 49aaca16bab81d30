"""Played songs that no catalog row matches, with the reason and the song that was probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.util import as_col
from starloom.operators import events as ev
from starloom.operators import matching


def plain_text(text) -> Column:
    """Text with mis-decoded letters repaired, outer blanks dropped and everything in upper case.

    UTF-8 that was read as ISO-8859-1 shows as letters below U+0100 whose codes spell valid UTF-8; such text is decoded
    again.  Anything else stays.
    """
    text = as_col(text)
    narrow = text.rlike(r"^[\x{00}-\x{FF}]*$")
    # The replacement keeps characters that ISO-8859-1 lacks from raising an error in rows that the condition excludes.
    as_bytes = F.encode(F.when(narrow, text).otherwise(F.lit("")), "ISO-8859-1").cast("string")
    repaired = F.when(narrow & F.is_valid_utf8(as_bytes), as_bytes).otherwise(text)
    return F.upper(F.trim(repaired))


def unmatched_songs(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rows (song, artist, plays, reason, song_id) for plays without an exact match on title, artist and duration.

    Reason ``length``: the catalog has the title and artist with another duration.  ``text``: it has them in plain form
    only.  ``absent``: neither.  The song_id is the lowest that gives the reason.  Plays are counted per song before any
    join, and the plain form is worked out only for songs that the exact text doesn't find.
    """
    counts = ev.plays(log).groupBy("song", "artist", "length").agg(F.count("*").alias("plays"))
    missed = (matching.lookup_first_song(counts, catalog).where("song_id is null")
              .groupBy("song", "artist").agg(F.sum("plays").alias("plays")))
    songs = catalog.groupBy(F.col("title").alias("_title"), F.col("artist_name").alias("_artist")).agg(F.min("song_id").alias("same_text"))
    by_text = missed.join(songs, (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist")), "left").drop("_title", "_artist")
    plain = (songs.groupBy(plain_text("_title").alias("_title"), plain_text("_artist").alias("_artist"))
             .agg(F.min("same_text").alias("same_plain")))
    open_song, open_artist = (F.when(F.col("same_text").isNull(), plain_text(c)) for c in ("song", "artist"))
    reason = F.when(F.col("same_text").isNotNull(), "length").when(F.col("same_plain").isNotNull(), "text").otherwise("absent")
    return (by_text.join(plain, (open_song == F.col("_title")) & (open_artist == F.col("_artist")), "left")
            .select("song", "artist", "plays", reason.alias("reason"), F.coalesce("same_text", "same_plain").alias("song_id")))
