"""Joins of song plays to the song catalog, one per star variant.

Every join is an equi-join on exact text (case, blanks and bytes count), so
NULL keys never match.  None of them forces a broadcast: the catalog grows
with the data, so AQE chooses broadcast or shuffle from measured sizes and
splits partitions of very popular songs when a key is skewed.  Only pairs by
artist, which are far more than the plays, are divided by their number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000   # plays and pairs by artist, until a shuffle's number of partitions is reached
SLICES_PER_TASK = 4       # several for each task even out what hashing deals to it


def _catalog_keys(catalog: DataFrame, *extra: str) -> DataFrame:
    return catalog.select(
        F.col("title").alias("_title"), F.col("artist_name").alias("_artist"),
        F.col("duration").alias("_duration"), *extra)


def first_matches(catalog: DataFrame) -> DataFrame:
    """The catalog reduced to one row per match key (title, artist_name, duration):
    the lowest song_id, then the lowest artist_id.  A partial aggregation."""
    return (_catalog_keys(catalog, "song_id", "artist_id")
            .groupBy("_title", "_artist", "_duration")
            .agg(F.min(F.struct("song_id", "artist_id")).alias("_m"))
            .select("_title", "_artist", "_duration",
                    F.col("_m.song_id").alias("song_id"), F.col("_m.artist_id").alias("artist_id")))


def lookup_first_song(plays: DataFrame, catalog: DataFrame | None = None,
                      reduced: DataFrame | None = None) -> DataFrame:
    """Each play with the ``song_id``/``artist_id`` of its first exact catalog match.

    Matching is on title = song, artist_name = artist and duration = length by
    value.  Among several matches the lowest song_id, then artist_id wins; with
    none, both ids are NULL.  Exactly one output row per input play: the catalog
    is first reduced to one row per match key (``first_matches``; pass it as
    ``reduced`` to reuse it), then left-joined.
    """
    best = reduced if reduced is not None else first_matches(catalog)
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.col("length") == F.col("_duration")))
    return plays.join(best, cond, "left").drop("_title", "_artist", "_duration")


def join_title_artist(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays paired with every catalog row of equal title and artist name (inner; fans out)."""
    right = _catalog_keys(catalog, "song_id", "artist_id").drop("_duration")
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
    return plays.join(right, cond, "inner").drop("_title", "_artist")


def count_title_artist(plays: DataFrame, catalog: DataFrame) -> int:
    """Number of rows that ``join_title_artist`` returns, from the counts per title and artist: no play is moved for it."""
    played = plays.groupBy("song", "artist").agg(F.count(F.lit(1)).alias("_plays"))
    listed = _catalog_keys(catalog).groupBy("_title", "_artist").agg(F.count(F.lit(1)).alias("_songs"))
    cond = (F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
    return played.join(listed, cond).agg(F.sum(F.col("_plays") * F.col("_songs"))).first()[0] or 0


def join_title_artist_seconds(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join on title, artist name and duration compared in whole seconds.

    ``floor(length) = floor(duration)``: 200.2 matches 200.7, 200.9 does not
    match 201.1.  Unmatched plays (NULL length included) keep one row with NULL ids.
    """
    right = (_catalog_keys(catalog, "song_id", "artist_id")
             .withColumn("_secs", F.floor("_duration")).drop("_duration"))
    cond = ((F.col("song") == F.col("_title")) & (F.col("artist") == F.col("_artist"))
            & (F.floor(F.col("length")) == F.col("_secs")))
    return plays.join(right, cond, "left").drop("_title", "_artist", "_secs")


def join_artist_only(plays: DataFrame, catalog: DataFrame, columns: list | None = None) -> DataFrame:
    """Distinct plays paired with every distinct catalog (song_id, artist_id, artist_name)
    whose artist name equals the play's artist; title and length are ignored.

    The output size is plays times songs per artist name by definition, so the work
    is divided by pairs and not by input bytes: the plays of an artist with many pairs
    are cut into slices, and each slice meets all songs of that artist.  ``columns`` are
    what each pair keeps of its play (default: all); they are worked out once per play.
    """
    songs = catalog.select("song_id", "artist_id", F.col("artist_name").alias("_artist")).distinct()
    slices, tasks = _slices_by_artist(plays, songs)
    # Copies of a play have the same slice, so one shuffle serves the de-duplication and the join.
    number = F.pmod(F.xxhash64(*plays.columns), F.coalesce("_slices", F.lit(1))).cast("int")
    distinct = (plays.join(slices, F.col("artist") == F.col("_artist"), "left")
                .select(*plays.columns, number.alias("_slice"))
                .repartition(tasks, "artist", "_slice").distinct()
                .select(*(columns or plays.columns), F.col("artist").alias("_played"), "_slice"))
    every = F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))
    copied = (songs.join(slices, "_artist", "left").select("song_id", "artist_id", "_artist", every.alias("_part"))
              .repartition(tasks, "_artist", "_part"))
    cond = (F.col("_played") == F.col("_artist")) & (F.col("_slice") == F.col("_part"))
    return distinct.join(copied.hint("shuffle_hash"), cond).drop("_played", "_slice", "_artist", "_part")


def _slices_by_artist(plays: DataFrame, songs: DataFrame) -> tuple[DataFrame, int]:
    """Artists whose pairs are more than one equal slice of all pairs, with their number of slices; and the number of tasks.

    There are fewer such artists than slices, so the table is small for any input.
    """
    played = plays.groupBy(F.col("artist").alias("_artist")).agg(F.count(F.lit(1)).alias("_plays"))
    listed = songs.groupBy("_artist").agg(F.count(F.lit(1)).alias("_songs"))
    pairs = played.join(listed, "_artist", "left").select(
        "_artist", "_plays", (F.col("_plays") * F.coalesce("_songs", F.lit(0))).alias("_pairs"))
    n_plays, n_pairs = (n or 0 for n in pairs.agg(F.sum("_plays"), F.sum("_pairs")).first())
    tasks = min(int(plays.sparkSession.conf.get("spark.sql.shuffle.partitions")), (n_plays + n_pairs) // ROWS_PER_TASK + 1)
    share = n_pairs // (tasks * SLICES_PER_TASK) + 1
    return F.broadcast(pairs.where(F.col("_pairs") > share)
                       .select("_artist", F.ceil(F.col("_pairs") / share).cast("int").alias("_slices"))), tasks
