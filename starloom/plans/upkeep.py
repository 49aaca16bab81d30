"""Keeping stored stars right: songs that arrive late, songs with several ids, and arrivals that break a key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions import dense_ids, whole_int
from starloom.operators import events as ev
from starloom.operators import matching
from starloom.operators.groups import linked_groups
from starloom.plans import arrivals, music
from starloom.session import scratch_path
from starloom.sinks import files
from starloom.sinks.loads import Snapshots
from starloom.sources import labels


def canonical_songs(catalog: DataFrame) -> DataFrame:
    """Rows (song_id, canonical_id, copies): the lowest id of each recording, and how many ids it has.

    Two ids are one recording if they share title, artist name and whole seconds of duration in any of their rows, or
    are linked through other ids that do.
    """
    rows = catalog.select("song_id", "title", "artist_name", F.floor("duration").alias("seconds"))
    groups = linked_groups(rows, "song_id", ["title", "artist_name", "seconds"])
    copies = groups.groupBy("first").agg(F.count("*").alias("copies"))
    return groups.join(copies, "first").select(F.col("item").alias("song_id"), F.col("first").alias("canonical_id"), "copies")


def song_reactions(log: DataFrame) -> DataFrame:
    """Rows (song, artist, plays, thumbs_up, thumbs_down, playlist_adds).

    The log names no song for a reaction.  It belongs to the last play before it in its session, by position.
    Copies of an event count once; a reaction before the first play of a session counts for no song.
    """
    reactions = {"Thumbs Up": "thumbs_up", "Thumbs Down": "thumbs_down", "Add to Playlist": "playlist_adds"}
    events = (log.where(F.col("page").isin(ev.PLAY_PAGE, *reactions)).select("sessionId", "itemInSession", "page", "song", "artist")
              .dropDuplicates(["sessionId", "itemInSession"]))
    is_play = F.col("page") == ev.PLAY_PAGE
    in_session = Window.partitionBy("sessionId").orderBy("itemInSession")
    played = F.last(F.when(is_play, F.struct("song", "artist")), ignorenulls=True).over(in_session)
    return (events.withColumn("played", played).where("played is not null").groupBy("played.song", "played.artist")
            .agg(F.count_if(is_play).alias("plays"), *[F.count_if(F.col("page") == page).alias(name) for page, name in reactions.items()]))


class LinkedFact:
    """The stored play fact below ``root``, whose song links follow the catalog as song files arrive.

    ``songs_played`` keeps each play's song text beside its id, since the fact has only the links.  ``songplays``,
    ``songs`` and ``artists`` are snapshots.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.played = f"{root.rstrip('/')}/songs_played"
        self.tables = {name: Snapshots(spark, f"{root.rstrip('/')}/{name}") for name in ("songplays", "songs", "artists")}

    def store(self, log: DataFrame, catalog: DataFrame) -> None:
        """Write fact, songs and artists for a log and the song records that are there."""
        rows = ev.plays(log).select(*music.EVENT_ORDER, "userId", "level", "song", "artist", "length", "location", "userAgent")
        numbered = dense_ids(rows, music.EVENT_ORDER, "songplay_id")
        numbered.select("songplay_id", "song", "artist", "length").write.mode("overwrite").parquet(self.played)
        fact = music.fact_columns(matching.lookup_first_song(numbered, catalog), music.epoch_millis("ts"), F.col("songplay_id"))
        self.tables["songplays"].commit(fact, 0)
        self._add_records(catalog, 0)

    def _add_records(self, catalog: DataFrame, version: int) -> None:
        for name, key, rows in (("songs", "song_id", music.songs_first(catalog)), ("artists", "artist_id", music.artists_first(catalog))):
            table = self.tables[name]
            known = table.read(version - 1) if version else None
            new = rows if known is None else known.unionByName(rows.join(known.select(key), key, "left_anti"))
            table.commit(new, version)

    def add_songs(self, late: DataFrame) -> DataFrame:
        """Load late song records and return the plays whose links they change, with the links before and after.

        Only plays of the late records' songs are looked at.  Among several matches the lowest song_id, then artist_id, wins,
        whichever came first, so the fact ends up as if all records had been there from the start.  Loading
        the same records again changes nothing.
        """
        fact = self.tables["songplays"]
        version = fact.current_version() + 1
        plays = matching.lookup_first_song(self.spark.read.parquet(self.played), late).where("song_id is not null").select(
            "songplay_id", F.struct("song_id", "artist_id").alias("late"))
        links = fact.read().select("songplay_id", F.when(F.col("song_id").isNotNull(), F.struct("song_id", "artist_id")).alias("old"))
        changes = (plays.join(links, "songplay_id").where(F.col("old").isNull() | (F.col("late") < F.col("old")))
                   .select("songplay_id", F.col("old.song_id").alias("old_song_id"), F.col("old.artist_id").alias("old_artist_id"),
                           "late.song_id", "late.artist_id"))
        # Stored, because both the new fact and the caller read them.
        stored = scratch_path(self.spark, "changed-links")
        changes.write.parquet(stored)
        changes = self.spark.read.parquet(stored)
        changed = changes.select("songplay_id", F.struct("song_id", "artist_id").alias("_new"))
        updated = fact.read().join(changed, "songplay_id", "left")
        for column in ("song_id", "artist_id"):
            updated = updated.withColumn(column, F.coalesce(F.col(f"_new.{column}"), F.col(column)))
        fact.commit(updated.drop("_new").select(music.FACT_COLUMNS), version)
        self._add_records(late, version)
        return changes


def load_with_quarantine(raw: DataFrame, lines: DataFrame, cities: DataFrame, out: str) -> DataFrame:
    """Load the arrivals that keep all declared keys, and set the others aside with the columns whose key they break.

    The record id is unique: of several copies one is loaded and each further one breaks ``cicid``.  Country, port, mode,
    visa and state codes must be listed; NULL breaks nothing.  Equal rows are counted before they are numbered, so a record
    with very many copies is no burden for one task.  Writes ``immigration`` (by year and month) and ``set_aside``
    below ``out``, replaces both when run again, and returns what was set aside.
    """
    copies = raw.groupBy(*raw.columns).agg(F.count("*").alias("_n"))
    earlier = F.coalesce(F.sum("_n").over(Window.partitionBy("cicid").orderBy(*[c for c in raw.columns if c != "cicid"])
                                          .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rows = (copies.withColumn("_earlier", earlier).withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_n"))))
            .withColumn("_broken", F.when(F.col("_earlier") + F.col("_copy") > 1, F.array(F.lit("cicid"))).otherwise(F.array().cast("array<string>"))))
    countries, states = labels.countries(lines).select("cod_country"), cities.select("state_code").distinct()
    listed = [("i94cit", countries, True), ("i94res", countries, True), ("i94port", labels.ports(lines).select("cod_port"), False),
              ("i94mode", labels.modes(lines).select("cod_mode"), True), ("i94visa", labels.visas(lines).select("cod_visa"), True),
              ("i94addr", states, False)]
    for column, codes, numeric in listed:
        code = whole_int(column) if numeric else F.col(column)
        rows = rows.join(codes.toDF("_code"), code == F.col("_code"), "left").withColumn(
            "_broken", F.when(F.col(column).isNotNull() & F.col("_code").isNull(), F.array_append("_broken", F.lit(column)))
            .otherwise(F.col("_broken"))).drop("_code")
    checked = rows.select(*raw.columns, F.col("_broken").alias("broken"))
    files.write_partitioned(arrivals.immigration_fact(checked.where(F.size("broken") == 0)), f"{out}/immigration", ["year", "month"])
    files.write_parquet(checked.where(F.size("broken") > 0), f"{out}/set_aside")
    return raw.sparkSession.read.parquet(f"{out}/set_aside")
