"""Questions about listeners: how many come back, which songs to recommend, and their history beside their plays."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions import dense_ids, epoch_millis
from starloom.operators import events as ev
from starloom.plans import music
from starloom.session import scratch_path
from starloom.sinks.catalog import create_namespace


def retention(log: DataFrame) -> DataFrame:
    """Rows (cohort, months_since, listeners, active, retention), one for each cohort and month up to the last play.

    A listener's cohort is the month of their first play.  Plays are reduced to one row per listener and month first, so
    copies and very active listeners don't matter.
    """
    month = F.trunc(epoch_millis("ts"), "month")
    months = music.user_rows(log).where("user_id is not null").select("user_id", month.alias("month")).distinct()
    active = (months.groupBy("user_id").agg(F.min("month").alias("cohort"), F.collect_set("month").alias("months"))
              .select("cohort", F.explode("months").alias("month")).groupBy("cohort", "month").agg(F.count("*").alias("active")))
    # A row per cohort: its active listeners by month, and the last month of all cohorts.
    by_cohort = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("active"),
                                             F.max("month").alias("last"))
    whole = by_cohort.withColumn("last", F.max("last").over(Window.partitionBy()))
    month_of = F.add_months("cohort", F.col("months_since"))
    return (whole.select("cohort", "active", F.posexplode(F.sequence("cohort", "last", F.expr("interval 1 month"))).alias("months_since", "_m"))
            .select("cohort", "months_since", F.col("active")[F.col("cohort")].alias("listeners"),
                    F.coalesce(F.try_element_at("active", month_of), F.lit(0)).cast("long").alias("active"))
            .withColumn("retention", F.col("active") / F.col("listeners")))


def colocated_history(log: DataFrame, database: str, parts: int = 16) -> DataFrame:
    """Store plays and users divided by user into equally many parts, and return them joined, one row per play.

    Both are catalog tables of ``database`` in the same buckets of user_id, so a part of one meets the same part of the
    other and no row moves.  Plays lie by start time within their part.  Run it again to replace both tables.
    """
    spark = log.sparkSession
    rows = music.user_rows(log).where("user_id is not null")
    plays = rows.select("user_id", epoch_millis("ts").alias("start_time"), F.col("sessionId").alias("session_id"), "level")
    users = music.users_latest_level(log).withColumnRenamed("level", "current_level")
    create_namespace(spark, database)
    for name, table, order in (("plays_by_user", plays, "start_time"), ("users_by_user", users, "user_id")):
        # One task per part: a part is then one sorted file.
        (table.repartition(parts, "user_id").write.mode("overwrite").bucketBy(parts, "user_id").sortBy(order)
         .option("path", scratch_path(spark, name)).saveAsTable(f"{database}.{name}"))
    stored = spark.table(f"{database}.plays_by_user")
    return (stored.join(spark.table(f"{database}.users_by_user").hint("shuffle_hash"), "user_id")
            .select("user_id", "start_time", "session_id", "level", "first_name", "last_name", "gender", "current_level"))


def recommend_songs(log: DataFrame, before_ms: int, per_user: int = 10, pool: int = 100, rank: int = 16,
                    taste_weight: float = 1.0) -> DataFrame:
    """``per_user`` songs for every listener that they haven't played before ``before_ms``, best first.

    Tastes are learned by factorising who played which song how often.  A listener's candidates are the most played songs:
    ``pool`` of them and one more for each song the listener knows, so ``pool`` new ones remain however much they
    have played, and all candidates together are no more than the plays plus ``pool`` for each listener.  The score adds
    the learned taste to the song's share of listeners on a logarithmic scale.
    """
    plays = (ev.plays(log).where((F.col("ts") < before_ms) & F.col("song").isNotNull() & F.col("artist").isNotNull())
             .select(F.col("userId").try_cast("long").alias("user_id"), "song", "artist", "sessionId", "itemInSession")
             .where("user_id is not null").dropDuplicates(["sessionId", "itemInSession"]))
    known = plays.groupBy("user_id", "song", "artist").agg(F.count("*").alias("times"))
    spark = log.sparkSession
    path = scratch_path(spark, "known-songs")
    known.write.parquet(path)
    known = spark.read.parquet(path)
    songs = dense_ids(known.groupBy("song", "artist").agg(F.count("*").alias("fans"), F.sum("times").alias("plays")),
                      [F.desc("plays"), "song", "artist"], "place")
    users = dense_ids(known.groupBy("user_id").agg(F.count("*").alias("songs")), ["user_id"], "user")
    path = scratch_path(spark, "heard-songs")
    (known.join(songs, ["song", "artist"]).join(users, "user_id")
     .select(F.col("user").cast("int"), F.col("place").cast("int"), F.log1p("times").cast("float").alias("times")).write.parquet(path))
    heard = spark.read.parquet(path)
    model = ALS(userCol="user", itemCol="place", ratingCol="times", implicitPrefs=True, rank=rank, maxIter=8,
                regParam=0.1, seed=7, checkpointInterval=4).fit(heard)

    # Spark takes the candidates for as few as the listeners they are made from and would broadcast them, so each join with them merges.
    candidates = users.select(F.col("user").cast("int"), F.explode(F.sequence(F.lit(1), (F.col("songs") + pool).cast("int"))).alias("place"))
    new = candidates.join(heard.select("user", "place").hint("merge"), ["user", "place"], "left_anti")
    of_user = model.userFactors.select(F.col("id").alias("user"), F.col("features").alias("likes"))
    of_song = (model.itemFactors.select(F.col("id").alias("place"), F.col("features").alias("traits"))
               .join(songs.select(F.col("place").cast("int"), "fans"), "place"))
    taste = F.aggregate(F.zip_with("likes", "traits", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda a, b: a + b)
    scored = (new.join(of_song.hint("merge"), "place").join(of_user.hint("merge"), "user")
              .select("user", "place", (taste_weight * taste + F.log("fans") / 10).alias("score")))
    best = Window.partitionBy("user").orderBy(F.desc("score"), "place")
    chosen = scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= per_user)
    return (chosen.join(users.select("user", "user_id").hint("merge"), "user").join(songs.select("place", "song", "artist").hint("merge"), "place")
            .select("user_id", "rank", "song", "artist", "score"))
