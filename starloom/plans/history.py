"""The user dimension with its full history: a row for each period in which a user's values stayed the same.

A play that arrives late can split a period, and the second half then starts at the first play after it.  So the plays
themselves are stored, with the few columns that matter, in one folder per day of play.  New files touch few
days.  Only these are read again and reduced to the plays at which a value changes; the history is put together
from the changes of all days, which are about as few as the periods themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions import epoch_millis
from starloom.plans import music
from starloom.sinks.loads import Snapshots

VALUES = ["first_name", "last_name", "gender", "level"]
PLAY_SCHEMA = ("ts long, sessionId long, itemInSession int, user_id long, first_name string, last_name string, "
               "gender string, level string, play_date date")


def value_starts(plays: DataFrame, within: list[str], order: list[str], values: list[str]) -> DataFrame:
    """Rows whose ``values`` differ from those of the row before them in their group; NULL equals NULL.

    The first row of a group always stays.  Rows that are copies of each other change nothing.
    """
    in_order = Window.partitionBy(*within).orderBy(*order)
    now = F.struct(*values)
    return (plays.withColumn("_before", F.lag(now).over(in_order))
            .where(F.col("_before").isNull() | ~now.eqNullSafe(F.col("_before"))).drop("_before"))


def user_periods(starts: DataFrame) -> DataFrame:
    """Numbered periods with their validity, from rows that hold at least every change of a user's values."""
    changes = value_starts(starts, ["user_id"], music.EVENT_ORDER, VALUES)
    in_order = Window.partitionBy("user_id").orderBy(*music.EVENT_ORDER)
    start = epoch_millis("ts")
    return changes.select("user_id", F.row_number().over(in_order).alias("version"), *VALUES,
                          start.alias("valid_from"), F.lead(start).over(in_order).alias("valid_to"))


def users_history(log: DataFrame) -> DataFrame:
    """The history of all named users of a log.

    The plays are reduced to changes per user and day first, so no task sorts all plays of a very active user.
    """
    plays = _named_plays(log)
    return user_periods(value_starts(plays, ["user_id", "play_date"], music.EVENT_ORDER, VALUES))


def _named_plays(log: DataFrame) -> DataFrame:
    return (music.user_rows(log).where(F.col("user_id").isNotNull())
            .withColumn("play_date", epoch_millis("ts").cast("date")))


def _write_days(rows: DataFrame, path: str, folders: list[str]) -> None:
    """Replace the folders that ``rows`` belong to and leave all others as they are.

    Every task writes a range of about equal size, so few days share a task and a very large day is split.
    """
    ranges = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (rows.repartitionByRange(ranges, "play_date", *music.EVENT_ORDER).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(*folders).parquet(path))


class UserHistory:
    """The stored history below ``root``, kept up to date from arriving log files.

    ``plays/play_date=<day>/batch=<n>`` holds the named plays, ``changes/play_date=<day>`` the plays of a day at which a
    value changes, and ``history`` one snapshot for each batch.  ``progress`` records which files were read.  A batch
    that is repeated after a stop writes the same folders again.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.history = Snapshots(spark, f"{self.root}/history")

    def read(self) -> DataFrame | None:
        """The current history, or None before the first batch."""
        return self.history.read()

    def load(self, log: DataFrame, batch: int) -> None:
        """Add the plays of newly arrived log rows and bring the history up to date."""
        new = _named_plays(log)
        days = [r[0] for r in new.select("play_date").distinct().collect()]
        if not days:
            return
        _write_days(new.withColumn("batch", F.lit(batch)), f"{self.root}/plays", ["play_date", "batch"])
        stored = self.spark.read.schema(f"{PLAY_SCHEMA}, batch int").parquet(f"{self.root}/plays").drop("batch")
        changes = value_starts(stored.where(F.col("play_date").isin(days)), ["user_id", "play_date"], music.EVENT_ORDER, VALUES)
        _write_days(changes, f"{self.root}/changes", ["play_date"])
        self.history.commit(user_periods(self.spark.read.schema(PLAY_SCHEMA).parquet(f"{self.root}/changes")), batch)

    def follow(self, log_stream: DataFrame) -> StreamingQuery:
        """Load every file of the stream that was not loaded yet, then return."""
        query = (log_stream.writeStream.foreachBatch(self.load).option("checkpointLocation", f"{self.root}/progress")
                 .trigger(availableNow=True).start())
        query.awaitTermination()
        return query
