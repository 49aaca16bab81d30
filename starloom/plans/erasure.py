"""Erasing people from every stored table that holds their listening, with proof of what was there and what is left."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions import epoch_millis, user_id
from starloom.operators import events as ev
from starloom.plans import keyed, music
from starloom.session import list_dirs, path_exists, run_parallel
from starloom.sinks.loads import Snapshots

#: plays_by_session names no user.  Its rows are found through plays_by_user_session, so it comes first.
TABLES = ["plays_by_session", "plays_by_user_session", "listeners_by_song", "songplays", "users"]


def listening_tables(log: DataFrame, csv_events: DataFrame) -> dict[str, DataFrame]:
    """The tables that hold listening: fact and users of the log, and the three keyed tables of the event files."""
    songplays = ev.plays(log).select(
        epoch_millis("ts").alias("start_time"), user_id("userId").alias("user_id"), "level", "song", "artist",
        F.col("sessionId").alias("session_id"), "location", F.col("userAgent").alias("user_agent"))
    return {"plays_by_session": keyed.plays_by_session(csv_events), "plays_by_user_session": keyed.plays_by_user_session(csv_events),
            "listeners_by_song": keyed.listeners_by_song(csv_events), "songplays": songplays, "users": music.users_latest_level(log)}


class ListeningStore:
    """Snapshots of the listening tables below ``root``, from which people can be erased.

    Proof of each erasure stays below ``root/erasures/<request>``.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = {name: Snapshots(spark, f"{self.root}/{name}") for name in TABLES}

    def store(self, tables: dict[str, DataFrame]) -> None:
        """Write a new snapshot of each table."""
        for name, rows in tables.items():
            self.tables[name].commit(rows)

    def erase(self, users: DataFrame, request: str) -> DataFrame:
        """Erase all rows of ``users`` (column user_id) and return (user_id, table, erased, remaining) for each user and table.

        A table's rows are counted and the counts stored before anything changes.  Then a snapshot without the users is
        written, and only when it is complete are the older ones, which still hold them, overwritten with nothing.  So
        readers find a whole table at any time, but one that still reads an older snapshot has to start again.
        After a stop, the same ``request`` goes on with the tables that aren't finished and keeps the first counts.
        ``remaining`` is counted over the files of all snapshots.
        """
        proof = f"{self.root}/erasures/{request}"
        asked = self._once(users.select("user_id").dropna().distinct(), f"{proof}/users")
        by_session, *others = TABLES
        self._erase_from(by_session, asked, proof)
        run_parallel(*[partial(self._erase_from, name, asked, proof) for name in others])
        return reduce(DataFrame.unionByName, [
            self.spark.read.parquet(f"{proof}/{name}/before").join(self.spark.read.parquet(f"{proof}/{name}/after"), "user_id")
            .select("user_id", F.lit(name).alias("table"), "erased", "remaining") for name in TABLES])

    def _erase_from(self, name: str, asked: DataFrame, proof: str) -> None:
        """Count, rewrite and count again, unless an earlier run got to the end of it."""
        table, after = self.tables[name], f"{proof}/{name}/after"
        if not path_exists(self.spark, f"{after}/_SUCCESS"):
            self._once(self._counted(name, table.read(), asked, "erased"), f"{proof}/{name}/before")
            self._rewrite(name, asked)
            every = reduce(DataFrame.unionByName, [table.read(v) for v in table.versions()])
            self._once(self._counted(name, every, asked, "remaining"), after)

    def _once(self, rows: DataFrame, path: str) -> DataFrame:
        """Write ``rows`` unless an earlier run already did, and read what is stored."""
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            rows.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _keys(self, name: str, asked: DataFrame) -> tuple[DataFrame, list[str]]:
        """Keys of the users' rows in a table, each with its user_id, and the names of the key columns."""
        if name != "plays_by_session":
            return asked, ["user_id"]
        plays = self.tables["plays_by_user_session"].read()
        return plays.join(asked, "user_id", "left_semi").select("user_id", *keyed.SESSION_KEY), keyed.SESSION_KEY

    def _counted(self, name: str, rows: DataFrame, asked: DataFrame, column: str) -> DataFrame:
        keys, on = self._keys(name, asked)
        counts = rows.select(*on).join(keys, on).groupBy("user_id").agg(F.count("*").alias(column))
        return asked.join(counts, "user_id", "left").select("user_id", F.coalesce(column, F.lit(0)).alias(column))

    def _rewrite(self, name: str, asked: DataFrame) -> None:
        table = self.tables[name]
        keys, on = self._keys(name, asked)
        stored = table.read()
        # Above every folder, so that what an interrupted write left behind is emptied too.
        folders = [int(f[2:]) for f in list_dirs(self.spark, table.root) if f.startswith("v=")]
        table.commit(stored.join(keys, on, "left_anti").select(stored.columns), max(folders) + 1)
        nothing = table.read().limit(0)
        for version in folders:
            table.commit(nothing, version)
