"""Erasing users from stored tables, stops included, and the quality of the cancellation risks."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starloom.jobs import upkeep
from starloom.jobs.listeners import LEARN_BEFORE
from starloom.plans import cancellations, erasure
from starloom.schemas import read_table
from tests.oracle import canon


def _rows(df):
    return canon(map(tuple, df.select(sorted(df.columns)).collect()))


@pytest.mark.parametrize("stop_at, step", [("plays_by_session", "prove"), ("plays_by_user_session", "empty")])
def test_a_stopped_erasure_is_finished_by_a_rerun(spark, data_root, tmp_dir, monkeypatch, stop_at, step):
    folder = f"{data_root}/sf0.001"
    tables = erasure.listening_tables(read_table(spark, folder, "listen_log"), read_table(spark, folder, "activity_csv"))
    stored = erasure.ListeningStore(spark, tmp_dir)
    stored.store(tables)
    stored.store(tables)
    whole = {name: _rows(t.read()) for name, t in stored.tables.items()}
    leaving = tables["users"].select("user_id").orderBy("user_id").limit(3)
    ids = [r[0] for r in leaving.collect()]
    keys = {tuple(r) for r in tables["plays_by_user_session"].where(F.col("user_id").isin(ids)).select("session_id", "item_in_session").collect()}

    table = stored.tables[stop_at]
    commit, counted = table.commit, stored._counted

    def stop_emptying(df, version=None):
        if version == 0:
            raise RuntimeError("stopped")
        return commit(df, version)

    def stop_proving(name, rows, asked, column):
        if (name, column) == (stop_at, "remaining"):
            raise RuntimeError("stopped")
        return counted(name, rows, asked, column)

    with monkeypatch.context() as patched:
        if step == "empty":
            patched.setattr(table, "commit", stop_emptying)
        else:
            patched.setattr(stored, "_counted", stop_proving)
        with pytest.raises(RuntimeError, match="stopped"):
            stored.erase(leaving, "first")
    proof = {(r["user_id"], r["table"]): (r["erased"], r["remaining"]) for r in stored.erase(leaving, "first").collect()}
    assert len(proof) == 15 and all(left == 0 for _, left in proof.values())
    for name, kept in stored.tables.items():
        assert len(_rows(kept.read())) == len(whole[name]) - sum(n for (_, t), (n, _) in proof.items() if t == name)
        assert set(map(str, _rows(kept.read()))) <= set(map(str, whole[name]))
        files = spark.read.option("recursiveFileLookup", True).parquet(kept.root)
        if name == "plays_by_session":
            assert not keys & {tuple(r) for r in files.select("session_id", "item_in_session").collect()}
        else:
            assert files.where(F.col("user_id").isin(ids)).count() == 0


def test_risks_rank_and_match_later_cancellations(spark, data_root):
    folder = f"{data_root}/sf0.1"
    log = read_table(spark, folder, "listen_log")
    risks = upkeep.cancellation_risks(spark, folder).toPandas().set_index("user_id")["risk"]
    plays = (log.where((F.col("page") == "NextSong") & (F.col("ts") < LEARN_BEFORE) & (F.col("userId") != "")).groupBy(F.col("userId").cast("long").alias("u"))
             .agg(F.count("*").alias("n")).toPandas().set_index("u")["n"])
    later = log.where((F.col("page") == cancellations.CANCELLED_PAGE) & F.col("ts").between(LEARN_BEFORE, LEARN_BEFORE + cancellations.PERIOD_MILLIS - 1))
    cancelled = risks.index.isin([int(r[0]) for r in later.select("userId").distinct().collect() if r[0]])
    assert sorted(risks.index) == sorted(plays.index) and risks.between(0, 1).all() and cancelled.sum() >= 40

    def chance(score):
        a, b = score[cancelled].to_numpy()[:, None], score[~cancelled].to_numpy()[None, :]
        return np.mean((a > b) + 0.5 * (a == b))

    assert chance(risks) >= chance(plays.reindex(risks.index)) - 0.05
    assert cancelled.mean() / 2 <= risks.mean() <= 2 * cancelled.mean()


def test_without_earlier_cancellations_the_risk_is_zero(spark, data_root):
    log = read_table(spark, f"{data_root}/odd", "listen_log")
    assert cancellations.cancellation_risk(log.limit(0), LEARN_BEFORE).count() == 0
    quiet = cancellations.cancellation_risk(log.where(F.col("page") != cancellations.CANCELLED_PAGE), LEARN_BEFORE)
    assert quiet.count() > 0 and quiet.where("risk != 0").count() == 0
