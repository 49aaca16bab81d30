"""Consecutive-row changes per key, including a key that holds most rows."""

from __future__ import annotations

from starloom.operators.ordered import value_changes


def test_value_changes_with_hot_key_copies_and_nulls(spark):
    hot = [(1, t, "paid" if (t // 50) % 2 else "free") for t in range(400)]
    copies = [(1, 49, "free")] * 3                       # repeated delivery of one event
    other = [(2, 5, "free"), (2, 6, None), (2, 7, None), (2, 8, "paid"), (3, 1, "paid")]
    df = spark.createDataFrame(hot + copies + other, "k long, t long, v string").repartition(5)
    got = sorted((r["k"], r["t"], r["previous_v"], r["v"]) for r in value_changes(df, "k", ["t"], "v").collect())
    expected = [(1, t, "free" if (t // 50) % 2 else "paid", "paid" if (t // 50) % 2 else "free")
                for t in range(50, 400, 50)]
    expected += [(2, 6, "free", None), (2, 8, None, "paid")]
    assert got == sorted(expected, key=lambda x: (x[0], x[1]))


def test_with_previous_pairs_consecutive_rows_per_key(spark):
    from starloom.operators.ordered import with_previous
    rows = [(1, t, t * 10) for t in range(300)] + [(2, 5, 50), (2, 9, 90), (3, 1, 10)]
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(4)
    got = {(r["k"], r["t"]): r["previous_v"] for r in with_previous(df, "k", ["t"], ["v"]).collect()}
    assert got[(1, 0)] is None and got[(1, 299)] == 2980 and got[(1, 150)] == 1490
    assert got[(2, 5)] is None and got[(2, 9)] == 50 and got[(3, 1)] is None
    assert len(got) == len(rows)
