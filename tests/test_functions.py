"""Column functions on hand-built rows, including malformed and boundary values."""

from __future__ import annotations

import datetime as dt


from starloom import functions as fx
from starloom.session import use_utc


def test_epoch_millis_keeps_and_seconds_truncates(spark):
    use_utc(spark)
    df = spark.createDataFrame([(1735710275999,), (1735710275000,), (1735710276001,), (None,)], "ts long")
    rows = df.select(fx.epoch_millis("ts").alias("ms"), fx.epoch_seconds("ts").alias("s")).collect()
    assert rows[0]["ms"] == dt.datetime(2025, 1, 1, 5, 44, 35, 999000)
    assert rows[0]["s"] == dt.datetime(2025, 1, 1, 5, 44, 35)
    assert rows[1]["s"] == rows[0]["s"]
    assert rows[2]["ms"] != rows[2]["s"]
    assert rows[3]["ms"] is None and rows[3]["s"] is None
    assert dict(df.select(fx.epoch_millis("ts")).dtypes)[df.select(fx.epoch_millis("ts")).columns[0]] == "timestamp_ntz"


def test_calendar_parts_iso_week_and_calendar_year(spark):
    use_utc(spark)
    df = spark.createDataFrame([(dt.datetime(2018, 12, 31, 23, 59, 59),), (dt.datetime(2024, 12, 30, 0, 0),)],
                               "t timestamp_ntz")
    parts = fx.calendar_parts("t")
    rows = df.select(*[c.alias(n) for n, c in parts.items()]).collect()
    assert (rows[0]["week"], rows[0]["year"], rows[0]["hour"], rows[0]["day"]) == (1, 2018, 23, 31)
    assert (rows[1]["week"], rows[1]["year"]) == (1, 2024)


def test_weekday_numberings_and_labels(spark):
    use_utc(spark)
    sunday = dt.datetime(2025, 1, 5, 12, 0)   # a Sunday
    monday = dt.datetime(2025, 1, 6, 12, 0)
    df = spark.createDataFrame([(sunday,), (monday,)], "t timestamp_ntz")
    rows = df.select(fx.weekday_monday0("t").alias("m0"), fx.weekday_sunday0("t").alias("s0"),
                     fx.weekday_sunday1("t").alias("s1"), fx.weekday_label(fx.weekday_monday0("t")).alias("n")).collect()
    assert [tuple(r) for r in rows] == [(6, 0, 1, "Sunday"), (0, 1, 2, "Monday")]
    odd = spark.createDataFrame([(7,), (-1,), (None,), (3,)], "w int").select(fx.weekday_label("w")).collect()
    assert [r[0] for r in odd] == [None, None, None, "Thursday"]


def test_sas_dates(spark):
    df = spark.createDataFrame([(0.0,), (20545.0,), (23742.0,), (23742.9,), (None,)], "d double")
    got = [r[0] for r in df.select(fx.sas_date("d")).collect()]
    assert got == [dt.date(1960, 1, 1), dt.date(2016, 4, 1), dt.date(2025, 1, 1), dt.date(2025, 1, 1), None]


def test_parse_mmddyyyy_never_raises(spark):
    vals = ["07062025", "02302025", "D/S", "1012016", "", "  ", None, "7062025x", "12312025"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    got = [r[0] for r in df.select(fx.parse_mmddyyyy("s")).collect()]
    assert got == [dt.date(2025, 7, 6), None, None, None, None, None, None, None, dt.date(2025, 12, 31)]


def test_text_casts_accept_scientific_and_empty(spark):
    df = spark.createDataFrame([("1.73569E+12", "12", "365.72257"), ("1735710275005", "", ""),
                                ("", "x", "1e2")], "a string, b string, c string")
    rows = df.select(fx.text_to_long("a"), fx.text_to_int("b"), fx.text_to_double("c")).collect()
    assert tuple(rows[0]) == (1735690000000, 12, 365.72257)
    assert tuple(rows[1]) == (1735710275005, None, None)
    assert tuple(rows[2]) == (None, None, 100.0)


def test_play_hash_id_text_form(spark):
    import hashlib
    use_utc(spark)
    df = spark.createDataFrame([(67, dt.datetime(2025, 1, 1, 5, 44, 35))], "sid long, t timestamp_ntz")
    got = df.select(fx.play_hash_id("sid", "t")).first()[0]
    assert got == hashlib.md5(b"672025-01-01 05:44:35").hexdigest()


def test_label_text_cleaning(spark):
    df = spark.createDataFrame([("\t 'Air travel' ;",), ("  ST. DORHYDORFEN''S ISLES  ",)], "s string")
    rows = df.select(fx.clean_label_part("s"), fx.unquote_label("s")).collect()
    assert rows[0][0] == "Air travel"
    assert rows[1][1] == "ST. DORHYDORFEN'S ISLES"
