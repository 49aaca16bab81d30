"""File sources on invented files: quoting, header lines, nested folders, dated paths."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from starloom.sources import csv as csv_src


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_csv_text_quotes_blanks_and_headers(spark, tmp_dir):
    cols = ["a", "b", "c"]
    # Invented rows: a quoted separator, doubled quotes, blanks, an empty field, CRLF ends.
    body = '"x,y","say ""hi""",  pad \r\nplain,,Été\r\n'
    _write(f"{tmp_dir}/one/d1.csv", "a,b,c\r\n" + body)
    _write(f"{tmp_dir}/two/deeper/d2.csv", "a,b,c\r\n" + body)
    df = csv_src.read_csv_text(spark, tmp_dir, cols, recursive=True, file_col="f", root=tmp_dir)
    rows = sorted(map(tuple, df.collect()))
    assert ("x,y", 'say "hi"', "  pad ", "one/d1.csv") in rows
    assert ("plain", "", "Été", "two/deeper/d2.csv") in rows
    assert len(rows) == 4


def test_csv_text_skips_n_header_lines_per_file(spark, tmp_dir):
    for i in range(3):
        _write(f"{tmp_dir}/f{i}.csv", "a|b\r\n# second header\r\n# third\r\n" + "".join(f"{i}|{j}\r\n" for j in range(4)))
    df = csv_src.read_csv_text(spark, tmp_dir, ["a", "b"], sep="|", header_lines=3)
    assert sorted(map(tuple, df.collect())) == sorted((str(i), str(j)) for i in range(3) for j in range(4))


@pytest.mark.parametrize("multiline", [True, False])
def test_blank_header_lines_cost_no_data(spark, tmp_dir, multiline):
    for i, header in enumerate(["a|b\r\n\r\n# third\r\n", "\r\n\r\n\r\n", "a|b\r\n# second\r\n# third\r\n"]):
        _write(f"{tmp_dir}/f{i}.csv", header + "".join(f"{i}|{j}\r\n" for j in range(4000)))
    want = sorted((str(i), str(j)) for i in range(3) for j in range(4000))
    split = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8192")      # several splits per file
    try:
        df = csv_src.read_csv_text(spark, tmp_dir, ["a", "b"], sep="|", header_lines=3, multiline=multiline)
        assert sorted(map(tuple, df.collect())) == want
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)


def test_delimited_file_keeps_text(spark, tmp_dir):
    _write(f"{tmp_dir}/d.csv", "City;State;count\nA;Greystone ;12\nB;;\n")
    rows = sorted(map(tuple, csv_src.read_delimited(spark, f"{tmp_dir}/d.csv", ";").collect()))
    assert rows == [("A", "Greystone ", "12"), ("B", None, None)]


def test_csv_text_splittable_mode(spark, tmp_dir):
    _write(f"{tmp_dir}/big.csv", "a,b\n" + "".join(f"{i},\"x,{i}\"\n" for i in range(2000)))
    df = csv_src.read_csv_text(spark, f"{tmp_dir}/big.csv", ["a", "b"], multiline=False)
    rows = df.collect()
    assert len(rows) == 2000 and ("7", "x,7") in {tuple(r) for r in rows}


def test_file_helpers_without_a_jvm_gateway(spark, tmp_dir, monkeypatch):
    from starloom import session
    _write(f"{tmp_dir}/a/x.json", "{}\n")
    _write(f"{tmp_dir}/a/b/y.json", "{}\n")
    _write(f"{tmp_dir}/a/_SUCCESS", "")
    with_jvm = (session.list_files_recursive(spark, f"{tmp_dir}/a", ".json"),
                session.list_dirs(spark, f"{tmp_dir}/a"), session.input_bytes(spark, [f"{tmp_dir}/a"]))
    monkeypatch.setattr(session, "_context", lambda s: None)
    assert session.path_exists(spark, f"{tmp_dir}/a/x.json") and not session.path_exists(spark, f"{tmp_dir}/none")
    without = (session.list_files_recursive(spark, f"{tmp_dir}/a", ".json"),
               session.list_dirs(spark, f"{tmp_dir}/a"), session.input_bytes(spark, [f"{tmp_dir}/a"]))
    assert [p.rsplit("/", 2)[-2:] for p in without[0]] == [p.rsplit("/", 2)[-2:] for p in with_jvm[0]]
    assert without[1] == with_jvm[1] == ["b"]
    assert without[2] == 6
