"""The command line runs ready jobs and pipelines."""

from __future__ import annotations

from starloom.__main__ import main, ready_jobs


def test_list_names_every_ready_job(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "plays_by_gender_level:" in out and len(out.splitlines()) == len(ready_jobs()) >= 70


def test_run_writes_a_job_result(spark, data_root, tmp_dir):
    assert main(["run", "arrivals_by_mode", f"{data_root}/sf0.001", "--out", f"{tmp_dir}/modes"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/modes").columns == ["mode", "total"]


def test_immigration_pipeline(spark, data_root, tmp_dir, capsys):
    assert main(["immigration", "--tables", f"{data_root}/sf0.001", "--out", f"{tmp_dir}/star"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/star/immigration").count() > 0


def test_keyed_tables_from_day_files(spark, tmp_dir):
    import os
    os.makedirs(f"{tmp_dir}/days")
    with open(f"{tmp_dir}/days/2025-01-01-events.csv", "w", newline="") as fh:
        # Invented play event.
        fh.write("artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,"
                 'status,ts,userId\r\nA,Logged In,Ann,F,0,Lee,1.5,free,"X, Y",PUT,NextSong,1.7E+12,5,T,200,1.73E+12,7\r\n')
    assert main(["keyed", "--csv", f"{tmp_dir}/days", "--out", f"{tmp_dir}/out"]) == 0
    from starloom.sinks import loads
    assert loads.Snapshots(spark, f"{tmp_dir}/out/plays_by_session").read().count() == 1
