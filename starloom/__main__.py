"""Command line: run a ready job or a pipeline.

    python -m starloom list
    python -m starloom run JOB DATA_DIR [--out PATH] [--show N]
    python -m starloom relational --songs DIR --logs DIR --out DIR
    python -m starloom warehouse --songs DIR --logs DIR --out DIR
    python -m starloom lake --base DIR --out DIR
    python -m starloom daily --songs DIR --logs-base DIR --out DIR --date YYYY-MM-DD
    python -m starloom backfill --tables DIR --logs-base DIR --out DIR --start YYYY-MM-DD --end YYYY-MM-DD
    python -m starloom keyed --csv DIR --out DIR
    python -m starloom immigration --tables DIR --out DIR
    python -m starloom immigration-files --arrivals DIR --labels FILE --cities FILE --out DIR
    python -m starloom stream-plays --logs-glob GLOB --tables DIR --out DIR --checkpoint DIR [--available-now]
    python -m starloom stream-users --logs-glob GLOB --out DIR --checkpoint DIR [--available-now]
    python -m starloom stream-sessions --csv-glob GLOB --out DIR --checkpoint DIR [--available-now]

The same works under ``spark-submit``; the session takes its settings
(master, ``spark.checkpoint.dir``, shuffle partitions) from there.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from datetime import date


def ready_jobs() -> dict:
    """Every ``job(spark, data_dir)`` of ``starloom.jobs``, by name."""
    from starloom.jobs import arrivals, keyed, loads, music
    out = {}
    for mod in (music, keyed, arrivals, loads):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                out[name] = fn
    return out


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m starloom", description=__doc__.split("\n\n")[0])
    sub = p.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the ready jobs")
    run = sub.add_parser("run", help="run a ready job over a folder of tables")
    run.add_argument("job")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet here")
    run.add_argument("--show", type=int, default=20, help="rows to print when --out is not given")
    run.add_argument("--size-shuffles", action="store_true",
                     help="raise spark.sql.shuffle.partitions to about 256 MB of input per partition")
    for name in ("relational", "warehouse"):
        s = sub.add_parser(name, help=f"load the {name} music star from raw files")
        s.add_argument("--songs", required=True)
        s.add_argument("--logs", required=True)
        s.add_argument("--out", required=True)
    lake = sub.add_parser("lake", help="load the lake music star from song_data/ and log_data/ under a base")
    lake.add_argument("--base", required=True)
    lake.add_argument("--out", required=True)
    daily = sub.add_parser("daily", help="scheduled load of one run date's month")
    daily.add_argument("--songs", required=True)
    daily.add_argument("--logs-base", required=True)
    daily.add_argument("--out", required=True)
    daily.add_argument("--date", required=True, type=date.fromisoformat)
    daily.add_argument("--retries", type=int, default=3)
    daily.add_argument("--delay-seconds", type=float, default=300.0)
    back = sub.add_parser("backfill", help="reload the play fact for the whole months of a date range")
    back.add_argument("--tables", required=True, help="folder holding song_catalog.parquet")
    back.add_argument("--logs-base", required=True)
    back.add_argument("--out", required=True)
    back.add_argument("--start", required=True, type=date.fromisoformat)
    back.add_argument("--end", required=True, type=date.fromisoformat)
    keyed = sub.add_parser("keyed", help="build the three lookup tables from day CSV files")
    keyed.add_argument("--csv", required=True)
    keyed.add_argument("--out", required=True)
    raw = sub.add_parser("immigration-files", help="build the arrivals star from its source files")
    raw.add_argument("--arrivals", required=True, help="folder of raw arrivals as Parquet")
    raw.add_argument("--labels", required=True, help="code-label description text")
    raw.add_argument("--cities", required=True, help="';'-separated city demographics")
    raw.add_argument("--out", required=True)
    imm = sub.add_parser("immigration", help="build the arrivals star from the tables")
    imm.add_argument("--tables", required=True)
    imm.add_argument("--out", required=True)
    for name, src, what in (("stream-plays", "--logs-glob", "append fact rows of arriving log files"),
                            ("stream-users", "--logs-glob", "keep the user table current from arriving log files"),
                            ("stream-sessions", "--csv-glob", "keep the session-keyed plays current from arriving CSV files")):
        st = sub.add_parser(name, help=what)
        st.add_argument(src, required=True)
        st.add_argument("--out", required=True)
        st.add_argument("--checkpoint", required=True)
        st.add_argument("--max-files", type=int, default=1000)
        st.add_argument("--available-now", action="store_true", help="process what is there, then stop")
        if name == "stream-plays":
            st.add_argument("--tables", required=True, help="folder holding song_catalog.parquet")
    return p


def main(argv: list[str] | None = None) -> int:
    """Parse the command line and run the chosen job or pipeline; returns the exit status."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, fn in sorted(ready_jobs().items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    from pyspark.sql import SparkSession
    from starloom.plans import pipelines
    from starloom.schemas import read_table
    spark = SparkSession.builder.appName(f"starloom {args.command}").getOrCreate()
    if args.command == "run":
        if args.size_shuffles:
            from starloom.session import size_shuffle_partitions
            size_shuffle_partitions(spark, [args.data_dir])
        df = ready_jobs()[args.job](spark, args.data_dir)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.command == "relational":
        print(pipelines.run_music_relational(spark, args.songs, args.logs, args.out))
    elif args.command == "warehouse":
        print(pipelines.run_music_warehouse(spark, args.songs, args.logs, args.out))
    elif args.command == "lake":
        print(pipelines.run_music_lake(spark, args.base, args.out))
    elif args.command == "daily":
        print(pipelines.run_music_daily(spark, args.songs, args.logs_base, args.out, args.date,
                                        args.retries, args.delay_seconds))
    elif args.command == "backfill":
        catalog = read_table(spark, args.tables, "song_catalog")
        print(pipelines.backfill_play_months(spark, catalog, args.logs_base, args.out, args.start, args.end))
    elif args.command.startswith("stream-"):
        from starloom.streaming import ingest
        if args.command == "stream-plays":
            q = ingest.ingest_plays(spark, args.logs_glob, read_table(spark, args.tables, "song_catalog"), args.out,
                                    args.checkpoint, args.max_files, args.available_now)
        elif args.command == "stream-users":
            q = ingest.upsert_users(spark, args.logs_glob, args.out, args.checkpoint, args.max_files,
                                    args.available_now)
        else:
            q = ingest.upsert_session_plays(spark, args.csv_glob, args.out, args.checkpoint, args.max_files,
                                            args.available_now)
        if not args.available_now:
            q.awaitTermination()
    elif args.command == "keyed":
        print(pipelines.run_keyed_tables(spark, args.csv, args.out))
    elif args.command == "immigration-files":
        pipelines.run_immigration_files(spark, args.arrivals, args.labels, args.cities, args.out).show(truncate=False)
    elif args.command == "immigration":
        raw, lines, cities = (read_table(spark, args.tables, n)
                              for n in ("arrivals_raw", "label_lines", "city_demographics"))
        pipelines.run_immigration_star(raw, lines, cities, args.out).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
