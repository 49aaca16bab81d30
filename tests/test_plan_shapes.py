"""Physical plans of the jobs: no row-at-a-time Python, no Cartesian or nested-loop joins,
no window that pulls fact rows into a single partition."""

from __future__ import annotations

import inspect
import re

import pytest

from starloom.jobs import arrivals, keyed, music

# Small reference inputs whose block structure is read with an ordered window per file.
SMALL_WINDOW_INPUTS = ("label_lines",)


def _jobs():
    for mod in (music, arrivals, keyed):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ == mod.__name__ and not name.startswith("_") \
                    and list(inspect.signature(fn).parameters)[:2] == ["spark", "data_dir"]:
                yield pytest.param(fn, id=f"{mod.__name__.rsplit('.', 1)[-1]}.{name}")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", list(_jobs()))
def test_plan_has_no_slow_operators(spark, data_root, job):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(job(spark, f"{data_root}/sf0.001"))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    for source in _single_partition_window_sources(plan):
        assert source in SMALL_WINDOW_INPUTS, f"single-partition window over rows of {source}"


def _single_partition_window_sources(plan: str) -> list[str]:
    """Tables whose rows reach a single-partition window without being aggregated first."""
    lines = plan.splitlines()
    found = []
    for i, line in enumerate(lines):
        if "Window [" not in line:
            continue
        for j in range(i + 1, min(i + 4, len(lines))):
            if "Exchange SinglePartition" in lines[j]:
                for k in range(j + 1, len(lines)):
                    if re.search(r"Aggregate\(keys=\[[^\]]", lines[k]):
                        break
                    m = re.search(r"FileScan parquet .*?([A-Za-z_]+)\.parquet", lines[k])
                    if m:
                        found.append(m.group(1))
                        break
                break
    return found


def test_plays_by_gender_level_reads_the_log_once(spark, data_root):
    plan = _plan(music.plays_by_gender_level(spark, f"{data_root}/sf0.001"))
    assert len(re.findall(r"FileScan parquet", plan.split("== Initial Plan ==")[0])) == 1 and "Join" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    plan = _plan(music.filter_plays(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)]" in plan
    plan = _plan(music.plays_by_weekday(spark, f"{data_root}/sf0.001"))
    assert re.search(r"ReadSchema: struct<page:string,ts:bigint>", plan)
