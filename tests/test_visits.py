"""Visitors per day and the dashboard on small made-up rows."""

from __future__ import annotations

from datetime import date

from starloom.plans import visits


def _arrivals(spark, rows):
    return spark.createDataFrame([(float(i), *r) for i, *r in rows],
                                 "cicid double, i94yr double, i94mon double, i94mode double, i94visa double, arrdate double, depdate double")


def test_visitors_count_from_arrival_to_departure(spark):
    rows = [(1, 2025.0, 1.0, 1.0, 1.0, 10.0, 12.0), (1, 2025.0, 1.0, 1.0, 1.0, 10.0, 12.0), (2, 2025.0, 1.0, 1.0, 1.0, 11.0, None),
            (3, 2025.0, 1.0, 1.0, 2.0, 14.0, 13.0), (4, 2025.0, 1.0, 1.0, 1.0, 12.0, 12.0), (5, 2025.0, 1.0, 1.0, 1.0, 13.0, 99.0)]
    found = {(r["day"], r["cod_visa"]): r["present"] for r in visits.visitors_present(_arrivals(spark, rows)).collect()}
    days = [date(1960, 1, d) for d in range(11, 16)]
    assert found == {**dict(zip([(d, 1) for d in days], [1, 2, 3, 2, 2])), **{(d, 2): 0 for d in days}}
    assert visits.visitors_present(_arrivals(spark, rows[:0])).count() == 0


def test_a_label_called_all_is_no_subtotal(spark):
    lines = spark.createDataFrame(list(enumerate(["value i94model", "1 = 'all'", "2 = 'Sea'", ";", "/* I94VISA", "1 = Work", "*/"], 1)),
                                  "line_no long, line string")
    rows = [(1, 2025.0, 1.0, 1.0, 1.0, 10.0, 12.0), (2, 2025.0, 1.0, 2.0, 1.0, 10.0, 9.0), (3, 2025.0, 1.0, None, 7.0, 10.0, 11.0)]
    found = sorted(map(tuple, visits.arrivals_dashboard(_arrivals(spark, rows), lines).where("month = '2025-01' and visa = 'all'").collect()), key=str)
    assert found == sorted([("2025-01", "all", "all", 1, 1, 2.0), ("2025-01", "all", "all", 3, 2, 1.5), ("2025-01", "Sea", "all", 1, 0, None),
                            ("2025-01", "unknown", "all", 1, 1, 1.0)], key=str)
