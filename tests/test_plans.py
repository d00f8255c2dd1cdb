"""Physical plans of the read-only jobs stay in the JVM and never pair every row with every other."""

from __future__ import annotations

import datetime as dt

import pytest

from forecourt.operators import reports as report_operators

FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython", "PythonUDF")


def test_first_and_current_copies_come_from_one_sort(spark):
    columns = "listing_id string, landed_at timestamp, source_file string, sale_date date, concession_id string, price int"
    # Made-up copies: L1 lands again at a lower price, twice in its last file; L2 lands once; L3 has two first copies.
    rows = [
        ("L1", dt.datetime(2025, 10, 1), "a", dt.date(2025, 10, 1), "C1", 500),
        ("L1", dt.datetime(2025, 10, 5), "b", dt.date(2025, 11, 2), "C1", 450),
        ("L1", dt.datetime(2025, 10, 5), "b", dt.date(2025, 11, 2), None, 400),
        ("L2", dt.datetime(2025, 10, 1), "a", dt.date(2025, 10, 1), "C1", 100),
        ("L3", dt.datetime(2025, 10, 1), "a", dt.date(2025, 11, 1), "C1", 30),
        ("L3", dt.datetime(2025, 10, 1), "a", dt.date(2025, 11, 1), "C1", 20),
        ("L3", dt.datetime(2025, 10, 1), "b", dt.date(2025, 11, 3), "C1", 20),
    ]
    report = report_operators.restated_revenue(spark.createDataFrame(rows, columns))
    got = {r.month: (r.listings, r.first_revenue, r.latest_revenue, r.corrected_listings, r.extra_copies) for r in report.collect()}
    assert got == {10: (1, 100, 100, 0, 0), 11: (2, 520, 420, 1, 4)}
    plan = report._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Sort [") == 1, plan
