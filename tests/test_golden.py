"""A ten-row landing with one defect per rule, checked against hand-computed marts.

Dealers CON-A and CON-B belong to group GRP-A and CON-C to GRP-B; CON-X is not
a known dealer.  The calendar covers 2025-10-01 to 2025-12-31, so the January
listing keeps NULL calendar attributes.  All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.operators import marts, quality
from forecourt.operators.calendar import calendar_dimension
from forecourt.operators.security import rls_filter
from forecourt.sources.tables import LANDED_LISTINGS

ROWS = [
    # listing_id, sale_date, concession, group, model, year, km, energy, etat, price, photos
    ("L01", "2025-10-04", "CON-A", "GRP-A", "MOD-A", "2025", "0", "Électrique", "Neuf", "30000", "10"),
    ("L02", "2025-10-04", "CON-A", "GRP-A", "MOD-B", "2021", "60000", "Diesel", "Occasion - Bon", "10000", "8"),
    ("L03", "2025-10-06", "CON-B", "GRP-A", "MOD-B", "2022", "40000", "Hybride", "Occasion - Excellent", "14000", "40"),
    ("L04", "2025-10-06", "CON-C", "GRP-B", "MOD-B", "2023", "20000", "Essence", None, "54000", "12"),
    ("L05", "2025-10-06", "CON-X", "GRP-B", "MOD-B", "1999", "90000", "Vapeur", "Occasion - Correct", "250000", "5"),
    ("L06", "2026-01-02", "CON-C", "GRP-B", "MOD-A", "2026", "0", "Électrique", "Neuf", "32000", "9"),
    ("L07", "2025-10-07", "CON-A", "GRP-A", "MOD-B", "2020", "70000", "Diesel", "Occasion - Bon", "0", "6"),
    ("L08", "2025-10-07", "CON-A", "GRP-A", "MOD-B", "2020", "70000", "Diesel", "Occasion - Bon", "n/a", "6"),
    ("L09", "2025-10-07", "CON-B", "GRP-A", "MOD-B", "2020", "-5", "Diesel", "Occasion - Bon", "9000", "6"),
    (None, "2025-10-07", "CON-B", "GRP-A", "MOD-B", "2020", "70000", "Diesel", "Occasion - Bon", "9000", "6"),
]

MODELS = {"MOD-A": ("Volt", "Alpha", "I", "B-EV"), "MOD-B": ("Diesela", "Beta", "II", "C")}


@pytest.fixture(scope="module")
def landed(spark):
    out = []
    for lid, day, con, grp, mod, year, km, energy, etat, price, photos in ROWS:
        brand, model, version, segment = MODELS[mod]
        out.append(
            (lid, None, con, grp, mod, brand, model, version, segment, year, km, energy, etat, price, photos,
             f"sales/sale_date={day}/part-0.csv", dt.datetime(2026, 1, 5, 8, 0))
        )
    return spark.createDataFrame(out, LANDED_LISTINGS)


@pytest.fixture(scope="module")
def dealers(spark):
    return spark.createDataFrame(
        [
            ("CON-A", "Garage A", "Ville A", "Region 1", "FR", "GRP-A", "Groupe A", "M"),
            ("CON-B", "Garage B", None, "Region 1", "FR", "GRP-A", "Groupe A", "S"),
            ("CON-C", "Garage C", "Ville C", "Region 2", "FR", "GRP-B", "Groupe B", "L"),
        ],
        "concession_id string, concession_name string, city string, region string, country string, "
        "group_id string, group_name string, size string",
    )


@pytest.fixture(scope="module")
def calendar(spark):
    return calendar_dimension(spark.range(1), dt.date(2025, 10, 1), dt.date(2025, 12, 31))


@pytest.fixture(scope="module")
def silver(landed):
    return quality.silver_from_landed(landed).persist()


def test_bronze_drops_non_positive_prices(landed):
    bronze = quality.bronze_listings(landed)
    assert bronze.count() == 8
    assert {r.listing_id for r in bronze.collect()} >= {"L01", "L09"}
    assert not {"L07", "L08"} & {r.listing_id for r in bronze.collect()}


def test_silver_drops_and_warnings(landed, silver):
    assert silver.count() == 6
    counts = {(r.stage, r.rule): r.violations for r in quality.rule_violation_report(landed).collect()}
    assert counts[("bronze", "valid_price")] == 2
    assert counts[("silver", "valid_listing_id")] == 1
    assert counts[("silver", "non_negative_km")] == 1
    for rule in ("valid_etat", "valid_energy", "reasonable_price", "valid_year", "valid_photos"):
        assert counts[("silver", rule)] == 1, rule


def test_listings_detail(silver, dealers, calendar):
    detail = marts.listings_detail(silver, dealers, calendar).collect()
    assert len(detail) == 5
    assert sum(r.price for r in detail) == 140_000
    assert "L05" not in {r.listing_id for r in detail}
    january = [r for r in detail if r.listing_id == "L06"][0]
    assert january.day_name is None and january.year is None


def test_daily_kpis(silver, dealers, calendar):
    kpis = marts.concession_daily_kpis(silver, dealers, calendar).collect()
    assert len(kpis) == 4
    c = [r for r in kpis if r.concession_id == "CON-C" and r.sale_date == dt.date(2025, 10, 6)][0]
    assert (c.nb_listings, c.nb_neuf, c.nb_occasion) == (1, 0, 0)
    a = [r for r in kpis if r.concession_id == "CON-A"][0]
    assert (a.revenue_neuf, a.revenue_occasion, a.nb_electrique, a.nb_thermique) == (30000, 10000, 1, 1)


def test_model_performance(silver):
    rows = marts.model_performance(silver).collect()
    assert len(rows) == 3
    assert sum(r.total_revenue for r in rows) == 390_000
    b = [r for r in rows if r.model == "Beta" and r.month == 10][0]
    assert (b.nb_listings, b.avg_price, b.median_price) == (4, 82_000.0, 34_000.0)


def test_group_scorecard(silver, dealers):
    rows = marts.group_scorecard(silver, dealers).collect()
    assert len(rows) == 3
    october = {r.group_id: r for r in rows if r.month == 10}
    assert october["GRP-A"].total_revenue == october["GRP-B"].total_revenue == 54_000
    assert october["GRP-A"].rank_revenue == october["GRP-B"].rank_revenue == 1
    assert (october["GRP-A"].nb_listings, october["GRP-B"].nb_listings) == (3, 1)
    assert october["GRP-A"].rank_volume == 1 and october["GRP-B"].rank_volume == 2
    assert october["GRP-A"].ev_share_pct == pytest.approx(100 / 3)
    assert october["GRP-B"].ev_share_pct == 0.0
    assert october["GRP-A"].nb_concessions == 2


def test_secured_detail(spark, silver, dealers, calendar):
    detail = marts.listings_detail(silver, dealers, calendar)
    # Made-up principals and grants for the test.
    ent = spark.createDataFrame(
        [("admin@x", None, None, True), ("grp_a", "GRP-A", "Groupe A", False), ("b@x", "GRP-B", "Groupe B", False)],
        "user_or_group string, group_id string, group_name string, is_admin boolean",
    )
    mem = spark.createDataFrame([("a@x", "grp_a"), ("a@x", "grp_a")], "principal string, member_of string")
    seen = {p: rls_filter(detail, ent, mem, p).count() for p in ("admin@x", "a@x", "b@x", "nobody", "ADMIN@x")}
    assert seen == {"admin@x": 5, "a@x": 3, "b@x": 2, "nobody": 0, "ADMIN@x": 0}


def test_plans_stay_in_the_jvm(silver, dealers, calendar):
    for df in marts.build_marts(silver, dealers, calendar).values():
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "CartesianProduct" not in plan
    assert F is not None
