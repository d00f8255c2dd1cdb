"""Calendar, expected-volume, seasonality and assignment jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.functions.columns import directory_date
from forecourt.operators import calendar as cal
from forecourt.plans import pipeline
from forecourt.plans.pipeline import SILVER_CTE
from forecourt.plans.span import END, START
from forecourt.sources.tables import Tables

BUCKETS = 8
BUCKET_SALT = "42"
CATEGORY_SALT = "42"


def build_calendar(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Calendar dimension from ``start`` to ``end``: the stored rows, and new ones for dates that have none."""
    dates = cal.calendar_dimension(spark.range(1), start, end)
    stored = Tables(spark, root).calendar_days.select(*dates.columns).join(dates.select("date_key"), "date_key", "left_semi")
    return stored.unionByName(dates.join(stored.select("date_key"), "date_key", "left_anti"))


def seasonal_baseline(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Expected daily volume per dealer and date, against the actual silver volume."""
    expected = cal.seasonal_expectation(Tables(spark, root).dealers, start, end)
    actual = pipeline.silver(spark, root).groupBy("concession_id", "sale_date").agg(F.count(F.lit(1)).alias("actual"))
    return expected.join(actual, ["concession_id", "sale_date"], "left").select(
        "concession_id", "sale_date", "expected", F.coalesce("actual", F.lit(0)).cast("long").alias("actual")
    )


def expand_expected_slots(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """One numbered slot row per expected listing of each dealer and day."""
    expected = cal.seasonal_expectation(Tables(spark, root).dealers, start, end)
    return cal.expand_by_count(expected, "expected", "slot").select("concession_id", "sale_date", "slot")


def fit_seasonal_factors(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Month and weekday volume factors estimated from silver listings."""
    return cal.fit_seasonal_factors(pipeline.silver(spark, root), spark.range(1), start, end)


def next_open_landing_date(spark: SparkSession, root: str, start: dt.date = START) -> DataFrame:
    """The latest landed sale date and the next open day to land; ``start`` when nothing has landed."""
    dates = Tables(spark, root).landed_listings.select(directory_date("source_file").alias("sale_date"))
    return cal.next_open_date(dates, "sale_date", start)


def dealer_region_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Dealer groups whose regions cover each dealer's region."""
    t = Tables(spark, root)
    return cal.region_coverage(t.dealers, t.dealer_groups)


def stable_bucket_assign(spark: SparkSession, root: str, n: int = BUCKETS, salt: str = BUCKET_SALT) -> DataFrame:
    """A stable bucket per dealer from a keyed hash, for repeatable splits."""
    return cal.stable_bucket(Tables(spark, root).dealers.select("concession_id"), "concession_id", n, salt)


def age_band(age: str) -> F.Column:
    """Age band of a vehicle: 1-2, 3-5 or 6+ years; ``new`` below one year or of unknown age."""
    return (
        F.when(F.col(age).between(1, 2), "1-2")
        .when(F.col(age).between(3, 5), "3-5")
        .when(F.col(age) >= 6, "6+")
        .otherwise("new")
    )


def weighted_category_assign(spark: SparkSession, root: str, salt: str = CATEGORY_SALT) -> DataFrame:
    """A condition per silver listing, drawn in the shares observed in its age band.

    The draw depends only on the listing id and the salt.
    """
    silver = pipeline.silver(spark, root).select("listing_id", "age", "etat").withColumn("stratum", age_band("age"))
    # One row for each band and condition label.
    observed = silver.filter("etat IS NOT NULL").groupBy("stratum", "etat").count().orderBy("stratum", "etat").collect()
    weights: dict[str, list[tuple[str, float]]] = {}
    for row in observed:
        weights.setdefault(row["stratum"], []).append((row["etat"], row["count"]))
    return cal.weighted_assign(silver.drop("etat"), "listing_id", F.col("stratum"), weights, salt)


# DuckDB reference SQL.
_DAYS = "SELECT CAST(d AS DATE) AS d FROM range(DATE '2025-10-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)"
_EXPECTED = f"""
expected AS (
  SELECT c.concession_id, days.d AS sale_date,
         CAST(CASE WHEN isodow(days.d) = 7 THEN 0 ELSE least(greatest(floor(
           8.5::DECIMAL(6,3)
           * CASE c.size WHEN 'S' THEN 0.6 WHEN 'M' THEN 1.0 WHEN 'L' THEN 1.5 END::DECIMAL(6,3)
           * CASE month(days.d) WHEN 1 THEN 1.3 WHEN 3 THEN 1.2 WHEN 6 THEN 1.1 WHEN 8 THEN 0.5 WHEN 9 THEN 1.25
                                WHEN 12 THEN 0.9 ELSE 1 END::DECIMAL(6,3)
           * CASE isodow(days.d) WHEN 1 THEN 0.8 WHEN 5 THEN 1.2 WHEN 6 THEN 1.8 ELSE 1 END::DECIMAL(6,3)), 2), 15) END AS INTEGER) AS expected
  FROM dealers c, ({_DAYS}) days)"""

BUILD_CALENDAR_SQL = f"""
SELECT strftime(d, '%Y-%m-%d') AS date_key, CAST(isodow(d) AS BIGINT) AS day_of_week,
       ['Lundi', 'Mardi', 'Mercredi', 'Jeudi', 'Vendredi', 'Samedi', 'Dimanche'][isodow(d)] AS day_name,
       isodow(d) >= 6 AS is_weekend, CAST(weekofyear(d) AS BIGINT) AS week_iso, CAST(month(d) AS BIGINT) AS month,
       CAST(quarter(d) AS BIGINT) AS quarter, CAST(year(d) AS BIGINT) AS year
FROM ({_DAYS}) days"""

SEASONAL_BASELINE_SQL = (
    "WITH "
    + SILVER_CTE
    + ","
    + _EXPECTED
    + """,
actual AS (SELECT concession_id, sale_date, count(*) AS n FROM silver GROUP BY ALL)
SELECT e.concession_id, e.sale_date, e.expected, CAST(coalesce(a.n, 0) AS BIGINT) AS actual
FROM expected e LEFT JOIN actual a USING (concession_id, sale_date)"""
)

EXPAND_EXPECTED_SLOTS_SQL = (
    "WITH "
    + _EXPECTED
    + """
SELECT concession_id, sale_date, CAST(slot AS INTEGER) AS slot
FROM expected, LATERAL (SELECT unnest(range(1, expected + 1)) AS slot)
WHERE expected > 0"""
)

FIT_SEASONAL_FACTORS_SQL = (
    "WITH "
    + SILVER_CTE
    + f""",
days AS (SELECT d AS sale_date FROM ({_DAYS}) x WHERE isodow(d) <> 7),
per_day AS (SELECT sale_date, count(*) AS n FROM silver GROUP BY sale_date),
counted AS (SELECT days.sale_date, coalesce(per_day.n, 0) AS n FROM days LEFT JOIN per_day USING (sale_date)),
overall AS (SELECT CAST(sum(n) AS DOUBLE) / count(*) AS o FROM counted)
SELECT 'month' AS kind, CAST(month(sale_date) AS INTEGER) AS value,
       (CAST(sum(n) AS DOUBLE) / count(*)) / (SELECT o FROM overall) AS factor
FROM counted GROUP BY month(sale_date)
UNION ALL
SELECT 'weekday', CAST(isodow(sale_date) AS INTEGER), (CAST(sum(n) AS DOUBLE) / count(*)) / (SELECT o FROM overall)
FROM counted GROUP BY isodow(sale_date)"""
)

NEXT_OPEN_LANDING_DATE_SQL = """
WITH l AS (SELECT max(TRY_CAST(NULLIF(regexp_extract(source_file, 'sale_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)) AS latest_date
           FROM landed_listings)
SELECT latest_date,
       CASE WHEN latest_date IS NULL THEN DATE '2025-10-01'
            WHEN isodow(latest_date + 1) = 7 THEN CAST(latest_date + 2 AS DATE)
            ELSE CAST(latest_date + 1 AS DATE) END AS next_date
FROM l"""

DEALER_REGION_COVERAGE_SQL = """
WITH cov AS (SELECT DISTINCT g.group_id, r.region FROM dealer_groups g, unnest(g.regions) AS r(region))
SELECT d.concession_id, d.region,
       coalesce(list(cov.group_id ORDER BY cov.group_id) FILTER (WHERE cov.group_id IS NOT NULL), []) AS covering_groups,
       coalesce(list_contains(list(cov.group_id) FILTER (WHERE cov.group_id IS NOT NULL), d.group_id), false) AS own_group_covers
FROM dealers d LEFT JOIN cov ON cov.region = d.region
GROUP BY d.concession_id, d.region, d.group_id"""

STABLE_BUCKET_ASSIGN_SQL = """
SELECT concession_id, CAST(('0x' || substr(md5(concession_id || ':' || '42'), 1, 8))::UBIGINT % 8 AS INTEGER) AS bucket
FROM dealers"""
