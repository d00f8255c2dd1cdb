"""Operational and data-quality report jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from forecourt.operators import reports as r
from forecourt.plans import pipeline
from forecourt.plans.pipeline import KPIS_CTE, MARTS_CTE, SCORECARD_CTE, SILVER_CTE
from forecourt.plans.span import END, START
from forecourt.sources.tables import Tables


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """How many days after the sale each dealer's files land, per sale month."""
    return r.late_arrival_report(Tables(spark, root).landed_listings)


def relanded_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Listings landed more than once, and whether a copy corrects another."""
    return r.relanded_listing_report(Tables(spark, root).landed_listings)


def orphan_listing_report(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings lost by dealer-joined marts because their dealer is unknown or NULL."""
    return r.orphan_listing_report(pipeline.silver(spark, root), Tables(spark, root).dealers)


def dealer_group_drift(spark: SparkSession, root: str) -> DataFrame:
    """Dealer months whose listings carry another group than the dealer's current one."""
    return r.dealer_group_drift(pipeline.silver(spark, root), Tables(spark, root).dealers)


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly revenue and volume of the four marts side by side."""
    return r.revenue_reconciliation(pipeline.marts(spark, root))


def closed_day_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per dealer, listings dated on open days versus closed weekdays."""
    return r.closed_day_listings(pipeline.silver(spark, root))


def dealer_day_grid(spark: SparkSession, root: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Every dealer on every open day from ``start`` to ``end``, zero-sale days included."""
    return r.dealer_day_grid(pipeline.silver(spark, root), Tables(spark, root).dealers, start, end)


def listing_id_format_check(spark: SparkSession, root: str) -> DataFrame:
    """Listing ids by format status: well formed, wrong dealer, wrong date or bad format."""
    return r.listing_id_format_check(Tables(spark, root).landed_listings)


def price_band_outliers(spark: SparkSession, root: str) -> DataFrame:
    """New-vehicle listings priced outside the catalogue band of their model."""
    return r.price_band_outliers(pipeline.silver(spark, root), Tables(spark, root).vehicle_models)


def depreciation_check(spark: SparkSession, root: str) -> DataFrame:
    """Used prices per model and age against the depreciated catalogue midpoint."""
    return r.depreciation_check(pipeline.silver(spark, root), Tables(spark, root).vehicle_models)


def rolling_7day_dealer_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-day revenue and volume per dealer and sale day."""
    return r.rolling_dealer_revenue(pipeline.concession_daily_kpis(spark, root), 7)


def group_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Month-over-month revenue growth per dealer group."""
    return r.group_month_over_month(pipeline.group_scorecard(spark, root))


# DuckDB reference SQL.
_DIR_DATE = "TRY_CAST(NULLIF(regexp_extract(source_file, 'sale_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE)"

LATE_ARRIVAL_REPORT_SQL = f"""
WITH l AS (SELECT concession_id, {_DIR_DATE} AS sd, CAST(landed_at AS DATE) AS ld FROM landed_listings),
x AS (SELECT concession_id, sd, CAST(ld - sd AS INTEGER) AS late FROM l)
SELECT concession_id, CAST(year(sd) AS INTEGER) AS year, CAST(month(sd) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE late > 1) AS BIGINT) AS late_rows,
       CAST(max(late) AS INTEGER) AS max_lateness_days,
       CAST(count(*) FILTER (WHERE late > 1) * 100 AS DOUBLE) / count(*) AS late_share_pct
FROM x GROUP BY ALL"""

RELANDED_LISTING_REPORT_SQL = """
SELECT listing_id, CAST(count(*) AS BIGINT) AS copies, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_prices,
       CAST(count(DISTINCT row(listing_id, sale_date, concession_id, group_id, model_id, brand, model, version,
                                segment, year_immat, km, energy, etat, price, nb_photos)) AS BIGINT) AS distinct_contents,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed,
       count(DISTINCT row(listing_id, sale_date, concession_id, group_id, model_id, brand, model, version,
                          segment, year_immat, km, energy, etat, price, nb_photos)) > 1 AS corrected
FROM landed_listings WHERE listing_id IS NOT NULL GROUP BY listing_id HAVING count(*) > 1"""

ORPHAN_LISTING_REPORT_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT concession_id, CAST(count(*) AS BIGINT) AS rows, CAST(sum(price) AS BIGINT) AS revenue,
       min(sale_date) AS first_sale, max(sale_date) AS last_sale
FROM silver s WHERE NOT EXISTS (SELECT 1 FROM dealers d WHERE d.concession_id = s.concession_id)
GROUP BY concession_id"""
)

DEALER_GROUP_DRIFT_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT s.concession_id, s.group_id, CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
       d.group_id AS dealer_group_id, CAST(count(*) AS BIGINT) AS rows
FROM silver s JOIN dealers d ON d.concession_id = s.concession_id
WHERE s.group_id IS NOT NULL AND s.group_id <> d.group_id
GROUP BY ALL"""
)

REVENUE_RECONCILIATION_SQL = (
    "WITH "
    + MARTS_CTE
    + """,
k AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             sum(total_revenue) AS kpis_revenue, sum(nb_listings) AS kpis_listings FROM kpis GROUP BY ALL),
s AS (SELECT year, month, sum(total_revenue) AS scorecard_revenue FROM scorecard GROUP BY ALL),
d AS (SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             sum(price) AS detail_revenue FROM detail GROUP BY ALL),
m AS (SELECT year, month, sum(total_revenue) AS model_revenue, sum(nb_listings) AS model_listings FROM models GROUP BY ALL)
SELECT m.year, m.month, CAST(kpis_revenue AS BIGINT) AS kpis_revenue, CAST(scorecard_revenue AS BIGINT) AS scorecard_revenue,
       CAST(detail_revenue AS BIGINT) AS detail_revenue, CAST(model_revenue AS BIGINT) AS model_revenue,
       CAST(kpis_listings AS BIGINT) AS kpis_listings, CAST(model_listings AS BIGINT) AS model_listings,
       CAST(model_revenue - coalesce(detail_revenue, 0) AS BIGINT) AS orphan_revenue
FROM m LEFT JOIN k USING (year, month) LEFT JOIN s USING (year, month) LEFT JOIN d USING (year, month)"""
)

CLOSED_DAY_LISTINGS_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT concession_id,
       CAST(count(*) FILTER (WHERE isodow(sale_date) <> 7) AS BIGINT) AS open_rows,
       CAST(count(*) FILTER (WHERE isodow(sale_date) = 7) AS BIGINT) AS closed_rows,
       CAST(count(DISTINCT sale_date) FILTER (WHERE isodow(sale_date) = 7) AS BIGINT) AS closed_dates
FROM silver GROUP BY concession_id"""
)

DEALER_DAY_GRID_SQL = (
    "WITH "
    + SILVER_CTE
    + """,
days AS (SELECT CAST(d AS DATE) AS sale_date FROM range(DATE '2025-10-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)
         WHERE isodow(d) <> 7),
daily AS (SELECT concession_id, sale_date, count(*) AS n, sum(price) AS rev FROM silver GROUP BY ALL)
SELECT d.concession_id, days.sale_date, CAST(coalesce(n, 0) AS BIGINT) AS nb_listings, CAST(coalesce(rev, 0) AS BIGINT) AS revenue
FROM dealers d CROSS JOIN days LEFT JOIN daily ON daily.concession_id = d.concession_id AND daily.sale_date = days.sale_date"""
)

LISTING_ID_FORMAT_CHECK_SQL = f"""
WITH l AS (
  SELECT listing_id, concession_id, {_DIR_DATE} AS sd,
         regexp_extract(listing_id, '^(.+)-([0-9]{{8}})-([0-9]{{4,}})$', 1) AS dealer_part,
         CAST(try_strptime(regexp_extract(listing_id, '^(.+)-([0-9]{{8}})-([0-9]{{4,}})$', 2), '%Y%m%d') AS DATE) AS id_date,
         regexp_full_match(listing_id, '(.+)-([0-9]{{8}})-([0-9]{{4,}})') AS shaped
  FROM landed_listings WHERE listing_id IS NOT NULL)
SELECT CASE WHEN NOT shaped OR id_date IS NULL THEN 'bad_format'
            WHEN NOT coalesce(dealer_part = concession_id, false) THEN 'dealer_mismatch'
            WHEN NOT coalesce(id_date = sd, false) THEN 'date_mismatch'
            ELSE 'ok' END AS status,
       CAST(count(*) AS BIGINT) AS rows
FROM l GROUP BY 1"""

PRICE_BAND_OUTLIERS_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT s.listing_id, s.model_id, s.price, m.price_min, m.price_max,
       CAST((s.price - CASE WHEN s.price < m.price_min THEN m.price_min ELSE m.price_max END) * 100 AS DOUBLE)
         / (CASE WHEN s.price < m.price_min THEN m.price_min ELSE m.price_max END) AS deviation_pct
FROM silver s JOIN vehicle_models m ON m.model_id = s.model_id
WHERE s.etat = 'Neuf' AND (s.price < m.price_min OR s.price > m.price_max)"""
)

DEPRECIATION_CHECK_SQL = (
    "WITH "
    + SILVER_CTE
    + """,
f AS (SELECT * FROM (VALUES (0, 1.00), (1, 0.80), (2, 0.70), (3, 0.60), (4, 0.52), (5, 0.45), (6, 0.38),
                            (7, 0.32), (8, 0.27), (9, 0.23), (10, 0.20)) t(age, factor)),
g AS (SELECT model_id, age, count(*) AS rows, avg(price) AS avg_price FROM silver
      WHERE etat IS NOT NULL AND etat <> 'Neuf' AND age IS NOT NULL GROUP BY ALL),
e AS (SELECT g.*, CAST(round(CAST(m.price_min + m.price_max AS DECIMAL(20,0)) / 2 * CAST(f.factor AS DECIMAL(4,2)), 0) AS BIGINT) AS expected
      FROM g JOIN vehicle_models m USING (model_id)
      JOIN f ON f.age = least(greatest(g.age, 0), 10))
SELECT model_id, age, CAST(rows AS BIGINT) AS rows, CAST(avg_price AS DOUBLE) AS avg_price, expected,
       CASE WHEN expected <> 0 THEN avg_price / expected END AS ratio
FROM e"""
)

ROLLING_7DAY_DEALER_REVENUE_SQL = (
    "WITH "
    + KPIS_CTE
    + """
SELECT concession_id, sale_date, total_revenue AS revenue,
       CAST(sum(total_revenue) OVER w AS BIGINT) AS revenue_7d,
       CAST(sum(nb_listings) OVER w AS BIGINT) AS listings_7d
FROM kpis
WINDOW w AS (PARTITION BY concession_id ORDER BY sale_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)"""
)

GROUP_MONTH_OVER_MONTH_SQL = (
    "WITH "
    + SCORECARD_CTE
    + """,
m AS (SELECT group_id, year, month, CAST(sum(total_revenue) AS BIGINT) AS revenue, year * 12 + month - 1 AS idx
      FROM scorecard GROUP BY group_id, year, month)
SELECT a.group_id, a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue IS NOT NULL AND b.revenue <> 0 THEN CAST((a.revenue - b.revenue) * 100 AS DOUBLE) / b.revenue END AS growth_pct
FROM m a LEFT JOIN m b ON a.group_id IS NOT DISTINCT FROM b.group_id AND b.idx = a.idx - 1"""
)


def dealer_month_ranking(spark: SparkSession, root: str) -> DataFrame:
    """League table of dealers within their group, per sale month."""
    return r.dealer_month_ranking(pipeline.concession_daily_kpis(spark, root))


def region_energy_mix(spark: SparkSession, root: str) -> DataFrame:
    """Monthly energy mix of listings per dealer region."""
    return r.region_energy_mix(pipeline.listings_detail(spark, root))


DEALER_MONTH_RANKING_SQL = (
    "WITH "
    + KPIS_CTE
    + """,
m AS (SELECT group_id, concession_id, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             CAST(sum(total_revenue) AS BIGINT) AS revenue, CAST(sum(nb_listings) AS BIGINT) AS listings
      FROM kpis GROUP BY ALL)
SELECT *, CAST(rank() OVER (PARTITION BY group_id, year, month ORDER BY revenue DESC) AS INTEGER) AS rank_in_group,
       CAST(revenue * 100 AS DOUBLE) / sum(revenue) OVER (PARTITION BY group_id, year, month) AS share_of_group_pct
FROM m"""
)

REGION_ENERGY_MIX_SQL = (
    "WITH "
    + MARTS_CTE
    + """,
g AS (SELECT region, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
             count(*) AS listings,
             count(*) FILTER (WHERE energy = 'Électrique') AS ev,
             count(*) FILTER (WHERE energy = 'Hybride') AS hy,
             count(*) FILTER (WHERE energy IN ('Essence', 'Diesel', 'GPL', 'Essence + GPL')) AS co
      FROM detail GROUP BY ALL)
SELECT region, year, month, CAST(listings AS BIGINT) AS listings,
       CAST(ev * 100 AS DOUBLE) / listings AS electric_pct, CAST(hy * 100 AS DOUBLE) / listings AS hybrid_pct,
       CAST(co * 100 AS DOUBLE) / listings AS combustion_pct,
       CAST((listings - ev - hy - co) * 100 AS DOUBLE) / listings AS other_pct
FROM g"""
)


def restated_revenue_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Revenue per sale month as first reported and after re-landed corrections."""
    return r.restated_revenue(pipeline.silver(spark, root))


RESTATED_REVENUE_BY_MONTH_SQL = (
    "WITH "
    + SILVER_CTE
    + """,
f AS (SELECT listing_id, price FROM silver
      QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY landed_at ASC, source_file ASC,
              sale_date ASC NULLS FIRST, concession_id ASC NULLS FIRST, price ASC NULLS FIRST) = 1),
l AS (SELECT listing_id, price, sale_date FROM silver
      QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY landed_at DESC, source_file DESC,
              sale_date ASC NULLS FIRST, concession_id ASC NULLS FIRST, price ASC NULLS FIRST) = 1),
c AS (SELECT listing_id, count(*) AS copies FROM silver GROUP BY listing_id),
j AS (SELECT l.listing_id, f.price AS first_price, l.price AS latest_price, l.sale_date, c.copies
      FROM l JOIN f USING (listing_id) JOIN c USING (listing_id))
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(count(*) AS BIGINT) AS listings, CAST(sum(first_price) AS BIGINT) AS first_revenue,
       CAST(sum(latest_price) AS BIGINT) AS latest_revenue,
       CAST(count(*) FILTER (WHERE first_price <> latest_price) AS BIGINT) AS corrected_listings,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies,
       CAST(sum(latest_price) - sum(first_price) AS BIGINT) AS restatement
FROM j GROUP BY ALL"""
)


def dealer_price_position(spark: SparkSession, root: str) -> DataFrame:
    """Dealer mean prices per model version and month against the all-dealer mean."""
    return r.dealer_price_position(pipeline.listings_detail(spark, root))


DEALER_PRICE_POSITION_SQL = (
    "WITH "
    + MARTS_CTE
    + """,
d AS (SELECT concession_id, brand, model, version, CAST(year(sale_date) AS INTEGER) AS year,
             CAST(month(sale_date) AS INTEGER) AS month, count(*) AS listings, sum(price) AS revenue
      FROM detail GROUP BY ALL),
m AS (SELECT *, sum(revenue) OVER w AS m_revenue, sum(listings) OVER w AS m_listings FROM d
      WINDOW w AS (PARTITION BY brand, model, version, year, month))
SELECT concession_id, brand, model, version, year, month, CAST(listings AS BIGINT) AS listings,
       CAST(revenue AS DOUBLE) / listings AS avg_price,
       CAST(m_revenue AS DOUBLE) / m_listings AS market_avg_price,
       CAST(revenue * m_listings * 100 AS DOUBLE) / (listings * m_revenue) AS price_index_pct
FROM m"""
)
