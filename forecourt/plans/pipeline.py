"""The listing pipeline of a table folder: bronze, silver, quality counts, the four marts.

The landed rows are loaded into a :class:`~forecourt.streaming.warehouse.Warehouse`
at a fixed place in the cluster's shared folder.  Jobs read bronze, silver and the
marts from it, in this session and in later ones.  Landed files that are new since
the last load are added; anything else that has changed loads everything anew.
"""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.operators import quality
from forecourt.operators.marts import MART_KEYS
from forecourt.session import checkpoint_root
from forecourt.sources import store
from forecourt.sources.tables import Tables, stream_table, table_path
from forecourt.streaming.warehouse import Warehouse

# Raised whenever the stored tables change in columns or meaning.
STORE_FORMAT = 1


def current_store(spark: SparkSession, root: str) -> Warehouse:
    """The warehouse of a table folder, brought up to date with its files."""
    name = hashlib.sha256(f"{STORE_FORMAT}:{root.rstrip('/')}".encode()).hexdigest()[:24]
    house = Warehouse(spark, f"{checkpoint_root(spark)}/forecourt/warehouse-{name}")
    dimensions = [list(store.stamp(spark, table_path(root, t))) for t in ("dealers", "calendar_days")]
    state = house.state()
    known = json.loads(state["note"]) if state else {"dimensions": None, "newest": 0, "landed": None}
    # Files that had landed before, by number and size, and all there are now.
    before, now = store.files_until(spark, table_path(root, "landed_listings"), known["newest"])
    same = known["dimensions"] == dimensions and known["landed"] == before[:2]
    if not same or now != before:
        t = Tables(spark, root)
        note = json.dumps({"dimensions": dimensions, "newest": now[2], "landed": now[:2]})
        house.run(stream_table(spark, root, "landed_listings"), t.dealers, t.calendar_days, full=not same, note=note)
    return house


def landed(spark: SparkSession, root: str) -> DataFrame:
    """The landed rows of a table folder."""
    return Tables(spark, root).landed_listings


def silver(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows of a table folder."""
    return current_store(spark, root).read("silver_listings")


def marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The four marts of a table folder."""
    house = current_store(spark, root)
    return {mart: house.read(mart) for mart in MART_KEYS}


def bronze_listings(spark: SparkSession, root: str) -> DataFrame:
    """Bronze rows: every landed row with a positive integer price, typed."""
    return current_store(spark, root).read("bronze_listings")


def silver_listings(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows: bronze rows passing the four drop rules, with age and ingestion time."""
    return silver(spark, root)


def quality_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Violations of the twelve named rules over a full load."""
    return quality.rule_violation_report(landed(spark, root))


def concession_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Dealer-day KPI mart."""
    return marts(spark, root)["concession_daily_kpis"]


def model_performance(spark: SparkSession, root: str) -> DataFrame:
    """Model-version monthly performance mart."""
    return marts(spark, root)["model_performance"]


def group_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Dealer-group monthly scorecard mart."""
    return marts(spark, root)["group_scorecard"]


def listings_detail(spark: SparkSession, root: str) -> DataFrame:
    """Listing detail mart."""
    return marts(spark, root)["listings_detail"]


def latest_per_listing(silver_rows: DataFrame) -> DataFrame:
    """One row per listing id: the most recently landed copy.

    Ties on ``landed_at`` go to the greatest ``source_file``, then to the
    smallest listing values in column order, nulls first.  A window ranks
    copies within each listing id; copies per id are few, so no partition
    grows with the data even when one dealer holds a large share of rows.
    """
    order = [F.col("landed_at").desc(), F.col("source_file").desc()] + [
        F.col(c).asc_nulls_first() for c in quality.LISTING_COLUMNS if c != "listing_id"
    ]
    w = Window.partitionBy("listing_id").orderBy(*order)
    ranked = silver_rows.withColumn("_copy", F.row_number().over(w))
    return ranked.filter(F.col("_copy") == 1).drop("_copy")


DEDUPED_COLUMNS = quality.LISTING_COLUMNS + ("age", "source_file", "landed_at")


def dedupe_listings(spark: SparkSession, root: str) -> DataFrame:
    """Silver listings counted once each: the most recently landed version of every id."""
    return latest_per_listing(silver(spark, root)).select(*DEDUPED_COLUMNS)


# DuckDB reference SQL.  TYPED_CTE types landed text exactly as the bronze
# stage does; the others build on it.
TYPED_CTE = r"""
typed AS (
  SELECT listing_id,
         TRY_CAST(NULLIF(regexp_extract(source_file, 'sale_date=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '') AS DATE) AS sale_date,
         concession_id, group_id, model_id, brand, model, version, segment,
         CASE WHEN regexp_full_match(trim(year_immat), '-?[0-9]+') THEN TRY_CAST(trim(year_immat) AS INTEGER) END AS year_immat,
         CASE WHEN regexp_full_match(trim(km), '-?[0-9]+') THEN TRY_CAST(trim(km) AS INTEGER) END AS km,
         energy, etat,
         CASE WHEN regexp_full_match(trim(price), '-?[0-9]+') THEN TRY_CAST(trim(price) AS INTEGER) END AS price,
         CASE WHEN regexp_full_match(trim(nb_photos), '-?[0-9]+') THEN TRY_CAST(trim(nb_photos) AS INTEGER) END AS nb_photos,
         source_file, landed_at
  FROM landed_listings)"""

BRONZE_CTE = TYPED_CTE + r""",
bronze AS (SELECT * FROM typed WHERE price > 0)"""

SILVER_CTE = BRONZE_CTE + r""",
silver AS (
  SELECT listing_id, sale_date, concession_id, group_id, model_id, brand, model, version, segment,
         year_immat, km, energy, etat, price, nb_photos,
         CAST(year(sale_date) - year_immat AS INTEGER) AS age,
         source_file, landed_at
  FROM bronze
  WHERE listing_id IS NOT NULL AND sale_date IS NOT NULL AND price > 0 AND km >= 0)"""

BRONZE_LISTINGS_SQL = "WITH " + BRONZE_CTE + "\nSELECT * FROM bronze"

SILVER_LISTINGS_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT listing_id, sale_date, concession_id, group_id, model_id, brand, model, version, segment,
       year_immat, km, energy, etat, price, nb_photos, age, source_file, landed_at
FROM silver"""
)

QUALITY_RULE_COUNTS_SQL = (
    "WITH "
    + BRONZE_CTE
    + """
SELECT stage, rule, action, CAST(violations AS BIGINT) AS violations FROM (
  SELECT 'bronze' AS stage, 'valid_concession_id' AS rule, 'warn' AS action, count(*) FILTER (WHERE concession_id IS NULL) AS violations FROM typed
  UNION ALL SELECT 'bronze', 'valid_model_id', 'warn', count(*) FILTER (WHERE model_id IS NULL) FROM typed
  UNION ALL SELECT 'bronze', 'valid_price', 'drop', count(*) FILTER (WHERE NOT coalesce(price > 0, false)) FROM typed
  UNION ALL SELECT 'silver', 'valid_listing_id', 'drop', count(*) FILTER (WHERE listing_id IS NULL) FROM bronze
  UNION ALL SELECT 'silver', 'valid_sale_date', 'drop', count(*) FILTER (WHERE sale_date IS NULL) FROM bronze
  UNION ALL SELECT 'silver', 'positive_price', 'drop', count(*) FILTER (WHERE NOT coalesce(price > 0, false)) FROM bronze
  UNION ALL SELECT 'silver', 'non_negative_km', 'drop', count(*) FILTER (WHERE NOT coalesce(km >= 0, false)) FROM bronze
  UNION ALL SELECT 'silver', 'valid_etat', 'warn', count(*) FILTER (WHERE NOT coalesce(etat IN ('Neuf', 'Occasion - Excellent', 'Occasion - Bon', 'Occasion - Correct'), false)) FROM bronze
  UNION ALL SELECT 'silver', 'valid_energy', 'warn', count(*) FILTER (WHERE NOT coalesce(energy IN ('Essence', 'Diesel', 'Hybride', 'Électrique', 'GPL', 'Essence + GPL'), false)) FROM bronze
  UNION ALL SELECT 'silver', 'reasonable_price', 'warn', count(*) FILTER (WHERE NOT coalesce(price < 200000, false)) FROM bronze
  UNION ALL SELECT 'silver', 'valid_year', 'warn', count(*) FILTER (WHERE NOT coalesce(year_immat BETWEEN 2000 AND 2026, false)) FROM bronze
  UNION ALL SELECT 'silver', 'valid_photos', 'warn', count(*) FILTER (WHERE NOT coalesce(nb_photos BETWEEN 1 AND 30, false)) FROM bronze
)"""
)

KPIS_BODY = (
    """
kpis AS (
  SELECT s.concession_id, d.concession_name, d.city, d.region, d.group_id, d.group_name, s.sale_date,
         CAST(count(*) AS BIGINT) AS nb_listings,
         CAST(count(*) FILTER (WHERE s.etat = 'Neuf') AS BIGINT) AS nb_neuf,
         CAST(count(*) FILTER (WHERE s.etat <> 'Neuf') AS BIGINT) AS nb_occasion,
         CAST(sum(s.price) AS BIGINT) AS total_revenue,
         CAST(avg(s.price) AS DOUBLE) AS avg_price,
         CAST(coalesce(sum(CASE WHEN s.etat = 'Neuf' THEN s.price ELSE 0 END), 0) AS BIGINT) AS revenue_neuf,
         CAST(coalesce(sum(CASE WHEN s.etat <> 'Neuf' THEN s.price ELSE 0 END), 0) AS BIGINT) AS revenue_occasion,
         CAST(avg(s.age) AS DOUBLE) AS avg_age,
         CAST(avg(s.km) AS DOUBLE) AS avg_km,
         CAST(avg(s.nb_photos) AS DOUBLE) AS avg_photos,
         CAST(count(*) FILTER (WHERE s.energy = 'Électrique') AS BIGINT) AS nb_electrique,
         CAST(count(*) FILTER (WHERE s.energy = 'Hybride') AS BIGINT) AS nb_hybride,
         CAST(count(*) FILTER (WHERE s.energy IN ('Essence', 'Diesel', 'GPL', 'Essence + GPL')) AS BIGINT) AS nb_thermique,
         c.day_name, c.is_weekend, c.week_iso, c.month, c.quarter, c.year
  FROM silver s
  JOIN dealers d ON d.concession_id = s.concession_id
  LEFT JOIN calendar_days c ON TRY_CAST(c.date_key AS DATE) = s.sale_date
  GROUP BY s.concession_id, d.concession_name, d.city, d.region, d.group_id, d.group_name, s.sale_date,
           c.day_name, c.is_weekend, c.week_iso, c.month, c.quarter, c.year)"""
)

KPIS_CTE = SILVER_CTE + "," + KPIS_BODY

MODELS_BODY = (
    """
models AS (
  SELECT brand, model, version, segment,
         CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS nb_listings,
         CAST(sum(price) AS BIGINT) AS total_revenue,
         CAST(avg(price) AS DOUBLE) AS avg_price,
         CAST(quantile_cont(price, 0.5) AS DOUBLE) AS median_price,
         CAST(avg(age) AS DOUBLE) AS avg_age,
         CAST(avg(km) AS DOUBLE) AS avg_km,
         CAST(avg(nb_photos) AS DOUBLE) AS avg_photos,
         CAST(count(*) FILTER (WHERE etat = 'Neuf') AS BIGINT) AS nb_neuf,
         CAST(count(*) FILTER (WHERE energy = 'Électrique') AS BIGINT) AS nb_electrique,
         CAST(count(*) FILTER (WHERE energy = 'Hybride') AS BIGINT) AS nb_hybride
  FROM silver
  GROUP BY ALL)"""
)

MODELS_CTE = SILVER_CTE + "," + MODELS_BODY

SCORECARD_BODY = (
    """
scorecard_base AS (
  SELECT s.group_id, d.group_name,
         CAST(year(s.sale_date) AS INTEGER) AS year, CAST(month(s.sale_date) AS INTEGER) AS month,
         CAST(count(*) AS BIGINT) AS nb_listings,
         CAST(sum(s.price) AS BIGINT) AS total_revenue,
         CAST(avg(s.price) AS DOUBLE) AS avg_price,
         CAST(count(*) FILTER (WHERE s.energy = 'Électrique') AS BIGINT) AS nb_ev,
         CAST(count(*) FILTER (WHERE s.energy = 'Électrique') * 100 AS DOUBLE) / count(*) AS ev_share_pct,
         CAST(count(*) FILTER (WHERE s.etat = 'Neuf') * 100 AS DOUBLE) / count(*) AS neuf_share_pct,
         CAST(count(DISTINCT s.concession_id) AS BIGINT) AS nb_concessions
  FROM silver s JOIN dealers d ON d.concession_id = s.concession_id
  GROUP BY ALL),
scorecard AS (
  SELECT *,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY total_revenue DESC) AS INTEGER) AS rank_revenue,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY nb_listings DESC) AS INTEGER) AS rank_volume,
         CAST(rank() OVER (PARTITION BY year, month ORDER BY ev_share_pct DESC) AS INTEGER) AS rank_ev_share
  FROM scorecard_base)"""
)

SCORECARD_CTE = SILVER_CTE + "," + SCORECARD_BODY

DETAIL_BODY = (
    """
detail AS (
  SELECT s.listing_id, s.sale_date, s.concession_id, d.concession_name, d.city, d.region, s.group_id, d.group_name,
         s.model_id, s.brand, s.model, s.version, s.segment, s.year_immat, s.age, s.km, s.energy, s.etat,
         s.price, s.nb_photos, c.day_name, c.is_weekend, c.week_iso, c.month, c.quarter, c.year
  FROM silver s
  JOIN dealers d ON d.concession_id = s.concession_id
  LEFT JOIN calendar_days c ON TRY_CAST(c.date_key AS DATE) = s.sale_date)"""
)

DETAIL_CTE = SILVER_CTE + "," + DETAIL_BODY

MARTS_CTE = SILVER_CTE + "," + KPIS_BODY + "," + MODELS_BODY + "," + SCORECARD_BODY + "," + DETAIL_BODY

CONCESSION_DAILY_KPIS_SQL = "WITH " + KPIS_CTE + "\nSELECT * FROM kpis"
MODEL_PERFORMANCE_SQL = "WITH " + MODELS_CTE + "\nSELECT * FROM models"
GROUP_SCORECARD_SQL = "WITH " + SCORECARD_CTE + "\nSELECT * FROM scorecard"
LISTINGS_DETAIL_SQL = "WITH " + DETAIL_CTE + "\nSELECT * FROM detail"

DEDUPE_LISTINGS_SQL = (
    "WITH "
    + SILVER_CTE
    + """
SELECT listing_id, sale_date, concession_id, group_id, model_id, brand, model, version, segment,
       year_immat, km, energy, etat, price, nb_photos, age, source_file, landed_at
FROM silver
QUALIFY row_number() OVER (
  PARTITION BY listing_id
  ORDER BY landed_at DESC, source_file DESC,
           sale_date ASC NULLS FIRST, concession_id ASC NULLS FIRST, group_id ASC NULLS FIRST,
           model_id ASC NULLS FIRST, brand ASC NULLS FIRST, model ASC NULLS FIRST, version ASC NULLS FIRST,
           segment ASC NULLS FIRST, year_immat ASC NULLS FIRST, km ASC NULLS FIRST, energy ASC NULLS FIRST,
           etat ASC NULLS FIRST, price ASC NULLS FIRST, nb_photos ASC NULLS FIRST) = 1"""
)
