"""Business questions, answered for one principal through the secured marts.

The caller defaults to the platform admin, who sees the whole marts.
Parameters that name a catalogue entry (a model or brand) are resolved with
a semi join against ``vehicle_models`` instead of being fetched to the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import questions as q
from forecourt.operators.marts import MART_KEYS
from forecourt.operators.security import rls_filter
from forecourt.plans import pipeline
from forecourt.plans.pipeline import DETAIL_CTE, KPIS_CTE, MODELS_CTE, SCORECARD_CTE
from forecourt.sources.tables import Tables
from forecourt.streaming.warehouse import Warehouse

DEFAULT_PRINCIPAL = "platform.admin@corp.example"
DEFAULT_AS_OF = dt.date(2026, 1, 31)
DEFAULT_MODEL_ID = "MOD-01"


def secured_marts(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> dict[str, DataFrame]:
    """The four marts as ``principal`` sees them; model performance is not filtered.

    With ``store_root`` the marts are read from a refreshed store (see
    ``forecourt.streaming.warehouse``) instead of being computed from the
    landed rows, which is how questions run against large data.
    """
    t = Tables(spark, root)
    if store_root is None:
        marts = pipeline.marts(spark, root)
    else:
        marts = {m: Warehouse(spark, store_root).read(m) for m in MART_KEYS}
    ent, mem = t.entitlements, t.memberships
    return {
        "concession_daily_kpis": rls_filter(marts["concession_daily_kpis"], ent, mem, principal),
        "group_scorecard": rls_filter(marts["group_scorecard"], ent, mem, principal),
        "listings_detail": rls_filter(marts["listings_detail"], ent, mem, principal),
        "model_performance": marts["model_performance"],
    }


def _catalogue_value(spark: SparkSession, root: str, column: str, model_id: str) -> DataFrame:
    models = Tables(spark, root).vehicle_models
    return models.filter(F.col("model_id") == F.lit(model_id)).select(column).distinct()


def top_dealers_by_revenue(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Top ten dealers by revenue, with volume and revenue-weighted mean price."""
    return q.top_dealers_by_revenue(secured_marts(spark, root, principal, store_root)["concession_daily_kpis"])


def ev_share_by_group(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Electric share of listings per dealer group, highest first."""
    return q.ev_share_by_group(secured_marts(spark, root, principal, store_root)["group_scorecard"])


def best_selling_models(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Ten best-selling model versions, with revenue and mean monthly price."""
    return q.best_selling_models(secured_marts(spark, root, principal, store_root)["model_performance"])


def used_price_by_year(
    spark: SparkSession,
    root: str,
    principal: str = DEFAULT_PRINCIPAL,
    model_id: str = DEFAULT_MODEL_ID,
    store_root: str | None = None,
) -> DataFrame:
    """Mean used price and mileage of one model per registration year."""
    detail = secured_marts(spark, root, principal, store_root)["listings_detail"]
    model = _catalogue_value(spark, root, "model", model_id)
    return q.used_price_by_year(detail.join(model, "model", "left_semi"), model=None)


def monthly_ev_trend(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Electric volume and share per calendar month."""
    return q.monthly_ev_trend(secured_marts(spark, root, principal, store_root)["concession_daily_kpis"])


def best_ev_group(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """The dealer group with the highest electric share."""
    return q.best_ev_group(secured_marts(spark, root, principal, store_root)["group_scorecard"])


def top_models_by_revenue(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Three model versions with the highest revenue."""
    return q.top_models_by_revenue(secured_marts(spark, root, principal, store_root)["model_performance"])


def best_model_of_month(
    spark: SparkSession,
    root: str,
    principal: str = DEFAULT_PRINCIPAL,
    as_of: dt.date = DEFAULT_AS_OF,
    store_root: str | None = None,
) -> DataFrame:
    """The model with the most listings in the month of a date."""
    return q.best_model_of_month(secured_marts(spark, root, principal, store_root)["model_performance"], as_of)


def group_revenue_and_new_share(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Dealer groups ranked by revenue, with their share of new vehicles."""
    return q.group_revenue_and_new_share(secured_marts(spark, root, principal, store_root)["concession_daily_kpis"])


def used_price_by_model(
    spark: SparkSession,
    root: str,
    principal: str = DEFAULT_PRINCIPAL,
    model_id: str = DEFAULT_MODEL_ID,
    store_root: str | None = None,
) -> DataFrame:
    """Mean used price per model of one brand."""
    detail = secured_marts(spark, root, principal, store_root)["listings_detail"]
    brand = _catalogue_value(spark, root, "brand", model_id)
    return q.used_price_by_model(detail.join(brand, "brand", "left_semi"), brand=None)


def top_dealers_by_new(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Ten dealers with the most new vehicles."""
    return q.top_dealers_by_new(secured_marts(spark, root, principal, store_root)["concession_daily_kpis"])


def named_measures_by_group(
    spark: SparkSession, root: str, principal: str = DEFAULT_PRINCIPAL, store_root: str | None = None
) -> DataFrame:
    """Total revenue and mean price per dealer group, through the named measures."""
    m = secured_marts(spark, root, principal, store_root)
    return q.named_measures_by_group(m["concession_daily_kpis"], m["listings_detail"])


def first_two_brands(spark: SparkSession, root: str) -> tuple[str, str]:
    """The first two distinct brands of the model catalogue in ``model_id`` order.

    Reads two values of a fixed-size dimension; they parameterise the brand
    filters.
    """
    models = Tables(spark, root).vehicle_models
    rows = (
        models.groupBy("brand")
        .agg(F.min("model_id").alias("first_id"))
        .orderBy("first_id")
        .limit(2)
        .collect()
    )
    brands = [r["brand"] for r in rows]
    while len(brands) < 2:
        brands.append(None)
    return brands[0], brands[1]


def named_filter_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows of listing detail kept by each named filter and synonym."""
    detail = pipeline.marts(spark, root)["listings_detail"]
    return q.named_filter_counts(detail, first_two_brands(spark, root))


# DuckDB reference SQL, for the admin caller (whole marts).
_ROUND0 = "CAST(sign({n}) * ((2 * abs({n}) + {d}) // (2 * {d})) AS DOUBLE)"
_ROUND1 = "CAST(sign({n}) * ((2 * abs({n}) * 10 + {d}) // (2 * {d})) AS DOUBLE) / 10"


def _r0(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN " + _ROUND0.format(n=n, d=d) + " END"


def _r1(n: str, d: str) -> str:
    return f"CASE WHEN {d} <> 0 THEN " + _ROUND1.format(n=n, d=d) + " END"


TOP_DEALERS_BY_REVENUE_SQL = (
    "WITH "
    + KPIS_CTE
    + f""",
agg AS (SELECT concession_name, region, group_name,
               CAST(sum(total_revenue) AS BIGINT) AS ca, CAST(sum(nb_listings) AS BIGINT) AS nb_annonces
        FROM kpis GROUP BY ALL)
SELECT concession_name, region, group_name, ca, nb_annonces, {_r0('ca', 'nb_annonces')} AS prix_moyen
FROM agg ORDER BY ca DESC, concession_name, region, group_name LIMIT 10"""
)

EV_SHARE_BY_GROUP_SQL = (
    "WITH "
    + SCORECARD_CTE
    + f""",
agg AS (SELECT group_name, CAST(sum(nb_listings) AS BIGINT) AS total, CAST(sum(nb_ev) AS BIGINT) AS nb_ev
        FROM scorecard GROUP BY ALL)
SELECT group_name, total, nb_ev, {_r1('nb_ev * 100', 'total')} AS part_ev_pct FROM agg"""
)

BEST_SELLING_MODELS_SQL = (
    "WITH "
    + MODELS_CTE
    + """
SELECT brand, model, version, segment,
       CAST(sum(nb_listings) AS BIGINT) AS nb_annonces, CAST(sum(total_revenue) AS BIGINT) AS ca,
       CAST(round(avg(avg_price), 0) AS DOUBLE) AS prix_moyen
FROM models GROUP BY ALL
ORDER BY nb_annonces DESC, brand, model, version, segment LIMIT 10"""
)

USED_PRICE_BY_YEAR_SQL = (
    "WITH "
    + DETAIL_CTE
    + f""",
agg AS (SELECT year_immat, CAST(count(*) AS BIGINT) AS nb,
               sum(price) AS sp, count(price) AS cp, sum(km) AS sk, count(km) AS ck
        FROM detail
        WHERE model = (SELECT model FROM vehicle_models WHERE model_id = 'MOD-01') AND etat <> 'Neuf'
        GROUP BY year_immat)
SELECT year_immat, nb, {_r0('sp', 'cp')} AS prix_moyen, {_r0('sk', 'ck')} AS km_moyen FROM agg"""
)

MONTHLY_EV_TREND_SQL = (
    "WITH "
    + KPIS_CTE
    + f""",
agg AS (SELECT year, month, CAST(sum(nb_electrique) AS BIGINT) AS nb_ev, CAST(sum(nb_listings) AS BIGINT) AS total
        FROM kpis GROUP BY year, month)
SELECT year, month, nb_ev, total, {_r1('nb_ev * 100', 'total')} AS part_ev_pct FROM agg"""
)

BEST_EV_GROUP_SQL = (
    "WITH "
    + SCORECARD_CTE
    + f""",
agg AS (SELECT group_name, sum(nb_listings) AS total, sum(nb_ev) AS nb_ev FROM scorecard GROUP BY ALL)
SELECT group_name, {_r1('nb_ev * 100', 'total')} AS part_ev_pct FROM agg
ORDER BY part_ev_pct DESC NULLS LAST, group_name ASC NULLS LAST LIMIT 1"""
)

TOP_MODELS_BY_REVENUE_SQL = (
    "WITH "
    + MODELS_CTE
    + """
SELECT brand, model, version, CAST(sum(total_revenue) AS BIGINT) AS ca
FROM models GROUP BY ALL ORDER BY ca DESC, brand, model, version LIMIT 3"""
)

BEST_MODEL_OF_MONTH_SQL = (
    "WITH "
    + MODELS_CTE
    + """
SELECT brand, model, CAST(sum(nb_listings) AS BIGINT) AS nb_annonces
FROM models WHERE year = 2026 AND month = 1
GROUP BY ALL ORDER BY nb_annonces DESC, brand, model LIMIT 1"""
)

GROUP_REVENUE_AND_NEW_SHARE_SQL = (
    "WITH "
    + KPIS_CTE
    + f""",
agg AS (SELECT group_id, group_name, CAST(sum(total_revenue) AS BIGINT) AS ca,
               CAST(sum(nb_listings) AS BIGINT) AS nb_listings, sum(nb_neuf) AS nb_neuf
        FROM kpis GROUP BY ALL)
SELECT group_id, group_name, ca, nb_listings, {_r1('nb_neuf * 100', 'nb_listings')} AS part_neuf_pct,
       CAST(rank() OVER (ORDER BY ca DESC) AS INTEGER) AS rank_ca
FROM agg"""
)

USED_PRICE_BY_MODEL_SQL = (
    "WITH "
    + DETAIL_CTE
    + f""",
agg AS (SELECT model, CAST(count(*) AS BIGINT) AS nb, sum(price) AS sp, count(price) AS cp
        FROM detail
        WHERE brand = (SELECT brand FROM vehicle_models WHERE model_id = 'MOD-01') AND etat <> 'Neuf'
        GROUP BY model)
SELECT model, nb, {_r0('sp', 'cp')} AS prix_moyen FROM agg"""
)

TOP_DEALERS_BY_NEW_SQL = (
    "WITH "
    + KPIS_CTE
    + """
SELECT concession_id, concession_name, CAST(sum(nb_neuf) AS BIGINT) AS nb_neuf,
       CAST(sum(nb_listings) AS BIGINT) AS nb_listings
FROM kpis GROUP BY ALL ORDER BY nb_neuf DESC, concession_id LIMIT 10"""
)

NAMED_MEASURES_BY_GROUP_SQL = (
    "WITH "
    + KPIS_CTE
    + f""",
detail AS (
  SELECT s.price, d.group_name FROM silver s JOIN dealers d ON d.concession_id = s.concession_id),
rev AS (SELECT group_name, CAST(sum(total_revenue) AS BIGINT) AS ca_total FROM kpis GROUP BY group_name),
price AS (SELECT group_name, sum(price) AS sp, count(price) AS cp FROM detail GROUP BY group_name)
SELECT coalesce(rev.group_name, price.group_name) AS group_name, rev.ca_total, {_r0('price.sp', 'price.cp')} AS prix_moyen
FROM rev FULL OUTER JOIN price ON rev.group_name IS NOT DISTINCT FROM price.group_name"""
)

NAMED_FILTER_COUNTS_SQL = (
    "WITH "
    + DETAIL_CTE
    + """,
brands AS (SELECT brand, row_number() OVER (ORDER BY min(model_id)) AS n FROM vehicle_models GROUP BY brand),
counts AS (
  SELECT count(*) FILTER (WHERE etat = 'Neuf') AS neuf,
         count(*) FILTER (WHERE etat <> 'Neuf') AS occasion,
         count(*) FILTER (WHERE energy = 'Électrique') AS electrique,
         count(*) FILTER (WHERE brand = (SELECT brand FROM brands WHERE n = 1)) AS brand_a,
         count(*) FILTER (WHERE brand = (SELECT brand FROM brands WHERE n = 2)) AS brand_b
  FROM detail)
SELECT f AS filter, CAST(n AS BIGINT) AS rows FROM counts,
  LATERAL (VALUES ('neuf', neuf), ('occasion', occasion), ('electrique', electrique),
                  ('brand_a', brand_a), ('brand_b', brand_b)) AS v(f, n)"""
)
