"""What became of each listing: its versions, rows the load rejects, ids that were missing, and who may see the sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import directory_date, parse_int
from forecourt.operators.calendar import composite_key
from forecourt.operators.quality import LISTING_COLUMNS
from forecourt.plans import pipeline
from forecourt.plans.pipeline import KPIS_CTE, SILVER_CTE
from forecourt.plans.security import visibility
from forecourt.session import scratch_path
from forecourt.sources import store
from forecourt.sources.tables import Tables

# An id made of a dealer, a day and a number of 4 to 18 digits.
NUMBERED_ID = r"(?s)\A(.*)-([0-9]{8})-([0-9]{4,18})\z"


def listing_version_history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of each listing with the time it was valid; the last version has no end."""
    silver = pipeline.silver(spark, root)
    order = [F.col("source_file").desc(), *(F.col(c).asc_nulls_first() for c in LISTING_COLUMNS)]
    copy = F.row_number().over(Window.partitionBy("listing_id", "landed_at").orderBy(*order))
    listing = F.struct(*LISTING_COLUMNS)
    landings = Window.partitionBy("listing_id").orderBy("landed_at")
    return (
        silver.withColumn("_copy", copy)
        .filter("_copy = 1")
        .withColumn("_changed", ~listing.eqNullSafe(F.lag(listing).over(landings)))
        .filter("_changed")
        .select(
            "listing_id",
            F.row_number().over(landings).alias("version_no"),
            *LISTING_COLUMNS[1:],
            F.col("landed_at").alias("valid_from"),
            F.lead("landed_at").over(landings).alias("valid_to"),
        )
    )


def rejected_listings(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Write the landed rows that never reach silver to a quarantine table, and return it.

    ``reasons`` lists the drop rules a row breaks; ``recovered`` tells whether
    a later copy of the same listing was accepted.
    """
    landed = pipeline.landed(spark, root)
    kept = {
        "valid_price": parse_int("price") > 0,
        "valid_listing_id": F.col("listing_id").isNotNull(),
        "valid_sale_date": directory_date("source_file").isNotNull(),
        "non_negative_km": parse_int("km") >= 0,
    }
    broken = F.array_compact(F.array(*[F.when(~F.coalesce(rule, F.lit(False)), name) for name, rule in kept.items()]))
    accepted = pipeline.silver(spark, root).groupBy("listing_id").agg(F.max("landed_at").alias("_accepted"))
    rejected = (
        landed.select(*LISTING_COLUMNS, "source_file", "landed_at", broken.alias("reasons"))
        .filter(F.size("reasons") > 0)
        .join(accepted, "listing_id", "left")
        .withColumn("recovered", F.coalesce(F.col("_accepted") > F.col("landed_at"), F.lit(False)))
        .drop("_accepted")
    )
    return spark.read.parquet(store.write_version(rejected, table_dir or scratch_path(spark, "quarantine")))


def assign_missing_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for listings that landed without one, numbered after those that their dealer already used that day."""
    attributes = [c for c in LISTING_COLUMNS if c not in ("listing_id", "concession_id", "sale_date")]
    nameless = (
        pipeline.bronze_listings(spark, root)
        .filter("listing_id IS NULL AND concession_id IS NOT NULL AND sale_date IS NOT NULL")
        .groupBy("concession_id", "sale_date", *attributes)
        .agg(F.count(F.lit(1)).alias("copies"))
    )
    part = [F.regexp_extract("listing_id", NUMBERED_ID, i) for i in (1, 2, 3)]
    used = (
        pipeline.landed(spark, root)
        .filter(F.col("listing_id").rlike(NUMBERED_ID))
        .groupBy(part[0].alias("concession_id"), part[1].alias("_day"))
        .agg(F.max(part[2].cast("long")).alias("_used"))
    )
    same_day = Window.partitionBy("concession_id", "sale_date").orderBy(*[F.col(c).asc_nulls_first() for c in attributes])
    number = F.coalesce("_used", F.lit(0)) + F.row_number().over(same_day)
    return (
        nameless.withColumn("_day", F.date_format("sale_date", "yyyyMMdd"))
        .join(used, ["concession_id", "_day"], "left")
        .select(
            composite_key(F.col("concession_id"), F.col("sale_date"), number).alias("listing_id"),
            "concession_id",
            "sale_date",
            *attributes,
            "copies",
        )
    )


def _monthly_report(sales: DataFrame, *keys: str) -> DataFrame:
    """Totals and the best dealer of each month, from one row per dealer, group and month."""
    per_dealer = sales.groupBy(*keys, "year", "month", "concession_id").agg(*[F.sum(c).alias(c) for c in ("n", "ca", "ev")])
    best = F.min(F.struct((-F.col("ca")).alias("loss"), "concession_id"))
    return (
        per_dealer.groupBy(*keys, "year", "month")
        .agg(F.sum("n").alias("nb_annonces"), F.sum("ca").alias("total"), F.sum("ev").alias("ev"), best.alias("best"))
        .select(
            *keys,
            "year",
            "month",
            "nb_annonces",
            F.col("total").alias("ca"),
            # Whole numbers until the last step, so that halves round exactly.
            (F.expr("(2000 * ev + nb_annonces) DIV (2 * nb_annonces)") / 10).alias("part_ev_pct"),
            F.col("best.concession_id").alias("top_concession_id"),
            (-F.col("best.loss")).alias("top_ca"),
        )
    )


def tenant_monthly_reports(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales of every principal, limited to the groups it may see; admins see all.

    The mart is summed by dealer and month before it meets the grants, and
    the report that all admins share is made once.
    """
    t = Tables(spark, root)
    sales = (
        pipeline.concession_daily_kpis(spark, root)
        .groupBy("group_id", "concession_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month"))
        .agg(F.sum("nb_listings").alias("n"), F.sum("total_revenue").alias("ca"), F.sum("nb_electrique").alias("ev"))
    )
    grants, admins = visibility(t.entitlements, t.memberships)
    limited = _monthly_report(grants.join(admins, "principal", "left_anti").join(sales, "group_id"), "principal")
    whole = _monthly_report(sales)
    # One entry for each month.
    months = whole.agg(F.collect_list(F.struct(*whole.columns))).scalar()
    return limited.unionByName(admins.select("principal", F.inline(months)))


# DuckDB reference SQL.
_COLUMNS = ", ".join(LISTING_COLUMNS)
_NULLS_FIRST = ", ".join(f"{c} ASC NULLS FIRST" for c in LISTING_COLUMNS)
_ATTRIBUTES = [c for c in LISTING_COLUMNS if c not in ("listing_id", "concession_id", "sale_date")]

LISTING_VERSION_HISTORY_SQL = f"""
WITH {SILVER_CTE},
one AS (SELECT * FROM silver QUALIFY row_number() OVER (
          PARTITION BY listing_id, landed_at ORDER BY source_file DESC, {_NULLS_FIRST}) = 1),
marked AS (SELECT *, row({_COLUMNS})::VARCHAR AS now,
                  lag(row({_COLUMNS})::VARCHAR) OVER (PARTITION BY listing_id ORDER BY landed_at) AS before FROM one)
SELECT listing_id, CAST(row_number() OVER w AS INTEGER) AS version_no, {", ".join(LISTING_COLUMNS[1:])},
       landed_at AS valid_from, lead(landed_at) OVER w AS valid_to
FROM marked WHERE now IS DISTINCT FROM before WINDOW w AS (PARTITION BY listing_id ORDER BY landed_at)"""

ASSIGN_MISSING_LISTING_IDS_SQL = f"""
WITH {SILVER_CTE},
nameless AS (SELECT concession_id, sale_date, {", ".join(_ATTRIBUTES)}, count(*) AS copies FROM bronze
             WHERE listing_id IS NULL AND concession_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY concession_id, sale_date
                    ORDER BY {", ".join(f"{c} ASC NULLS FIRST" for c in _ATTRIBUTES)})
                  + coalesce((SELECT max(CAST(regexp_extract(listing_id, '([0-9]+)$', 1) AS BIGINT)) FROM landed_listings l
                              WHERE starts_with(l.listing_id, n.concession_id || strftime(n.sale_date, '-%Y%m%d-'))
                                AND regexp_full_match(substr(l.listing_id, length(n.concession_id) + 11), '[0-9]{{4,18}}')), 0) AS number
             FROM nameless n)
SELECT concession_id || strftime(sale_date, '-%Y%m%d-')
       || CASE WHEN number > 9999 THEN CAST(number AS VARCHAR) ELSE lpad(CAST(number AS VARCHAR), 4, '0') END AS listing_id,
       concession_id, sale_date, {", ".join(_ATTRIBUTES)}, copies FROM numbered"""

TENANT_MONTHLY_REPORTS_SQL = f"""
WITH {KPIS_CTE},
caller AS (SELECT user_or_group AS principal, user_or_group AS via FROM entitlements
           UNION SELECT principal, member_of FROM memberships),
seen AS (SELECT p.principal, k.* FROM (SELECT DISTINCT principal FROM caller) p, kpis k
         WHERE EXISTS (SELECT 1 FROM entitlements e WHERE e.is_admin AND e.user_or_group = p.principal)
            OR EXISTS (SELECT 1 FROM entitlements e JOIN caller c ON c.via = e.user_or_group
                       WHERE c.principal = p.principal AND e.group_id = k.group_id)),
dealer AS (SELECT principal, CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, concession_id,
                  sum(nb_listings) AS n, sum(total_revenue) AS ca, sum(nb_electrique) AS ev FROM seen GROUP BY ALL)
SELECT principal, year, month, CAST(sum(n) AS BIGINT) AS nb_annonces, CAST(sum(ca) AS BIGINT) AS ca,
       CAST((2000 * sum(ev) + sum(n)) // (2 * sum(n)) AS DOUBLE) / 10 AS part_ev_pct,
       first(concession_id ORDER BY ca DESC, concession_id) AS top_concession_id, CAST(max(ca) AS BIGINT) AS top_ca
FROM dealer GROUP BY principal, year, month"""
