"""Operational and data-quality reports over landed rows, silver rows and the marts.

Each report aggregates before it joins a dimension, so joins see one row per
group rather than one per listing, and windows run over pre-aggregated daily
or monthly rows whose partitions stay small however skewed the dealers are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import labels
from forecourt.functions.columns import directory_date, iso_weekday, utc_date
from forecourt.operators.calendar import date_range
from forecourt.operators.joins import join_dimension
from forecourt.sources.tables import LISTING_TEXT_COLUMNS

# A listing id: dealer part, an 8-digit yyyyMMdd date and a sequence of 4 or more digits,
# separated by the last two hyphens.
LISTING_ID_PATTERN = r"^(.+)-([0-9]{8})-([0-9]{4,})$"


def late_arrival_report(landed: DataFrame, late_after_days: int = 1) -> DataFrame:
    """How late files land relative to their sale date, per dealer and sale month."""
    sale = directory_date("source_file")
    rows = landed.select(
        "concession_id",
        sale.alias("_sale"),
        F.datediff(utc_date("landed_at"), sale).alias("_late_days"),
    )
    return (
        rows.groupBy("concession_id", F.year("_sale").alias("year"), F.month("_sale").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("_late_days") > late_after_days).alias("late_rows"),
            F.max("_late_days").cast("int").alias("max_lateness_days"),
        )
        .withColumn("late_share_pct", F.col("late_rows") * 100 / F.col("rows"))
    )


def relanded_listing_report(landed: DataFrame) -> DataFrame:
    """Listings landed more than once, and whether the copies agree.

    Listings that landed once, nearly all of them, are left out first, so the
    distinct counts, which take every row several times, see few rows.
    """
    content = F.struct(*[F.col(c) for c in LISTING_TEXT_COLUMNS])
    landings = F.count(F.lit(1)).over(Window.partitionBy("listing_id"))
    rows = landed.filter(F.col("listing_id").isNotNull()).withColumn("_landings", landings).filter("_landings > 1")
    return (
        rows.groupBy("listing_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("price").alias("distinct_prices"),
            F.count_distinct(content).alias("distinct_contents"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        )
        .withColumn("corrected", F.col("distinct_contents") > 1)
    )


def orphan_listing_report(silver: DataFrame, dealers: DataFrame) -> DataFrame:
    """Silver listings whose dealer is missing or NULL, so they drop out of dealer-joined marts."""
    per_dealer = silver.groupBy("concession_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(F.col("price").cast("long")).alias("revenue"),
        F.min("sale_date").alias("first_sale"),
        F.max("sale_date").alias("last_sale"),
    )
    known = dealers.select("concession_id")
    return per_dealer.join(known, "concession_id", "left_anti")


def dealer_group_drift(silver: DataFrame, dealers: DataFrame) -> DataFrame:
    """Dealer months whose listings carry a group other than the dealer's current group."""
    per_group = silver.filter(F.col("group_id").isNotNull()).groupBy(
        "concession_id", "group_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(F.count(F.lit(1)).alias("rows"))
    current = dealers.select("concession_id", F.col("group_id").alias("dealer_group_id"))
    return (
        join_dimension(per_group, current, "concession_id")
        .filter(F.col("group_id") != F.col("dealer_group_id"))
        .select("concession_id", "group_id", "year", "month", "dealer_group_id", "rows")
    )


def revenue_reconciliation(marts: dict[str, DataFrame]) -> DataFrame:
    """Revenue and volume per sale month across the four marts."""

    def monthly(df: DataFrame, date_based: bool, revenue: Column, listings: Column | None, prefix: str):
        year = F.year("sale_date") if date_based else F.col("year")
        month = F.month("sale_date") if date_based else F.col("month")
        aggs = [F.sum(revenue).cast("long").alias(f"{prefix}_revenue")]
        if listings is not None:
            aggs.append(F.sum(listings).cast("long").alias(f"{prefix}_listings"))
        return df.groupBy(year.cast("int").alias("year"), month.cast("int").alias("month")).agg(*aggs)

    kpis = monthly(marts["concession_daily_kpis"], True, F.col("total_revenue"), F.col("nb_listings"), "kpis")
    score = monthly(marts["group_scorecard"], False, F.col("total_revenue"), None, "scorecard")
    detail = monthly(marts["listings_detail"], True, F.col("price").cast("long"), None, "detail")
    models = monthly(marts["model_performance"], False, F.col("total_revenue"), F.col("nb_listings"), "model")
    keys = ["year", "month"]
    joined = (
        models.join(kpis, keys, "left")
        .join(score, keys, "left")
        .join(detail, keys, "left")
    )
    return joined.select(
        "year",
        "month",
        "kpis_revenue",
        "scorecard_revenue",
        "detail_revenue",
        "model_revenue",
        "kpis_listings",
        "model_listings",
        (F.col("model_revenue") - F.coalesce("detail_revenue", F.lit(0))).alias("orphan_revenue"),
    )


def closed_day_listings(silver: DataFrame, closed: tuple[int, ...] = labels.CLOSED_WEEKDAYS) -> DataFrame:
    """Per dealer: listings on open days, on closed weekdays, and distinct closed dates."""
    is_closed = iso_weekday("sale_date").isin(*closed)
    return silver.groupBy("concession_id").agg(
        F.count_if(~is_closed).alias("open_rows"),
        F.count_if(is_closed).alias("closed_rows"),
        F.count_distinct(F.when(is_closed, F.col("sale_date"))).alias("closed_dates"),
    )


def dealer_day_grid(
    silver: DataFrame, dealers: DataFrame, start, end, closed: tuple[int, ...] = labels.CLOSED_WEEKDAYS
) -> DataFrame:
    """Every dealer on every open day from ``start`` to ``end``, with its listings and revenue.

    Each dealer row generates its own days, and the pre-aggregated dealer-day
    counts join on both keys, so zero-sale days appear with 0.
    """
    grid = dealers.select("concession_id", F.explode(date_range(start, end)).alias("sale_date")).filter(
        ~iso_weekday("sale_date").isin(*closed)
    )
    daily = silver.groupBy("concession_id", "sale_date").agg(
        F.count(F.lit(1)).alias("nb_listings"), F.sum(F.col("price").cast("long")).alias("revenue")
    )
    return grid.join(daily, ["concession_id", "sale_date"], "left").select(
        "concession_id",
        "sale_date",
        F.coalesce("nb_listings", F.lit(0)).cast("long").alias("nb_listings"),
        F.coalesce("revenue", F.lit(0)).cast("long").alias("revenue"),
    )


def listing_id_format_check(landed: DataFrame) -> DataFrame:
    """Listing ids checked against the dealer-date-sequence format, the row's dealer and its sale date."""
    lid = F.col("listing_id")
    dealer_part = F.regexp_extract(lid, LISTING_ID_PATTERN, 1)
    date_part = F.regexp_extract(lid, LISTING_ID_PATTERN, 2)
    parsed = F.try_to_date(F.nullif(date_part, F.lit("")), "yyyyMMdd")
    well_formed = lid.rlike(LISTING_ID_PATTERN) & parsed.isNotNull()
    status = (
        F.when(~well_formed, "bad_format")
        .when(~F.coalesce(dealer_part == F.col("concession_id"), F.lit(False)), "dealer_mismatch")
        .when(~F.coalesce(parsed == directory_date("source_file"), F.lit(False)), "date_mismatch")
        .otherwise("ok")
    )
    return (
        landed.filter(lid.isNotNull())
        .groupBy(status.alias("status"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def price_band_outliers(silver: DataFrame, models: DataFrame) -> DataFrame:
    """New-vehicle listings priced outside their model's catalogue band."""
    band = models.select("model_id", "price_min", "price_max")
    new = silver.filter(F.col("etat") == labels.NEW).select("listing_id", "model_id", "price")
    joined = join_dimension(new, band, "model_id")
    outside = joined.filter((F.col("price") < F.col("price_min")) | (F.col("price") > F.col("price_max")))
    edge = F.when(F.col("price") < F.col("price_min"), F.col("price_min")).otherwise(F.col("price_max"))
    return outside.select(
        "listing_id",
        "model_id",
        "price",
        "price_min",
        "price_max",
        F.try_divide((F.col("price") - edge) * 100, edge).alias("deviation_pct"),
    )


def depreciation_factor(age: Column, schedule: tuple[float, ...] = labels.DEPRECIATION_BY_AGE) -> Column:
    """Value retained at ``age``: the schedule entry, with ages past either end taking that end's entry."""
    factors = F.array(*[F.lit(str(f)).cast("decimal(4,2)") for f in schedule])
    clamped = F.least(F.greatest(age, F.lit(0)), F.lit(len(schedule) - 1))
    return F.element_at(factors, clamped + 1)


def depreciation_check(silver: DataFrame, models: DataFrame) -> DataFrame:
    """Used listing prices against the depreciated catalogue midpoint, per model and age."""
    used = silver.filter(
        F.col("etat").isNotNull() & (F.col("etat") != labels.NEW) & F.col("age").isNotNull()
    )
    per_age = used.groupBy("model_id", "age").agg(
        F.count(F.lit(1)).alias("rows"),
        F.try_divide(F.sum(F.col("price").cast("long")), F.count("price")).alias("avg_price"),
    )
    catalogue = models.select("model_id", "price_min", "price_max")
    joined = join_dimension(per_age, catalogue, "model_id")
    midpoint = (F.col("price_min") + F.col("price_max")).cast("decimal(20,0)") / F.lit(2)
    expected = F.round(midpoint * depreciation_factor(F.col("age")), 0).cast("long")
    return joined.withColumn("expected", expected).select(
        "model_id",
        "age",
        "rows",
        "avg_price",
        "expected",
        F.try_divide(F.col("avg_price"), F.col("expected").cast("double")).alias("ratio"),
    )


def rolling_dealer_revenue(kpis: DataFrame, days: int = 7) -> DataFrame:
    """Trailing ``days``-day revenue and volume per dealer for each day it sold.

    The window runs over the dealer-day mart, so each partition holds at
    most one row per day of one dealer.
    """
    day_number = F.unix_date(F.col("sale_date"))
    w = Window.partitionBy("concession_id").orderBy(day_number).rangeBetween(-(days - 1), 0)
    return kpis.select(
        "concession_id",
        "sale_date",
        F.col("total_revenue").alias("revenue"),
        F.sum("total_revenue").over(w).cast("long").alias("revenue_7d"),
        F.sum("nb_listings").over(w).cast("long").alias("listings_7d"),
    )


def group_month_over_month(scorecard: DataFrame) -> DataFrame:
    """Monthly revenue per group with the previous calendar month's revenue and the growth."""
    monthly = scorecard.groupBy("group_id", "year", "month").agg(
        F.sum("total_revenue").cast("long").alias("revenue")
    )
    month_index = F.col("year") * 12 + F.col("month") - 1
    current = monthly.withColumn("_m", month_index)
    previous = monthly.select(
        F.col("group_id").alias("_pg"), (month_index + 1).alias("_m"), F.col("revenue").alias("prev_revenue")
    )
    joined = current.join(
        previous, current["group_id"].eqNullSafe(previous["_pg"]) & (current["_m"] == previous["_m"]), "left"
    )
    growth = F.when(
        F.col("prev_revenue").isNotNull() & (F.col("prev_revenue") != 0),
        (F.col("revenue") - F.col("prev_revenue")) * 100 / F.col("prev_revenue"),
    )
    return joined.select(
        "group_id",
        F.col("year").cast("int").alias("year"),
        F.col("month").cast("int").alias("month"),
        "revenue",
        "prev_revenue",
        growth.alias("growth_pct"),
    )


def dealer_month_ranking(kpis: DataFrame) -> DataFrame:
    """Each dealer's monthly revenue and volume, ranked within its group, with its share of group revenue.

    The window partitions by group and month over the dealer-month rows, so a
    partition holds one row per dealer of a group.
    """
    monthly = kpis.groupBy(
        "group_id", "concession_id", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")
    ).agg(F.sum("total_revenue").alias("revenue"), F.sum("nb_listings").alias("listings"))
    group_month = Window.partitionBy("group_id", "year", "month")
    return monthly.select(
        "group_id",
        "concession_id",
        "year",
        "month",
        "revenue",
        "listings",
        F.rank().over(group_month.orderBy(F.col("revenue").desc())).cast("int").alias("rank_in_group"),
        (F.col("revenue") * 100 / F.sum("revenue").over(group_month)).alias("share_of_group_pct"),
    )


def region_energy_mix(detail: DataFrame) -> DataFrame:
    """Monthly energy mix of listings per dealer region, as percentages of the region's listings."""
    per_region = detail.groupBy("region", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_if(F.col("energy") == labels.ELECTRIC).alias("_ev"),
        F.count_if(F.col("energy") == labels.HYBRID).alias("_hybrid"),
        F.count_if(F.col("energy").isin(*labels.COMBUSTION)).alias("_combustion"),
    )
    def pct(c: str):
        return F.col(c) * 100 / F.col("listings")

    return per_region.select(
        "region",
        "year",
        "month",
        "listings",
        pct("_ev").alias("electric_pct"),
        pct("_hybrid").alias("hybrid_pct"),
        pct("_combustion").alias("combustion_pct"),
        ((F.col("listings") - F.col("_ev") - F.col("_hybrid") - F.col("_combustion")) * 100 / F.col("listings")).alias(
            "other_pct"
        ),
    )


def restated_revenue(silver: DataFrame) -> DataFrame:
    """Revenue per sale month as first reported versus after re-landed corrections.

    For each listing id the first copy is the earliest landed (then the
    smallest source file) and the current copy the latest landed (then the
    greatest source file); remaining ties go to the smallest listing values.
    Listings are counted in the sale month of their current copy.  All
    windows agree with one order of the rows, so they are shuffled and sorted
    once, and the current copy itself carries what its listing adds.
    """
    rest = [F.col(c).asc_nulls_first() for c in ("sale_date", "concession_id", "price")]
    landing = ["landed_at", "source_file"]
    by_id = Window.partitionBy("listing_id")
    per_listing = (
        silver.select("listing_id", "sale_date", "concession_id", "price", *landing)
        .withColumn("first_price", F.first("price").over(by_id.orderBy(*landing, *rest)))
        .withColumn("_copy", F.row_number().over(Window.partitionBy("listing_id", *landing).orderBy(*rest)))
        .withColumns({"_latest": F.max(F.struct(*landing)).over(by_id), "copies": F.count(F.lit(1)).over(by_id)})
        .filter((F.col("_copy") == 1) & F.struct(*landing).eqNullSafe(F.col("_latest")))
        .withColumnRenamed("price", "latest_price")
    )
    return per_listing.groupBy(F.year("sale_date").alias("year"), F.month("sale_date").alias("month")).agg(
        F.count(F.lit(1)).alias("listings"),
        F.sum(F.col("first_price").cast("long")).alias("first_revenue"),
        F.sum(F.col("latest_price").cast("long")).alias("latest_revenue"),
        F.count_if(F.col("first_price") != F.col("latest_price")).alias("corrected_listings"),
        F.sum(F.col("copies") - 1).alias("extra_copies"),
    ).withColumn("restatement", F.col("latest_revenue") - F.col("first_revenue"))


def dealer_price_position(detail: DataFrame) -> DataFrame:
    """Each dealer's mean price per model version and sale month against all dealers' mean.

    Prices are summed per dealer first; the market figures come from a
    window over those dealer rows, so each window partition holds one row per
    dealer selling the model that month.  The index is computed from the
    integer sums with a single division.
    """
    keys = ["brand", "model", "version", F.year("sale_date").alias("year"), F.month("sale_date").alias("month")]
    per_dealer = detail.groupBy("concession_id", *keys).agg(
        F.count(F.lit(1)).alias("listings"), F.sum(F.col("price").cast("long")).alias("_revenue")
    )
    market = Window.partitionBy("brand", "model", "version", "year", "month")
    with_market = per_dealer.withColumns(
        {"_m_revenue": F.sum("_revenue").over(market), "_m_listings": F.sum("listings").over(market)}
    )
    return with_market.select(
        "concession_id",
        "brand",
        "model",
        "version",
        "year",
        "month",
        "listings",
        (F.col("_revenue") / F.col("listings")).alias("avg_price"),
        (F.col("_m_revenue") / F.col("_m_listings")).alias("market_avg_price"),
        (F.col("_revenue") * F.col("_m_listings") * 100 / (F.col("listings") * F.col("_m_revenue"))).alias(
            "price_index_pct"
        ),
    )
