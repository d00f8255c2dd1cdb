"""The four gold marts built from silver listings.

* ``concession_daily_kpis``: volume, revenue, vehicle profile and energy mix
  per dealer and sale day, with dealer and calendar attributes.
* ``model_performance``: volume, revenue, mean and exact median price per
  model version and sale month, across all dealers (no join).
* ``group_scorecard``: dealer-group monthly totals, shares, active dealers
  and three ranks among groups within each month.
* ``listings_detail``: each listing with dealer and calendar attributes.

The first three marts are sums over two tables of totals, one per dealer, group
and day, the other per model version, month and price.  Totals of new listings
can be added to stored ones with :func:`add_totals`, so a refresh reads no listing
twice; the prices with their counts also give the exact median.

Plans aggregate before they join: dealer and calendar attributes depend only
on the grouping keys, so the joins see one row per dealer-day or per
group-dealer-month instead of one row per listing.  Partial aggregation runs
map-side, so a dealer holding a large share of the rows is combined inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import labels
from forecourt.operators.joins import join_calendar, join_dimension

CALENDAR_COLUMNS = ("day_name", "is_weekend", "week_iso", "month", "quarter", "year")

KPI_COLUMNS = (
    "concession_id",
    "concession_name",
    "city",
    "region",
    "group_id",
    "group_name",
    "sale_date",
    "nb_listings",
    "nb_neuf",
    "nb_occasion",
    "total_revenue",
    "avg_price",
    "revenue_neuf",
    "revenue_occasion",
    "avg_age",
    "avg_km",
    "avg_photos",
    "nb_electrique",
    "nb_hybride",
    "nb_thermique",
) + CALENDAR_COLUMNS

MODEL_COLUMNS = (
    "brand",
    "model",
    "version",
    "segment",
    "year",
    "month",
    "nb_listings",
    "total_revenue",
    "avg_price",
    "median_price",
    "avg_age",
    "avg_km",
    "avg_photos",
    "nb_neuf",
    "nb_electrique",
    "nb_hybride",
)

SCORECARD_COLUMNS = (
    "group_id",
    "group_name",
    "year",
    "month",
    "nb_listings",
    "total_revenue",
    "avg_price",
    "nb_ev",
    "ev_share_pct",
    "neuf_share_pct",
    "nb_concessions",
    "rank_revenue",
    "rank_volume",
    "rank_ev_share",
)

DETAIL_COLUMNS = (
    "listing_id",
    "sale_date",
    "concession_id",
    "concession_name",
    "city",
    "region",
    "group_id",
    "group_name",
    "model_id",
    "brand",
    "model",
    "version",
    "segment",
    "year_immat",
    "age",
    "km",
    "energy",
    "etat",
    "price",
    "nb_photos",
) + CALENDAR_COLUMNS

# Primary keys of the marts, used for clustering and for serving snapshots.
MART_KEYS = {
    "listings_detail": ("listing_id",),
    "concession_daily_kpis": ("concession_id", "sale_date"),
    "model_performance": ("brand", "model", "version", "year", "month"),
    "group_scorecard": ("group_id", "year", "month"),
}

# Sort order each mart is written in.
MART_CLUSTERING = {
    "listings_detail": ("concession_id", "sale_date"),
    "concession_daily_kpis": ("concession_id", "sale_date"),
    "model_performance": ("brand", "model"),
    "group_scorecard": ("group_id",),
}


def is_new() -> Column:
    return F.col("etat") == labels.NEW


def is_used() -> Column:
    """Used means a known condition other than new; NULL is neither."""
    return F.col("etat") != labels.NEW


def is_electric() -> Column:
    return F.col("energy") == labels.ELECTRIC


def is_hybrid() -> Column:
    return F.col("energy") == labels.HYBRID


def is_combustion() -> Column:
    return F.col("energy").isin(*labels.COMBUSTION)


def _sum_if(cond: Column, value: str) -> Column:
    """Sum of ``value`` where ``cond`` holds; 0, not NULL, when nothing matches."""
    return F.sum(F.when(cond, F.col(value)).otherwise(F.lit(0)).cast("long"))


def _dealer_attributes(dealers: DataFrame, with_group_id: bool) -> DataFrame:
    cols = ["concession_id", "concession_name", "city", "region"]
    if with_group_id:
        cols.append("group_id")
    cols.append("group_name")
    return dealers.select(*cols)


# Keys of the two tables of totals that the aggregated marts are made of.
DAY_TOTALS = ("concession_id", "group_id", "sale_date")
PRICE_TOTALS = ("brand", "model", "version", "segment", "year", "month", "price")


def _totals() -> dict[str, Column]:
    """What is summed over listings; every total can be added up further."""
    return {
        "listings": F.count(F.lit(1)),
        "new": F.count_if(is_new()),
        "used": F.count_if(is_used()),
        "revenue": F.sum(F.col("price").cast("long")),
        "priced": F.count("price"),
        "revenue_new": _sum_if(is_new(), "price"),
        "revenue_used": _sum_if(is_used(), "price"),
        "electric": F.count_if(is_electric()),
        "hybrid": F.count_if(is_hybrid()),
        "combustion": F.count_if(is_combustion()),
    } | {f"{c}_{kind}": of for c in ("age", "km", "nb_photos") for kind, of in (("sum", F.sum(F.col(c).cast("long"))), ("count", F.count(c)))}


def day_totals(silver: DataFrame) -> DataFrame:
    """Totals per dealer, listed group and sale day."""
    return silver.groupBy(*DAY_TOTALS).agg(*[of.alias(c) for c, of in _totals().items()])


def price_totals(silver: DataFrame) -> DataFrame:
    """Totals per model version, sale month and price."""
    months = silver.withColumns({"year": F.year("sale_date"), "month": F.month("sale_date")})
    return months.groupBy(*PRICE_TOTALS).agg(*[of.alias(c) for c, of in _totals().items()])


def add_totals(totals: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Totals of the same keys added up."""
    return totals.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in _totals()])


def _mean(c: str) -> Column:
    return F.try_divide(F.sum(f"{c}_sum"), F.sum(f"{c}_count"))


def kpis_of(totals: DataFrame, dealers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dealer-day KPIs from day totals; only days with sales have a row, unknown dealers drop out."""
    daily = totals.groupBy("concession_id", "sale_date").agg(
        F.sum("listings").alias("nb_listings"),
        F.sum("new").alias("nb_neuf"),
        F.sum("used").alias("nb_occasion"),
        F.sum("revenue").alias("total_revenue"),
        F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_price"),
        F.sum("revenue_new").alias("revenue_neuf"),
        F.sum("revenue_used").alias("revenue_occasion"),
        _mean("age").alias("avg_age"),
        _mean("km").alias("avg_km"),
        _mean("nb_photos").alias("avg_photos"),
        F.sum("electric").alias("nb_electrique"),
        F.sum("hybrid").alias("nb_hybride"),
        F.sum("combustion").alias("nb_thermique"),
    )
    with_dealer = join_dimension(daily, _dealer_attributes(dealers, with_group_id=True), "concession_id")
    return join_calendar(with_dealer, calendar).select(*KPI_COLUMNS)


def concession_daily_kpis(silver: DataFrame, dealers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Dealer-day KPIs of silver listings."""
    return kpis_of(day_totals(silver), dealers, calendar)


def models_of(totals: DataFrame) -> DataFrame:
    """Model-version monthly performance from price totals, listings of unknown dealers included.

    The exact median is Spark's ``percentile`` over prices that count as often
    as they were listed, so it never sees single listings.
    """
    return (
        totals.groupBy("brand", "model", "version", "segment", "year", "month")
        .agg(
            F.sum("listings").alias("nb_listings"),
            F.sum("revenue").alias("total_revenue"),
            F.try_divide(F.sum("revenue"), F.sum("priced")).alias("avg_price"),
            F.percentile(F.col("price"), F.lit(0.5), F.col("listings")).alias("median_price"),
            _mean("age").alias("avg_age"),
            _mean("km").alias("avg_km"),
            _mean("nb_photos").alias("avg_photos"),
            F.sum("new").alias("nb_neuf"),
            F.sum("electric").alias("nb_electrique"),
            F.sum("hybrid").alias("nb_hybride"),
        )
        .select(*MODEL_COLUMNS)
    )


def model_performance(silver: DataFrame) -> DataFrame:
    """Model-version monthly performance of silver listings."""
    return models_of(price_totals(silver))


def rank_within(df: DataFrame, partition: list[str], metrics: dict[str, str]) -> DataFrame:
    """One descending rank per metric within each partition; ties share a rank and leave a gap."""
    ranks = {}
    for out, metric in metrics.items():
        w = Window.partitionBy(*partition).orderBy(F.col(metric).desc())
        ranks[out] = F.rank().over(w).cast("int")
    return df.withColumns(ranks)


def scorecard_of(totals: DataFrame, dealers: DataFrame) -> DataFrame:
    """Group-month scorecard from day totals.  ``group_id`` comes from the listing, ``group_name`` from the dealer."""
    per_dealer = totals.groupBy(
        "group_id",
        "concession_id",
        F.year("sale_date").alias("year"),
        F.month("sale_date").alias("month"),
    ).agg(
        F.sum("listings").alias("_rows"),
        F.sum("revenue").alias("_revenue"),
        F.sum("priced").alias("_priced"),
        F.sum("electric").alias("_ev"),
        F.sum("new").alias("_new"),
    )
    named = join_dimension(per_dealer, dealers.select("concession_id", "group_name"), "concession_id")
    # After the dealer join each (group, name, month) holds one row per dealer,
    # so counting rows counts distinct active dealers.
    totals = named.groupBy("group_id", "group_name", "year", "month").agg(
        F.sum("_rows").alias("nb_listings"),
        F.sum("_revenue").alias("total_revenue"),
        F.try_divide(F.sum("_revenue"), F.sum("_priced")).alias("avg_price"),
        F.sum("_ev").alias("nb_ev"),
        F.sum("_new").alias("_nb_new"),
        F.count(F.lit(1)).alias("nb_concessions"),
    )
    shares = totals.withColumns(
        {
            "ev_share_pct": F.col("nb_ev") * F.lit(100) / F.col("nb_listings"),
            "neuf_share_pct": F.col("_nb_new") * F.lit(100) / F.col("nb_listings"),
        }
    )
    ranked = rank_within(
        shares,
        ["year", "month"],
        {"rank_revenue": "total_revenue", "rank_volume": "nb_listings", "rank_ev_share": "ev_share_pct"},
    )
    return ranked.select(*SCORECARD_COLUMNS)


def group_scorecard(silver: DataFrame, dealers: DataFrame) -> DataFrame:
    """Group-month scorecard of silver listings."""
    return scorecard_of(day_totals(silver), dealers)


def listings_detail(silver: DataFrame, dealers: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each silver listing with its dealer's attributes and calendar attributes.

    The dealer and calendar tables are broadcast, so the fact side is never
    shuffled.
    """
    with_dealer = join_dimension(silver, _dealer_attributes(dealers, with_group_id=False), "concession_id")
    return join_calendar(with_dealer, calendar).select(*DETAIL_COLUMNS)


def build_marts(silver: DataFrame, dealers: DataFrame, calendar: DataFrame) -> dict[str, DataFrame]:
    """All four marts from one silver DataFrame."""
    return {
        "concession_daily_kpis": concession_daily_kpis(silver, dealers, calendar),
        "model_performance": model_performance(silver),
        "group_scorecard": group_scorecard(silver, dealers),
        "listings_detail": listings_detail(silver, dealers, calendar),
    }
