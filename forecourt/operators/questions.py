"""Ready-made business questions over the (secured) marts.

Each question takes the mart DataFrames a caller may see and returns a small
result.  Roll-ups sum mart columns, and ratios are rounded half away from
zero on the exact quotient of the sums.  Top-k results carry explicit
tie-breakers so their rows are repeatable; Spark plans ``orderBy().limit()``
as a per-partition top-k followed by one small merge.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecourt.functions import labels
from forecourt.functions.columns import round_half_away, round_ratio
from forecourt.operators.marts import rank_within


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """First ``k`` rows in a total order."""
    return df.orderBy(*order).limit(k)


def page_with_total(df: DataFrame, columns: list[str], order: list[Column], offset: int, limit: int) -> DataFrame:
    """Rows ``offset + 1`` to ``offset + limit`` in a total order, with the exact row total on each.

    Spark plans the page as a per-partition top ``offset + limit``; the total
    is an uncorrelated scalar subquery evaluated once.
    """
    rows = df.select(*columns)
    total = rows.agg(F.count(F.lit(1))).scalar()
    return rows.orderBy(*order).offset(offset).limit(limit).withColumn("total", total)


def top_dealers_by_revenue(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Dealers (by name, region and group name) with the highest revenue."""
    keys = ["concession_name", "region", "group_name"]
    agg = kpis.groupBy(*keys).agg(
        F.sum("total_revenue").alias("ca"),
        F.sum("nb_listings").alias("nb_annonces"),
    )
    agg = agg.withColumn("prix_moyen", round_ratio("ca", "nb_annonces", 0))
    return top_k(agg, [F.col("ca").desc(), *[F.col(c).asc() for c in keys]], k)


def ev_share_by_group(scorecard: DataFrame) -> DataFrame:
    """Electric share of listings per dealer group over all months."""
    agg = scorecard.groupBy("group_name").agg(
        F.sum("nb_listings").alias("total"),
        F.sum("nb_ev").alias("nb_ev"),
    )
    return agg.withColumn("part_ev_pct", round_ratio(F.col("nb_ev") * 100, "total", 1)).orderBy(
        F.col("part_ev_pct").desc_nulls_last(), F.col("group_name").asc_nulls_last()
    )


def best_selling_models(models: DataFrame, k: int = 10) -> DataFrame:
    """Model versions with the most listings; the price is the unweighted mean of monthly means."""
    keys = ["brand", "model", "version", "segment"]
    agg = models.groupBy(*keys).agg(
        F.sum("nb_listings").alias("nb_annonces"),
        F.sum("total_revenue").alias("ca"),
        round_half_away(F.avg("avg_price"), 0).alias("prix_moyen"),
    )
    return top_k(agg, [F.col("nb_annonces").desc(), *[F.col(c).asc() for c in keys]], k)


def _mean_rounded(c: str) -> Column:
    return round_ratio(F.sum(F.col(c).cast("long")), F.count(c), 0)


def used_price_by_year(detail: DataFrame, model: str | None) -> DataFrame:
    """Used listings of one model by registration year: count, mean price and mileage.

    ``model`` is exact text; pass None when ``detail`` is already restricted to the model.
    """
    if model is not None:
        detail = detail.filter(F.col("model") == F.lit(model))
    used = detail.filter(F.col("etat") != labels.NEW)
    return (
        used.groupBy("year_immat")
        .agg(
            F.count(F.lit(1)).alias("nb"),
            _mean_rounded("price").alias("prix_moyen"),
            _mean_rounded("km").alias("km_moyen"),
        )
        .orderBy(F.col("year_immat").desc_nulls_last())
    )


def monthly_ev_trend(kpis: DataFrame) -> DataFrame:
    """Electric volume and share per calendar month; uncovered dates form one NULL month."""
    agg = kpis.groupBy("year", "month").agg(
        F.sum("nb_electrique").alias("nb_ev"),
        F.sum("nb_listings").alias("total"),
    )
    return agg.withColumn("part_ev_pct", round_ratio(F.col("nb_ev") * 100, "total", 1)).orderBy(
        F.col("year").asc_nulls_last(), F.col("month").asc_nulls_last()
    )


def best_ev_group(scorecard: DataFrame) -> DataFrame:
    """The one dealer group with the highest rounded electric share."""
    shares = ev_share_by_group(scorecard)
    return top_k(
        shares.select("group_name", "part_ev_pct"),
        [F.col("part_ev_pct").desc_nulls_last(), F.col("group_name").asc_nulls_last()],
        1,
    )


def top_models_by_revenue(models: DataFrame, k: int = 3) -> DataFrame:
    """Model versions with the highest revenue."""
    keys = ["brand", "model", "version"]
    agg = models.groupBy(*keys).agg(F.sum("total_revenue").alias("ca"))
    return top_k(agg, [F.col("ca").desc(), *[F.col(c).asc() for c in keys]], k)


def best_model_of_month(models: DataFrame, as_of: dt.date) -> DataFrame:
    """The model with the most listings in the month of ``as_of``; no row for an empty month."""
    month = models.filter((F.col("year") == as_of.year) & (F.col("month") == as_of.month))
    agg = month.groupBy("brand", "model").agg(F.sum("nb_listings").alias("nb_annonces"))
    return top_k(agg, [F.col("nb_annonces").desc(), F.col("brand").asc(), F.col("model").asc()], 1)


def group_revenue_and_new_share(kpis: DataFrame) -> DataFrame:
    """Dealer groups ranked by revenue, with their share of new vehicles."""
    agg = kpis.groupBy("group_id", "group_name").agg(
        F.sum("total_revenue").alias("ca"),
        F.sum("nb_listings").alias("nb_listings"),
        F.sum("nb_neuf").alias("_nb_neuf"),
    )
    agg = agg.withColumn("part_neuf_pct", round_ratio(F.col("_nb_neuf") * 100, "nb_listings", 1))
    # One global ranking over a handful of groups: the window has no partition.
    ranked = rank_within(agg, [], {"rank_ca": "ca"})
    return ranked.select("group_id", "group_name", "ca", "nb_listings", "part_neuf_pct", "rank_ca")


def used_price_by_model(detail: DataFrame, brand: str | None) -> DataFrame:
    """Mean used price per model of one brand (exact brand text).

    Pass None for ``brand`` when ``detail`` is already restricted to the brand.
    """
    if brand is not None:
        detail = detail.filter(F.col("brand") == F.lit(brand))
    used = detail.filter(F.col("etat") != labels.NEW)
    return used.groupBy("model").agg(
        F.count(F.lit(1)).alias("nb"),
        _mean_rounded("price").alias("prix_moyen"),
    )


def top_dealers_by_new(kpis: DataFrame, k: int = 10) -> DataFrame:
    """Dealers with the most new vehicles listed."""
    agg = kpis.groupBy("concession_id", "concession_name").agg(
        F.sum("nb_neuf").alias("nb_neuf"),
        F.sum("nb_listings").alias("nb_listings"),
    )
    return top_k(agg, [F.col("nb_neuf").desc(), F.col("concession_id").asc()], k)


# Named filters and their synonyms, as used in questions ("VN" is new, "VO" used).
FILTER_SYNONYMS = {
    "neuf": ("VN", "neuf", "neufs"),
    "occasion": ("VO", "occasion", "occasions"),
    "electrique": ("EV", "VE", "électrique"),
}


def named_filter(name: str, brands: tuple[str, str] | None = None) -> Column:
    """The predicate of a named filter, looked up by name or synonym.

    ``brand_a`` and ``brand_b`` select the two configured brands.
    """
    canonical = resolve_filter_name(name)
    if canonical == "neuf":
        return F.col("etat") == labels.NEW
    if canonical == "occasion":
        return F.col("etat") != labels.NEW
    if canonical == "electrique":
        return F.col("energy") == labels.ELECTRIC
    if canonical in ("brand_a", "brand_b"):
        if brands is None:
            raise ValueError("brand filters need the two configured brands")
        return F.col("brand") == F.lit(brands[0] if canonical == "brand_a" else brands[1])
    raise KeyError(name)


def resolve_filter_name(name: str) -> str:
    if name in FILTER_SYNONYMS or name in ("brand_a", "brand_b"):
        return name
    for canonical, synonyms in FILTER_SYNONYMS.items():
        if name in synonyms:
            return canonical
    raise KeyError(name)


def named_filters(df: DataFrame, *names: str, brands: tuple[str, str] | None = None) -> DataFrame:
    """Keep rows passing every named filter."""
    for name in names:
        df = df.filter(named_filter(name, brands))
    return df


def named_filter_counts(detail: DataFrame, brands: tuple[str, str]) -> DataFrame:
    """Rows kept by each named filter, counted in one pass."""
    names = ["neuf", "occasion", "electrique", "brand_a", "brand_b"]
    counts = detail.agg(*[F.count_if(named_filter(n, brands)).alias(f"f{i}") for i, n in enumerate(names)])
    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("filter"), F.col(f"f{i}").cast("long").alias("rows"))
                for i, n in enumerate(names)
            ]
        )
    )
    return counts.select(rows.alias("r")).select("r.*")


# Named measures and their synonyms.
MEASURE_SYNONYMS = {
    "ca_total": ("CA", "revenue"),
    "prix_moyen": ("average price",),
}


def resolve_measure_name(name: str) -> str:
    if name in MEASURE_SYNONYMS:
        return name
    for canonical, synonyms in MEASURE_SYNONYMS.items():
        if name in synonyms:
            return canonical
    raise KeyError(name)


MEASURES: dict[str, Callable[[], Column]] = {
    # Total revenue, summed from a mart's total_revenue.
    "ca_total": lambda: F.sum("total_revenue"),
    # Mean listing price over listing detail, rounded to 0 places.
    "prix_moyen": lambda: _mean_rounded("price"),
}


def named_measures(df: DataFrame, keys: list[str], *names: str) -> DataFrame:
    """Group by ``keys`` and compute measures named by name or synonym."""
    cols = [MEASURES[resolve_measure_name(n)]().alias(resolve_measure_name(n)) for n in names]
    return df.groupBy(*keys).agg(*cols)


def named_measures_by_group(kpis: DataFrame, detail: DataFrame) -> DataFrame:
    """Both named measures per group name: revenue from the KPIs, mean price from the detail."""
    revenue = named_measures(kpis, ["group_name"], "CA")
    price = named_measures(detail, ["group_name"], "average price").withColumnRenamed("group_name", "_price_group")
    joined = revenue.join(price, revenue["group_name"].eqNullSafe(price["_price_group"]), "full")
    return joined.select(
        F.coalesce(F.col("group_name"), F.col("_price_group")).alias("group_name"),
        "ca_total",
        "prix_moyen",
    )
