"""Calendar, expected-volume and keyed-assignment operators.

These are the table operations behind building a calendar dimension,
planning expected daily volume per dealer, expanding counts into slots and
assigning stable buckets or categories.  Dates and counts are generated with
``sequence`` and ``explode`` on each input row, never with joins that pair
every row with every other.  Draws come from an MD5 of the row key and a
salt, so they are the same under any partitioning, on any engine.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.functions import labels
from forecourt.functions.columns import iso_weekday, keyed_unit_hash

_FACTOR = "decimal(6,3)"


def date_range(start, end) -> Column:
    """Array of dates from ``start`` to ``end`` inclusive; empty when ``end`` is before ``start``."""
    s, e = F.lit(start).cast("date"), F.lit(end).cast("date")
    return F.when(e >= s, F.sequence(s, e)).otherwise(F.array().cast("array<date>"))


def calendar_attributes(d: Column) -> list[Column]:
    """Calendar columns of a DATE: key, ISO weekday, French day name, weekend flag, ISO week, month, quarter, year."""
    dow = iso_weekday(d)
    names = F.array(*[F.lit(n) for n in labels.DAY_NAMES])
    return [
        F.date_format(d, "yyyy-MM-dd").alias("date_key"),
        dow.cast("long").alias("day_of_week"),
        F.element_at(names, dow).alias("day_name"),
        (dow >= 6).alias("is_weekend"),
        F.weekofyear(d).cast("long").alias("week_iso"),
        F.month(d).cast("long").alias("month"),
        F.quarter(d).cast("long").alias("quarter"),
        F.year(d).cast("long").alias("year"),
    ]


def calendar_dimension(source: DataFrame, start, end) -> DataFrame:
    """One calendar row per date from ``start`` to ``end``.

    ``source`` is any one-row DataFrame the dates are generated from;
    ``start`` and ``end`` may be literals or scalar columns.
    """
    days = source.select(F.explode(date_range(start, end)).alias("_d"))
    return days.select(*calendar_attributes(F.col("_d")))


def _factor_map(factors: dict) -> Column:
    pairs = []
    for k, v in factors.items():
        pairs += [F.lit(k), F.lit(Decimal(str(v))).cast(_FACTOR)]
    return F.create_map(*pairs)


def expected_volume(
    size: Column,
    d: Column,
    base: float = labels.BASE_DAILY_VOLUME,
    size_factors: dict = labels.SIZE_FACTORS,
    month_factors: dict = labels.MONTH_FACTORS,
    weekday_factors: dict = labels.WEEKDAY_FACTORS,
    lo: int = labels.MIN_DAILY_VOLUME,
    hi: int = labels.MAX_DAILY_VOLUME,
    closed: tuple[int, ...] = labels.CLOSED_WEEKDAYS,
) -> Column:
    """Expected listings of a dealer on a day: 0 when closed, else the whole part of
    ``base * size * month * weekday`` factors clamped to ``lo..hi``.

    Factors are exact decimals, so the whole part is never off by one from
    floating-point error.  Months and weekdays without a factor use 1.
    """
    one = F.lit(Decimal("1")).cast(_FACTOR)
    s = F.element_at(_factor_map(size_factors), size)
    m = F.coalesce(F.try_element_at(_factor_map(month_factors), F.month(d)), one)
    w = F.coalesce(F.try_element_at(_factor_map(weekday_factors), iso_weekday(d)), one)
    raw = F.floor(F.lit(Decimal(str(base))).cast(_FACTOR) * s * m * w)
    clamped = F.least(F.greatest(raw, F.lit(lo)), F.lit(hi))
    return F.when(iso_weekday(d).isin(*closed), F.lit(0)).otherwise(clamped).cast("int")


def seasonal_expectation(dealers: DataFrame, start, end, **factors) -> DataFrame:
    """Expected volume for every dealer and every date of the span (0 on closed days)."""
    days = dealers.select("concession_id", "size", F.explode(date_range(start, end)).alias("sale_date"))
    return days.select("concession_id", "sale_date", expected_volume(F.col("size"), F.col("sale_date"), **factors).alias("expected"))


def expand_by_count(df: DataFrame, count_col: str, slot_col: str = "slot") -> DataFrame:
    """Turn a row with count n into n rows numbered 1..n; rows with n <= 0 or NULL give none."""
    kept = df.filter(F.col(count_col) > 0)
    return kept.withColumn(slot_col, F.explode(F.sequence(F.lit(1), F.col(count_col).cast("int")))).drop(count_col)


def fit_seasonal_factors(silver: DataFrame, source: DataFrame, start, end, closed=labels.CLOSED_WEEKDAYS) -> DataFrame:
    """Month and weekday volume factors relative to the mean over open days of the span.

    Listings are counted per day first; the day table (one row per open day
    of the span, from ``source``) then carries those counts into month and
    weekday averages, so every later step works on a few hundred rows.
    """
    days = source.select(F.explode(date_range(start, end)).alias("sale_date")).filter(
        ~iso_weekday("sale_date").isin(*closed)
    )
    per_day = silver.groupBy("sale_date").agg(F.count(F.lit(1)).alias("n"))
    counted = days.join(per_day, "sale_date", "left").select(
        "sale_date", F.coalesce("n", F.lit(0)).alias("n"), F.month("sale_date").alias("m"), iso_weekday("sale_date").alias("w")
    )
    overall = counted.agg((F.sum("n") / F.count(F.lit(1))).alias("overall"))
    overall_value = overall.select("overall").scalar()
    by_month = counted.groupBy(F.col("m").alias("value")).agg(
        (F.sum("n") / F.count(F.lit(1))).alias("mean")
    ).select(F.lit("month").alias("kind"), "value", "mean")
    by_weekday = counted.groupBy(F.col("w").alias("value")).agg(
        (F.sum("n") / F.count(F.lit(1))).alias("mean")
    ).select(F.lit("weekday").alias("kind"), "value", "mean")
    return by_month.unionByName(by_weekday).select(
        "kind", F.col("value").cast("int").alias("value"), (F.col("mean") / overall_value).alias("factor")
    )


def next_open_date(dates: DataFrame, date_col: str, start, closed=labels.CLOSED_WEEKDAYS) -> DataFrame:
    """One row: the latest date and the first open day after it (``start`` when there is none)."""
    latest = dates.agg(F.max(date_col).alias("latest_date"))
    following = F.filter(
        F.sequence(F.date_add("latest_date", 1), F.date_add("latest_date", 7)),
        lambda d: ~iso_weekday(d).isin(*closed),
    )
    first_open = F.when(F.col("latest_date").isNull(), F.lit(start).cast("date")).otherwise(F.element_at(following, 1))
    return latest.select("latest_date", first_open.alias("next_date"))


def stable_bucket(df: DataFrame, key: str, n: int, salt: str, out: str = "bucket") -> DataFrame:
    """A bucket in ``0..n-1`` from the MD5 of ``key || ':' || salt``; independent of layout."""
    return df.withColumn(out, F.pmod(keyed_unit_hash(key, salt=salt), F.lit(n)).cast("int"))


def weighted_assign(
    df: DataFrame,
    key: str,
    stratum: Column,
    weights: dict[str, list[tuple[str, float]]],
    salt: str,
    out: str = "category",
) -> DataFrame:
    """A category per row in set proportions within each stratum, from a keyed uniform draw.

    The draw is the row key's MD5 value scaled to [0, 1); each stratum lists
    ``(category, weight)`` pairs whose cumulative shares are the thresholds.
    Rows of a stratum without weights get NULL.
    """
    u = keyed_unit_hash(key, salt=salt) / F.lit(float(2**32))
    choice = None
    for name, pairs in weights.items():
        total = float(sum(w for _, w in pairs))
        inner = None
        cumulative = 0.0
        for category, w in pairs:
            if w <= 0:
                continue
            cumulative += w / total
            cond = u < F.lit(cumulative)
            inner = F.when(cond, F.lit(category)) if inner is None else inner.when(cond, F.lit(category))
        if inner is None:
            continue
        last = [c for c, w in pairs if w > 0][-1]
        branch = inner.otherwise(F.lit(last))
        choice = F.when(stratum == name, branch) if choice is None else choice.when(stratum == name, branch)
    return df.withColumn("draw", u).withColumn(out, choice if choice is not None else F.lit(None).cast("string"))


def region_coverage(dealers: DataFrame, groups: DataFrame) -> DataFrame:
    """For each dealer, the groups whose regions include its region, and whether its own group is one."""
    covered = groups.select("group_id", F.explode("regions").alias("region")).distinct()
    covering = covered.groupBy("region").agg(F.array_sort(F.collect_set("group_id")).alias("covering_groups"))
    joined = dealers.select("concession_id", "region", "group_id").join(covering, "region", "left")
    groups_col = F.coalesce(F.col("covering_groups"), F.array().cast("array<string>"))
    return joined.select(
        "concession_id",
        "region",
        groups_col.alias("covering_groups"),
        F.array_contains(groups_col, F.col("group_id")).alias("own_group_covers"),
    )


def open_days(df: DataFrame, date_col: str, closed: tuple[int, ...] = labels.CLOSED_WEEKDAYS) -> DataFrame:
    """Rows whose date falls on an open weekday (ISO weekdays in ``closed`` are removed)."""
    return df.filter(~iso_weekday(date_col).isin(*closed))


def composite_key(entity: Column, d: Column, seq: Column, width: int = 4) -> Column:
    """``<entity>-<yyyyMMdd>-<sequence>``, the sequence left-padded with zeros to ``width`` digits.

    Sequences longer than ``width`` keep all their digits instead of being cut.
    """
    digits = seq.cast("string")
    padded = F.when(F.length(digits) >= width, digits).otherwise(F.lpad(digits, width, "0"))
    return F.concat_ws("-", entity, F.date_format(d, "yyyyMMdd"), padded)


def hash_assign(df: DataFrame, key: str, members: DataFrame, member_key: str, salt: str = "") -> DataFrame:
    """Give each row a stable member of a small dimension: keyed hash modulo the member count.

    Members are numbered in ``member_key`` order; the numbering and the count
    are computed on the (small) dimension and joined back by number, so no
    member list passes through the driver.
    """
    numbered = members.withColumn("_member_no", F.row_number().over(Window.orderBy(member_key)) - 1)
    count = members.agg(F.count(F.lit(1))).scalar()
    slot = F.pmod(keyed_unit_hash(key, salt=salt), count)
    assigned = df.withColumn("_member_no", slot)
    return assigned.join(numbered, "_member_no").drop("_member_no")


def assign_by_coverage(entities: DataFrame, owners: DataFrame, region_col: str = "region", salt: str = "") -> DataFrame:
    """Pick one owner per entity: among owners whose ``regions`` cover the entity's region, else among all.

    The pick is the owner with the smallest keyed hash of (entity, owner), so
    it is stable and spreads entities across owners.  ``entities`` has
    ``entity_id`` and ``region``; ``owners`` has ``owner_id`` and ``regions``.
    """
    covering = owners.select("owner_id", F.explode("regions").alias(region_col)).distinct()
    candidates = entities.join(covering, region_col, "left")
    ranked = candidates.withColumn("_h", keyed_unit_hash("entity_id", "owner_id", salt=salt))
    covered = ranked.filter(F.col("owner_id").isNotNull()).groupBy("entity_id").agg(
        F.min_by("owner_id", "_h").alias("owner_id")
    )
    uncovered = entities.join(covered, "entity_id", "left_anti")
    fallback = hash_assign(uncovered, "entity_id", owners.select("owner_id"), "owner_id", salt)
    return covered.unionByName(fallback.select("entity_id", "owner_id"))
