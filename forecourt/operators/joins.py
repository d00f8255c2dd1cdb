"""Joins between growing facts and small, fixed-size tables.

Nothing here forces a broadcast: Spark sends the smaller side to every task
while its files are below ``spark.sql.autoBroadcastJoinThreshold``, and
shuffles both sides once it has grown beyond that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(fact: DataFrame, dim: DataFrame, key: str) -> DataFrame:
    """Inner equi join to a dimension; facts whose key is unknown or NULL drop out."""
    return fact.join(dim, key, "inner")


def calendar_attributes(calendar: DataFrame) -> DataFrame:
    """Calendar rows keyed by a DATE, with the attributes the marts carry."""
    return calendar.select(
        F.try_to_date("date_key", "yyyy-MM-dd").alias("_calendar_date"),
        "day_name",
        "is_weekend",
        "week_iso",
        "month",
        "quarter",
        "year",
    )


def join_calendar(fact: DataFrame, calendar: DataFrame, date_col: str = "sale_date") -> DataFrame:
    """Left join of a DATE column to the calendar's string key.

    Dates the calendar does not cover keep their row with NULL attributes.
    The key is converted on the small calendar side, so the fact column is
    compared as it is.
    """
    cal = calendar_attributes(calendar)
    joined = fact.join(cal, fact[date_col] == cal["_calendar_date"], "left")
    return joined.drop("_calendar_date")


def join_valid_at(
    fact: DataFrame,
    versions: DataFrame,
    key: str,
    ts: str,
    start: str,
    end: str,
) -> DataFrame:
    """Inner interval join: same key, ``ts >= start`` and (``ts < end`` or no end).

    The key equality drives a hash join and the interval is a residual
    condition; versions per key are few.  Overlapping versions each match, and
    a fact with no valid version drops out.
    """
    v = versions.withColumnRenamed(key, "_version_key")
    cond = (
        (fact[key] == v["_version_key"])
        & (fact[ts] >= v[start])
        & (v[end].isNull() | (fact[ts] < v[end]))
    )
    return fact.join(v, cond, "inner").drop("_version_key")
