"""Approximate aggregates for large data: quantiles, distinct counts and heavy hitters.

``percentile_approx`` and ``approx_count_distinct`` keep a fixed-size sketch
per group that merges across tasks, so memory does not grow with the rows of
a group.  Heavy hitters over a bounded key set (models) are counted exactly
with partial aggregation, which already bounds the shuffle to one row per key
per task; exact counts satisfy any stated error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# percentile_approx accuracy: rank error at most rows / ACCURACY.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_median_by(df: DataFrame, key: str, value: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per non-null key: rows with a value, and an approximate median value."""
    rows = df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())
    return rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(value, 0.5, accuracy).cast("int").alias(f"median_{value}"),
    )


def approx_distinct_by(df: DataFrame, keys: list, col: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per group: an estimate of distinct ``col`` values and the exact row count."""
    return df.groupBy(*keys).agg(
        F.approx_count_distinct(col, rsd).cast("double").alias("distinct_listings"),
        F.count(F.lit(1)).alias("rows"),
    )


def top_counts(df: DataFrame, key: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-null keys with their counts, ties broken by key."""
    counts = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("est_count"))
    return counts.orderBy(F.col("est_count").desc(), F.col(key).asc()).limit(k)
