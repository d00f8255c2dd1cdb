"""Dealer car-sales analytics on Apache Spark.

Landed listing files flow through bronze and silver quality rules into four
gold marts (dealer-day KPIs, model performance, group scorecard and listing
detail).  On top of the marts the package provides tenant row security,
ready-made business questions, keyed entitlement changes, serving snapshots
and platform cost attribution.  Every operation is a function from Spark
DataFrames to a DataFrame, so the same code serves batch and streaming jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
