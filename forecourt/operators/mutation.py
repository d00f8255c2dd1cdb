"""Keyed table changes expressed as DataFrame rewrites.

Parquet tables cannot be updated in place, so a change produces the next
version of the table as a new DataFrame; ``forecourt.sources.store`` writes it
to a new location and repoints readers.  All operations are joins and unions
on the key, so they scale with the table and never collect rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UPSERT = "upsert"
DELETE = "delete"


def _same_key(left: DataFrame, right: DataFrame, keys: list[str]):
    """Null-safe equality on every key column: a NULL key matches a NULL key."""
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"_key_{k}"])
        cond = c if cond is None else cond & c
    return cond


def upsert(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Replace every column of matched rows, insert unmatched rows, keep the rest.

    Keys match null-safely, so a NULL key is a key like any other.
    ``source`` must hold at most one row per key; see :func:`latest_by_key`.
    """
    source_keys = source.select(*[source[k].alias(f"_key_{k}") for k in keys]).distinct()
    kept = target.join(source_keys, _same_key(target, source_keys, keys), "left_anti")
    return kept.unionByName(source.select(*target.columns))


def delete_where(target: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where the predicate is true; a NULL result keeps the row."""
    return target.filter(~F.coalesce(predicate, F.lit(False)))


def insert_rows(target: DataFrame, rows: DataFrame) -> DataFrame:
    """Append rows, matching columns by name."""
    return target.unionByName(rows.select(*target.columns))


def latest_by_key(changes: DataFrame, keys: list[str], order_col: str) -> DataFrame:
    """The last change per key in ``order_col`` order."""
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc())
    return changes.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") == 1).drop("_rank")


def apply_changes(
    target: DataFrame,
    changes: DataFrame,
    keys: list[str],
    order_col: str = "change_id",
    action_col: str = "action",
) -> DataFrame:
    """Apply ordered upsert and delete changes to a keyed table.

    An upsert replaces the whole row of its key and a delete removes it, so
    each key's final state is decided by its last change alone; applying the
    changes one by one in ``order_col`` order gives the same table.  The same
    changes applied twice leave the table unchanged.
    """
    last = latest_by_key(changes, keys, order_col)
    upserts = last.filter(F.col(action_col) == UPSERT).select(*target.columns)
    changed = last.select(*[last[k].alias(f"_key_{k}") for k in keys])
    untouched = target.join(changed, _same_key(target, changed, keys), "left_anti")
    return untouched.unionByName(upserts)
