"""Stored tables: snapshots, dimension loads, create-if-absent and single-day landing (rows made up for the tests)."""

from __future__ import annotations

import glob
import os
import tempfile
import uuid

from pyspark.sql import functions as F

from forecourt.plans import reports
from forecourt.sources import store
from forecourt.sources.tables import ENTITLEMENTS


def test_snapshot_rejects_bad_keys_and_keeps_the_previous_copy(spark):
    target = tempfile.mkdtemp(prefix="forecourt-serving-") + "/mart"
    good = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v long")
    bad = spark.createDataFrame([("a", 1), ("a", 3), (None, 4)], "k string, v long")
    first = store.publish_snapshot(good, target, ["k"])
    assert first == {"rows": 2, "null_keys": 0, "duplicate_keys": 0, "published": True}
    rejected = store.publish_snapshot(bad, target, ["k"])
    assert rejected == {"rows": 3, "null_keys": 1, "duplicate_keys": 2, "published": False}
    assert sorted(map(tuple, store.read_latest(spark, target).collect())) == [("a", 1), ("b", 2)]
    store.publish_snapshot(good.withColumn("v", F.col("v") * 10), target, ["k"])
    assert sorted(map(tuple, store.read_latest(spark, target).collect())) == [("a", 10), ("b", 20)]


def test_dimension_load_replaces_rows_and_sets_properties(spark):
    location = tempfile.mkdtemp(prefix="forecourt-dims-")
    database = "dims_" + uuid.uuid4().hex[:8]
    store.ensure_database(spark, database, location)
    schema = ENTITLEMENTS
    rows = spark.createDataFrame([("u1", "G1", "n1", False), ("u2", None, None, True)], schema)
    for _ in range(2):
        store.load_dimension(rows, f"{database}.grants", schema, "Grants, replaced whole", {"quality": "dimension"})
    assert spark.table(f"{database}.grants").count() == 2
    props = store.table_properties(spark, f"{database}.grants")
    assert props.get("quality") == "dimension" and props.get("comment") == "Grants, replaced whole"


def test_ensure_table_keeps_existing_rows(spark):
    location = tempfile.mkdtemp(prefix="forecourt-table-")
    name = "acl_" + uuid.uuid4().hex[:8] + ".mapping"
    assert store.ensure_table(spark, name, ENTITLEMENTS, location)
    spark.createDataFrame([("u1", "G1", "n1", False)], ENTITLEMENTS).write.insertInto(name)
    assert not store.ensure_table(spark, name, ENTITLEMENTS, location)
    assert spark.table(name).count() == 1


def test_parts_are_written_without_sorting_the_rows(spark, tmp_path):
    path = str(tmp_path / "parts")
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "concat('m', id % 3) AS part")
    store.write_parts(rows, path, "part")
    # In one task, neighbours in a file are as far apart as they came.
    file = spark.read.parquet(f"{path}/part=m1").select("id").collect()
    assert [r.id for r in file] == list(range(1, 100, 3))
    store.write_parts(rows.selectExpr("id", "concat('m', id % 40) AS part"), path, "part")
    assert spark.read.parquet(path).selectExpr("count(*)", "count(DISTINCT part)", "sum(id)").first() == (100, 40, 4950)
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_relanded_report_counts_distinct_values_of_relanded_listings_only(spark, small_root):
    plan = reports.relanded_listing_report(spark, small_root)._jdf.queryExecution().optimizedPlan().toString()
    assert "Expand" in plan and "> 1" in plan[plan.index("Expand") :]
