from __future__ import annotations

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F

from forecourt.functions.columns import utc_date
from forecourt.operators.joins import join_dimension
from forecourt.plans import listings, pipeline, planning, questions


def test_calendar_keeps_stored_rows_and_adds_missing_dates(spark, small_root):
    got = planning.build_calendar(spark, small_root, dt.date(2026, 1, 31), dt.date(2026, 2, 2)).collect()
    assert sorted((x.date_key, x.day_name, x.week_iso) for x in got) == [
        ("2026-01-31", "Samedi", 5),
        ("2026-02-01", "Dimanche", 5),
        ("2026-02-02", "Lundi", 6),
    ]
    assert planning.build_calendar(spark, small_root).count() == 123
    assert planning.build_calendar(spark, small_root, dt.date(2026, 1, 2), dt.date(2026, 1, 1)).count() == 0


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_utc_date_ignores_the_session_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        instants = spark.sql("SELECT timestamp_seconds(s) AS t FROM VALUES (-1), (0), (86399), (86400) AS v(s)")
        got = [x.d for x in instants.select(utc_date("t").alias("d")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [dt.date(1969, 12, 31), dt.date(1970, 1, 1), dt.date(1970, 1, 1), dt.date(1970, 1, 2)]


def test_questions_read_the_store_and_follow_changed_tables(spark, small_root, tmp_path):
    root = str(tmp_path / "tables")
    shutil.copytree(small_root, root, copy_function=shutil.copyfile)
    (tmp_path / "tables").chmod(0o755)
    before = pipeline.silver(spark, root).count()
    files = questions.top_dealers_by_revenue(spark, root).inputFiles()
    assert any("/concession_daily_kpis/" in f for f in files)
    assert not any("landed_listings" in f for f in files)
    landed = pipeline.landed(spark, small_root)
    landed.unionByName(landed).coalesce(1).write.parquet(str(tmp_path / "twice"))
    part = next((tmp_path / "twice").glob("*.parquet"))
    shutil.copyfile(part, f"{root}/landed_listings.parquet")
    (tmp_path / "tables" / ".landed_listings.parquet.crc").unlink(missing_ok=True)
    assert pipeline.silver(spark, root).count() == 2 * before


def test_a_dimension_that_outgrows_the_threshold_is_no_longer_broadcast(spark, tmp_path):
    facts = spark.range(1000).select(F.col("id").alias("key"))
    path = str(tmp_path / "dimension")

    def plan() -> str:
        joined = join_dimension(facts, spark.read.parquet(path), "key")
        return joined._jdf.queryExecution().executedPlan().toString()

    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # Smaller than the facts, so that only the dimension can be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    try:
        spark.range(10).select(F.col("id").alias("key")).coalesce(1).write.parquet(path)
        assert "BroadcastHashJoin" in plan()
        spark.range(100_000).select(F.col("id").alias("key")).coalesce(1).write.mode("overwrite").parquet(path)
        assert "BroadcastHashJoin" not in plan()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_rejected_and_accepted_rows_are_all_landed_rows(spark, odd_root):
    rejected = listings.rejected_listings(spark, odd_root)
    landed = pipeline.landed(spark, odd_root)
    assert rejected.count() + pipeline.silver(spark, odd_root).count() == landed.count()
    assert rejected.filter("recovered AND listing_id IS NULL").isEmpty()
    assert not rejected.filter("array_contains(reasons, 'valid_price') AND price IS NULL").isEmpty()
    assert rejected.filter("price IS NULL AND NOT array_contains(reasons, 'valid_price')").isEmpty()
