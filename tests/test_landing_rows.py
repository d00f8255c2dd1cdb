"""Every landed row arrives, whatever its file's age, columns and quotes.  All rows are made up for the tests."""

from __future__ import annotations

import os

import pytest

from forecourt.sources import store


def _land(folder, name: str, header: list[str], values: list[str]) -> None:
    day = folder / "sales" / "sale_date=2025-11-03"
    day.mkdir(parents=True, exist_ok=True)
    (day / name).write_text("".join(",".join(record) + "\n" for record in (header, values) if record), encoding="utf-8")


def test_unfinished_version_is_passed_over(spark, tmp_path):
    table = str(tmp_path / "table")
    store.write_version(spark.range(3), table)
    (tmp_path / "table" / "version=1").mkdir()
    assert store.read_latest(spark, table).count() == 3
    assert store.write_version(spark.range(5), table).endswith("version=2")
    assert store.read_latest(spark, table).count() == 5
