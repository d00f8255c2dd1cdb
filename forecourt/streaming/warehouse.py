"""A store of bronze, silver and marts in which each run shows whole or not at all.

Layout of a store folder::

    _states/<number>.json     what readers see after each run
    load-<id>/                everything that one full load began
        _progress/            the stream's checkpoint: which files it has taken
        bronze_listings/batch=<n>/, silver_listings/batch=<n>/sale_month=YYYY-MM/, rule_counts/batch=<n>/
        <table>/run=<n>/sale_month=YYYY-MM/     totals, marts and their serving copies

A run moves new files through bronze and silver, adds the new listings to the
stored totals of the sale months they touch, and writes the marts of those months
from the totals, without reading an old listing.  Then it replaces the serving
copies of marts with valid keys.  All of this goes to new folders.  Only the last
step, a new state file, makes them visible, so tables, progress and copies change
together.  A run that was killed leaves the state before it, and the next one goes
on from the stream's checkpoint: batches that no state names yet are taken up.

A full load starts in a folder of its own, so readers keep the old tables until
it ends.  A state file is never overwritten: of two runs at once, the later to end
fails, and its work is taken up by the next.  Changed dimensions need a full load.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecourt.operators import marts, quality
from forecourt.sources import store
from forecourt.sources.tables import LANDED_LISTINGS

TOTALS = {"day_totals": marts.DAY_TOTALS, "price_totals": marts.PRICE_TOTALS}
COMMENTS = {
    "bronze_listings": ("bronze", "Landed listings with a positive price, typed"),
    "silver_listings": ("silver", "Listings that keep all rules, with vehicle age"),
    "concession_daily_kpis": ("gold", "Sales of each dealer and day"),
    "model_performance": ("gold", "Sales and prices of each model version and month"),
    "group_scorecard": ("gold", "Sales and ranks of each dealer group and month"),
    "listings_detail": ("gold", "Every listing with its dealer and calendar day"),
}
RULE_COUNTS = "stage string, rule string, action string, violations long"


class Warehouse:
    """The store in one folder, as its newest state shows it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _numbers(self) -> list[int]:
        return sorted(int(m[1]) for f in store.list_files(self.spark, f"{self.root}/_states") if (m := re.fullmatch(r"(\d+)\.json", f)))

    def _state(self, number: int) -> dict:
        return json.loads(store.read_text(self.spark, f"{self.root}/_states/{number}.json"))

    def state(self) -> dict | None:
        """The newest state, or None before the first load."""
        numbers = self._numbers()
        return self._state(numbers[-1]) if numbers else None

    def read(self, table: str, months: list[str] | None = None, state: dict | None = None) -> DataFrame:
        """A table, or some sale months of it; serving copies are named ``serving_<mart>``."""
        state = state or self.state()
        if state is None or table not in state["schemas"]:
            raise FileNotFoundError(f"{self.root} holds no {table}")
        schema = T.StructType.fromJson(state["schemas"][table])
        found = state["tables"].get(table, {})
        folders = [f"{self.root}/{f}" for month, parts in found.items() if months is None or month in months for f in parts]
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def run(
        self,
        stream: DataFrame,
        dealers: DataFrame,
        calendar: DataFrame,
        to_landed: Callable[[DataFrame], DataFrame] = lambda batch: batch,
        full: bool = False,
        note: str | None = None,
    ) -> dict:
        """Load the files that ``stream`` has new, or with ``full`` all of them, and return the state afterwards.

        ``to_landed`` turns a micro-batch into landed rows.  ``note`` is kept with
        the state.  A run without new files writes nothing.
        """
        old = self.state()
        if old is None or full:
            fresh = {"load": f"load-{uuid.uuid4().hex}", "batch": -1, "tables": {}, "schemas": {}, "copied": {}, "repeated": []}
            new = fresh | {"number": old["number"] + 1 if old else 0}
            # Serving copies stay until the new marts have passed their check.
            for part in ("tables", "schemas") if old else ():
                new[part] = {k: v for k, v in old[part].items() if k.startswith("serving_")}
        else:
            new = json.loads(json.dumps(old)) | {"number": old["number"] + 1}
        folder = f"{self.root}/{new['load']}"
        query = stream.writeStream.foreachBatch(self._batch_writer(folder, to_landed))
        query.option("checkpointLocation", f"{folder}/_progress").trigger(availableNow=True).start().awaitTermination()
        done = [int(d.removeprefix("batch=")) for d in store.list_dirs(self.spark, f"{folder}/rule_counts")]
        batches = sorted(b for b in done if b > new["batch"])
        if not batches and old is not None and not full:
            return old
        self._add_batches(new, batches)
        self._refresh_marts(new, batches, dealers, calendar)
        self._copy_marts(new)
        new |= {"batch": max(batches, default=-1), "batches": batches, "note": note}
        store.create_text(self.spark, f"{self.root}/_states/{new['number']}.json", json.dumps(new))
        return new

    def history(self) -> DataFrame:
        """What each run since the last full load added: ``number``, ``note``, rows by table, and ``revenue``, the summed price of the detail."""
        states = [s for s in map(self._state, self._numbers()) if s["load"] == self.state()["load"]]
        runs = self.spark.createDataFrame([(s["number"], s["note"], s["batches"]) for s in states], "number int, note string, batches array<int>")
        batches = runs.select("number", F.explode("batches").alias("batch"))
        folder = f"{self.root}/{states[-1]['load']}"
        for table, run in (("bronze_listings", "batch"), ("silver_listings", "batch"), ("listings_detail", "run")):
            # Every run writes the rows it adds to folders of its own.
            rows = self.spark.read.schema(f"price int, {run} int").parquet(f"{folder}/{table}")
            added = rows.groupBy(run).agg(F.count(F.lit(1)).alias(table), F.sum(F.col("price").cast("long")).alias("revenue"))
            if run == "batch":
                added = added.join(batches, "batch").groupBy("number").agg(F.sum(table).alias(table))
            runs = runs.join(added.withColumnRenamed("run", "number"), "number", "left")
        return runs.drop("batches").fillna(0)

    def _batch_writer(self, folder: str, to_landed: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
        """Write one micro-batch; replayed after a failure, it replaces its own folders."""

        def write(batch: DataFrame, number: int) -> None:
            spark = batch.sparkSession
            counts = []
            rows, ended = to_landed(batch), None
            for stage, clean, rules in (
                ("bronze", quality.bronze_listings, quality.BRONZE_RULES),
                ("silver", quality.silver_listings, quality.SILVER_RULES),
            ):
                seen = Observation()
                clean_rows = clean(rows, observation=seen)
                ended = f"{folder}/{stage}_listings/batch={number}"
                if stage == "silver":
                    store.write_parts(clean_rows.withColumn("sale_month", F.date_format("sale_date", "yyyy-MM")), ended, "sale_month")
                else:
                    clean_rows.write.mode("overwrite").parquet(ended)
                # Rules are counted while the rows are written, so each row is read once.
                counts += [(stage, r.name, r.action, seen.get[r.name]) for r in rules]
                rows = spark.read.schema(clean_rows.schema).parquet(ended)
            spark.createDataFrame(counts, RULE_COUNTS).coalesce(1).write.mode("overwrite").parquet(f"{folder}/rule_counts/batch={number}")

        return write

    def _months(self, path: str) -> list[str]:
        """The sale months of a folder, from the names of its parts."""
        return [d.removeprefix("sale_month=") for d in store.list_dirs(self.spark, f"{self.root}/{path}") if d.startswith("sale_month=")]

    def _add(self, state: dict, table: str, schema: T.StructType, path: str, replace: bool = False) -> None:
        parts = state["tables"].setdefault(table, {})
        state["schemas"][table] = json.loads(schema.json())
        for month in self._months(path):
            parts[month] = [*([] if replace else parts.get(month, [])), f"{path}/sale_month={month}"]

    def _add_batches(self, state: dict, batches: list[int]) -> None:
        typed = self.spark.createDataFrame([], LANDED_LISTINGS)
        bronze = quality.bronze_listings(typed)
        state["schemas"]["bronze_listings"] = json.loads(bronze.schema.json())
        state["schemas"]["rule_counts"] = json.loads(self.spark.createDataFrame([], RULE_COUNTS).schema.json())
        state["schemas"]["silver_listings"] = json.loads(quality.silver_listings(bronze).schema.json())
        for batch in batches:
            for table in ("bronze_listings", "rule_counts"):
                state["tables"].setdefault(table, {}).setdefault("", []).append(f"{state['load']}/{table}/batch={batch}")
            silver = f"{state['load']}/silver_listings/batch={batch}"
            self._add(state, "silver_listings", T.StructType.fromJson(state["schemas"]["silver_listings"]), silver)

    def _write(self, state: dict, table: str, rows: DataFrame, keys: tuple[str, ...], replace: bool = True) -> None:
        """Write the sale months in ``rows`` to a new folder, sorted by ``keys``, and put them into the state."""
        month = F.format_string("%04d-%02d", "year", "month") if "sale_date" not in rows.columns else F.date_format("sale_date", "yyyy-MM")
        path = f"{state['load']}/{table}/run={state['number']}"
        store.materialize(rows.withColumn("sale_month", month), f"{self.root}/{path}", keys, ["sale_month"], ranged=False)
        self._add(state, table, rows.schema, path, replace)

    def _refresh_marts(self, state: dict, batches: list[int], dealers: DataFrame, calendar: DataFrame) -> None:
        """Add the listings of new batches to the totals of their months, and rewrite the marts of these months."""
        paths = [f"{state['load']}/silver_listings/batch={b}" for b in batches]
        months = sorted({m for p in paths for m in self._months(p)})
        schema = T.StructType.fromJson(state["schemas"]["silver_listings"])
        added = [f"{self.root}/{p}/sale_month={m}" for p in paths for m in self._months(p)]
        silver = self.spark.read.schema(schema).parquet(*added) if added else self.spark.createDataFrame([], schema)

        def total(table: str) -> None:
            new = getattr(marts, table)(silver)
            stored = [self.read(table, months, state)] if table in state["schemas"] else []
            rows = marts.add_totals(new.unionByName(stored[0]), TOTALS[table]) if stored else new
            self._write(state, table, rows, TOTALS[table][:2])

        def mart(table: str) -> None:
            of_days, of_prices = (self.read(t, months, state) for t in TOTALS)
            rows = {
                "concession_daily_kpis": lambda: marts.kpis_of(of_days, dealers, calendar),
                "model_performance": lambda: marts.models_of(of_prices),
                "group_scorecard": lambda: marts.scorecard_of(of_days, dealers),
                "listings_detail": lambda: marts.listings_detail(silver, dealers, calendar),
            }[table]()
            if table == "listings_detail":
                # Its rows are single listings, so new ones are added to the month's.
                rows = rows.select(*marts.DETAIL_COLUMNS)
            self._write(state, table, rows, marts.MART_CLUSTERING[table], replace=table != "listings_detail")

        self._at_once(total, TOTALS)
        self._at_once(mart, marts.MART_KEYS)

    def _copy_marts(self, state: dict) -> None:
        """Bring the serving copies of marts with valid keys up to date; others keep the copy they have."""

        def copy(mart: str) -> None:
            parts, copied = state["tables"].get(mart, {}), state["copied"].setdefault(mart, {})
            changed = [m for m in parts if copied.get(m) != parts[m]]
            keys = marts.MART_KEYS[mart]
            # Only keys without a date can repeat across months.  Listings are never removed, so their ids stay repeated.
            dated = {"sale_date", "month"} & set(keys)
            if not changed or mart in state["repeated"]:
                return
            check = store.key_check(self.read(mart, changed if dated else None, state), keys).first()
            if check["null_keys"] or check["duplicate_keys"]:
                state["repeated"] += [] if dated else [mart]
                return
            if not copied:
                state["tables"].pop(f"serving_{mart}", None)
            self._write(state, f"serving_{mart}", self.read(mart, changed, state), marts.MART_CLUSTERING[mart])
            copied |= {m: parts[m] for m in changed}

        self._at_once(copy, marts.MART_KEYS)

    @staticmethod
    def _at_once(work: Callable[[str], None], names) -> None:
        """Submit independent jobs together, so Spark can fill its executors with their tasks."""
        with ThreadPoolExecutor(max_workers=len(names)) as pool:
            for job in [pool.submit(work, name) for name in names]:
                job.result()

    def publish(self, database: str) -> None:
        """Name the tables of the newest state in a database, each with its comment and quality tier."""
        state = self.state()
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{self.root}/_database'")
        for table, (tier, comment) in COMMENTS.items():
            folders = [f for parts in state["tables"].get(table, {}).values() for f in parts]
            columns = T.StructType.fromJson(state["schemas"][table]).names
            source = f"parquet.`{self.root}/{{{','.join(folders)}}}`" if folders else "VALUES (NULL) AS none(x) WHERE false"
            chosen = ", ".join(columns if folders else [f"x AS {c}" for c in columns])
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {database}.{table} COMMENT '{comment}' TBLPROPERTIES ('quality' = '{tier}') AS SELECT {chosen} FROM {source}"
            )
