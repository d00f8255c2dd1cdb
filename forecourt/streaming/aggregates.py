"""Running aggregates and first-copy deduplication over landing streams.

Streaming state lives in the query checkpoint (Spark's state store, keyed and
partitioned like a shuffle), so a restarted query resumes without counting a
row twice.  Results that change over time are kept as a log of changes: each
micro-batch writes only the keys whose totals it changed, in a folder of its own
that a replay replaces, and readers take the newest row of each key.  None of the streams uses a watermark: late rows update their own
old day or month and are never dropped; state grows with the number of keys
(dealer-days, listing ids, usage days), not with rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecourt.functions.columns import utc_date, violation
from forecourt.operators import cost as cost_ops
from forecourt.operators import quality
from forecourt.sources import store

FIRST_COPY_COLUMNS = quality.LISTING_COLUMNS + ("source_file", "landed_at")


def changes_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function storing the rows that a micro-batch changed."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    return write


def read_current(spark: SparkSession, target: str, keys: list[str]) -> DataFrame:
    """The newest row of each key (NULL a value) among all changes whose write ended."""
    found = [f"{target}/{d}" for d in store.list_dirs(spark, target)]
    found = [d for d in found if store.path_exists(spark, f"{d}/_SUCCESS")]
    changes = spark.read.option("basePath", target).parquet(*found)
    values = [c for c in changes.columns if c not in (*keys, "batch")]
    newest = F.max_by(F.struct(*values), "batch").alias("newest")
    return changes.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def run_available(
    df: DataFrame,
    checkpoint: str,
    output_mode: str = "update",
    writer: Callable[[DataFrame, int], None] | None = None,
    path: str | None = None,
) -> None:
    """Process everything available now, then stop."""
    w = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if writer is not None:
        query = w.foreachBatch(writer).start()
    else:
        query = w.format("parquet").start(path)
    query.awaitTermination()


def silver_stream(landed_stream: DataFrame) -> DataFrame:
    """Landed rows through the bronze and silver rules, as a stream."""
    return quality.silver_listings(quality.bronze_listings(landed_stream))


def dealer_day_counts(silver: DataFrame) -> DataFrame:
    """Listings and revenue per dealer (NULL a value) and sale day."""
    return silver.groupBy("concession_id", "sale_date").agg(
        F.count(F.lit(1)).alias("nb_listings"), F.sum(F.col("price").cast("long")).alias("revenue")
    )


def first_copy_writer(target: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function adding the first copy of each new listing id to a table.

    Among copies arriving together, the earliest ``landed_at`` wins, then the
    smallest ``source_file``, then the smallest listing values, NULLs first.
    Ids written by earlier batches are known from the table itself, so a
    restart emits none twice, and a replayed batch replaces its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        order = ["landed_at", "source_file", *(c for c in quality.LISTING_COLUMNS if c != "listing_id")]
        copy = F.row_number().over(Window.partitionBy("listing_id").orderBy(*[F.col(c).asc_nulls_first() for c in order]))
        first = batch.select(*FIRST_COPY_COLUMNS, copy.alias("_copy")).filter("_copy = 1").drop("_copy")
        earlier = [d for d in store.list_dirs(batch.sparkSession, target) if int(d.removeprefix("batch_")) < batch_id]
        if earlier:
            emitted = batch.sparkSession.read.schema("listing_id string").parquet(*[f"{target}/{d}" for d in earlier])
            first = first.join(emitted, "listing_id", "left_anti")
        first.write.mode("overwrite").parquet(f"{target}/batch_{batch_id}")

    return write


def read_first_copies(spark: SparkSession, target: str) -> DataFrame:
    """All first copies written so far."""
    return spark.read.parquet(f"{target}/batch_*")


def quality_by_landing_day(landed: DataFrame) -> DataFrame:
    """Running violation counts of the twelve rules per UTC landing date (wide form)."""
    typed = quality.with_silver_columns(quality.typed_listings(landed), F.lit(None).cast("timestamp"))
    bronze_keep = F.coalesce(F.expr("price > 0"), F.lit(False))
    counts = [F.count_if(violation(r.predicate())).alias(f"bronze|{r.name}|{r.action}") for r in quality.BRONZE_RULES]
    counts += [
        F.count_if(bronze_keep & violation(r.predicate())).alias(f"silver|{r.name}|{r.action}")
        for r in quality.SILVER_RULES
    ]
    return typed.groupBy(utc_date("landed_at").alias("landed_date")).agg(*counts)


def project_usage_cost(usage: DataFrame, prices: DataFrame, resources: DataFrame, tag: str) -> DataFrame:
    """Running project cost per usage day and product; retractions and restatements add as they come."""
    rows = cost_ops.tagged_or_owned(usage, cost_ops.tagged_resources(resources, tag), [tag])
    return cost_ops.cost_by(rows, prices, ["usage_date", "billing_origin_product"])
