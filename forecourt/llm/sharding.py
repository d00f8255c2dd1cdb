"""Put records into shards of near-equal bytes through fixed virtual slots.

A record's id and text hash it into one of thousands of slots, for good.  A
small versioned table maps slots to shards; rebalancing or adding a shard
edits that table and moves whole slots, never single records.

Only slot totals and the map, both of at most ``slots`` rows, are ever brought
together.  NULL texts have no bytes, and a fixed overhead counts for each
record.  Rows that share id and text share a slot.  Empty tables give an empty
result; extra columns stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecourt.sources import store

SLOTS = 8192
# Bytes that a record takes beside its text.
OVERHEAD = 8


def slot_of(record_id: Column, text: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(record_id, text), F.lit(slots)).cast("int")


def record_bytes(text: Column) -> Column:
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD).cast("long")


def rebalance(totals: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map for ``totals(vslot, bytes)`` that keeps most of ``current(vslot, shard)``.

    Each shard keeps its largest slots up to the mean load.  The other slots,
    largest first, go one by one to the lightest shard, as a fold over one
    array of at most as many entries as there are slots.
    """
    known = totals.withColumn("shard", F.lit(None).cast("int"))
    if current is not None:
        known = totals.join(current.select("vslot", "shard"), "vslot", "left")
    mean = F.sum("bytes").over(Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) / shards
    in_shard = Window.partitionBy("shard").orderBy(F.desc("bytes"), "vslot").rowsBetween(Window.unboundedPreceding, 0)
    stays = F.col("shard").isNotNull() & (F.col("shard") < shards) & (F.sum("bytes").over(in_shard) <= mean)
    judged = known.select("vslot", "bytes", F.when(stays, F.col("shard")).alias("shard"))
    gathered = judged.agg(
        F.sort_array(
            F.collect_list(F.when(F.col("shard").isNull(), F.struct("bytes", "vslot"))), asc=False
        ).alias("free"),
        F.array(*[F.coalesce(F.sum(F.when(F.col("shard") == s, F.col("bytes"))), F.lit(0)) for s in range(shards)]).alias(
            "loads"
        ),
    )
    lightest = "array_position(a.loads, array_min(a.loads)) - 1"
    dealt = gathered.select(
        "free",
        F.expr(
            f"""aggregate(free, struct(loads, cast(array() as array<int>) as picks), (a, x) -> struct(
                transform(a.loads, (l, i) -> if(i = {lightest}, l + x.bytes, l)) as loads,
                concat(a.picks, array(cast({lightest} as int))) as picks)).picks"""
        ).alias("picks"),
    )
    moved = dealt.select(F.explode(F.arrays_zip("free", "picks")).alias("m")).select(
        F.col("m.free.vslot").alias("vslot"), F.col("m.picks").alias("shard")
    )
    return judged.filter("shard IS NOT NULL").select("vslot", "shard").unionByName(moved)


def assign_shards(
    docs: DataFrame,
    map_dir: str,
    shards: int = 24,
    slots: int = SLOTS,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` as struct ``doc`` with ``size``, ``shard`` and ``position``, its place in the shard.

    The next version of the slot map is written to ``map_dir``; an earlier
    version there is edited rather than replaced.  Places count from 0 without
    gaps: a slot's offset in its shard plus the record's rank in its slot, so
    no task sorts a whole shard.
    """
    spark = docs.sparkSession
    record = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc")).select(
        "doc",
        record_bytes(F.col(f"doc.`{text_col}`")).alias("size"),
        slot_of(F.col(f"doc.`{id_col}`"), F.col(f"doc.`{text_col}`"), slots).alias("vslot"),
    )
    totals = record.groupBy("vslot").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    current = store.read_latest(spark, map_dir) if store.latest_version(spark, map_dir) is not None else None
    chosen = rebalance(totals, shards, current).join(totals, "vslot")
    earlier = Window.partitionBy("shard").orderBy("vslot").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("offset")
    store.write_version(chosen.select("vslot", "shard", offset, "bytes").coalesce(1), map_dir)
    slot_map = store.read_latest(spark, map_dir).select("vslot", "shard", "offset")
    rank = F.row_number().over(Window.partitionBy("vslot").orderBy(F.col(f"doc.`{id_col}`"), "size"))
    return (
        record.withColumn("rank", rank)
        .join(slot_map, "vslot")
        .select("doc", "size", "shard", (F.col("offset") + F.col("rank") - 1).alias("position"))
    )
