"""Find near-duplicate documents whose SimHash fingerprints differ in few bits.

1. A fingerprint bit is 1 when over half of the XXH64 hashes (seed 42) of the
   document's word shingles have it.  Equal fingerprints count once from here.
2. Each fingerprint is embedded as the bit counts of its sixteen 4-bit
   segments.  The Manhattan distance of two embeddings is at most the number
   of differing bits, so links lie within that distance.
3. Two grid points at distance 2 or less share a grid point at distance 1 or
   less from both.  Every fingerprint visits its own point and those next to
   it; a fingerprint that meets no other there has no link.  Those that do are
   sifted once more with segments of every sixteenth bit, since chance meetings
   grow with the square of the corpus and seldom happen twice.
4. The rest is verified exactly by the same idea on the bits themselves: two
   fingerprints differ in at most two bits if and only if one of the 65 words
   that differ from each in at most one bit is common to both.  Those that
   share such a word are linked to the smallest of them, so a dense group of k
   costs 65 k rows instead of k * k pairs, and no group exceeds 65 rows.
5. Connected components over the links give the groups.

NULL and empty texts have the fingerprint 0 and are linked like others.
Repeated rows share a fingerprint.  A component of rows without id has a NULL
id.  Empty tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm.components import components
from forecourt.llm.scratch import saved

_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
SHINGLES_AT_ONCE = 1 << 18


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """SimHash of one text as a signed 64-bit integer."""
    found = (text or "").encode().translate(_LOWER).split()
    if not found:
        return 0
    joined = b" ".join(found)
    stops = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = [0, *(stops[:-1] + 1).tolist()]
    ends = stops[min(shingle, len(found)) - 1 :].tolist()
    digest = xxhash.xxh64_intdigest
    counts = np.zeros((8, 256), np.int64)
    for low in range(0, len(ends), SHINGLES_AT_ONCE):
        pairs = zip(starts[low : low + SHINGLES_AT_ONCE], ends[low : low + SHINGLES_AT_ONCE])
        hashes = np.array([digest(joined[a:b], 42) for a, b in pairs], np.uint64)
        places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
        counts += np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (counts @ _BITS).ravel() * 2 > len(ends)
    return int(np.packbits(ones, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint)`` for every row, the fingerprint as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(text.as_py(), shingle) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["id", "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        scan, f"id {kind}, fingerprint long"
    )


def _neighbours(prints: DataFrame, masks: list[int]) -> DataFrame:
    """The fingerprints whose bit counts under sixteen 4-bit ``masks`` lie within distance 2 of another's."""
    # A grid point in base 7: sixteen digits from 0 to 4, and room for a step up.
    steps = [7**segment for segment in range(16)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    bits = [F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(mask))) for mask in signed]
    point = sum((F.lit(step).cast("long") * count for step, count in zip(steps, bits)), F.lit(0))
    moves = F.array(*[F.lit(move).cast("long") for step in [0, *steps] for move in {step, -step}])
    visits = prints.select("fingerprint", point.alias("point")).select("fingerprint", F.explode(moves).alias("move"), "point")
    visits = visits.select("fingerprint", (F.col("point") + F.col("move")).alias("cell"))
    shared = visits.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
    return visits.join(shared.filter("low < high").select("cell"), "cell", "left_semi").select("fingerprint").distinct()


def links(prints: DataFrame) -> DataFrame:
    """Links ``(a, b)`` that connect all distinct fingerprints differing in at most two bits."""
    met = prints
    for masks in ([15 << (4 * s) for s in range(16)], [0x0001000100010001 << s for s in range(16)]):
        met = saved(_neighbours(met, masks), "fingerprints-with-neighbours")
    flips = ", ".join(["0L", *(f"{1 << b}L" for b in range(63)), "-9223372036854775807L - 1L"])
    middles = met.select("fingerprint", F.expr(f"explode(transform(array({flips}), m -> fingerprint ^ m))").alias("middle"))
    stars = middles.groupBy("middle").agg(F.collect_list("fingerprint").alias("members")).filter("size(members) > 1")
    return stars.select(F.array_min("members").alias("a"), F.explode("members").alias("b")).filter("a < b").distinct()


def near_duplicates(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, fingerprint, component)`` for every row; ``component`` is the smallest id linked to it."""
    prints = saved(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("id").alias("least")), "distinct-fingerprints")
    roots = components(links(distinct.select("fingerprint")))
    named = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", F.coalesce("root", "fingerprint").alias("root"), "least"
    )
    smallest = named.groupBy("root").agg(F.min("least").alias("component"))
    found = saved(named.join(smallest, "root").select("fingerprint", "component"), "near-duplicate-groups")
    return prints.join(found, "fingerprint").select("id", "fingerprint", "component")


def keep_one(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each near-duplicate group.

    Rows that share an id stay or go together; rows without id stay.
    """
    groups = near_duplicates(docs, shingle, id_col, text_col)
    dropped = saved(groups.filter("id > component").select(F.col("id").alias("dropped_id")).distinct(), "dropped")
    return docs.join(dropped, docs[id_col] == dropped["dropped_id"], "left_anti")
