"""Exact top-k search by inner product over sparse or dense integer vectors.

Every query is scored against every row.  Rows are packed into blocks of
postings, one list per dimension.  For each dimension the queries that have it
add their weight times the postings to a dense array of scores.  A partition
selection keeps each block's best k, and one more ranking merges the blocks.

Queries are packed into blocks too.  Row blocks are dealt over buckets, every
bucket gets the query blocks, and each pair of blocks is one record, so
neither side is held whole anywhere.  Equal scores go to the smaller id.  A
query id that repeats is asked once, with its smallest vector.  Vectors that are NULL, or hold NULL or non-finite values, take no
part; a missing dimension counts as 0.  A row is never its own result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 4096
BLOCK_QUERIES = 1024


def _pack(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``(id, vector)`` as blocks ``(ids, width, weights)`` of at most ``size`` rows, sorted by id."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, len(batch), size):
                part = batch.slice(low, size)
                ids = part.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
                vectors = part.column(1)
                lengths = np.diff(np.asarray(vectors.offsets))
                width = int(lengths.max(initial=0))
                dense = np.zeros((len(ids), width), np.int64)
                dense[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
                order = np.argsort(ids, kind="stable")
                columns = [[ids[order].tobytes()], [width], [np.ascontiguousarray(dense[order].T).tobytes()]]
                kinds = [pa.binary(), pa.int32(), pa.binary()]
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds)]
                yield pa.RecordBatch.from_arrays(arrays, ["ids", "width", "weights"])

    return rows.mapInArrow(pack, "ids binary, width int, weights binary")


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, equal ones by id; ``ids`` ascend."""
    if len(scores) > k:
        edge = np.partition(scores, len(scores) - k)[len(scores) - k]
        above = np.flatnonzero(scores > edge)
        chosen = np.concatenate([above, np.flatnonzero(scores == edge)[: k - len(above)]])
    else:
        chosen = np.arange(len(scores))
    return chosen[np.lexsort((ids[chosen], -scores[chosen]))]


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)`` for ``queries(id, vector)`` against ``rows(id, vector)``.

    Vectors are arrays of whole numbers.
    """

    def clean(df: DataFrame) -> DataFrame:
        whole = F.forall("vector", lambda x: x.isNotNull())
        return df.select(F.col("id").cast("long"), F.col("vector").cast("array<bigint>")).filter(
            F.col("id").isNotNull() & F.col("vector").isNotNull() & whole
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                query_ids, ids = (np.frombuffer(pair[c], np.int64) for c in ("q_ids", "ids"))
                asked = np.frombuffer(pair["q_weights"], np.int64).reshape(-1, len(query_ids))
                postings = np.frombuffer(pair["weights"], np.int64).reshape(-1, len(ids))
                totals = np.zeros((len(query_ids), len(ids)), np.int64)
                for weights, posting in zip(asked, postings):
                    having, listed = np.flatnonzero(weights), np.flatnonzero(posting)
                    if len(having) == len(query_ids) and len(listed) == len(ids):
                        totals += weights[:, None] * posting
                    elif len(having) and len(listed):
                        totals[np.ix_(having, listed)] += weights[having, None] * posting[listed]
                out: list[list[np.ndarray]] = [[], [], []]
                for one, line in zip(query_ids, totals):
                    others = np.flatnonzero(ids != one)
                    top = others[best(line[others], ids[others], k)]
                    for column, values in zip(out, (np.full(len(top), one), ids[top], line[top])):
                        column.append(values)
                arrays = [pa.array(np.concatenate(c) if c else [], pa.int64()) for c in out]
                yield pa.RecordBatch.from_arrays(arrays, ["query_id", "id", "score"])

    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    distinct = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = _pack(distinct, BLOCK_QUERIES).select(
        F.col("ids").alias("q_ids"),
        F.col("weights").alias("q_weights"),
        F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"),
    )
    spread = clean(rows).repartition(buckets, F.xxhash64("id", "vector"))
    blocks = _pack(spread, BLOCK_ROWS).select(
        "ids", "weights", F.pmod(F.xxhash64("ids"), F.lit(buckets)).cast("int").alias("bucket")
    )
    # Spark takes the repeated query blocks for small and would send them all through the driver.
    found = blocks.join(asked.hint("merge"), "bucket").drop("bucket").mapInArrow(score, "query_id long, id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.select("query_id", place.alias("rank"), "id", "score").filter(F.col("rank") <= k)
