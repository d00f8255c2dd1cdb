"""Rank documents for a set of query texts by weighted word matches, exactly and in integers.

A document's vector holds the impact of each word that some query uses: the
word's rarity times a share of its occurrences that grows ever more slowly and
less in long texts.  Its inner product with a query, the sum over the query's
words, is the score.

Vectors are ordered by length and cut into buckets.  By Cauchy and Schwarz no
vector of a bucket scores more than its greatest length times that of the query,
so once this is below the query's last place the rest is passed over.  Inside a
bucket the greatest value of each coordinate bounds what words can add: words that
together stay below the last place open no candidate, and candidates that cannot
reach it are dropped.  The survivors are scored anew in 64-bit integers.  The
longest vectors of each task are searched first, and the places found there are
the limits from which all tasks start.

Words are runs of ASCII letters, digits and all other characters outside ASCII,
with A-Z in lower case, compared by 64-bit hashes.  NULL, empty and wordless
texts match nothing and do not count.  Queries that share an id are one query;
NULL is an id too.  Equal scores go by ascending id, NULL first, and rows that
share an id take a place each.  Very long texts count whole.  Columns other than
those named are not read.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import words as W
from forecourt.llm.scratch import saved

LETTERS = W.alphabet(W.PUNCTUATION, lower=True)
# Query text that one pass over the documents carries; more queries take more passes.
BLOCK_BYTES = 8 << 20
# Vectors that are compared with a query at once.
BUCKET = 4096
# Values of vectors that a task orders by length together.
GROUP_VALUES = 4 << 20
# The part of a task's vectors that is searched for the first limits.
HEAD = 1 / 16


class Queries(NamedTuple):
    """``terms[first[q]:first[q + 1]]`` are the places in ``keys`` of the words of query q."""

    keys: np.ndarray
    terms: np.ndarray
    first: np.ndarray


class Vectors(NamedTuple):
    """``term`` and ``value`` from ``first[d]`` on, ``count[d]`` of them, are the vector of document d."""

    first: np.ndarray
    count: np.ndarray
    term: np.ndarray
    value: np.ndarray

    def take(self, rows: np.ndarray) -> Vectors:
        places, count = W.ranges(self.first[rows], self.count[rows]), self.count[rows]
        return Vectors(np.cumsum(count) - count, count, self.term[places], self.value[places])


def query_terms(texts: pa.Array, query: np.ndarray, size: int) -> Queries:
    """The different words of each of ``size`` queries; text i belongs to ``query[i]``."""
    found = W.words(texts, LETTERS)
    keys, place = np.unique(found.key, return_inverse=True)
    pairs = np.unique(query[found.row] * max(1, len(keys)) + place)
    owner, terms = np.divmod(pairs, max(1, len(keys)))
    return Queries(keys, terms, np.searchsorted(owner, np.arange(size + 1)))


def count_terms(docs: DataFrame, keys: np.ndarray) -> DataFrame:
    """``(id, n, terms, times)`` of ``docs(id, text)``: all words, and how often those with these hashes occur."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = shared.value
        for batch in batches:
            for low, high in W.chunks(batch.column(1)):
                found = W.words(batch.column(1).slice(low, high - low), LETTERS)
                place = np.minimum(np.searchsorted(keys, found.key), len(keys) - 1)
                known = keys[place] == found.key
                pairs, times = np.unique(found.row[known] * len(keys) + place[known], return_counts=True)
                row, term = np.divmod(pairs, len(keys))
                limits = pa.array(np.searchsorted(row, np.arange(high - low + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(limits, pa.array(x, pa.int32())) for x in (term, times)]
                columns = [batch.column(0).slice(low, high - low), pa.array(np.diff(found.first)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(count, f"id {kind}, n long, terms array<int>, times array<int>")


def search(vectors: Vectors, order: np.ndarray, queries: Queries, least: np.ndarray, k: int) -> list[np.ndarray]:
    """The best ``k`` documents of each query as ``(query, document, score)``.

    ``order`` ranks documents of equal score.  Scores below ``least`` of their
    query, or below 1, don't count.
    """
    length = np.sqrt(np.bincount(np.repeat(np.arange(len(order)), vectors.count), vectors.value.astype(float) ** 2, len(order)))
    longest = np.argsort(-length, kind="stable")
    least = np.maximum(least, 1)
    sizes = np.sqrt(np.diff(queries.first))
    best = [(np.zeros(0, np.int64),) * 2] * len(least)
    for low in range(0, len(order), BUCKET):
        rows = longest[low : low + BUCKET]
        # Rounding must not drop a document, so bounds are a little generous.
        active = np.flatnonzero(length[rows[0]] * sizes * (1 + 1e-9) >= least)
        if not len(active):
            break
        bucket = vectors.take(rows)
        by_term = np.argsort(bucket.term, kind="stable")
        document = np.repeat(np.arange(len(rows)), bucket.count)[by_term]
        value = bucket.value[by_term]
        start = np.searchsorted(bucket.term[by_term], np.arange(len(queries.keys) + 1))
        used = np.flatnonzero(np.diff(start))
        most = np.zeros(len(queries.keys), np.int64)
        most[used] = np.maximum.reduceat(value, start[used]) if len(used) else 0
        wanted = np.zeros(len(queries.keys), bool)
        for q in active:
            terms = queries.terms[queries.first[q] : queries.first[q + 1]]
            terms = terms[np.argsort(most[terms])]
            reach = np.cumsum(most[terms])
            minor = int(np.searchsorted(reach, least[q]))
            opening = terms[minor:]
            hits = W.ranges(start[opening], start[opening + 1] - start[opening])
            if not len(hits):
                continue
            partly = np.bincount(document[hits], value[hits], len(rows))
            last = max(least[q], np.partition(partly, -k)[-k] if len(rows) > k else 0)
            near = np.flatnonzero((partly > 0) & ((partly + (reach[minor - 1] if minor else 0)) * (1 + 1e-9) >= last))
            survivors = bucket.take(near)
            wanted[terms] = True
            sums = np.concatenate([[0], np.cumsum(np.where(wanted[survivors.term], survivors.value, 0))])
            wanted[terms] = False
            score = sums[survivors.first + survivors.count] - sums[survivors.first]
            good = score >= least[q]
            found = np.concatenate([best[q][0], rows[near[good]]]), np.concatenate([best[q][1], score[good]])
            top = np.lexsort([order[found[0]], -found[1]])[:k]
            best[q] = found[0][top], found[1][top]
            if len(top) == k:
                least[q] = best[q][1][-1]
    query = np.repeat(np.arange(len(best)), [len(x[0]) for x in best])
    return [query, *(np.concatenate([np.zeros(0, np.int64), *[x[i] for x in best]]) for i in (0, 1))]


def _best(counts: DataFrame, queries: Queries, weight: np.ndarray, least: np.ndarray, k: int, head: bool) -> DataFrame:
    """``(query, rank, id, score)`` of the best ``k`` rows of ``counts(id, m, terms, times)``, or of the longest in each task."""
    shared = counts.sparkSession.sparkContext.broadcast((queries, weight, least))

    def find(group: list[pa.RecordBatch]) -> pa.RecordBatch:
        queries, weight, least = shared.value
        ids, m, terms, times = pa.Table.from_batches(group).combine_chunks().columns
        ids, terms, times = (x.combine_chunks() if isinstance(x, pa.ChunkedArray) else x for x in (ids, terms, times))
        count = pc.list_value_length(terms).to_numpy(zero_copy_only=False).astype(np.int64)
        term, tf = (x.flatten().to_numpy().astype(np.int64) for x in (terms, times))
        value = weight[term] * (1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(m.to_numpy(), count)))
        vectors = Vectors(np.cumsum(count) - count, count, term, value)
        order = np.empty(len(ids), np.int64)
        order[pc.array_sort_indices(ids, null_placement="at_start").to_numpy()] = np.arange(len(ids))
        rows = np.arange(len(ids))
        if head:
            length = np.bincount(np.repeat(rows, count), value.astype(float) ** 2, len(rows))
            rows = np.argsort(-length, kind="stable")[: max(k, int(len(rows) * HEAD))]
            vectors = vectors.take(rows)
        query, document, score = search(vectors, order[rows], queries, least.copy(), k)
        columns = [pa.array(query, pa.int32()), ids.take(pa.array(rows[document])), pa.array(score)]
        return pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, size = [], 0
        for batch in batches:
            group.append(batch)
            size += len(batch.column(2).flatten())
            if size >= GROUP_VALUES:
                yield find(group)
                group, size = [], 0
        if group:
            yield find(group)

    found = counts.mapInArrow(task, f"query int, id {counts.schema['id'].dataType.simpleString()}, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_first("id")))
    return found.select("query", rank.alias("rank"), "id", "score").filter(F.col("rank") <= k)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``(item, rank, id, score)``: the ``k`` documents with the highest scores above 0 for each item."""
    spark = docs.sparkSession
    named = items.select(items[item_id_col].alias("item"), items[item_text_col].alias("text")).filter(F.length("text") > 0)
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = -(-size // BLOCK_BYTES)
    kinds = f"item {named.schema['item'].dataType.simpleString()}, rank int, id {texts.schema['id'].dataType.simpleString()}, score long"
    results = []
    for number in range(passes):
        block = named.filter(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toArrow().combine_chunks()
        if not len(block):
            continue
        names = block.column("item").combine_chunks().dictionary_encode("encode")
        queries = query_terms(block.column("text").combine_chunks(), names.indices.to_numpy().astype(np.int64), len(names.dictionary))
        if not len(queries.keys):
            continue
        counts = saved(count_terms(texts, queries.keys), "word-counts")
        documents, total = counts.filter("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        if not documents:
            break
        holding = np.zeros(len(queries.keys), np.int64)
        # One row for each word of this block of queries.
        found = counts.select(F.explode("terms").alias("term")).groupBy("term").count().toArrow()
        holding[found.column("term").to_numpy()] = found.column("count").to_numpy()
        weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1))).astype(np.int64)
        # A decimal, since words times documents can exceed 64 bits.
        share = F.expr(f"50 + cast(n as decimal(13, 0)) * cast({50 * documents} as decimal(20, 0)) div {total}")
        vectors = counts.filter(F.size("terms") > 0).select("id", share.cast("long").alias("m"), "terms", "times")
        start = np.zeros(len(names.dictionary), np.int64)
        last = _best(vectors, queries, weight, start, k, head=True).filter(F.col("rank") == k).select("query", "score").toArrow()
        start[last.column("query").to_numpy()] = last.column("score").to_numpy()
        best = _best(vectors, queries, weight, start, k, head=False)
        of_block = pa.table({"query": pa.array(range(len(names.dictionary)), pa.int32()), "item": names.dictionary})
        named_best = best.join(F.broadcast(spark.createDataFrame(of_block)), "query")
        results.append(saved(named_best.select("item", "rank", "id", "score"), "ranked"))
    ranked = spark.createDataFrame([], kinds)
    for part in results:
        ranked = ranked.unionAll(part)
    return ranked
