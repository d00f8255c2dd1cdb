"""Remove passages that an earlier document has too, word for word.

A word goes when it lies in a window of ``WINDOW`` consecutive words that also
begins somewhere in a document with a smaller id.

1. Seven-word anchors are hashed, but only where the word's place modulo 7 is
   in the difference cover {0, 1, 3}.  Any two places have some k < 7 for which
   both places plus k are in the cover, so two documents that share a window
   share an anchor inside it, while four sevenths of the anchors are never made.
2. Anchors that two documents share mark the windows around them.
3. Only those windows are hashed whole, which extends the anchors to the full
   match, and each is compared with the smallest id that has it.

Both comparisons work alike.  A task first settles what its own documents
decide, and sends on a hash for the smallest of them only.  So a passage that
very many documents hold reaches the task that compares it once for each
sender, not once for each document.

NULL texts have no words.  Rows without id keep all words and remove none.
Rows that share an id are one document, which never removes words of itself.
Extra columns stay.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import words as W
from forecourt.llm.scratch import saved

WINDOW = 13
PERIOD = 7
COVER = np.isin(np.arange(PERIOD), [0, 1, 3])
ANCHOR = WINDOW - PERIOD + 1
LETTERS = W.alphabet(W.SPACE, lower=False)
# Text behind the hashes that one task compares.
BUCKET_BYTES = 32 << 20
# A table of spans up to this size is sent to every task; a larger one is joined by shuffling.
BROADCAST_BYTES = 48 << 20

_PACKED = "bucket int, n int, keys binary, docs binary, places binary"
_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("n", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary()), ("places", pa.binary())]
)


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as their compressed steps."""
    return pa.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), "zstd", asbytes=True)


def _stretch(data: bytes, n: int) -> np.ndarray:
    return np.cumsum(np.frombuffer(pa.decompress(data, 8 * n, "zstd", asbytes=True), np.int64))


def _pack(bucket: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> dict:
    return {
        "bucket": bucket,
        "n": len(docs),
        "keys": keys.tobytes(),
        "docs": _squeeze(docs),
        "places": _squeeze(places),
    }


def _deal(bucket: np.ndarray, buckets: int, keys: np.ndarray, docs: np.ndarray, places: np.ndarray) -> list[dict]:
    """Entries packed into one row for each bucket."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = [(int(one), order[edges[one] : edges[one + 1]]) for one in np.flatnonzero(np.diff(edges))]
    return [_pack(one, keys[at] if len(keys) else keys, docs[at], places[at]) for one, at in parts]


def shared(keys: np.ndarray, docs: np.ndarray, later: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries share their key with another document, and which belong to the key's smallest.

    With ``later``, only those count that share it with a smaller document.
    """
    if not len(keys):
        return np.zeros(0, bool), np.zeros(0, bool)
    order = np.argsort(keys)
    ranked, owner = keys[order], docs[order]
    first = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]]))
    count = np.diff(first, append=len(keys))
    low = np.repeat(np.minimum.reduceat(owner, first), count)
    found, least = np.empty(len(keys), bool), np.empty(len(keys), bool)
    least[order] = owner == low
    found[order] = owner > low if later else low < np.repeat(np.maximum.reduceat(owner, first), count)
    return found, least


def _compare(rows: DataFrame, hashes, later: bool, buckets: int) -> DataFrame:
    """Packed documents and places of the hashes that other documents share, dealt by document.

    ``hashes(batch)`` yields the keys, documents and places of a batch of ``rows``.
    With ``later``, only entries shared with a smaller document are returned, and
    keys are compared whole.  Otherwise half of each key is, which may return a few
    entries too many.
    """
    kind, unused = (np.uint64, np.uint64(0)) if later else (np.uint32, np.uint64(32))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = list(hashes(batch))
            if not parts:
                continue
            keys, docs, places = (np.concatenate(x) for x in zip(*parts))
            found, least = shared(keys, docs, later)
            if found.any():
                # No keys: settled here, and only passed on.
                known = _pack(int(keys[0] % np.uint64(buckets)), keys[:0], docs[found], places[found])
                yield pa.RecordBatch.from_pylist([known], _SCHEMA)
            keys, docs, places = keys[least], docs[least], places[least]
            bucket = (keys % np.uint64(buckets)).astype(np.int64)
            yield pa.RecordBatch.from_pylist(_deal(bucket, buckets, (keys >> unused).astype(kind), docs, places), _SCHEMA)

    def settle(table: pa.Table) -> pa.Table:
        docs, places, keys, known = [], [], [], []
        for row in table.to_pylist():
            docs.append(_stretch(row["docs"], row["n"]))
            places.append(_stretch(row["places"], row["n"]))
            (keys if row["keys"] else known).append(len(docs) - 1)
        mine = [np.frombuffer(x, kind) for x in table.column("keys").to_pylist() if x]
        owner = np.concatenate([docs[i] for i in keys]) if keys else np.zeros(0, np.int64)
        place = np.concatenate([places[i] for i in keys]) if keys else owner
        found, _ = shared(np.concatenate(mine) if mine else owner, owner, later)
        owner = np.concatenate([owner[found], *(docs[i] for i in known)])
        place = np.concatenate([place[found], *(places[i] for i in known)])
        return pa.Table.from_pylist(_deal(owner % buckets, buckets, owner[:0], owner, place), _SCHEMA)

    return rows.mapInArrow(send, _PACKED).groupBy("bucket").applyInArrow(settle, _PACKED)


def _spans(places: DataFrame, before: int, after: int) -> DataFrame:
    """``(doc, spans)``: the union of [place - before, place + after) as starts and ends in turn."""

    def merge(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        docs = np.concatenate([_stretch(row["docs"], row["n"]) for row in rows])
        place = np.concatenate([_stretch(row["places"], row["n"]) for row in rows])
        order = np.lexsort((place, docs))
        docs, place = docs[order], place[order]
        breaks = (docs[1:] != docs[:-1]) | (np.diff(place) > before + after)
        low, high = np.flatnonzero(np.append(True, breaks)), np.flatnonzero(np.append(breaks, True))
        limits = np.column_stack([np.maximum(place[low] - before, 0), place[high] + after]).ravel()
        first = np.flatnonzero(np.append(True, docs[low][1:] != docs[low][:-1]))
        offsets = pa.array(2 * np.append(first, len(low)), pa.int32())
        spans = pa.ListArray.from_arrays(offsets, pa.array(limits, pa.int32()))
        return pa.table({"doc": pa.array(docs[low][first], pa.int64()), "spans": spans})

    return places.groupBy("bucket").applyInArrow(merge, "doc long, spans array<int>")


def _small(spans: DataFrame) -> DataFrame:
    size = spans.agg(F.coalesce(F.sum(F.size("spans") * 4 + 32), F.lit(0))).first()[0]
    return F.broadcast(spans) if size <= BROADCAST_BYTES else spans


def _anchors(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column("doc").to_numpy()
    for low, high in W.chunks(batch.column("text")):
        found = W.words(batch.column("text").slice(low, high - low), LETTERS)
        at, key = W.windows(found, ANCHOR)
        place = at - found.first[found.row[at]]
        chosen = COVER[place % PERIOD]
        yield key[chosen], ids[low + found.row[at[chosen]]], place[chosen]


def _marked_windows(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    ids = batch.column("doc").to_numpy()
    for low, high in W.chunks(batch.column("text")):
        found = W.words(batch.column("text").slice(low, high - low), LETTERS)
        edge = np.zeros(len(found.key) + 1, np.int64)
        for row, spans in enumerate(batch.column("spans").slice(low, high - low)):
            limits = np.minimum(spans.values.to_numpy() + found.first[row], found.first[row + 1])
            np.add.at(edge, limits[::2], 1)
            np.add.at(edge, limits[1::2], -1)
        at, key = W.windows(found, WINDOW)
        chosen = np.cumsum(edge)[at] > 0
        at = at[chosen]
        yield key[chosen], ids[low + found.row[at]], at - found.first[found.row[at]]


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc, spans)``: the words to remove, as starts and ends in turn; only documents that lose any."""
    texts = docs.select(docs[id_col].cast("long").alias("doc"), docs[text_col].alias("text")).filter("doc IS NOT NULL")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    buckets = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // BUCKET_BYTES))
    anchors = _compare(texts, _anchors, False, buckets)
    near = saved(_spans(anchors, PERIOD - 1, 1), "shared-anchors")
    marked = texts.join(_small(near), "doc")
    return saved(_spans(_compare(marked, _marked_windows, True, buckets), 0, WINDOW), "repeated-passages")


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` as struct ``doc`` with ``n_words``, ``n_removed`` and ``kept``, the rest joined by single spaces."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, gone, kept = [], [], []
            for text, spans in zip(batch.column("text"), batch.column("spans")):
                found = (text.as_py() or "").encode().split()
                total.append(len(found))
                limits = spans.as_py() or []
                for low, high in reversed(list(zip(limits[::2], limits[1::2]))):
                    del found[low:high]
                gone.append(total[-1] - len(found))
                kept.append(b" ".join(found).decode())
            arrays = [batch.column("doc"), pa.array(total, pa.int64()), pa.array(gone, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc", "n_words", "n_removed", "kept"])

    spans = repeated_spans(docs, id_col, text_col).withColumnRenamed("doc", "span_doc")
    record = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    joined = record.join(_small(spans), F.col(f"doc.`{id_col}`").cast("long") == F.col("span_doc"), "left")
    kinds = f"doc {docs.schema.simpleString()}, n_words long, n_removed long, kept string"
    return joined.select("doc", "text", "spans").mapInArrow(cut, kinds)
