"""Find passages of a benchmark in training documents with suffix arrays.

A passage is ``window`` consecutive words of an item, or a shorter item whole.
Each block of training text gets an array of the suffixes that may begin with a
passage, sorted by a hash of as many words.  Every benchmark suffix is looked up
there by binary search, which gives all places of each passage.  The hit parts of
both sides are then ordered together, word by word, so the neighbours of a
training suffix show its longest verbatim match and where that lies in the
benchmark.  Time and memory follow the length of the texts, however often words
repeat in them.

Words are compared by 64-bit hashes of their lower-cased bytes.  NULL texts
have no words and match nothing, and without benchmark items nothing is found.
Benchmark items without words are never found; items that share an id are one
item, and those without id are found but not named.  Repeated documents are judged
alike, and very long ones whole, in one task.  Extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import words as W
from forecourt.llm.scratch import saved

LETTERS = W.alphabet(W.PUNCTUATION, lower=True)
# Benchmark text that one pass over the documents carries; a larger benchmark takes more passes.
BLOCK_BYTES = 32 << 20

_MATCHES = "array<struct<start:long,length:long,item_start:long,item:string>>"


class Passages(NamedTuple):
    """Distinct passages of ``length`` words, sorted by hash; passage i begins at the words ``at[start[i] : start[i + 1]]``."""

    length: int
    key: np.ndarray
    start: np.ndarray
    at: np.ndarray


class Benchmark(NamedTuple):
    """The words of all items, as in :class:`forecourt.llm.words.Words`, and their passages of each length."""

    key: np.ndarray
    first: np.ndarray
    row: np.ndarray
    passages: list[Passages]
    window: int


class Matches(NamedTuple):
    """Longest matches by training word, with a benchmark word where each lies, and all pairs of a text and an item it holds."""

    place: np.ndarray
    length: np.ndarray
    test: np.ndarray
    text: np.ndarray
    item: np.ndarray


def read_benchmark(texts: pa.Array, window: int) -> Benchmark:
    """The passages of items: ``window`` words each, or all words of a shorter item."""
    found = W.words(texts, LETTERS)
    size = np.diff(found.first)
    passages = []
    for length in np.unique(np.minimum(size[size > 0], window)).tolist():
        at, key = W.windows(found, length)
        if length < window:
            whole = size[found.row[at]] == length
            at, key = at[whole], key[whole]
        order = np.argsort(key, kind="stable")
        key, start = np.unique(key[order], return_index=True)
        passages.append(Passages(length, key, np.append(start, len(order)), at[order]))
    return Benchmark(found.key, found.first, found.row, passages, window)


def search(found: W.Words, passages: Passages) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a training word and the number of the passage that begins there."""
    at, key = W.windows(found, passages.length)
    # Most suffixes begin with no passage, which a few bits of their hash tell.
    bits = (4 * len(passages.key)).bit_length()
    sieve = np.zeros(1 << bits, bool)
    sieve[passages.key >> np.uint64(64 - bits)] = True
    likely = sieve[key >> np.uint64(64 - bits)]
    at, key = at[likely], key[likely]
    order = np.argsort(key, kind="stable")
    at, key = at[order], key[order]
    low, high = np.searchsorted(key, passages.key), np.searchsorted(key, passages.key, "right")
    return at[W.ranges(low, high - low)], np.repeat(np.arange(len(low)), high - low)


def _hit_parts(row: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The words inside passages that begin at ``at``, and for each the number of words up to the end of its part."""
    edges = np.bincount(at, minlength=len(row) + 1) - np.bincount(at + length, minlength=len(row) + 1)
    word = np.flatnonzero(np.cumsum(edges))
    cut = np.flatnonzero((np.diff(word) > 1) | (np.diff(row[word]) != 0)) + 1
    sizes = np.diff(np.concatenate([[0], cut, [len(word)]]))
    return word, np.repeat(np.cumsum(sizes), sizes) - np.arange(len(word))


def longest_matches(found: W.Words, tests: Benchmark, at: np.ndarray, test_at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The longest match from each training word ``at`` on, and the benchmark word where it begins.

    Passages of ``length`` words begin at all words of ``at`` and ``test_at``,
    so every match lies inside the parts that they cover.
    """
    word, left = _hit_parts(found.row, at, length)
    test_word, test_left = _hit_parts(tests.row, test_at, length)
    left = np.concatenate([left, test_left])
    _, rank = np.unique(np.concatenate([found.key[word], tests.key[test_word]]), return_inverse=True)
    # Suffixes ranked by their first 1, 2, 4, ... words, as far as their part goes.
    n, ranks = len(left), [rank + 1]
    while 1 << (len(ranks) - 1) < left.max() and ranks[-1].max() < n:
        step = 1 << (len(ranks) - 1)
        after = np.zeros(n, np.int64)
        after[:-step] = ranks[-1][step:]
        after[left <= step] = 0
        _, rank = np.unique(ranks[-1] * (n + 1) + after, return_inverse=True)
        ranks.append(rank + 1)
    order = np.argsort(ranks[-1], kind="stable")
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    is_test = order >= len(word)
    before = np.maximum.accumulate(np.where(is_test, np.arange(n), -1))
    behind = np.minimum.accumulate(np.where(is_test, np.arange(n), n)[::-1])[::-1]
    own = np.searchsorted(word, at)
    best, where = np.zeros((2, len(at)), np.int64)
    for near in (before, behind):
        other = near[place[own]]
        known = (other >= 0) & (other < n)
        other = order[np.where(known, other, 0)]
        most = np.where(known, np.minimum(left[own], left[other]), 0)
        reach = np.zeros(len(at), np.int64)
        for level in reversed(range(len(ranks))):
            going = np.flatnonzero(most - reach >= 1 << level)
            same = ranks[level][own[going] + reach[going]] == ranks[level][other[going] + reach[going]]
            reach[going[same]] += 1 << level
        where = np.where(reach > best, other, where)
        best = np.maximum(reach, best)
    return best, test_word[where - len(word)]


def find_matches(found: W.Words, tests: Benchmark) -> Matches:
    """Every item that has a passage in each text, and the longest matches that don't lie inside an earlier one."""
    places, lengths, begins, pairs = ([np.zeros(0, np.int64)] for _ in range(4))
    items = len(tests.first)
    for passages in tests.passages:
        at, number = search(found, passages)
        if not len(at):
            continue
        # The items of each passage found, each once, and then those of each text.
        hit = np.unique(number)
        count = passages.start[hit + 1] - passages.start[hit]
        test_at = passages.at[W.ranges(passages.start[hit], count)]
        held = np.unique(np.repeat(hit, count) * items + tests.row[test_at])
        holder = np.unique(found.row[at] * len(passages.key) + number)
        text, number = np.divmod(holder, len(passages.key))
        low, high = np.searchsorted(held, number * items), np.searchsorted(held, (number + 1) * items)
        pairs.append(np.unique(np.repeat(text, high - low) * items + held[W.ranges(low, high - low)] % items))
        at = np.sort(at)
        length, begin = longest_matches(found, tests, at, np.sort(test_at), passages.length)
        if passages.length < tests.window:
            # A short item counts whole, so its match ends with it.
            length = np.full(len(at), passages.length)
        places.append(at)
        lengths.append(length)
        begins.append(begin)
    place, length, test = map(np.concatenate, (places, lengths, begins))
    order = np.lexsort((-length, place))
    end = (place + length)[order]
    order = order[np.diff(np.maximum.accumulate(end), prepend=0) > 0]
    text, item = np.divmod(np.unique(np.concatenate(pairs)), items)
    return Matches(place[order], length[order], test[order], text, item)


def _scan(items: Broadcast, window: int):
    """Add the matches and items found in each text to those of earlier passes."""

    def lists(row: np.ndarray, values: pa.Array, rows: int) -> pa.ListArray:
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = items.value.column("item").combine_chunks()
        tests = read_benchmark(items.value.column("text").combine_chunks(), window)
        for batch in batches:
            for low, high in W.chunks(batch.column("text"), 4 * W.CHUNK_BYTES):
                part = batch.slice(low, high - low)
                found = W.words(part.column("text"), LETTERS)
                new = find_matches(found, tests)
                row, item = found.row[new.place], tests.row[new.test]
                fields = [*map(pa.array, (new.place - found.first[row], new.length, new.test - tests.first[item])), names.take(pa.array(item))]
                matches = pa.StructArray.from_arrays(fields, ["start", "length", "item_start", "item"])
                columns = {c: part.column(c) for c in ("doc", "matches", "items")} | {
                    "n_words": pa.array(np.diff(found.first)),
                    "new_matches": lists(row, matches, len(part)),
                    "new_items": lists(new.text, names.take(pa.array(new.item)), len(part)),
                }
                yield pa.RecordBatch.from_pydict(columns)

    return scan


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` as struct ``doc`` with ``n_words``, ``n_hit``, ``items`` and ``matches``.

    ``n_hit`` counts the words inside any match and ``items`` names all items
    found, sorted as text.  ``matches`` are the longest ones, each with one place in
    the benchmark, without those inside an earlier match.
    """
    spark = docs.sparkSession
    named = items.select(items[item_id_col].cast("string").alias("item"), items[item_text_col].alias("text"))
    named = named.filter(F.length("text") > 0)
    size = named.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-size // BLOCK_BYTES))
    record = F.struct(*[docs[c] for c in docs.columns]).alias("doc")
    found = docs.select(record, F.array().cast(_MATCHES).alias("matches"), F.array().cast("array<string>").alias("items"))
    kinds = f"doc {found.schema['doc'].dataType.simpleString()}, matches {_MATCHES}, items array<string>"
    for number in range(passes):
        tests = named.filter(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == number).toArrow()
        texts = found.select("doc", "matches", "items", F.col(f"doc.`{text_col}`").alias("text"))
        scan = _scan(spark.sparkContext.broadcast(tests), window)
        found = texts.mapInArrow(scan, f"{kinds}, n_words long, new_matches {_MATCHES}, new_items array<string>").select(
            "doc", "n_words", F.concat("matches", "new_matches").alias("matches"), F.concat("items", "new_items").alias("items")
        )
        if passes > 1:
            # Written, so that the driver and the tasks hold one part of the benchmark at a time.
            found = saved(found, "passages")
    covered = """aggregate(array_sort(matches), struct(0L as upto, 0L as n), (a, m) -> struct(
        greatest(a.upto, m.start + m.length) as upto,
        a.n + greatest(0L, m.start + m.length - greatest(a.upto, m.start)) as n), a -> a.n)"""
    names = F.array_sort(F.array_distinct(F.array_compact("items")))
    return found.select("doc", "n_words", F.expr(covered).alias("n_hit"), names.alias("items"), "matches")


def remove_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without those in which a passage of ``items`` was found."""
    return find_passages(docs, items, **options).filter("n_hit = 0").select("doc.*")
