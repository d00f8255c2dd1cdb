"""Words of whole text columns, computed on the UTF-8 bytes of Arrow batches.

Tasks receive texts as Arrow columns.  A column's bytes lie one text after the
other, so word limits and word hashes of many texts come from a few array
operations instead of a loop over texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once.  A longer text is handled alone, and whole.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = np.uint64(0xD6E8FEB86659FD93)


class Alphabet(NamedTuple):
    """Which bytes belong to words, and what each byte counts as."""

    in_word: np.ndarray
    fold: np.ndarray


def alphabet(separators: bytes, lower: bool) -> Alphabet:
    """Words are runs of bytes outside ``separators``; ``lower`` folds A-Z to a-z."""
    in_word = np.ones(256, bool)
    in_word[list(separators)] = False
    fold = np.arange(256, dtype=np.uint8)
    if lower:
        fold[65:91] += 32
    return Alphabet(in_word, fold)


SPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII characters that are neither letters nor digits.
PUNCTUATION = bytes(b for b in range(128) if not chr(b).isalnum())


class Words(NamedTuple):
    """Words of some texts: ``row[i]`` and ``key[i]`` are the text and hash of word i.

    The words of text r are ``first[r]`` up to ``first[r + 1]``.  ``start`` and
    ``end`` are byte offsets into ``data``, the folded bytes of all the texts.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    row: np.ndarray
    key: np.ndarray


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offset where each text begins; NULL counts as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    at = np.frombuffer(offsets, kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that cover the column, each of at most ``size`` bytes or one text."""
    _, at = text_bytes(texts)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + size, "right")) - 1)
        yield low, high
        low = high


def ranges(first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, as many as ``count`` says, in a row."""
    return np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def _powers(n: int) -> np.ndarray:
    steps = np.full(n, _BASE, np.uint64)
    steps[:1] = 1
    return np.cumprod(steps)


# Powers for the places in a word; only longer words need a table of their own.
_COMMON_POWERS = _powers(4096)


def words(texts: pa.Array, letters: Alphabet) -> Words:
    """The words of each text with a 64-bit hash of their folded bytes."""
    raw, at = text_bytes(texts)
    data = letters.fold[raw]
    inside = letters.in_word[raw]
    opens = np.empty(len(raw) + 1, bool)
    opens[-1] = True
    if len(raw):
        opens[0] = True
        np.logical_not(inside[:-1], out=opens[1:-1])
    opens[at] = True
    start = np.flatnonzero(opens[:-1] & inside)
    shuts = np.empty(len(raw), bool)
    if len(raw):
        shuts[-1] = True
        np.logical_not(inside[1:], out=shuts[:-1])
    cuts = at[1:] - 1
    shuts[cuts[cuts >= 0]] = True
    end = np.flatnonzero(shuts & inside) + 1
    first = np.searchsorted(start, at)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    length = end - start
    offset = np.cumsum(length) - length
    longest = int(length.max(initial=0))
    powers = _COMMON_POWERS if longest <= len(_COMMON_POWERS) else _powers(longest)
    values = (data[inside].astype(np.uint64) + np.uint64(1)) * powers[ranges(np.zeros_like(length), length)]
    key = np.add.reduceat(values, offset) if len(offset) else np.zeros(0, np.uint64)
    return Words(data, start, end, first, row, mix(key))


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Where ``n`` words in a row of one text begin, and a 64-bit hash of each such window."""
    count = len(found.key) - n + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    key = found.key[:count].copy()
    for k in range(1, n):
        key *= _STEP
        key += found.key[k : k + count]
    at = np.flatnonzero(found.row[:count] == found.row[n - 1 :])
    return at, mix(key[at])
