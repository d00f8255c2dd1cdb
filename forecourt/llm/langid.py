"""Label the language of every word, and of whole documents, in mixed-language text.

A word is a run of letters.  Its script, found by Unicode range, leaves only the
languages that training text writes in that script.  Each language scores a
word by its letter trigrams and by the word itself.  Viterbi decoding over the
words of a text charges a penalty for every change of language, so single odd
words don't split a span.  A document has the language with the most letters,
and its score is their share of all letters.

Texts without a letter, NULL and empty ones included, are ``und`` with score 0,
and so is everything when no labelled text was given.  Ties go to the language
that sorts first.  Repeated rows get equal results and extra columns stay.
"""

from __future__ import annotations

import functools
import sys
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import words as W

UNDETERMINED = "und"
# Documents that the model is fitted on, at most about so many.
TRAINING_DOCS = 20_000
SWITCH_PENALTY = 12.0
SPANS = "spans array<struct<start: int, end: int, language: string>>"
TRIGRAMS = WHOLE_WORDS = 1 << 16
FEATURES = TRIGRAMS + WHOLE_WORDS
# First code points of ranges whose letters share a script; 0 stands for any other script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)],
    "Hebrew": [(0x590, 0x5FF)],
    "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)],
    "Bengali": [(0x980, 0x9FF)],
    "Tamil": [(0xB80, 0xBFF)],
    "Thai": [(0xE00, 0xE7F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}


class Model(NamedTuple):
    languages: list[str]
    scores: np.ndarray  # languages x features, log probabilities
    writes: np.ndarray  # scripts x languages, whether training text has it


class Spelled(NamedTuple):
    """Words of some texts: text, place in it, script and letters of each, and a feature for each letter and word."""

    row: np.ndarray
    at: np.ndarray
    start: np.ndarray
    length: np.ndarray
    script: np.ndarray
    trigram: np.ndarray
    whole: np.ndarray


@functools.cache
def _letter_table() -> np.ndarray:
    """The script of every code point that is a letter or a mark, plus one; 0 for all others."""
    table = np.zeros(sys.maxunicode + 1, np.uint8)
    letters = [c for c in range(sys.maxunicode + 1) if unicodedata.category(chr(c))[0] in "LM"]
    table[letters] = 1
    for number, ranges in enumerate(SCRIPTS.values(), 2):
        for low, high in ranges:
            part = table[low : high + 1]
            part[part > 0] = number
    return table


def spell(texts: list[str]) -> Spelled:
    joined = "\n".join(text.lower() if text else "" for text in texts) + "\n"
    code = np.frombuffer(joined.encode("utf-32-le", "replace"), np.uint32)
    kind = _letter_table()[code]
    inside = np.concatenate([[False], kind > 0, [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edges[::2], edges[1::2]
    at = np.flatnonzero(kind)
    letter = np.where(kind > 0, code, 0).astype(np.uint64)
    padded = np.concatenate([[0], letter, [0]]).astype(np.uint64)
    triple = W.mix((padded[at] << np.uint64(42)) | (padded[at + 1] << np.uint64(21)) | padded[at + 2])
    trigram = (triple >> np.uint64(48)).astype(np.int64)
    first = np.concatenate([[0], np.cumsum(end - start)[:-1]]).astype(np.int64) if len(start) else start
    word = np.add.reduceat(W.mix(triple * (at - np.repeat(start, end - start) + 1).astype(np.uint64)), first) if len(start) else triple
    lengths = np.array([len(text.lower()) + 1 if text else 1 for text in texts], np.int64)
    ends = np.cumsum(lengths)
    row = np.searchsorted(ends, start, "right")
    return Spelled(row, start - (ends - lengths)[row], first, end - start, kind[start], trigram, TRIGRAMS + (W.mix(word) >> np.uint64(48)).astype(np.int64))


def decode(scores: np.ndarray, row: np.ndarray, penalty: float) -> np.ndarray:
    """The best language of each word under a charge for each change within a row.

    Works on the k-th word of all rows at once.
    """
    path = np.zeros(len(scores), np.int64)
    if not len(scores):
        return path
    first = np.flatnonzero(np.diff(row, prepend=-1))
    count = np.diff(first, append=len(row))
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    live = np.searchsorted(-count, -np.arange(count[0]), "left")
    origin = np.empty(scores.shape, np.int8 if scores.shape[1] < 128 else np.int32)
    every = np.arange(scores.shape[1])
    value = scores[first]
    for step in range(1, count[0]):
        at = first[: live[step]] + step
        value = value[: live[step]]
        top = value.argmax(1)
        peak = value.max(1)[:, None] - penalty
        stays = value >= peak
        origin[at] = np.where(stays, every, top[:, None])
        value = np.where(stays, value, peak) + scores[at]
        path[at] = value.argmax(1)
    path[first] = scores[first].argmax(1)
    for step in range(count[0] - 1, 0, -1):
        at = first[: live[step]] + step
        path[at - 1] = origin[at, path[at]]
    return path


def _spans(texts: list[str], languages: list[str], found: Spelled, path: np.ndarray) -> pa.Array:
    """Neighbouring words of one language joined, for each text: first character, end (exclusive) and language."""
    first = np.flatnonzero((np.diff(found.row, prepend=-1) != 0) | (np.diff(path, prepend=-1) != 0))
    last = np.append(first[1:], len(path)) - 1 if len(first) else first
    row, start, end = found.row[first], found.at[first], found.at[last] + found.length[last]
    for one in np.unique(row):
        if "\u0130" in texts[one]:
            # This capital letter alone has two characters in lower case; places count the text as it is.
            place = np.repeat(np.arange(len(texts[one])), [1 + (c == "\u0130") for c in texts[one]])
            own = row == one
            start[own], end[own] = place[start[own]], place[end[own] - 1] + 1
    names = pa.array(languages, pa.string()).take(pa.array(path[first]))
    spans = pa.StructArray.from_arrays([pa.array(start, pa.int32()), pa.array(end, pa.int32()), names], ["start", "end", "language"])
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(texts) + 1)), pa.int32()), spans)


def label_spans(texts: list[str], model: Model, penalty: float) -> tuple[list[str], np.ndarray, pa.Array]:
    """The language and score of each text, and the language of each of its spans."""
    found = spell(texts)
    languages = len(model.languages)
    if not languages or not len(found.start):
        none = found._replace(row=found.row[:0], at=found.at[:0], length=found.length[:0])
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), _spans(texts, model.languages, none, np.zeros(0, np.int64))
    scores = np.empty((len(found.start), languages), np.float32)
    for one in range(languages):
        table = model.scores[one]
        scores[:, one] = np.add.reduceat(table[found.trigram], found.start) + table[found.whole]
    possible = model.writes[found.script]
    scores[~possible & possible.any(1)[:, None]] = -1e6
    path = decode(scores, found.row, penalty)
    letters = np.bincount(found.row * languages + path, found.length, len(texts) * languages).reshape(-1, languages)
    total = letters.sum(1)
    best = letters.argmax(1)
    names = [model.languages[b] if t else UNDETERMINED for b, t in zip(best, total)]
    return names, letters.max(1) / np.maximum(total, 1), _spans(texts, model.languages, found, path)


def label(texts: list[str], model: Model, penalty: float) -> tuple[list[str], np.ndarray]:
    """The language and score of each text."""
    return label_spans(texts, model, penalty)[:2]


def _texts(column: pa.Array) -> Iterator[tuple[int, int, list[str]]]:
    for low, high in W.chunks(column):
        yield low, high, column.slice(low, high - low).to_pylist()


def fit(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", most: int = TRAINING_DOCS) -> Model:
    """Learn from rows with a language; from about ``most`` of them, drawn by a hash of the text.

    Tasks count features for each language, so what reaches the driver is at
    most ``FEATURES`` counts for each one.
    """
    labelled = docs.select(docs[lang_col].alias("lang"), docs[text_col].alias("text")).filter("lang IS NOT NULL")
    share = min(1.0, most / max(1, labelled.select("lang").count()))
    sample = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < int(share * (1 << 20)))
    scripts = len(SCRIPTS) + 2

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            for low, high, texts in _texts(batch.column(1)):
                for lang in set(langs[low:high]):
                    found = spell([t for t, own in zip(texts, langs[low:high]) if own == lang])
                    parts = (found.trigram, found.whole, FEATURES + found.script.astype(np.int64))
                    seen = np.bincount(np.concatenate(parts), minlength=FEATURES + scripts)
                    totals[lang] = totals.get(lang, 0) + seen
        for lang, seen in totals.items():
            at = np.flatnonzero(seen)
            columns = [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(seen[at])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "feature", "n"])

    counted = sample.mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = counted.toPandas()
    languages = sorted(set(table["lang"]))
    counts = np.zeros((len(languages), FEATURES + scripts))
    counts[[languages.index(x) for x in table["lang"]], table["feature"].astype(int)] = table["n"]
    scores = np.empty((len(languages), FEATURES), np.float32)
    for part in (slice(0, TRIGRAMS), slice(TRIGRAMS, FEATURES)):
        seen = counts[:, part] + 0.5
        scores[:, part] = np.log(seen / seen.sum(1, keepdims=True))
    return Model(languages, scores, counts[:, FEATURES:].T > 0)


def identify(docs: DataFrame, model: Model, text_col: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """``docs`` as struct ``doc`` with its ``language`` and ``score``, and the ``spans`` of one language in it.

    Spans go from the first letter of a word to the last one of a word, as places
    in the text from 0, the end exclusive.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, texts in _texts(batch.column(1)):
                names, scores, spans = label_spans(texts, shared.value, penalty)
                columns = [batch.column(0).slice(low, high - low), pa.array(names, pa.string()), pa.array(scores), spans]
                yield pa.RecordBatch.from_arrays(columns, ["doc", "language", "score", "spans"])

    record = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), docs[text_col].alias("text"))
    return record.mapInArrow(scan, f"doc {docs.schema.simpleString()}, language string, score double, {SPANS}")
