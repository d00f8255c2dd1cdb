"""Score documents for toxicity with a linear-chain conditional random field over their words.

Labels say which documents are toxic, not which words.  On one half of the
labelled sample, all words that are far more common in toxic documents than
chance allows become cues of a few strengths.  Equal texts count once there, so
copies don't make their words telling.  On the other half, cues inside toxic
documents count as toxic words, and the field learns from windows of words how
cue strength and neighbours decide.  Judging it on documents that did not pick
the cues keeps lucky words from looking certain.

Inference covers whole texts.  Words that are no cue all look alike, so a run of
them is one power of the field's transition matrix, and forward and backward
passes only stop at cues.  Both passes are running products of small matrices,
taken for all cues of many texts at once.  The marginals give the offending words with their
offsets, and their sum gives the document's score through a logistic curve
fitted on the same second half.

Texts without a cue, NULL and empty ones included, all get the same low score.
With no labelled text, or labels of one kind only, every score is the share of
toxic labels (0 without any).  Repeated rows get equal results, and extra columns
stay.  Offsets count code points, the end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecourt.llm import words as W

LETTERS = W.alphabet(W.PUNCTUATION, lower=True)
# Labelled documents that the model is fitted on, at most about so many.
TRAINING_DOCS = 30_000
# The least deviation from chance that makes a word a cue.
LEAST_DEVIATION = 4.0
# Least log odds of each strength, relative to the share of toxic documents.
STRENGTHS = (0.5, 1.5, 2.5, 3.5, 4.5)
# Words in a training window, and windows from each document.
SPAN = 32
WINDOWS_EACH = 8
OFFENDING = 0.5


class Model(NamedTuple):
    cues: np.ndarray  # sorted word hashes
    strength: np.ndarray  # of each cue, from 1
    emission: np.ndarray  # log weight of the toxic state for each strength, 0 for other words
    transition: np.ndarray  # log weights, from x to
    curve: np.ndarray  # intercept and slope of the document score


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


def _strengths(keys: np.ndarray, cues: np.ndarray, strength: np.ndarray) -> np.ndarray:
    if not len(cues):
        return np.zeros(len(keys), np.int8)
    place = np.minimum(np.searchsorted(cues, keys), len(cues) - 1)
    return np.where(cues[place] == keys, strength[place], 0).astype(np.int8)


def train_field(levels: np.ndarray, toxic: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Emission and transition weights by gradient ascent, from windows x words of strengths and labels."""
    emission = np.concatenate([[-4.0], np.linspace(-1, 3, len(STRENGTHS))])
    transition = np.zeros((2, 2))
    moment, spread = np.zeros(len(emission) + 4), np.zeros(len(emission) + 4)
    count, width = levels.shape
    state = toxic.astype(int)
    pairs = np.bincount((state[:, :-1] * 2 + state[:, 1:]).ravel(), minlength=4)
    labelled = np.bincount(levels.ravel(), toxic.ravel(), len(emission))
    for step in range(1, steps + 1):
        local = np.ones((width, count, 2))
        local[:, :, 1] = np.exp(emission)[levels.T]
        move = np.exp(transition)
        ahead, behind = np.empty_like(local), np.ones_like(local)
        ahead[0] = local[0] / local[0].sum(1, keepdims=True)
        for k in range(1, width):
            ahead[k] = ahead[k - 1] @ move * local[k]
            ahead[k] /= ahead[k].sum(1, keepdims=True)
        for k in range(width - 2, -1, -1):
            behind[k] = (behind[k + 1] * local[k + 1]) @ move.T
            behind[k] /= behind[k].sum(1, keepdims=True)
        each = ahead * behind
        marginal = each[:, :, 1] / each.sum(2)
        joint = ahead[:-1, :, :, None] * move * (local[1:] * behind[1:])[:, :, None, :]
        joint = (joint / joint.sum((2, 3), keepdims=True)).sum((0, 1)).ravel()
        slope = np.concatenate([labelled - np.bincount(levels.T.ravel(), marginal.ravel(), len(emission)), pairs - joint])
        slope = slope / count - 1e-4 * np.concatenate([emission, transition.ravel()])
        moment = 0.9 * moment + 0.1 * slope
        spread = 0.99 * spread + 0.01 * slope**2
        change = 0.15 * (moment / (1 - 0.9**step)) / (np.sqrt(spread / (1 - 0.99**step)) + 1e-8)
        emission += change[: len(emission)]
        transition += change[len(emission) :].reshape(2, 2)
    return emission, transition


def _running(steps: np.ndarray, longest: int) -> np.ndarray:
    """The first row of each running product of 2 x 2 matrices, scaled to a sum of 1.

    A matrix of two equal rows starts anew: what comes before it only scales the
    product.  ``longest`` is the most matrices from one start to the next.
    """
    done = steps / steps.sum((1, 2), keepdims=True)
    reach = 1
    while reach < longest:
        before, after = done[:-reach], done[reach:]
        both = before[:, :, :1] * after[:, :1] + before[:, :, 1:] * after[:, 1:]
        done = np.concatenate([done[:reach], both / both.sum((1, 2), keepdims=True)])
        reach *= 2
    return done[:, 0] / done[:, 0].sum(1, keepdims=True)


class Chain:
    """Exact marginals of the toxic state at the cues of texts."""

    def __init__(self, emission: np.ndarray, transition: np.ndarray):
        self.weight = np.exp(emission)
        self.move = np.exp(transition)
        # A step onto a word that is no cue, scaled so that long runs neither vanish nor overflow.
        values, vectors = np.linalg.eig(self.move * [1.0, self.weight[0]])
        powers = (values / np.abs(values).max()) ** np.arange(4097)[:, None]
        # The matrices of runs of 0, 1, 2 ... other words; very long ones are all alike.
        self.runs = np.maximum((vectors * powers[:, None] @ np.linalg.inv(vectors)).real, 0)

    def run(self, words: np.ndarray) -> np.ndarray:
        return self.runs[np.minimum(words, len(self.runs) - 1)]

    def marginals(self, place: np.ndarray, level: np.ndarray, row: np.ndarray, length: np.ndarray) -> np.ndarray:
        """For cues at ``place`` in the text ``row``, in this order; ``length`` counts the words of each cue's text."""
        if not len(place):
            return np.zeros(0)
        weights = np.column_stack([np.ones(len(place)), self.weight[level]])
        opens = np.append(True, row[1:] != row[:-1])
        first, last = np.flatnonzero(opens), np.flatnonzero(np.append(opens[1:], True))
        longest = int((last - first).max()) + 1
        gap = np.where(opens, place, np.diff(place, prepend=0)) - 1
        steps = self.run(np.maximum(gap, 0)) @ self.move * weights[:, None]
        # The first word has no step before it.
        start = np.array([1.0, self.weight[0]]) @ steps[first]
        steps[first] = np.where(place[first, None] > 0, start, weights[first])[:, None]
        ahead = _running(steps, longest)
        back = np.roll(steps, -1, axis=0).transpose(0, 2, 1)
        back[last] = self.run(length[last] - place[last] - 1).sum(2)[:, None]
        both = ahead * _running(back[::-1], longest)[::-1]
        return both[:, 1] / both.sum(1)


def _cues(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and strengths of telling words, from ``sample(text, toxic)``; counts each word once a text."""
    toxic = F.avg("toxic").alias("toxic")
    share = sample.groupBy(F.xxhash64("text")).agg(toxic).agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return np.zeros(0, np.uint64), np.zeros(0, int)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column("toxic").to_numpy()
            for low, high in W.chunks(batch.column("text")):
                found = W.words(batch.column("text").slice(low, high - low), LETTERS)
                order = np.lexsort((found.row, found.key))
                key, row = found.key[order], found.row[order]
                once = np.concatenate([[True], (key[1:] != key[:-1]) | (row[1:] != row[:-1])]) if len(key) else key == key
                key, row = key[once], row[once]
                first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else row
                marked = np.add.reduceat(toxic[low + row], first) if len(key) else row
                columns = [key[first].view(np.int64), np.diff(first, append=len(key)), marked.astype(float)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["key", "n", "marked"])

    counted = sample.groupBy("text").agg(toxic).mapInArrow(count, "key long, n long, marked double").groupBy("key")
    expected = F.col("n") * share
    told = (
        counted.agg(F.sum("n").alias("n"), F.sum("marked").alias("marked"))
        .withColumn("deviation", (F.col("marked") - expected) / F.sqrt(expected * (1 - share) + 0.25))
        .filter(F.col("deviation") >= LEAST_DEVIATION)
        .toArrow()
    )
    key, n, marked = (told.column(c).to_numpy() for c in ("key", "n", "marked"))
    order = np.argsort(key.view(np.uint64))
    odds = np.log((marked + 0.5) / (n - marked + 0.5)) - math.log(share / (1 - share))
    return key.view(np.uint64)[order], np.maximum(np.searchsorted(STRENGTHS, odds, "right"), 1)[order]


def _summary(texts: pa.Array, model: Model, chain: Chain) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """All words of the texts, which of them are cues, and the marginals of these."""
    found = W.words(texts, LETTERS)
    level = _strengths(found.key, model.cues, model.strength)
    at = np.flatnonzero(level)
    row = found.row[at]
    return found, at, chain.marginals(at - found.first[row], level[at], row, np.diff(found.first)[row])


def fit(docs: DataFrame, text_col: str = "text", toxic_col: str = "toxic", most: int = TRAINING_DOCS) -> Model:
    """Learn from rows labelled 0 or 1; from about ``most`` of them, drawn by a hash of the text."""
    labelled = docs.select(docs[text_col].alias("text"), docs[toxic_col].cast("int").alias("toxic")).filter("toxic IN (0, 1)")
    total, marked = labelled.agg(F.count(F.lit(1)), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    share = marked / max(1, total)
    none = np.zeros(0, np.uint64)
    level = math.log(max(share, 1e-12) / max(1 - share, 1e-12))
    empty = Model(none, none.astype(int), np.zeros(len(STRENGTHS) + 1), np.zeros((2, 2)), np.array([level, 0.0]))
    if not 0 < share < 1:
        return empty
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 20))
    sample = labelled.filter(draw < int(min(1.0, most / total) * (1 << 20))).withColumn("half", F.pmod(F.hash("text"), F.lit(2)))
    cues, strength = _cues(sample.filter("half = 0"))
    if not len(cues):
        return empty

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Windows around cues, and one from the start of each text, padded with other words."""
        for batch in batches:
            for low, high in W.chunks(batch.column("text")):
                found = W.words(batch.column("text").slice(low, high - low), LETTERS)
                level = _strengths(found.key, cues, strength)
                windows = []
                for row in range(high - low):
                    own = level[found.first[row] : found.first[row + 1]]
                    starts = np.unique(np.append(np.flatnonzero(own) // SPAN, 0))[:WINDOWS_EACH] * SPAN
                    windows.append([np.pad(part := own[s : s + SPAN], (0, SPAN - len(part))).tobytes() for s in starts])
                toxic = batch.column("toxic").slice(low, high - low)
                yield pa.RecordBatch.from_arrays([toxic, pa.array(windows, pa.list_(pa.binary()))], ["toxic", "windows"])

    second = sample.filter("half = 1").select("text", "toxic")
    cuts = second.mapInArrow(cut, "toxic int, windows array<binary>").toArrow()
    labels = np.repeat(cuts.column("toxic").to_numpy(), [len(x) for x in cuts.column("windows")])
    if not len(labels):
        return empty
    levels = np.frombuffer(b"".join(b for x in cuts.column("windows").to_pylist() for b in x), np.int8).reshape(-1, SPAN)
    emission, transition = train_field(levels, (levels > 0) & (labels[:, None] == 1))
    field = Model(cues, strength, emission, transition, np.zeros(2))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chain = Chain(emission, transition)
        for batch in batches:
            total = np.zeros(len(batch))
            for low, high in W.chunks(batch.column("text")):
                found, at, marginal = _summary(batch.column("text").slice(low, high - low), field, chain)
                total[low:high] = np.bincount(found.row[at], marginal, high - low)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(total)], ["toxic", "total"])

    judged = second.mapInArrow(weigh, "toxic int, total double").toArrow()
    toxic = judged.column("toxic").to_numpy()
    return field._replace(curve=_curve(np.log1p(judged.column("total").to_numpy()), toxic))


def _curve(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Intercept and slope of a logistic regression, by Newton steps with a slight pull to 0."""
    data = np.column_stack([np.ones(len(x)), x])
    found = np.zeros(2)
    for _ in range(30):
        p = _logistic(data @ found)
        slope = data.T @ (y - p) - 0.1 * found
        found = found + np.linalg.solve((data * (p * (1 - p))[:, None]).T @ data + 0.1 * np.eye(2), slope)
    return found


def score(docs: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """The columns of ``docs`` beside the text as struct ``doc``, with ``score`` and offending ``spans``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        chain = Chain(model.emission, model.transition)
        for batch in batches:
            for low, high in W.chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                found, at, marginal = _summary(part.column("text"), model, chain)
                total = np.bincount(found.row[at], marginal, len(part))
                at, marginal = at[marginal >= OFFENDING], marginal[marginal >= OFFENDING]
                _, begins = W.text_bytes(part.column("text"))
                points = np.concatenate([[0], np.cumsum(found.data & 0xC0 != 0x80)])
                limits = [points[x[at]] - points[begins[found.row[at]]] for x in (found.start, found.end)]
                offsets = pa.array(np.searchsorted(found.row[at], np.arange(len(part) + 1)), pa.int32())
                words = pa.StructArray.from_arrays([*map(pa.array, limits), pa.array(marginal)], fields=list(span))
                spans = pa.ListArray.from_arrays(offsets, words)
                scores = _logistic(model.curve[0] + model.curve[1] * np.log1p(total))
                arrays = [part.column("doc"), pa.array(scores), spans]
                yield pa.RecordBatch.from_arrays(arrays, ["doc", "score", "spans"])

    others = [c for c in docs.columns if c != text_col]
    record = docs.select(F.struct(*[docs[c] for c in others]).alias("doc"), docs[text_col].alias("text"))
    kinds = f"doc {docs.select(*others).schema.simpleString()}, score double"
    return record.mapInArrow(scan, f"{kinds}, spans array<struct<start:long,end:long,probability:double>>")
