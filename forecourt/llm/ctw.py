"""Score texts by context-tree weighting, beside a plain word-frequency score.

Each byte of the lower-cased text, and one zero byte that ends it, is eight
binary decisions.  A decision is predicted from the bytes before it: every
context of 0 to ``DEPTH`` bytes keeps a Krichevsky-Trofimov estimate of its
own, and weighs it against its longer contexts by how well each would have
coded the training text.  The mix over all depths gives the probability of the
text, and so its code length.

Contexts keep the low five bits of each byte, which tell letters apart.  The
tree is built in branches: all contexts that end in the same two bytes, at most
``32 ** 3`` of full length, are weighed in one task.  Only a summary of each of
the at most 1024 branches meets on the driver, which weighs the top of the tree.

Every context of the training text keeps its own predictions.  All tasks receive
what the most frequent contexts, at most ``CONTEXTS``, say of the bytes that have
followed them.  All else stays in a table, and the bytes that need it are joined.

The word score adds, over the words and one end of text, the smoothed log
frequency of each among the training words.  Frequent words, of which there can
be only ``FREQUENT``, are looked up by every task.  All others are joined, so
no word brings more than a small share of the corpus to one task.

NULL and empty texts consist of the end alone.  Repeated rows get equal scores.
Without training text every byte has probability 1/256.  Extra columns stay.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecourt.llm import words as W
from forecourt.llm.scratch import saved

DEPTH = 5
# Contexts of full length in one branch of the tree.
BRANCH = 32 ** (DEPTH - 2)
# Contexts whose predictions every task receives; the others are joined.
CONTEXTS = 200_000
FREQUENT = 50_000
LETTERS = W.alphabet(W.SPACE, lower=True)
_END = -(1 << 63)  # the key of the end of a text


class Model(NamedTuple):
    """What frequent contexts say of the bytes that followed them.

    A context finds its row by all its bytes in ``last``, or else by all but the
    oldest in ``index``.  There, -n stands for a context of n bytes whose
    predictions must be joined.  The bits of ``trained`` tell which contexts of
    full length occur in the training text.

    ``column`` numbers the bytes, and the bits of ``follows[row]`` tell which of
    them have a log10 probability in ``logs``, from place ``start[row]`` on.  Its
    last value is 0, for bytes that are joined.
    """

    index: np.ndarray
    trained: np.ndarray
    slot: np.ndarray  # of each context without its oldest byte, the place in ``last``
    last: np.ndarray
    column: np.ndarray
    key: np.ndarray
    follows: np.ndarray
    start: np.ndarray
    logs: np.ndarray


class Level(NamedTuple):
    """Contexts of one length: how often each occurs, and for each decision an estimate and its weight."""

    known: np.ndarray
    visits: np.ndarray
    follows: np.ndarray
    seen: np.ndarray
    estimate: np.ndarray
    share: np.ndarray


def _log_gamma(n: np.ndarray, offset: float) -> np.ndarray:
    """Log of gamma(n + offset) by Stirling's series, shifted to arguments above 4."""
    x = n + offset
    shift = np.log(x * (x + 1) * (x + 2) * (x + 3))
    x += 4
    return (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + (1 - (1 / 30 - 1 / (105 * x * x)) / (x * x)) / (12 * x) - shift


def evidence(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that a Krichevsky-Trofimov estimator gives a sequence with these counts."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - math.log(math.pi)


class _Alphabet:
    """The binary decisions that lead to the bytes in use."""

    def __init__(self, used: np.ndarray):
        levels = np.arange(8)
        # Decision (1 << level) - 1 + leading bits, numbered among those that occur.
        paths = (1 << levels) - 1 + (used[:, None] >> (8 - levels))
        _, self.path = np.unique(paths, return_inverse=True)
        self.path = self.path.reshape(paths.shape)
        self.bit = (used[:, None] >> (7 - levels) & 1).astype(bool)
        self.size = int(self.path.max(initial=0)) + 1
        self.spare = 256 - len(used)
        self.to_ones, self.to_zeros = np.zeros((2, len(used), self.size))
        symbol = np.arange(len(used))[:, None]
        self.to_ones[symbol, self.path] = self.bit
        self.to_zeros[symbol, self.path] = ~self.bit

    def logs(self, ones: np.ndarray) -> np.ndarray:
        """Log10 probabilities of the bytes in use, and of each other byte, from those of the decisions."""
        ones = np.clip(ones, 1e-9, 1 - 1e-7)
        seen = np.log10(ones) @ self.to_ones.T + np.log10(1 - ones) @ self.to_zeros.T
        rest = np.maximum(1 - (10**seen).sum(1), 1e-12) / max(1, self.spare)
        return np.column_stack([seen, np.log10(rest)]).astype(np.float32)


def climb(
    known: np.ndarray, visits: np.ndarray, below: np.ndarray | None, levels: int, letters: _Alphabet
) -> tuple[list[Level], np.ndarray, np.ndarray, np.ndarray]:
    """Weigh contexts against their longer ones, from the given sorted contexts up by ``levels`` lengths.

    ``visits`` counts the bytes that follow each context and ``below`` is the log
    probability of its longer contexts, if it has any.  Returns the levels, the
    shortest first, and the three arguments for the length above them.
    """
    found = []
    for _ in range(levels):
        own, estimate = np.empty((2, len(known), letters.size))
        seen = np.empty(own.shape, bool)
        for low in range(0, len(known), 4096):
            rows = slice(low, low + 4096)
            zeros, ones = visits[rows] @ letters.to_zeros, visits[rows] @ letters.to_ones
            own[rows], estimate[rows], seen[rows] = evidence(zeros, ones), (ones + 0.5) / (zeros + ones + 1), zeros + ones > 0
        if below is None:
            log, share = own, np.ones_like(own)
        else:
            log = np.logaddexp(own, below)
            share = np.exp(own - log)
            log -= math.log(2)
        found.append(Level(known, visits.sum(1), visits > 0, seen, estimate, share))
        first = np.flatnonzero(np.diff(known >> 5, prepend=-1))
        known, visits, below = known[first] >> 5, np.add.reduceat(visits, first), np.add.reduceat(log, first)
    return found[::-1], known, visits, below


def descend(levels: list[Level], above: tuple[np.ndarray, ...]) -> tuple[list[np.ndarray], tuple[np.ndarray, ...]]:
    """What each context predicts, given the mix of all shorter ones, and the state for the next level."""
    found = []
    parent, mixed, left, best = above
    for known, _, _, seen, estimate, share in levels:
        up = np.searchsorted(parent, known >> 5)
        # Where a context has no evidence, the shorter one decides.
        best = np.where(seen, mixed[up] + left[up] * estimate, best[up])
        mixed, left = mixed[up] + left[up] * share * estimate, left[up] * (1 - share)
        parent = known
        found.append(best)
    return found, (parent, mixed, left, best)


def _branch(grams: pa.Table, column: np.ndarray, letters: _Alphabet) -> tuple[list[Level], np.ndarray, np.ndarray, np.ndarray]:
    """Weigh the contexts of a branch that have at least two bytes."""
    gram, n = (grams.column(c).to_numpy() for c in ("gram", "n"))
    context, place = np.unique(gram >> 8, return_inverse=True)
    width = len(letters.to_ones)
    visits = np.bincount(place * width + column[gram & 255], n, len(context) * width).reshape(len(context), width)
    return climb(context, visits, None, DEPTH - 1, letters)


def code(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Context and value of every byte of the texts and their ends, and where each text begins."""
    raw, at = W.text_bytes(texts)
    data = np.insert(LETTERS.fold[raw], at[1:], 0)
    first = at + np.arange(len(at))
    context = np.zeros(len(data), np.int32)
    padded = np.concatenate([np.zeros(DEPTH, np.uint8), data & 31])
    for back in range(1, DEPTH + 1):
        context |= padded[DEPTH - back : len(padded) - back].astype(np.int32) << (5 * (DEPTH - back))
    # The end of the text before hides what lies beyond it.
    for back in range(DEPTH):
        place = first[1:-1] + back
        place = place[place < len(data)]
        context[place] &= ~((1 << (5 * (DEPTH - back))) - 1)
    return context, data, first


def count(texts: DataFrame) -> DataFrame:
    """``(gram, n)``: how often each byte, the lowest eight bits, follows each context of full length."""

    def local(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, seen = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for low, high in W.chunks(batch.column(0), 4 * W.CHUNK_BYTES):
                context, data, _ = code(batch.column(0).slice(low, high - low))
                grams = np.sort(context.astype(np.int64) << 8 | data)
                first = np.flatnonzero(np.diff(grams, prepend=-1))
                grams, times = grams[first], np.diff(first, append=len(grams))
                known, seen = _merge(np.concatenate([known, grams]), np.concatenate([seen, times]))
        yield pa.RecordBatch.from_arrays([pa.array(known, pa.int64()), pa.array(seen, pa.int64())], ["gram", "n"])

    return texts.mapInArrow(local, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def fit(texts: DataFrame, contexts: int = CONTEXTS) -> tuple[Model, DataFrame]:
    """Learn from every row of ``texts(text)``.

    Returns the model with the most frequent contexts, at most ``contexts`` of
    two or more bytes, and ``(key, logs)`` of all contexts.
    """
    grams = saved(count(texts), "byte-counts")
    used = np.sort([r[0] for r in grams.select(F.col("gram").bitwiseAND(255)).distinct().collect()]).astype(np.int64)
    column = np.full(256, len(used))
    column[used] = np.arange(len(used))
    letters = _Alphabet(used)
    branches = grams.groupBy(F.shiftright("gram", 8 + 5 * (DEPTH - 2)).alias("branch"))

    def summary(part: pa.Table) -> pa.Table:
        levels, known, visits, log = _branch(part, column, letters)
        tiers = np.bincount(np.log2(np.concatenate([x.visits for x in levels])).astype(int), minlength=64)
        trained = np.zeros(BRANCH, bool)
        trained[levels[-1].known % BRANCH] = True
        packed = [visits, log, tiers.astype(float), np.packbits(trained, bitorder="little")]
        return pa.table({"branch": levels[0].known} | {c: [x.tobytes()] for c, x in zip(("visits", "log", "tiers", "trained"), packed)})

    tops = branches.applyInArrow(summary, "branch long, visits binary, log binary, tiers binary, trained binary").toArrow()
    tops = tops.sort_by("branch")
    branch = tops.column("branch").to_numpy()
    visits, log, tiers = (
        np.frombuffer(b"".join(tops.column(c).to_pylist())).reshape(len(branch), width)
        for c, width in (("visits", len(used)), ("log", letters.size), ("tiers", 64))
    )
    trained = np.zeros((32**DEPTH // BRANCH, BRANCH // 8), np.uint8)
    trained[branch] = np.frombuffer(b"".join(tops.column("trained").to_pylist()), np.uint8).reshape(len(branch), BRANCH // 8)
    # Contexts seen this often get a row, the most that fit.
    fits = np.flatnonzero(np.cumsum(tiers.sum(0)[::-1])[::-1] <= contexts)
    least = 2 ** int(fits[0]) if len(fits) else math.inf

    first = np.flatnonzero(np.diff(branch >> 5, prepend=-1))
    one, _, visits, log = climb(branch[first] >> 5, np.add.reduceat(visits, first), np.add.reduceat(log, first), 1, letters)
    root, *_ = climb(np.zeros(1, np.int64), visits.sum(0, keepdims=True), log.sum(0, keepdims=True), 1, letters)
    start = np.zeros(1, np.int64), *(np.full((1, letters.size), x) for x in (0.0, 1.0, 0.5))
    top, state = descend(root + one, start)

    def predict(part: pa.Table) -> pa.Table:
        levels, *_ = _branch(part, column, letters)
        found, _ = descend(levels, state)
        tables = []
        for length, (level, best) in enumerate(zip(levels, found), 2):
            often = level.visits >= least
            logs = letters.logs(best)
            # A frequent context is also sent to all tasks, as far as it has been followed.
            bits, own = _pack(level.follows[often], logs[often])
            sent = np.zeros(len(often), np.int64)
            sent[often] = level.follows[often].sum(1)
            offsets = np.arange(len(logs) + 1, dtype=np.int32) * logs.shape[1]
            blanks = pa.array(~often)
            follows = np.zeros((len(often), bits.shape[1]), np.uint64)
            follows[often] = bits
            tables.append(
                pa.table(
                    {
                        "key": pa.array(length << 5 * DEPTH | level.known, pa.int32()),
                        "frequent": pc.invert(blanks),
                        "follows": pa.FixedSizeListArray.from_arrays(follows.ravel().view(np.int64), bits.shape[1]).cast(pa.list_(pa.int64())),
                        "own": pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sent)]), pa.int32()), own),
                        "logs": pa.ListArray.from_arrays(offsets, logs.ravel()),
                    }
                )
            )
        return pa.concat_tables(tables)

    kinds = "key int, frequent boolean, follows array<long>, own array<float>, logs array<float>"
    rows = saved(branches.applyInArrow(predict, kinds), "contexts")
    often = rows.filter("frequent").select("key", "follows", "own").toArrow().sort_by("key")
    short = letters.logs(np.concatenate(top))
    bits, own = _pack(np.ones(short.shape, bool)[:, : len(used)], short)
    key = np.concatenate([root[0].known, 1 << 5 * DEPTH | one[0].known, often.column("key").to_numpy()])
    follows = np.concatenate([bits, *[x.flatten().to_numpy().view(np.uint64).reshape(-1, bits.shape[1]) for x in often.column("follows").chunks]])
    logs = np.concatenate([own, *[x.flatten().to_numpy() for x in often.column("own").chunks], [0]]).astype(np.float32)
    sizes = np.bitwise_count(follows).sum(1, dtype=np.int64)
    known = [key[slice(*np.searchsorted(key, [n << 5 * DEPTH, (n + 1) << 5 * DEPTH]))] - (n << 5 * DEPTH) for n in range(DEPTH + 1)]
    rows_of = _find_rows(known, trained)
    # The contexts of less than two bytes are complete but for bytes that were never seen.
    every = pa.table({"key": pa.array(key[: len(short)], pa.int32()), "logs": pa.array(list(short), pa.list_(pa.float32()))})
    table = rows.select("key", "logs").unionAll(texts.sparkSession.createDataFrame(every))
    return Model(*rows_of, column, key, follows, np.cumsum(sizes) - sizes, logs), table


def _pack(follows: np.ndarray, logs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes that followed each context as bits of 64-bit numbers, and their log probabilities in a row."""
    padded = np.zeros((len(follows), -(-max(1, follows.shape[1]) // 64) * 64), bool)
    padded[:, : follows.shape[1]] = follows
    return np.packbits(padded, axis=1, bitorder="little").view("<u8"), logs[:, : follows.shape[1]][follows]


def _find_rows(known: list[np.ndarray], trained: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lead each context to its row, given the contexts of each length in the order of their rows."""
    starts = np.cumsum([0, *map(len, known)])
    rows = [np.arange(a, b, dtype=np.int32) for a, b in zip(starts[:-1], starts[1:])]
    index = np.zeros(1, np.int32)
    for length in range(1, DEPTH):
        index = np.repeat(index, 32)
        index[trained.reshape(len(index), -1).any(1)] = -length
        index[known[length]] = rows[length]
    parents = np.unique(known[DEPTH] >> 5)
    slot = np.zeros(len(index), np.int32)
    slot[parents] = np.arange(1, len(parents) + 1)
    last = np.full((len(parents) + 1) * 32, -1, np.int32)
    last[slot[known[DEPTH] >> 5] * 32 + (known[DEPTH] & 31)] = rows[DEPTH]
    return index, trained.ravel(), slot, last


def _merge(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else order
    return keys[first], np.add.reduceat(counts, first) if len(keys) else counts


def look_up(context: np.ndarray, model: Model) -> np.ndarray:
    """The row of each context's longest part in the training text, or minus that part's length if it is rare."""
    short = context >> 5
    row = np.where(model.trained[context >> 3] >> (context & 7) & 1, -DEPTH, model.index[short])
    own = model.last[model.slot[short] * 32 + (context & 31)]
    return np.where(own < 0, row, own)


def _predictions(context: np.ndarray, data: np.ndarray, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each context, the column of the byte after it, and its place in ``logs``, or -1 if it must be joined."""
    row, column = look_up(context, model), model.column[data]
    word, bit = np.divmod(column, 64)
    bits, bit = model.follows[row, np.minimum(word, model.follows.shape[1] - 1)], bit.astype(np.uint64)
    known = (row >= 0) & (word < model.follows.shape[1]) & (bits >> bit & np.uint64(1)).astype(bool)
    place = model.start[row] + np.bitwise_count(bits & ((np.uint64(1) << bit) - np.uint64(1)))
    for before in range(model.follows.shape[1] - 1):
        place += np.where(word > before, np.bitwise_count(model.follows[:, before])[row], 0)
    return row, column, np.where(known, place, -1)


def text_score(texts: pa.Array, model: Model) -> np.ndarray:
    """Log10 probability of each text, without the bytes that must be joined."""
    context, data, first = code(texts)
    _, _, place = _predictions(context, data, model)
    logs = model.logs[place].astype(np.float64)
    return np.add.reduceat(logs, first[:-1]) if len(texts) else np.zeros(0)


def left_over(texts: pa.Array, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes that must be joined: the context's key, the byte's place in its predictions, and the text."""
    context, data, first = code(texts)
    row, column, place = _predictions(context, data, model)
    at = np.flatnonzero(place < 0)
    length = np.maximum(-row[at], 0)
    key = np.where(row[at] < 0, length << 5 * DEPTH | context[at] >> 5 * (DEPTH - length), model.key[row[at]])
    return key, column[at], np.searchsorted(first, at, "right") - 1


def word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word, by its hash, and the end of a text occur."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [W.words(batch.column(0).slice(a, b - a), LETTERS).key for a, b in W.chunks(batch.column(0))]
            keys = np.sort(np.concatenate(keys).view(np.int64)) if keys else np.zeros(0, np.int64)
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else keys
            columns = [np.append(keys[first], _END), np.append(np.diff(first, append=len(keys)), len(batch))]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "n"])

    return texts.mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n")).filter("n > 0")


def score(
    docs: DataFrame, training: DataFrame, text_col: str = "text", id_col: str = "doc_id", contexts: int = CONTEXTS
) -> DataFrame:
    """The columns of ``docs`` beside the text as struct ``doc``, scored by models of the texts of ``training``.

    Adds ``n_tokens``, ``n_known``, ``train_tokens``, ``word_score`` and
    ``score``, both log10 probabilities.  ``contexts`` bounds what tasks receive
    and doesn't change results.
    """
    spark = docs.sparkSession
    learned = training.select(training[text_col].alias("text"))
    model, rare_contexts = fit(learned, contexts)
    counts = saved(word_counts(learned), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    base = math.log10(total + 0.5 * (distinct + 1))
    top = counts.filter(F.col("n") * FREQUENT >= total).toArrow()
    order = np.argsort(top.column("key").to_numpy())
    shared = spark.sparkContext.broadcast(model)
    shared_words = spark.sparkContext.broadcast((top.column("key").to_numpy()[order], top.column("n").to_numpy()[order]))

    def frequent(keys: np.ndarray, top_keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(top_keys):
            return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
        place = np.minimum(np.searchsorted(top_keys, keys), len(top_keys) - 1)
        return place, top_keys[place] == keys

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, (top_keys, top_counts) = shared.value, shared_words.value
        for batch in batches:
            for low, high in W.chunks(batch.column("text")):
                part = batch.slice(low, high - low)
                found = W.words(part.column("text"), LETTERS)
                keys = np.append(found.key.view(np.int64), _END)
                place, known = frequent(keys, top_keys)
                logs = np.where(known, np.log10(np.append(top_counts, 0)[place] + 0.5) - base, 0.0)
                sums, hits = (np.concatenate([[0], np.cumsum(x[:-1])]) for x in (logs, known))
                sums = sums[found.first[1:]] - sums[found.first[:-1]] + (logs[-1] if known[-1] else math.log10(0.5) - base)
                hits = hits[found.first[1:]] - hits[found.first[:-1]] + int(known[-1])
                columns = [np.diff(found.first) + 1, hits, sums, text_score(part.column("text"), model)]
                names = ["doc", "row", "n_tokens", "hits", "logs", "score"]
                yield pa.RecordBatch.from_arrays([part.column("doc"), part.column("row"), *map(pa.array, columns)], names)

    def rare_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for low, high in W.chunks(batch.column("text")):
                key, place, text = left_over(batch.column("text").slice(low, high - low), model)
                arrays = [pa.array(key, pa.int32()), pa.array(place, pa.int16()), pa.array(rows[low + text])]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "place", "row"])

    def rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top_keys, _ = shared_words.value
        for batch in batches:
            rows = batch.column("row").to_numpy()
            for low, high in W.chunks(batch.column("text")):
                found = W.words(batch.column("text").slice(low, high - low), LETTERS)
                keys = found.key.view(np.int64)
                _, known = frequent(keys, top_keys)
                arrays = [pa.array(keys[~known]), pa.array(rows[low + found.row[~known]])]
                yield pa.RecordBatch.from_arrays(arrays, ["key", "row"])

    others = [c for c in docs.columns if c != text_col]
    record = docs.select(
        F.struct(*[docs[c] for c in others]).alias("doc"),
        docs[text_col].alias("text"),
        F.xxhash64(docs[id_col], docs[text_col]).alias("row"),
    )
    kinds = f"doc {docs.select(*others).schema.simpleString()}, row long, n_tokens long, hits long, logs double, score double"
    scored = record.mapInArrow(whole, kinds)
    log = F.log10(F.coalesce("n", F.lit(0)) + 0.5) - base
    words = (
        record.select("row", "text")
        .mapInArrow(rare_words, "key long, row long")
        .join(counts, "key", "left")
        .select("row", log.alias("logs"), F.col("n").isNotNull().cast("long").alias("hits"), F.lit(0.0).alias("score"))
    )
    letters = (
        record.select("row", "text")
        .mapInArrow(rare_bytes, "key int, place short, row long")
        .join(rare_contexts, "key")
        .select("row", F.lit(0.0).alias("logs"), F.lit(0).alias("hits"), F.get("logs", F.col("place")).alias("score"))
    )
    # Rows that share id and text also share their sums, so each takes its part of them.
    sums = words.unionAll(letters).groupBy("row").agg(*[F.sum(c).alias("rare_" + c) for c in ("logs", "hits", "score")])
    copies = F.count(F.lit(1)).over(Window.partitionBy("row"))

    def both(c: str):
        return F.col(c) + F.coalesce(F.col("rare_" + c) / F.col("copies"), F.lit(0))

    return (
        scored.withColumn("copies", copies)
        .join(sums, "row", "left")
        .select(
            "doc",
            "n_tokens",
            both("hits").cast("long").alias("n_known"),
            F.lit(total).cast("long").alias("train_tokens"),
            both("logs").alias("word_score"),
            both("score").alias("score"),
        )
    )
