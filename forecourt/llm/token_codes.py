"""Store texts as token ids in directly addressable codes.

Ids are cut into chunks of eight bits, lowest first.  The first level of a block
holds the first chunk of every id, and a bitmap tells which ids go on.  The next
level holds the second chunk of those only, and so on.  A directory counts the
bits set before every 64th place, so the rest of an id is found by one count
instead of by decoding what lies before it: :meth:`Codes.take` reads any ids.

Documents lie in ascending order of their id, whole in one block of about
``BLOCK_TOKENS``.  Blocks are rows of a Parquet table, since Spark's writer
commits only finished tasks and reaches every store.

A text is cut before each white space that follows other text.  Pre-tokenizers
of byte-level vocabularies always break there, so equal pieces of a batch are
encoded once; other tokenizers are refused.  Special tokens in a text are plain
text.  NULL and empty texts consist of the end token alone.  Rows that share an
id all stay, in the order of their texts; a NULL id comes first.  Very long texts
are encoded whole.  An empty table gives no blocks.
"""

from __future__ import annotations

import functools
import itertools
import json
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecourt.llm import words as W

BLOCK_TOKENS = 1 << 20
# Bytes of text whose pieces are encoded together.
BATCH_BYTES = 3 << 20
# Pieces are joined to strings of about so many bytes before they are encoded.
_JOINED_BYTES = 1 << 16

# Pieces that an encoder remembers from one batch to the next.
_REMEMBERED = 200_000

_SPACE, _LETTER, _SIGN = (
    np.isin(np.arange(256), list(x.encode() if isinstance(x, str) else x)) for x in (W.SPACE, string.ascii_letters, string.punctuation)
)


def _solid(raw: np.ndarray) -> np.ndarray:
    """Where a character ends that is certainly no white space."""
    solid = ~_SPACE[raw]
    # White space outside ASCII begins with C2, E1, E2 or E3; other characters that do are left out too.
    solid[1:] &= (raw[1:] < 128) | (raw[:-1] != 0xC2)
    solid[2:] &= (raw[2:] < 128) | (raw[:-2] < 0xE1) | (raw[:-2] > 0xE3)
    return solid


def pack(ids: np.ndarray) -> bytes:
    """Unsigned 32-bit ids as a block of codes."""
    parts = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 255
        words = rank = np.zeros(0, np.uint64)
        if more.any():
            bits = np.packbits(more, bitorder="little")
            words = np.pad(bits, (0, -len(bits) % 8)).view("<u8")
            ones = np.bitwise_count(words).astype(np.int64)
            rank = np.cumsum(ones) - ones
        parts += [np.array([len(rest), len(words)], "<u8"), words, rank.astype("<u4"), rest.astype(np.uint8)]
        if not len(words):
            return b"".join(x.tobytes() for x in parts)
        rest = rest[more] >> np.uint32(8)


class Codes:
    """Random access to the ids of a packed block."""

    def __init__(self, data: bytes):
        self.levels = []
        at, going = 0, True
        while going:
            size, words = (int(x) for x in np.frombuffer(data, "<u8", 2, at))
            bits = np.frombuffer(data, "<u8", words, at + 16)
            rank = np.frombuffer(data, "<u4", words, at + 16 + 8 * words)
            at += 16 + 12 * words
            self.levels.append((np.frombuffer(data, np.uint8, size, at), bits, rank))
            at += size
            going = words > 0

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def take(self, places: np.ndarray) -> np.ndarray:
        """The ids at these places, in their order."""
        found = np.zeros(len(places), np.uint32)
        open_, at = np.arange(len(places)), np.asarray(places, np.int64)
        for depth, (chunks, bits, rank) in enumerate(self.levels):
            found[open_] |= chunks[at].astype(np.uint32) << np.uint32(8 * depth)
            if not len(bits):
                break
            word, bit = bits[at >> 6], (at & 63).astype(np.uint64)
            more = (word >> bit & np.uint64(1)).astype(bool)
            before = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            open_, at = open_[more], (rank[at >> 6] + before)[more].astype(np.int64)
        return found


class Encoder:
    """Token ids of many texts at once."""

    def __init__(self, vocabulary: str):
        kind = json.loads(vocabulary)
        if kind["normalizer"] or (kind["pre_tokenizer"] or {}).get("type") != "ByteLevel" or kind["pre_tokenizer"]["add_prefix_space"]:
            raise ValueError("only byte-level tokenizers that leave the text as it is are supported")
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenizer.encode_special_tokens = True
        # Each character of a byte-level token stands for one byte.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, number in self.tokenizer.get_vocab().items():
            self.width[number] = len(token)
        # Remembered pieces, the ids of all of them in a row, and how many each has.
        self.known: dict[str, int] = {}
        self.ids, self.size = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of different pieces in a row, and how many each has."""
        data, limits = W.text_bytes(pieces)
        # A piece that begins with white space and ends in a letter or sign can stand between others.
        plain = _SPACE[data[limits[:-1]]] & _solid(data)[limits[1:] - 1]
        order = np.concatenate([np.flatnonzero(plain), np.flatnonzero(~plain)])
        ends = np.cumsum(np.diff(limits)[order])
        last = np.arange(len(order)) >= plain.sum() - 1
        last[:-1] |= np.diff(ends // _JOINED_BYTES) > 0
        offsets = np.concatenate([[0], ends[last]])
        laid = pieces.take(pa.array(order)).buffers()[2]
        texts = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, [None, pa.py_buffer(offsets), laid])
        found = self.tokenizer.encode_batch_fast(texts.to_pylist(), add_special_tokens=False)
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in found])
        # The bytes that tokens stand for tell which piece each belongs to.
        reach = np.searchsorted(np.cumsum(self.width[ids]), ends, "right")
        count = np.diff(reach, prepend=0)
        back = np.argsort(order)
        first = (reach - count)[back]
        count = count[back]
        return ids[W.ranges(first, count)], count

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and where each text begins."""
        raw, at = W.text_bytes(texts)
        if not len(raw):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        cut = np.zeros(len(raw) + 1, bool)
        cut[1:-1] = _SPACE[raw[1:]] & _solid(raw)[:-1] | _SIGN[raw[1:]] & _LETTER[raw[:-1]]
        cut[at] = True
        starts = np.flatnonzero(cut)
        pieces = pa.Array.from_buffers(
            pa.large_string(), len(starts) - 1, [None, pa.py_buffer(starts), pa.py_buffer(np.ascontiguousarray(raw))]
        ).dictionary_encode()
        kinds = pieces.dictionary
        names = kinds.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.known.get, names, itertools.repeat(-1)), np.int64, len(names))
        new = np.flatnonzero(place < 0)
        ids, size = self._encode_pieces(kinds.take(pa.array(new))) if len(new) else (self.ids[:0], self.size[:0])
        place[new] = len(self.size) + np.arange(len(new))
        all_ids, all_sizes = np.concatenate([self.ids, ids]), np.concatenate([self.size, size])
        kept = new[: max(0, _REMEMBERED - len(self.known))]
        if len(kept):
            self.known.update((names[i], int(place[i])) for i in kept)
            self.size = all_sizes[: len(self.known)]
            self.ids = all_ids[: self.size.sum()]
        which = place[pieces.indices.to_numpy()]
        count = all_sizes[which]
        sums = np.concatenate([[0], np.cumsum(count)])
        return all_ids[W.ranges((np.cumsum(all_sizes) - all_sizes)[which], count)], sums[np.searchsorted(starts, at)]


@functools.lru_cache(maxsize=1)
def _encoder(vocabulary: str) -> Encoder:
    """One encoder for all tasks of a worker, so that each finds the pieces remembered before."""
    return Encoder(vocabulary)


def encode_documents(
    docs: DataFrame, vocabulary: str, end: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Blocks ``(part, start, ids, ends, codes)`` of the documents in ascending order of their id.

    ``vocabulary`` is the JSON text of a tokenizer.  ``ends`` tells where each
    document of a block ends, its token ``end`` included.  Parts follow each
    other, and ``start`` counts the tokens before a block in its part.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start = _encoder(shared.value), 0
        names, tokens, sizes = [], [], []

        def block() -> pa.RecordBatch:
            keys = pa.concat_arrays(names)
            reach = np.cumsum(np.concatenate(sizes))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(keys)], pa.int32()), x) for x in (keys, pa.array(reach))]
            where = [pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([start])]
            codes = pa.array([pack(np.concatenate(tokens))], pa.binary())
            return pa.RecordBatch.from_arrays([*where, *lists, codes], ["part", "start", "ids", "ends", "codes"])

        for batch in batches:
            for low, high in W.chunks(batch.column(1), BATCH_BYTES):
                ids, first = encoder.encode(batch.column(1).slice(low, high - low))
                names.append(batch.column(0).slice(low, high - low))
                tokens.append(np.insert(ids, first[1:], end))
                sizes.append(np.diff(first) + 1)
                if sum(map(len, tokens)) >= BLOCK_TOKENS:
                    yield block()
                    start += sum(map(len, tokens))
                    names, tokens, sizes = [], [], []
        if names:
            yield block()
        pa.default_memory_pool().release_unused()

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    # Rows that share an id are told apart by their texts, so they need not meet in one task.
    keys = [F.col("id"), F.xxhash64("text")]
    spread = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return spread.mapInArrow(blocks, f"part int, start long, ids array<{kind}>, ends array<long>, codes binary")


def read_documents(blocks: DataFrame) -> DataFrame:
    """``(id, start, n_tokens, tokens)`` of every stored document.

    ``start`` counts the tokens of all documents before it, and ``tokens`` holds
    its ids as little-endian 32-bit integers.
    """
    # One row for each task that wrote blocks.
    parts = blocks.groupBy("part").agg(F.max(F.col("start") + F.element_at("ends", -1)).alias("size")).orderBy("part").collect()
    before = dict(zip([x.part for x in parts], np.cumsum([0] + [x.size for x in parts]).tolist()))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                part, start, ids, ends, codes = (x[row] for x in batch.columns)
                start = before[part.as_py()] + start.as_py()
                reader, ends = Codes(codes.as_buffer()), ends.values.to_numpy()
                first = np.concatenate([[0], ends[:-1]])
                low = 0
                while low < len(ends):
                    high = max(low + 1, int(np.searchsorted(ends, first[low] + BLOCK_TOKENS, "right")))
                    tokens = reader.take(np.arange(first[low], ends[high - 1])).astype("<u4")
                    limits = 4 * np.append(first[low:high], ends[high - 1]) - 4 * first[low]
                    data = [None, pa.py_buffer(limits), pa.py_buffer(tokens)]
                    columns = [
                        ids.values.slice(low, high - low),
                        pa.array(start + first[low:high]),
                        pa.array(np.diff(limits) // 4),
                        pa.Array.from_buffers(pa.large_binary(), high - low, data).cast(pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "tokens"])
                    low = high

    kind = blocks.schema["ids"].dataType.elementType.simpleString()
    return blocks.mapInArrow(documents, f"id {kind}, start long, n_tokens long, tokens binary")
