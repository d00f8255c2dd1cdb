"""Stored token ids against the tokenizer itself, on texts made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from forecourt.llm import token_codes


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(3)
    parts = ["word", "été", "à", " ", "  ", "\n", "\t ", " ", "　", " ", "日本語", "'s", "1234", "<|endoftext|>", "😀", "\x00", "...", "là "]
    odd = ["".join(draw.choices(parts, k=draw.randint(1, 40))) for _ in range(400)]
    return [None, "", " ", "   ", *odd, " ".join(draw.choices(parts, k=60_000)), *["same text "] * 30, "x" * 70_000]


def test_codes_give_back_any_id():
    draw = np.random.default_rng(4)
    for ids in ([], [0], [255, 256], draw.integers(0, 50_257, 5000), 2 ** draw.uniform(0, 32, 5000), [2**32 - 1] * 130):
        ids = np.asarray(ids).astype(np.uint32)
        codes = token_codes.Codes(token_codes.pack(ids))
        assert len(codes) == len(ids)
        places = draw.integers(0, max(1, len(ids)), 300 if len(ids) else 0)
        assert codes.take(places).tolist() == ids[places].tolist()


def test_pieces_give_the_ids_of_whole_texts(vocabulary, texts):
    whole = Tokenizer.from_str(vocabulary)
    whole.encode_special_tokens = True
    encoder = token_codes.Encoder(vocabulary)
    # The second time, pieces are remembered.
    for _ in range(2):
        ids, first = encoder.encode(pa.array(texts))
        got = [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])]
        assert got == [whole.encode(t or "", add_special_tokens=False).ids for t in texts]


def test_documents_are_read_back_in_the_order_of_their_ids(spark, vocabulary, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(token_codes, "BLOCK_TOKENS", 5000)
    ids = random.Random(5).sample(range(10_000), len(texts))
    rows = [*zip(ids, texts, texts), (None, "no id", "x"), (ids[5], "the same id", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, tokens string").repartition(4)
    token_codes.encode_documents(docs, vocabulary, end=7).write.parquet(str(tmp_path / "blocks"))
    found = token_codes.read_documents(spark.read.parquet(str(tmp_path / "blocks"))).orderBy("start").collect()
    encoder = token_codes.Encoder(vocabulary)
    assert [r.id for r in found] == sorted((r[0] for r in rows), key=lambda x: (x is not None, x))
    assert [r.start for r in found] == np.cumsum([0, *[r.n_tokens for r in found]])[:-1].tolist()
    got = sorted((r.id or -1, np.frombuffer(r.tokens, "<u4").tolist()) for r in found)
    assert got == sorted((i or -1, [*encoder.encode(pa.array([t or ""]))[0].tolist(), 7]) for i, t, _ in rows)


def test_no_documents_give_no_blocks(spark, vocabulary):
    blocks = token_codes.encode_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary)
    assert token_codes.read_documents(blocks).count() == 0


def test_other_tokenizers_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file, pytest.raises(ValueError):
        token_codes.Encoder(file.read())
