"""The operations as they are applied to whole table folders, against brute-force versions over the odd rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash

from forecourt.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _column(root: str, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(os.path.join(root, f"{table}.parquet"), columns=list(columns)).to_pydict()
    return list(zip(*[rows[c] for c in columns]))


def _lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def _fold(doc_id: int, count: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % count


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(odd_root) -> dict[int, str | None]:
    return dict(_column(odd_root, "documents", "doc_id", "text"))


def test_mix(spark, odd_root, texts):
    source = dict(_column(odd_root, "documents", "doc_id", "source"))
    size = {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    own, taken = Counter(), Counter()
    for i, s in source.items():
        own[s] += size[i]
    weight = dict(zip(sorted(own, key=lambda s: (s is None, s or "")), itertools.cycle([3, 1, 2])))
    full = set()
    while True:
        left = 1.5 * sum(own.values()) - sum(2 * own[s] for s in full)
        rest = sum(w for s, w in weight.items() if s not in full)
        target = {s: 2 * own[s] if s in full else left * w / rest for s, w in weight.items()}
        over = {s for s in own if target[s] > 2 * own[s]}
        if not over:
            break
        full |= over
    found = queries.mix(spark, odd_root).collect()
    assert {r.doc_id: r["size"] for r in found} == size
    for r in found:
        assert r.source_size == own[source[r.doc_id]] and r.target == pytest.approx(target[source[r.doc_id]])
        assert r.taken in (0, r["size"], 2 * r["size"])
        taken[source[r.doc_id]] += r.taken
    for s in own:
        spread = math.sqrt(sum(size[i] ** 2 for i in size if source[i] == s)) / 2
        assert abs(taken[s] - target[s]) <= 4 * spread


def test_languages(spark, odd_root, texts):
    lang = dict(_column(odd_root, "documents", "doc_id", "lang"))
    found = queries.languages(spark, odd_root).collect()
    assert {r.doc_id for r in found} == set(texts)
    right = Counter()
    for r in found:
        assert r.held_out == (_fold(r.doc_id, 5) == 0) and 0 <= r.score <= 1
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))
        if r.held_out and lang[r.doc_id] and r.lang_pred != "und":
            right[r.lang_pred == lang[r.doc_id]] += 1
    assert right[True] > 0.9 * right.total()


def test_near_duplicate_groups(spark, odd_root, texts):
    prints = {}
    for i, text in texts.items():
        words = WORD.findall(_lower(text))
        shingles = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
        hashes = np.array([xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles], np.uint64)
        ones = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & np.uint64(1)).sum(0)
        prints[i] = sum(1 << b for b in range(64) if 2 * int(ones[b]) > len(hashes))
    ids, values = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    group = ids
    while (better := np.where(near, group, ids.max() + 1).min(1)).tolist() != group.tolist():
        group = better
    wanted = {i: (f"{prints[i]:016x}", g) for i, g in zip(ids.tolist(), group.tolist())}
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in queries.near_duplicate_groups(spark, odd_root).collect()} == wanted


def test_shards(spark, odd_root, texts):
    found = queries.shards(spark, odd_root).collect()
    assert {r.doc_id: r["size"] for r in found} == {i: len((t or "").encode()) + 8 for i, t in texts.items()}
    load, slots = Counter(), defaultdict(list)
    for r in found:
        assert texts[r.doc_id] is None or r.text_crc32 == zlib.crc32(texts[r.doc_id].encode())
        load[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert set(load) == set(range(24))
    assert max(load.values()) - min(load.values()) <= max(r["size"] for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_kept_words(spark, odd_root, texts):
    words = {i: WORD.findall(t or "") for i, t in sorted(texts.items())}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for k in range(len(own) - 12):
            first.setdefault(tuple(own[k : k + 13]), i)
    wanted = {}
    for i, own in words.items():
        gone = {k + j for k in range(len(own) - 12) if first[tuple(own[k : k + 13])] < i for j in range(13)}
        wanted[i] = (len(own), len(gone), _sha(" ".join(w for k, w in enumerate(own) if k not in gone)))
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in queries.kept_words(spark, odd_root).collect()} == wanted


def test_nearest_vectors(spark, odd_root):
    rows = _column(odd_root, "embeddings", "vec_id", "embedding")
    usable = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    scaled = {i: [math.floor(1024 * x) for x in v] for i, v in usable}
    wanted = set()
    for q in (i for i in scaled if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(scaled[q], v)), i) for i, v in scaled.items() if i != q)
        wanted |= {(q, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)}
    assert {tuple(r) for r in queries.nearest_vectors(spark, odd_root).collect()} == wanted


def test_benchmark_passages(spark, odd_root, texts):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    holders = defaultdict(set)
    for item, text in _column(odd_root, "benchmark", "item_id", "text"):
        own = word.findall(_lower(text))
        for k in range(max(1, len(own) - 9)) if own else []:
            holders[tuple(own[k : k + 10])].add(str(item))
    lengths = {len(w) for w in holders}
    wanted = {}
    for i, text in texts.items():
        own, hit, items = word.findall(_lower(text)), set(), set()
        for n in lengths:
            for k in range(len(own) - n + 1):
                if found := holders.get(tuple(own[k : k + n])):
                    hit |= set(range(k, k + n))
                    items |= found
        wanted[i] = (len(own), len(hit), len(items), _sha(",".join(sorted(items))), bool(hit))
    assert {r[0]: tuple(r)[1:] for r in queries.benchmark_passages(spark, odd_root).collect()} == wanted


def test_text_probability(spark, odd_root, texts):
    tokens = {i: [*WORD.findall(_lower(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, own in tokens.items() if _fold(i, 5) != 1 for w in own)
    total = counts.total()
    base = total + 0.5 * (len(counts) + 1)
    for r in queries.text_probability(spark, odd_root).collect():
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (_fold(r.doc_id, 5) == 1, len(own), total)
        assert r.n_known == sum(w in counts for w in own)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / base) for w in own))
        assert -math.inf < r.score < 0


def test_secret_spans(spark, odd_root, texts):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    for r in queries.secret_spans(spark, odd_root).collect():
        text = texts[r.doc_id] or ""
        spans = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 12]
        spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
        spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
        named = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in sorted(spans)]
        kinds = Counter(k for _, k, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex, r.base_sha256) == (kinds[0], kinds[1], kinds[2], _sha(",".join(named)))
        assert set(named) <= set(r.spans.split(","))


def test_toxicity_scores(spark, odd_root, texts):
    toxic = dict(_column(odd_root, "labels", "doc_id", "toxic"))
    found = queries.toxicity_scores(spark, odd_root).collect()
    assert {r.doc_id for r in found} == set(texts)
    seen = defaultdict(list)
    for r in found:
        assert r.held_out == (_fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3)
        if r.held_out and toxic.get(r.doc_id) is not None:
            seen[toxic[r.doc_id]].append(r.predicted)
    assert np.mean(seen[1]) > 0.6 > 0.1 > np.mean(seen[0])
