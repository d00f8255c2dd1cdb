"""Ranked word search and the prefix trie against brute-force versions, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from forecourt.llm import lexical, prefixes

WORD = re.compile(r"[0-9a-z\x80-\U0010ffff]+")


def _terms(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _ranked(docs, items, k):
    counts = [(i, Counter(_terms(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    documents, total = len(counts), sum(c.total() for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(_terms(text))
    found = []
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * documents // total
            score = sum(
                math.floor(1000 * math.log((2 * documents + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m))
                for t in terms
                if t in c
            )
            scores += [(-score, i is not None, i or 0)] * (score > 0)
        found += [(item, n, i if known else None, -s) for n, (s, known, i) in enumerate(sorted(scores)[:k], 1)]
    return found


@pytest.mark.parametrize("bucket", [3, 4096])
def test_ranked_search(spark, bucket, monkeypatch):
    monkeypatch.setattr(lexical, "BUCKET", bucket)
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.6))}" for _ in range(3000)]
    say = lambda n: " ".join(draw.choices(words, k=n))
    docs = [(i, say(draw.randint(1, 60))) for i in range(300)]
    docs += [(1000 + i, "w1 w2 copy, COPY É") for i in range(60)] + [(2000, None), (2001, ""), (2002, "-!-"), (2003, say(20_000)), (None, say(9)), (5, say(9))]
    items = [(i, say(12)) for i in range(8)] + [(8, "copy é"), (9, None), (10, "unheard"), (None, "w1"), (0, say(3)), (0, None)]
    frame = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, score int").repartition(5)
    found = lexical.rank_documents(frame, spark.createDataFrame(items, "item_id long, text string"), k=20)
    key = lambda r: tuple((x is not None, x or 0) for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(_ranked(docs, items, 20), key=key)


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    some = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical.rank_documents(docs, some).count() == 0
    assert lexical.rank_documents(some.withColumnRenamed("item_id", "doc_id"), some.limit(0)).count() == 0


def test_prefix_trie(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "BLOCK", 7)
    draw = random.Random(9)
    turn = lambda: (draw.choice(["user", "assistant", None]), draw.choice(["a", "bb", "é", "", None]))
    talks = [[turn() for _ in range(draw.randint(0, 5))] for _ in range(200)]
    talks += [None, [("user", "a"), ("userа", "")], [("usera", "")], [("user", "long")] * 300, *[[("user", "hot"), ("assistant", "copy")]] * 50]
    rows = [(i * 3, t, 1) for i, t in enumerate(talks)]
    trie = prefixes.prefix_trie(spark.createDataFrame(rows, "conv_id long, turns array<struct<role:string,text:string>>, depth int").repartition(4))
    members, ends = defaultdict(list), defaultdict(list)
    for i, t, _ in rows:
        t = tuple((a or "", b or "") for a, b in t or [])
        ends[t].append(i)
        for d in range(len(t) + 1):
            members[t[:d]].append(i)
    children = Counter(t[:-1] for t in members if t)
    leaves, shared = Counter(), Counter()
    for t, own in members.items():
        for d in range(len(t) + 1):
            leaves[t[:d]] += not children[t]
            shared[t[:d]] += (len(own) - 1) * len(t[-1][1]) if t else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest() if ids else None
    want = Counter(
        (min(m), len(t), min(members[t[:-1]]) if t else None, len(m), children[t], leaves[t], shared[t], digest(ends.get(t)))
        for t, m in members.items()
    )
    found = trie.nodes.join(prefixes.list_digests(trie.ends), "node", "left")
    columns = ["first", "depth", "parent_first", "members", "children", "leaves", "shared", "digest"]
    assert Counter(map(tuple, found.select(*columns).collect())) == want


def test_prefix_trie_of_nothing(spark):
    trie = prefixes.prefix_trie(spark.createDataFrame([], "conv_id long, turns array<struct<role:string,text:string>>"))
    assert trie.nodes.count() == 0
    assert prefixes.list_digests(trie.ends).count() == 0
