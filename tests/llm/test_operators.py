"""The training-data operators against brute-force versions, on small made-up rows that include odd ones."""

from __future__ import annotations

import functools
import itertools
import math
import random
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from forecourt.llm import ctw, decontam, langid, mixing, secret_scan, sharding, simhash, substrings, topk, toxicity
from forecourt.llm import words as W

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id long, text string, source string, score int, doc string"


@pytest.fixture(scope="module")
def rows():
    """Near copies, shared passages, a hot group of copies, NULLs, empty and long texts, clashing column names."""
    draw = random.Random(5)
    say = lambda n: " ".join(draw.choices(WORDS, k=n))
    passage = say(40)
    texts = [None, "", " \t\n", "alpha", "*** !!!", say(20_000)]
    texts += [say(60) for _ in range(20)]
    texts += [say(30) + "\n" + passage + " " + say(n) for n in range(8)]
    near = say(400)
    texts += [near, near + " omega", near.upper(), *["same text " * 12] * 30]
    return [(i, t, ["s1", "s2", None][i % 3] if i % 5 else "s1", i, "x") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def test_repeated_passages(docs, rows):
    texts = {r[0]: (r[1] or "").split() for r in rows}
    first: dict[tuple, int] = {}
    for i, words in texts.items():
        for k in range(len(words) - 12):
            first.setdefault(tuple(words[k : k + 13]), i)
    for row in substrings.remove_repeated(docs).collect():
        words = texts[row.doc.doc_id]
        gone = {k + j for k in range(len(words) - 12) if first[tuple(words[k : k + 13])] < row.doc.doc_id for j in range(13)}
        assert (row.n_words, row.n_removed) == (len(words), len(gone))
        assert row.kept == " ".join(w for k, w in enumerate(words) if k not in gone)


def test_passages_with_half_a_hash_in_common_are_kept(spark):
    buckets = np.uint64(spark.conf.get("spark.sql.shuffle.partitions"))
    halves = []
    for low in range(0, 1_200_000, 60_000):
        texts = pa.array(["a " * 12 + str(i) for i in range(low, low + 60_000)])
        _, key = W.windows(W.words(texts, substrings.LETTERS), substrings.WINDOW)
        halves.append(key >> np.uint64(32) << np.uint64(32) | key % buckets)
    halves = np.concatenate(halves)
    order = np.argsort(halves, kind="stable")
    alike = np.flatnonzero(np.diff(halves[order]) == 0)[0]
    made = [(n, "a " * 12 + str(i)) for n, i in enumerate(order[alike : alike + 2].tolist())]
    found = substrings.remove_repeated(spark.createDataFrame(made, "doc_id long, text string")).collect()
    assert [r.n_removed for r in found] == [0, 0]


def test_near_duplicates(docs, rows):
    prints = {r[0]: simhash.fingerprint(r[1]) for r in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2)
    found = {r.id: r.component for r in simhash.near_duplicates(docs).collect()}
    assert found == group
    assert {r.doc_id for r in simhash.keep_one(docs).collect()} == set(group.values())


def test_components_of_a_long_path(spark):
    from forecourt.llm.components import components

    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(61)} | {(100, 100), (101, 100)}


def test_benchmark_passages(spark, docs, rows):
    source = rows[26][1].lower().split()
    items = [("a", " ".join(source[33:50])), ("b", "Alpha, beta!"), ("c", None), (None, "..."), ("d", " ".join(source[0:9]))]
    wanted = {}
    for i, text, *_ in rows:
        words, hit, names = (text or "").lower().replace("*", " ").replace("!", " ").split(), set(), set()
        for name, item in items:
            own = (item or "").lower().replace(",", " ").replace("!", " ").replace(".", " ").split()
            for k in range(max(1, len(own) - 9)) if own else []:
                part = own[k : k + 10]
                for p in range(len(words) - len(part) + 1):
                    if words[p : p + len(part)] == part:
                        hit |= set(range(p, p + len(part)))
                        names.add(name)
        wanted[i] = (len(words), len(hit), sorted(names))
    found = decontam.find_passages(docs, spark.createDataFrame(items, "item_id string, text string"))
    assert {r.doc.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()} == wanted


def test_longest_benchmark_matches_of_texts_that_repeat_themselves():
    draw = random.Random(3)
    say = lambda n: " ".join(draw.choices("ab", k=n))
    texts, items = [say(n) for n in (0, 3, 40, 90, 90)], [say(n) for n in (2, 5, 30, 60, 60)] + ["", "a " * 12]
    tests = decontam.read_benchmark(pa.array(items), 6)
    found = W.words(pa.array(texts), decontam.LETTERS)
    got = decontam.find_matches(found, tests)
    longest, held = {}, set()
    for r, text in enumerate(texts):
        words, upto = text.split(), 0
        for p in range(len(words)):
            best = 0
            for i, item in enumerate(items):
                own = item.split()
                for q in range(len(own)):
                    n = next((n for n, (a, b) in enumerate(zip(words[p:], own[q:])) if a != b), min(len(words) - p, len(own) - q))
                    if n >= 6 or (q == 0 and n == len(own)):
                        best = max(best, n)
                        held.add((r, i))
            if p + best > max(upto, p):
                longest[r, p] = best
                upto = p + best
    row = found.row[got.place]
    assert dict(zip(zip(row.tolist(), (got.place - found.first[row]).tolist()), got.length.tolist())) == longest
    assert set(zip(got.text.tolist(), got.item.tolist())) == held
    for place, length, test in zip(got.place, got.length, got.test):
        assert (found.key[place : place + length] == tests.key[test : test + length]).all()


def test_benchmark_search_of_one_repeated_word_needs_memory_as_the_text_grows():
    used = []
    for n in (20_000, 80_000):
        tracemalloc.start()
        tests = decontam.read_benchmark(pa.array(["same " * (n // 100)]), 10)
        got = decontam.find_matches(W.words(pa.array(["same " * n]), decontam.LETTERS), tests)
        used.append(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()
        assert got.length.max() == n // 100
    assert used[1] < 6 * used[0]


def test_benchmark_larger_than_one_pass(spark, docs, monkeypatch):
    items = spark.createDataFrame([(i, r.text) for i, r in enumerate(docs.filter("length(text) between 1 and 900").collect())], "item_id long, text string")
    chosen = ["doc.doc_id", "n_words", "n_hit", "items"]
    once = decontam.find_passages(docs, items).select(chosen).collect()
    monkeypatch.setattr(decontam, "BLOCK_BYTES", 4000)
    assert sorted(decontam.find_passages(docs, items).select(chosen).collect()) == sorted(once)


def test_mix_reaches_capped_targets(spark):
    made = [(i, "w " * (1 + i % 7), ["a", "b", "c", None][min(3, i % 40)]) for i in range(20_000)]
    planned = mixing.plan_mix(spark.createDataFrame(made, "doc_id long, text string, source string")).collect()
    taken, own, target = Counter(), Counter(), {}
    for r in planned:
        assert r.copies <= 2
        taken[r.doc.source] += r["size"] * r.copies
        own[r.doc.source] += r["size"]
        target[r.doc.source] = r.target
    assert sum(target.values()) == pytest.approx(1.5 * sum(own.values()))
    for source, wanted in target.items():
        assert wanted <= 2 * own[source] + 1e-6
        assert taken[source] == pytest.approx(wanted, rel=0.1)


def test_shards_are_even_and_grow_by_moving_few_slots(docs, rows, tmp_path, spark):
    many = spark.range(5000).selectExpr("id AS doc_id", "repeat('x', cast(id % 50 AS int)) AS text")
    folder = str(tmp_path / "map")
    first = {r.doc.doc_id: r for r in sharding.assign_shards(many, folder, shards=4).collect()}
    loads, places = Counter(), {}
    for r in first.values():
        loads[r.shard] += r["size"]
        places.setdefault(r.shard, set()).add(r.position)
    assert max(loads.values()) - min(loads.values()) <= 58
    assert all(p == set(range(len(p))) for p in places.values())
    grown = sharding.assign_shards(many, folder, shards=5).collect()
    moved = [r for r in grown if r.shard != first[r.doc.doc_id].shard]
    assert sum(r["size"] for r in moved) < 0.25 * sum(loads.values())
    assert sum(r["size"] for r in moved if r.shard == 4) > 0.8 * sum(r["size"] for r in moved)
    assert sharding.assign_shards(docs, str(tmp_path / "odd"), shards=3).count() == len(rows)


def test_top_k_with_ties_and_odd_vectors(spark):
    draw = np.random.default_rng(3)
    vectors = {i: draw.integers(-3, 4, 6).tolist() for i in range(300)} | {i: [1, 0, 0, 0, 0, 2] for i in range(300, 400)}
    made = [*vectors.items(), (400, None), (401, [1, None, 2]), (402, [])]
    rows = spark.createDataFrame(made, "id long, vector array<bigint>").repartition(5)
    found: dict[int, list] = {}
    for r in topk.top_k(rows.filter("id % 50 = 0"), rows, 7).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.id, r.score))
    for q in range(0, 400, 50):
        scores = [(i, int(np.dot(v, vectors[q]))) for i, v in vectors.items() if i != q] + [(402, 0)]
        assert found[q] == sorted(scores, key=lambda x: (-x[1], x[0]))[:7]


def test_query_blocks_are_not_sent_through_the_driver(spark, tmp_path):
    spark.range(200).selectExpr("id", "array(id, 1, id % 7) AS vector").write.parquet(str(tmp_path / "rows"))
    rows = spark.read.parquet(str(tmp_path / "rows"))
    found = topk.top_k(rows.filter("id % 50 = 0"), rows, 3)
    assert len(found.collect()) == 12
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_context_tree_gives_probabilities_and_word_scores(docs, rows):
    _, contexts = ctw.fit(docs.select("text"))
    seen = 10 ** np.array([r.logs for r in contexts.collect()])
    assert seen[:, :-1].sum(1) + seen[:, -1] * (257 - seen.shape[1]) == pytest.approx(np.ones(len(seen)), abs=1e-5)
    counts = Counter(w for r in rows for w in [*(r[1] or "").lower().split(), None])
    total, size = sum(counts.values()), len(counts)
    for r in ctw.score(docs, docs).collect():
        words = [*(rows[r.doc.doc_id][1] or "").lower().split(), None]
        log = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (size + 1))) for w in words)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words), len(words), total)
        assert r.word_score == pytest.approx(log)
        assert r.score < 0


def tree_weighting(training: list[bytes], text: bytes) -> float:
    """Log10 probability of ``text`` by one plain tree with a node for each context and decision."""
    counts: Counter = Counter()
    bits = lambda byte: [(1 << k | byte >> 8 - k, byte >> 7 - k & 1) for k in range(8)]
    past = lambda data, i: tuple(b & 31 for b in (bytes(5) + data)[i : i + 5][::-1])
    for data in training:
        for i, byte in enumerate(data):
            for decision, bit in bits(byte):
                for length in range(6):
                    counts[past(data, i)[:length], decision, bit] += 1

    def own(context, decision):
        a, b = (counts[context, decision, bit] for bit in (0, 1))
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @functools.cache
    def both(context, decision):
        """The log probability of a context's own estimate, and of its longer contexts."""
        if len(context) == 5:
            return own(context, decision), -math.inf
        longer = [(*context, c) for c in range(32)]
        deep = sum(
            np.logaddexp(*both(c, decision)) - math.log(2) * (len(c) < 5)
            for c in longer
            if counts[c, decision, 0] + counts[c, decision, 1]
        )
        return own(context, decision), deep

    def chance(context, decision, length=0):
        a, b = (counts[context[:length], decision, bit] for bit in (0, 1))
        estimate = (b + 0.5) / (a + b + 1)
        if length == 5 or not sum(counts[context[: length + 1], decision, bit] for bit in (0, 1)):
            return estimate
        one, deep = both(context[:length], decision)
        share = math.exp(one - np.logaddexp(one, deep))
        return share * estimate + (1 - share) * chance(context, decision, length + 1)

    total = 0.0
    for i, byte in enumerate(text):
        for decision, bit in bits(byte):
            one = chance(past(text, i), decision)
            total += math.log10(one if bit else 1 - one)
    return total


def test_context_tree_matches_a_plain_tree_however_few_contexts_are_sent(spark):
    draw = random.Random(3)
    training = [" ".join(draw.choices(WORDS, k=30)) for _ in range(12)]
    # Words in other orders, and cut short, lead to contexts that training lacks.
    texts = training[:2] + [" ".join(w[: draw.randrange(1, 9)] for w in draw.choices(WORDS, k=30)) for _ in range(6)] + [""]
    docs = spark.createDataFrame([*enumerate(texts), (0, texts[0])], "doc_id long, text string")
    learned = spark.createDataFrame([(t,) for t in training], "text string")
    data = [t.encode() + b"\0" for t in training]
    expected = [tree_weighting(data, t.encode() + b"\0") for t in texts]
    for contexts in (0, 300, 10**6):
        found = ctw.score(docs, learned, contexts=contexts).collect()
        assert len(found) == len(texts) + 1
        for r in found:
            assert r.score == pytest.approx(expected[r.doc.doc_id], rel=1e-4)


def test_languages_of_mixed_text(spark):
    draw = random.Random(1)
    of = {"xx": "blan krof stim drul".split(), "yy": "aeo ouia eiu oaie".split(), "ru": "привет мир слово".split()}
    made = [(lang, " ".join(draw.choices(words, k=12))) for lang, words in of.items() for _ in range(60)]
    model = langid.fit(spark.createDataFrame([*made, (None, "zzz"), ("xx", None)], "lang string, text string"))
    texts = ["krof " * 9 + "ouia " * 3, "aeo eiu aeo aeo", "слово мир", "123 !!", "", None]
    names, scores = langid.label(texts, model, langid.SWITCH_PENALTY)
    assert names == ["xx", "yy", "ru", "und", "und", "und"]
    assert 0.7 < scores[0] < 0.8 and scores[3] == 0


def test_spans_of_each_language_in_a_text(spark):
    # Words made up for the test.
    made = [("xx", "krof brok drokk " * 60), ("yy", "aeo eiu ouia " * 60)]
    model = langid.fit(spark.createDataFrame(made, "lang string, text string"))
    texts = ["krof " * 9 + "- " + "ouia " * 9, None, "\u0130 " + "aeo " * 8, "12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = {r.doc.doc_id: [tuple(s) for s in r.spans] for r in langid.identify(docs, model).collect()}
    assert found == {0: [(0, 44, "xx"), (47, 91, "yy")], 1: [], 2: [(0, 33, "yy")], 3: []}


def test_unlabelled_corpus_keeps_texts_with_letters(spark):
    texts = ["plain words", "Привет", "你好", "123 -- !!", "", None]
    made = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in corpus_pipeline.drop_languageless(spark, made, "").collect()) == [0, 1, 2]


def test_secrets(docs, spark):
    # Keys and passwords are made up for the test.
    key = "q7Zp4Lw9Xc2Vb6Nm1Kd8Rt3Yh5"
    text = f'é password = "hunter2hunter2" see {key} AKIAABCDEFGHIJKLMN1 and https example-path/of/plain/words/only'
    made = spark.createDataFrame([(1, text), (2, None), (3, "x" * 4000)], "doc_id long, text string")
    found = {r.doc.doc_id: [(text[s.start : s.end], s.kind) for s in r.spans] for r in secret_scan.find_secrets(made).collect()}
    assert found[1] == [('password = "hunter2hunter2', "assign"), (key, "entropy"), ("AKIAABCDEFGHIJKLMN1", "access")]
    assert found[2] == found[3] == []
    assert secret_scan.random_span("abcdefabcdefabcdefabcdef") is None


def test_secrets_joined_to_known_shapes_and_repeats(spark):
    # Keys and ids are made up for the test.
    key = "q7Zp4Lw9Xc2Vb6Nm1Kd8Rt3Yh5"
    access = "AKIAABCDEFGHIJKLMN1"
    made = [access + joint + key for joint in "=/-_"] + ["-" * 12 + key, key + "A" * 9 + key[::-1]]
    made += ["-" * 40, "x" * 12 + "-path/of/plain/words/only", access + "/path/of/plain/words/only/"]
    rows = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    found = {}
    for r in secret_scan.find_secrets(rows).collect():
        found[r.doc.doc_id] = [made[r.doc.doc_id][s.start : s.end] for s in r.spans if s.kind == "entropy"]
    assert all(len(found[n]) == 1 and key in found[n][0] for n in range(5))
    assert found[5] == [key, key[::-1]]
    assert found[6] == found[7] == found[8] == []


def test_toxic_spans_on_held_out_rows(spark):
    draw = random.Random(2)
    made = []
    for i in range(3000):
        words = draw.choices(WORDS, k=40)
        if toxic := i % 6 == 0:
            for _ in range(3):
                words[draw.randrange(40)] = draw.choice(["grubbler", "snarfle"])
        made.append((i, " ".join(words), int(toxic)))
    rows = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    model = toxicity.fit(rows.filter("doc_id < 2400"))
    for r in toxicity.score(rows.filter("doc_id >= 2400").drop("toxic"), model).collect():
        text, toxic = made[r.doc.doc_id][1:]
        assert (r.score >= 0.3) == bool(toxic)
        assert all(text[s.start : s.end] in ("grubbler", "snarfle") for s in r.spans) and bool(r.spans) == bool(toxic)
    assert toxicity.score(rows.drop("toxic"), toxicity.fit(rows.filter("toxic = 0"))).first().score < 1e-6


def test_every_telling_word_is_a_cue_and_copies_are_not(spark):
    # Invented words stand for toxic ones.
    draw = random.Random(3)
    made = []
    for i in range(12_000):
        words = draw.choices(WORDS, k=20)
        if toxic := i % 6 == 0:
            words[3:12] = [f"slur{draw.randrange(900)}" for _ in range(9)]
        made.append((" ".join(words), int(toxic)))
    copied = [(" ".join(f"copy{k}x{n}" for n in range(800)), 1) for k in range(4) for _ in range(100)]
    model = toxicity.fit(spark.createDataFrame(made + copied, "text string, toxic int"))
    is_cue = lambda word: W.words(pa.array([word]), toxicity.LETTERS).key[0] in model.cues
    assert sum(is_cue(f"slur{n}") for n in range(900)) > 800
    assert not any(is_cue(f"copy{k}x{n}") for k in range(4) for n in range(0, 800, 50))


def test_marginals_match_all_labellings():
    chain = toxicity.Chain(np.array([-2.0, -1, 0, 1, 2, 3]), np.array([[0.5, -1.0], [-0.7, 0.9]]))
    texts = [[0, 3, 0, 0, 5, 1, 0], [2], [4, 4, 0], [0, 0, 1, 2, 3, 0, 0, 5]]
    expected = []
    for levels in texts:
        sums = np.zeros((len(levels), 2))
        for states in itertools.product((0, 1), repeat=len(levels)):
            weight = math.prod(chain.weight[x] for x, s in zip(levels, states) if s)
            weight *= math.prod(chain.move[a, b] for a, b in itertools.pairwise(states))
            sums[np.arange(len(levels)), states] += weight
        expected += [s[1] / s.sum() for s, x in zip(sums, levels) if x]
    cues = [(k, x, row, len(levels)) for row, levels in enumerate(texts) for k, x in enumerate(levels) if x]
    assert chain.marginals(*np.array(cues).T) == pytest.approx(expected)


def test_empty_tables(docs, spark, tmp_path):
    none = docs.filter("doc_id < 0")
    items = spark.createDataFrame([], "item_id string, text string")
    assert substrings.remove_repeated(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert decontam.find_passages(none, items).count() == 0
    assert mixing.mix_sources(none).count() == 0
    assert sharding.assign_shards(none, str(tmp_path / "map")).count() == 0
    assert ctw.score(none, none).count() == 0
    assert ctw.score(docs, none).count() == docs.count()
    assert secret_scan.find_secrets(none).count() == 0
    assert langid.identify(docs, langid.fit(none.withColumn("lang", none.source))).filter("language <> 'und'").count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<bigint>")
    assert topk.top_k(vectors, vectors).count() == 0
    labelled = none.withColumn("toxic", none.score)
    assert toxicity.score(docs, toxicity.fit(labelled)).count() == docs.count()
