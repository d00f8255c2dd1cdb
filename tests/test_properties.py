"""Invariants and brute-force checks on small inputs built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
import hashlib
import random
import tempfile
from collections import deque
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from forecourt.functions.columns import parse_int, round_ratio
from forecourt.operators import calendar as cal
from forecourt.operators import mutation
from forecourt.operators.security import membership_closure


def test_parse_int_is_strict(spark):
    cases = [(" 12 ", 12), ("18990.50", None), ("n/a", None), ("", None), (None, None), ("-0", 0),
             ("2147483647", 2147483647), ("2147483648", None), ("+5", None), ("1 2", None), ("-17", -17)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "v string")
    got = [r[0] for r in df.select(parse_int("v")).collect()]
    assert got == [e for _, e in cases]


def test_round_ratio_is_exact_half_away_from_zero(spark):
    rng = random.Random(7)
    pairs = [(rng.randint(-10**12, 10**12), rng.randint(1, 10**6)) for _ in range(2000)]
    pairs += [(5, 2), (-5, 2), (15, 10), (-15, 10), (1, 3), (0, 7), (7, 0)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_ratio("n", "d", 0).alias("r0"), round_ratio(F.col("n") * 100, "d", 1).alias("r1")).collect()
    for r in got:
        if r.d == 0:
            assert r.r0 is None
            continue
        exact = Decimal(r.n) / Decimal(r.d)
        want0 = float(exact.quantize(Decimal(1), rounding=ROUND_HALF_UP))
        want1 = float((Decimal(r.n * 100) / Decimal(r.d)).quantize(Decimal("0.1"), rounding=ROUND_HALF_UP))
        assert r.r0 == want0 and r.r1 == pytest.approx(want1, abs=1e-9), r


def test_stable_bucket_matches_md5_and_ignores_layout(spark):
    keys = [f"CON-{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(k,) for k in keys], "concession_id string")
    a = {r.concession_id: r.bucket for r in cal.stable_bucket(df, "concession_id", 8, "42").collect()}
    b = {r.concession_id: r.bucket for r in cal.stable_bucket(df.repartition(7).orderBy(F.rand(3)), "concession_id", 8, "42").collect()}
    want = {k: int(hashlib.md5(f"{k}:42".encode()).hexdigest()[:8], 16) % 8 for k in keys}
    assert a == b == want


def test_weighted_assign_proportions_and_repeatability(spark):
    weights = {"x": [("a", 70), ("b", 30), ("c", 0)], "y": [("a", 10), ("b", 10), ("c", 80)]}
    df = spark.createDataFrame([(f"id-{i}", "x" if i % 2 else "y") for i in range(40000)], "k string, s string")
    first = cal.weighted_assign(df, "k", F.col("s"), weights, "seed")
    second = cal.weighted_assign(df.repartition(5), "k", F.col("s"), weights, "seed")
    one = {r.k: r.category for r in first.collect()}
    assert one == {r.k: r.category for r in second.collect()}
    shares = first.groupBy("s", "category").count().collect()
    total = {"x": 20000, "y": 20000}
    for r in shares:
        expected = dict(weights[r.s])[r.category] / 100
        assert abs(r["count"] / total[r.s] - expected) < 0.02
    assert not [r for r in shares if r.s == "x" and r.category == "c"]


def test_membership_closure_matches_breadth_first_search(spark):
    edges = [("u1", "g1"), ("g1", "g2"), ("g2", "g3"), ("g3", "g1"), ("u2", "g3"), ("u2", "g3"), ("u3", "g4")]
    got = {(r.principal, r.member_of): r.depth for r in membership_closure(spark.createDataFrame(edges, "principal string, member_of string")).collect()}
    adj = {}
    for p, m in set(edges):
        adj.setdefault(p, set()).add(m)
    want = {}
    for start in adj:
        seen = {}
        queue = deque((m, 1) for m in adj[start])
        while queue:
            node, d = queue.popleft()
            if node in seen:
                continue
            seen[node] = d
            queue.extend((n, d + 1) for n in adj.get(node, ()))
        want.update({(start, n): d for n, d in seen.items()})
    assert got == want
    assert got[("g1", "g1")] == 3


def test_apply_changes_equals_sequential_application(spark):
    schema = "user_or_group string, group_id string, group_name string, is_admin boolean"
    start = [("a", "G1", "n1", False), ("b", "G2", "n2", False), ("c", None, None, True)]
    changes = [(1, "a", "G3", "n3", False, "upsert"), (2, "b", None, None, False, "delete"),
               (3, "d", "G1", "n1", False, "upsert"), (4, "a", "G4", "n4", False, "upsert"),
               (5, "d", "G1", "n1", False, "delete"), (6, "d", "G2", "n2", False, "upsert"),
               (7, "d", "G2", "n2", False, "upsert")]
    table = {r[0]: r for r in start}
    for _, who, g, n, adm, action in sorted(changes):
        if action == "upsert":
            table[who] = (who, g, n, adm)
        else:
            table.pop(who, None)
    target = spark.createDataFrame(start, schema)
    ch = spark.createDataFrame(changes, "change_id long, user_or_group string, group_id string, group_name string, is_admin boolean, action string")
    once = mutation.apply_changes(target, ch, ["user_or_group"])
    twice = mutation.apply_changes(once, ch, ["user_or_group"])
    assert sorted(map(tuple, once.collect())) == sorted(table.values()) == sorted(map(tuple, twice.collect()))


def test_upsert_treats_null_keys_as_keys(spark):
    target = spark.createDataFrame([(None, 1), ("a", 2)], "k string, v long")
    source = spark.createDataFrame([(None, 10)], "k string, v long")
    assert sorted(mutation.upsert(target, source, ["k"]).collect(), key=str) == sorted(
        [(None, 10), ("a", 2)], key=str
    )


def test_secured_views_agree_with_rls_filter(spark, small_root):
    from forecourt.plans import security

    for principal in ("dealer_group_03", "platform.admin@corp.example", "Platform.Admin@corp.example", "nobody"):
        report = security.secured_views(spark, small_root, principal).collect()
        through_views = sum(r.rows for r in report if r.view == "v_listings_detail")
        direct = security.rls_visible_detail(spark, small_root, principal).count()
        assert through_views == direct, principal


def test_composite_key_pads_and_never_truncates(spark):
    df = spark.createDataFrame([("CON-7", dt.date(2025, 10, 4), 3), ("CON-7", dt.date(2025, 10, 4), 123456)],
                               "e string, d date, s int")
    got = [r[0] for r in df.select(cal.composite_key(F.col("e"), F.col("d"), F.col("s"))).collect()]
    assert got == ["CON-7-20251004-0003", "CON-7-20251004-123456"]


def test_open_days_removes_sundays(spark):
    df = spark.createDataFrame([(dt.date(2025, 10, d),) for d in range(1, 15)], "d date")
    kept = [r.d for r in cal.open_days(df, "d").collect()]
    assert len(kept) == 12 and all(d.isoweekday() != 7 for d in kept)


def test_hash_assign_is_stable_and_uses_every_member(spark):
    members = spark.createDataFrame([(f"M{i}",) for i in range(5)], "member string")
    rows = spark.createDataFrame([(f"k{i}",) for i in range(2000)], "key string")
    a = {r.key: r.member for r in cal.hash_assign(rows, "key", members, "member", "s").collect()}
    b = {r.key: r.member for r in cal.hash_assign(rows.repartition(3), "key", members, "member", "s").collect()}
    assert a == b and len(a) == 2000 and set(a.values()) == {f"M{i}" for i in range(5)}
    want = {k: f"M{int(hashlib.md5(f'{k}:s'.encode()).hexdigest()[:8], 16) % 5}" for k in a}
    assert a == want


def test_assign_by_coverage_prefers_covering_owners(spark):
    owners = spark.createDataFrame([("G1", ["north"]), ("G2", ["north", "south"]), ("G3", [])], "owner_id string, regions array<string>")
    entities = spark.createDataFrame([("e1", "north"), ("e2", "south"), ("e3", "west"), ("e4", None)], "entity_id string, region string")
    got = {r.entity_id: r.owner_id for r in cal.assign_by_coverage(entities, owners).collect()}
    assert got["e1"] in {"G1", "G2"} and got["e2"] == "G2"
    assert got["e3"] in {"G1", "G2", "G3"} and got["e4"] in {"G1", "G2", "G3"}
    assert len(got) == 4


def test_page_with_total(spark):
    from forecourt.operators.questions import page_with_total

    df = spark.createDataFrame([(i, i % 3) for i in range(100)], "id int, g int")
    page = page_with_total(df, ["id"], [F.col("id").desc()], 10, 5).collect()
    assert [r.id for r in page] == [89, 88, 87, 86, 85] and {r.total for r in page} == {100}


def test_parse_int_agrees_with_the_text_rule_on_random_text(spark):
    import re

    from hypothesis import given, settings
    from hypothesis import strategies as st

    alphabet = st.sampled_from(list("0123456789 -+.,ae\t") + ["١", "０"])
    texts = st.lists(st.text(alphabet, max_size=12) | st.integers(-(2**33), 2**33).map(str), min_size=1, max_size=60)

    def rule(v):
        t = v.strip(" ")
        if re.fullmatch(r"-?[0-9]+", t) and -(2**31) <= int(t) < 2**31:
            return int(t)
        return None

    @settings(max_examples=15, deadline=None)
    @given(texts)
    def check(values):
        df = spark.createDataFrame([(v,) for v in values], "v string")
        assert [r[0] for r in df.select(parse_int("v")).collect()] == [rule(v) for v in values]

    check()
