"""Row-security rule on a small mart built here; principals and grants are made up for the test."""

from __future__ import annotations

import pytest

from forecourt.operators.security import create_secured_views, rls_filter, set_caller


@pytest.fixture(scope="module")
def mart(spark):
    rows = [("r1", "G1"), ("r2", "G1"), ("r3", "G2"), ("r4", None), ("r5", "G3"), ("r5", "G3")]
    return spark.createDataFrame(rows, "row_id string, group_id string")


@pytest.fixture(scope="module")
def grants(spark):
    ent = spark.createDataFrame(
        [
            ("boss@x", None, None, True),
            ("Boss@x", "G2", "n2", False),
            ("alice@x", "G1", "n1", False),
            ("team_g1", "G1", "n1", False),
            ("team_g2", "G2", "n2", False),
            ("nobody@x", None, None, False),
        ],
        "user_or_group string, group_id string, group_name string, is_admin boolean",
    )
    mem = spark.createDataFrame(
        [("alice@x", "team_g1"), ("alice@x", "team_g2"), ("alice@x", "team_g2"), ("bob@x", "team_g2"), ("team_g2", "team_g1")],
        "principal string, member_of string",
    )
    return ent, mem


def visible(spark, mart, grants, principal):
    ent, mem = grants
    return sorted(r.row_id for r in rls_filter(mart, ent, mem, principal).collect())


def test_admin_sees_everything_including_null_groups(spark, mart, grants):
    assert visible(spark, mart, grants, "boss@x") == ["r1", "r2", "r3", "r4", "r5", "r5"]


def test_overlapping_grants_show_each_row_once(spark, mart, grants):
    # alice@x has G1 directly and through team_g1, and G2 through team_g2.
    assert visible(spark, mart, grants, "alice@x") == ["r1", "r2", "r3"]


def test_membership_is_direct_only(spark, mart, grants):
    # bob@x is in team_g2, which is itself in team_g1: only G2 is visible.
    assert visible(spark, mart, grants, "bob@x") == ["r3"]


def test_case_variant_is_a_different_principal(spark, mart, grants):
    assert visible(spark, mart, grants, "Boss@x") == ["r3"]


def test_unknown_and_rightless_callers_see_nothing(spark, mart, grants):
    assert visible(spark, mart, grants, "stranger@x") == []
    assert visible(spark, mart, grants, "nobody@x") == []


def test_secured_view_follows_the_caller_and_grant_changes(spark, mart, grants):
    ent, mem = grants
    mart.createOrReplaceTempView("access_mart")
    ent.createOrReplaceTempView("access_ent")
    mem.createOrReplaceTempView("access_mem")
    create_secured_views(spark, "access_ent", "access_mem", secured=("access_mart",), unfiltered=())
    set_caller(spark, "bob@x")
    assert sorted(r.row_id for r in spark.table("v_access_mart").collect()) == ["r3"]
    set_caller(spark, "alice@x")
    assert sorted(r.row_id for r in spark.table("v_access_mart").collect()) == ["r1", "r2", "r3"]
    more = ent.unionByName(spark.createDataFrame([("bob@x", "G3", "n3", False)], ent.schema))
    more.createOrReplaceTempView("access_ent")
    set_caller(spark, "bob@x")
    assert sorted(r.row_id for r in spark.table("v_access_mart").collect()) == ["r3", "r5", "r5"]
