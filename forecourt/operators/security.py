"""Tenant row security over the marts.

Rule: a principal P sees a row whose ``group_id`` is g when the entitlement
table has a row for P (exact text) with ``is_admin`` true, or a row with
``group_id = g`` whose ``user_or_group`` is P or a group principal P is
directly a member of.  Unknown principals see nothing, and a NULL
``group_id`` is visible only to admins.

The rule is a filter, not a security boundary: anyone who can read the base
marts bypasses it.  Principals are passed as values (query parameters or a
session variable), never spliced into SQL text.

Entitlements and memberships are small, fixed-size tables; the row test
becomes an uncorrelated admin check evaluated once and a broadcast
existence join on ``group_id``, so a secured read never shuffles the mart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


SECURED_MARTS = ("listings_detail", "concession_daily_kpis", "group_scorecard")
UNFILTERED_MARTS = ("model_performance",)

# Session variable holding the caller the secured views filter for.
CALLER_VARIABLE = "forecourt_caller"


_RULE_SQL = """
EXISTS (
    SELECT 1 FROM {entitlements} e
    WHERE e.user_or_group = {caller} AND e.is_admin = TRUE)
OR EXISTS (
    SELECT 1 FROM {entitlements} e
    LEFT JOIN (SELECT DISTINCT member_of FROM {memberships} WHERE principal = {caller}) g
      ON g.member_of = e.user_or_group
    WHERE e.group_id = m.group_id
      AND (e.user_or_group = {caller} OR g.member_of IS NOT NULL))"""


def rule_sql(entitlements: str, memberships: str, caller: str) -> str:
    """The row test as SQL over rows aliased ``m``; ``caller`` is a parameter or variable."""
    return _RULE_SQL.format(entitlements=entitlements, memberships=memberships, caller=caller)


def rls_filter(df: DataFrame, entitlements: DataFrame, memberships: DataFrame, principal: str) -> DataFrame:
    """Rows of ``df`` the principal may see; each row at most once.

    An uncorrelated ``EXISTS`` on the admin rows (evaluated once) or-ed with
    a correlated ``EXISTS`` on the grants, which Spark plans as a broadcast
    existence join.  Neither can duplicate rows, however many grants allow
    one.  The principal is bound as a query parameter.
    """
    query = "SELECT m.* FROM {mart} m WHERE " + rule_sql("{entitlements}", "{memberships}", ":principal")
    return df.sparkSession.sql(
        query,
        args={"principal": principal},
        mart=df,
        entitlements=entitlements.select("user_or_group", "group_id", "is_admin"),
        memberships=memberships.select("principal", "member_of"),
    )


def tenant_view(df: DataFrame, role_grants: DataFrame, sp_role: str) -> DataFrame:
    """Serving-side view: rows of the one group mapped to a service role.

    No admin bypass and no group membership; a NULL ``group_id`` never matches.
    """
    groups = role_grants.filter(F.col("sp_role") == F.lit(sp_role)).select("group_id").distinct()
    return df.join(groups, "group_id", "left_semi")


_SECURED_VIEW_SQL = """
CREATE OR REPLACE TEMP VIEW v_{mart} AS
SELECT m.* FROM {mart} m
WHERE {rule}
"""


def create_secured_views(
    spark: SparkSession,
    entitlements: str = "entitlements",
    memberships: str = "memberships",
    secured: tuple[str, ...] = SECURED_MARTS,
    unfiltered: tuple[str, ...] = UNFILTERED_MARTS,
) -> list[str]:
    """Create ``v_<mart>`` views over marts registered under their own names.

    The views are stored as SQL text, so the entitlement and membership
    tables and the caller are resolved on every read: a grant change applies
    to the next query.  The caller is the session variable set with
    :func:`set_caller`.  Base marts stay unfiltered.
    """
    spark.sql(f"DECLARE OR REPLACE VARIABLE {CALLER_VARIABLE} STRING DEFAULT NULL")
    names = []
    for mart in secured:
        spark.sql(
            _SECURED_VIEW_SQL.format(mart=mart, rule=rule_sql(entitlements, memberships, CALLER_VARIABLE))
        )
        names.append(f"v_{mart}")
    for mart in unfiltered:
        spark.sql(f"CREATE OR REPLACE TEMP VIEW v_{mart} AS SELECT * FROM {mart}")
        names.append(f"v_{mart}")
    return names


def set_caller(spark: SparkSession, principal: str) -> None:
    """Set the principal the secured views filter for (bound as a parameter)."""
    spark.sql(f"SET VAR {CALLER_VARIABLE} = :principal", args={"principal": principal})


def membership_closure(
    memberships: DataFrame, max_depth: int | None = None, checkpoint_every: int = 4
) -> DataFrame:
    """Every group principal each principal reaches through one or more edges.

    Breadth-first expansion with joins: each round extends the newest pairs by
    one edge and keeps pairs not seen before, so ``depth`` is the shortest
    chain.  Cycles stop because a pair is never revisited; a principal on a
    cycle reaches itself with the cycle length.  The edge table is small and
    broadcast; lineage is cut with ``checkpoint()`` every few rounds.  The
    expansion ends when a round adds nothing, which always happens because
    pairs are finite; ``max_depth`` optionally stops it earlier.
    """
    edges = memberships.select("principal", "member_of").distinct()
    step = edges.withColumnRenamed("principal", "_via").withColumnRenamed("member_of", "_next")
    reached = edges.withColumn("depth", F.lit(1))
    frontier = reached
    depth = 1
    while max_depth is None or depth < max_depth:
        depth += 1
        candidates = (
            frontier.join(step, frontier["member_of"] == step["_via"])
            .select("principal", F.col("_next").alias("member_of"))
            .distinct()
        )
        new = candidates.join(reached, ["principal", "member_of"], "left_anti").withColumn("depth", F.lit(depth))
        new = new.checkpoint()
        if new.isEmpty():
            break
        reached = reached.unionByName(new)
        if depth % checkpoint_every == 0:
            reached = reached.checkpoint()
        frontier = new
    return reached.select("principal", "member_of", F.col("depth").cast("int"))
