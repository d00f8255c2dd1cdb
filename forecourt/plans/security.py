"""Row-security, tenant-view and entitlement jobs.

Jobs that evaluate the rule for many principals at once do it set-wise: a
small ``(principal, group_id)`` visibility relation is joined to per-group
row counts of each mart, instead of filtering the mart once per principal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecourt.operators import mutation
from forecourt.operators.questions import page_with_total
from forecourt.operators.security import (
    SECURED_MARTS,
    create_secured_views,
    membership_closure as closure_op,
    rls_filter,
    set_caller,
    tenant_view,
)
from forecourt.plans import pipeline
from forecourt.plans.pipeline import DETAIL_CTE, MARTS_CTE
from forecourt.session import scratch_path
from forecourt.sources import store
from forecourt.sources.tables import ENTITLEMENTS, Tables

DEFAULT_GROUP_PRINCIPAL = "dealer_group_03"
DEFAULT_VIEW_PRINCIPAL = "Platform.Admin@corp.example"
DEFAULT_REASSIGN_PRINCIPAL = "dealer_group_01"
DEFAULT_REASSIGN_GROUP = "GRP-02"
DEFAULT_PAGE_GROUP = "GRP-03"
GROUP_PRINCIPAL_PATTERN = r"^dealer_group_[0-9]+$"

VISIBLE_DETAIL_COLUMNS = ("listing_id", "sale_date", "concession_id", "group_id", "price")


def rls_visible_detail(spark: SparkSession, root: str, principal: str = DEFAULT_GROUP_PRINCIPAL) -> DataFrame:
    """Listing detail rows the principal may see under the tenant rule."""
    t = Tables(spark, root)
    detail = pipeline.listings_detail(spark, root)
    return rls_filter(detail, t.entitlements, t.memberships, principal).select(*VISIBLE_DETAIL_COLUMNS)


def register_marts(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Register the four marts, entitlements and memberships as temporary views."""
    t = Tables(spark, root)
    marts = pipeline.marts(spark, root)
    for name, df in marts.items():
        df.createOrReplaceTempView(name)
    t.entitlements.createOrReplaceTempView("entitlements")
    t.memberships.createOrReplaceTempView("memberships")
    return marts


def secured_views(spark: SparkSession, root: str, principal: str = DEFAULT_VIEW_PRINCIPAL) -> DataFrame:
    """Create the secured views and report, per view and group, the rows the caller sees."""
    register_marts(spark, root)
    views = create_secured_views(spark)
    set_caller(spark, principal)
    parts = []
    for view in views:
        df = spark.table(view)
        group = F.col("group_id") if "group_id" in df.columns else F.lit(None).cast("string")
        parts.append(
            df.groupBy(group.alias("group_id")).agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(view).alias("view"), "group_id", "rows"
            )
        )
    return reduce(DataFrame.unionByName, parts)


def _group_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("group_id").agg(F.count(F.lit(1)).alias("n"))


def tenant_views(spark: SparkSession, root: str) -> DataFrame:
    """Rows each service role sees in each tenant view (0 when none)."""
    t = Tables(spark, root)
    marts = pipeline.marts(spark, root)
    roles = t.role_grants.select("sp_role", "group_id")
    parts = []
    for mart in SECURED_MARTS:
        counts = _group_counts(marts[mart]).filter(F.col("group_id").isNotNull())
        per_role = roles.join(counts, "group_id", "left").select(
            "sp_role", F.lit(mart).alias("mart"), F.coalesce("n", F.lit(0)).cast("long").alias("rows")
        )
        parts.append(per_role)
    return reduce(DataFrame.unionByName, parts)


def paged_detail_read(
    spark: SparkSession,
    root: str,
    sp_role: str | None = None,
    offset: int = 100,
    limit: int = 50,
    default_group: str = DEFAULT_PAGE_GROUP,
) -> DataFrame:
    """One page of a tenant's listing detail, with the exact visible total on every row.

    Without ``sp_role`` the page is read for the role mapped to ``default_group``.
    The total is an uncorrelated scalar subquery, evaluated once.
    """
    t = Tables(spark, root)
    detail = pipeline.listings_detail(spark, root)
    if sp_role is None:
        groups = t.role_grants.filter(F.col("group_id") == F.lit(default_group)).select("group_id").distinct()
        visible = detail.join(groups, "group_id", "left_semi")
    else:
        visible = tenant_view(detail, t.role_grants, sp_role)
    return page_with_total(
        visible,
        ["listing_id", "sale_date", "concession_id", "price"],
        [F.col("sale_date").desc(), F.col("listing_id").asc(), F.col("price").asc()],
        offset,
        limit,
    )


def visibility(entitlements: DataFrame, memberships: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Visibility of every principal at once.

    Returns ``(grants, admins)``: ``grants`` holds ``(principal, group_id)``
    pairs granted directly or through a group the principal is a direct
    member of; ``admins`` holds the principals with admin rights.
    """
    own = entitlements.select(F.col("user_or_group").alias("principal"), F.col("user_or_group").alias("via"))
    member = memberships.select("principal", F.col("member_of").alias("via"))
    callers = own.unionByName(member).distinct()
    grants_by_principal = entitlements.filter(F.col("group_id").isNotNull()).select(
        F.col("user_or_group").alias("via"), "group_id"
    )
    grants = callers.join(grants_by_principal, "via").select("principal", "group_id").distinct()
    admins = entitlements.filter(F.col("is_admin")).select(F.col("user_or_group").alias("principal")).distinct()
    return grants, admins


def tenant_partition_check(spark: SparkSession, root: str) -> DataFrame:
    """Check that the group principals' views partition the admin view of each mart."""
    t = Tables(spark, root)
    marts = pipeline.marts(spark, root)
    ent = t.entitlements
    grants, admins = visibility(ent, t.memberships)
    group_principals = (
        ent.filter(F.col("user_or_group").rlike(GROUP_PRINCIPAL_PATTERN))
        .select(F.col("user_or_group").alias("principal"))
        .distinct()
    )
    principal_grants = grants.join(group_principals, "principal", "left_semi")
    admin_principals = group_principals.join(admins, "principal", "left_semi")
    parts = []
    for mart in SECURED_MARTS:
        counts = _group_counts(marts[mart]).persist()
        totals = counts.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("admin_rows"),
            F.coalesce(F.sum(F.when(F.col("group_id").isNull(), F.col("n"))), F.lit(0)).alias("null_group_rows"),
        )
        granted_rows = principal_grants.join(
            admin_principals, "principal", "left_anti"
        ).join(counts, "group_id").agg(F.coalesce(F.sum("n"), F.lit(0)).alias("granted"))
        admin_count = admin_principals.agg(F.count(F.lit(1)).alias("n_admin"))
        row = (
            totals.select(
                F.lit(mart).alias("mart"),
                F.col("admin_rows").cast("long").alias("admin_rows"),
                F.col("null_group_rows").cast("long").alias("null_group_rows"),
            )
            .withColumn("_granted", granted_rows.select("granted").scalar())
            .withColumn("_admins", admin_count.select("n_admin").scalar())
            .withColumn(
                "sum_group_rows",
                (F.col("_granted") + F.col("_admins") * F.col("admin_rows")).cast("long"),
            )
            .withColumn("unmatched_rows", (F.col("admin_rows") - F.col("sum_group_rows")).cast("long"))
            .select("mart", "admin_rows", "sum_group_rows", "null_group_rows", "unmatched_rows")
        )
        parts.append(row)
    return reduce(DataFrame.unionByName, parts)


def entitlement_upsert(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Apply the ordered grant changes and write the entitlement table's next version."""
    t = Tables(spark, root)
    updated = mutation.apply_changes(t.entitlements, t.grant_changes, ["user_or_group"])
    target = store_dir or scratch_path(spark, "entitlements")
    version = store.write_version(updated, target)
    return spark.read.parquet(version)


def entitlement_reassign(
    spark: SparkSession,
    root: str,
    principal: str = DEFAULT_REASSIGN_PRINCIPAL,
    group_id: str = DEFAULT_REASSIGN_GROUP,
    store_dir: str | None = None,
) -> DataFrame:
    """Move a principal to another group (delete then insert), then count the groups each principal sees."""
    t = Tables(spark, root)
    ent = t.entitlements
    remaining = mutation.delete_where(ent, F.col("user_or_group") == F.lit(principal))
    new_row = (
        spark.createDataFrame([(principal, group_id, False)], "user_or_group string, group_id string, is_admin boolean")
        .join(t.dealer_groups.select("group_id", "group_name"), "group_id", "left")
    )
    updated = mutation.insert_rows(remaining, new_row)
    target = store_dir or scratch_path(spark, "entitlements")
    ent_next = spark.read.parquet(store.write_version(updated, target))

    scorecard_groups = (
        pipeline.group_scorecard(spark, root).filter(F.col("group_id").isNotNull()).select("group_id").distinct()
    )
    grants, admins = visibility(ent_next, t.memberships)
    principals = ent_next.select(F.col("user_or_group").alias("principal")).distinct()
    granted = (
        grants.join(admins, "principal", "left_anti")
        .join(scorecard_groups, "group_id")
        .groupBy("principal")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    all_groups = scorecard_groups.agg(F.count(F.lit(1)).alias("n_all"))
    admin_counts = admins.withColumn("n_admin", all_groups.select("n_all").scalar())
    return (
        principals.join(granted, "principal", "left")
        .join(admin_counts, "principal", "left")
        .select(
            F.col("principal").alias("user_or_group"),
            F.coalesce("n_admin", "n", F.lit(0)).cast("long").alias("visible_groups"),
        )
    )


def membership_closure(spark: SparkSession, root: str) -> DataFrame:
    """Every group principal each principal belongs to, directly or through nested groups."""
    return closure_op(Tables(spark, root).memberships)


ISSUES = ("unknown_group", "missing_group_name", "no_rights", "name_mismatch", "case_variant")


def entitlement_audit(spark: SparkSession, root: str) -> DataFrame:
    """Entitlement rows that can never show data or look suspicious, one row per issue."""
    t = Tables(spark, root)
    ent = t.entitlements
    groups = t.dealer_groups.select("group_id", F.col("group_name").alias("_known_name"))
    folded = (
        ent.groupBy(F.lower("user_or_group").alias("_folded"))
        .agg(F.count_distinct("user_or_group").alias("_spellings"))
        .filter(F.col("_spellings") > 1)
    )
    rows = ent.join(groups, "group_id", "left").join(
        folded, F.lower(ent["user_or_group"]) == F.col("_folded"), "left"
    )
    checks = {
        "unknown_group": F.col("group_id").isNotNull() & F.col("_known_name").isNull(),
        "missing_group_name": F.col("group_id").isNotNull() & F.col("group_name").isNull(),
        "no_rights": F.col("group_id").isNull() & ~F.coalesce(F.col("is_admin"), F.lit(False)),
        "name_mismatch": F.coalesce(F.col("group_name") != F.col("_known_name"), F.lit(False)),
        "case_variant": F.col("_folded").isNotNull(),
    }
    flagged = rows.select(
        "user_or_group",
        F.explode(F.array(*[F.when(cond, F.lit(issue)) for issue, cond in checks.items()])).alias("issue"),
    )
    return flagged.filter(F.col("issue").isNotNull())


def ensure_entitlement_table(spark: SparkSession, root: str, location: str | None = None) -> DataFrame:
    """Create the entitlement mapping table when absent, seed it once, and read it back.

    A second call finds the table and leaves it unchanged.
    """
    location = location or scratch_path(spark, "entitlement_table")
    database = "forecourt_security_" + location.rstrip("/").rsplit("-", 1)[-1][:12]
    name = f"{database}.user_group_mapping"
    for _ in range(2):
        if store.ensure_table(spark, name, ENTITLEMENTS, location):
            Tables(spark, root).entitlements.write.insertInto(name)
    return spark.table(name)


# DuckDB reference SQL.
_RULE = """
  (EXISTS (SELECT 1 FROM entitlements e WHERE e.user_or_group = '{p}' AND e.is_admin)
   OR EXISTS (SELECT 1 FROM entitlements e
              WHERE e.group_id = m.group_id
                AND (e.user_or_group = '{p}'
                     OR e.user_or_group IN (SELECT member_of FROM memberships WHERE principal = '{p}'))))"""

RLS_VISIBLE_DETAIL_SQL = (
    "WITH "
    + DETAIL_CTE
    + "\nSELECT listing_id, sale_date, concession_id, group_id, price FROM detail m WHERE"
    + _RULE.format(p=DEFAULT_GROUP_PRINCIPAL)
)

SECURED_VIEWS_SQL = (
    "WITH "
    + MARTS_CTE
    + "\nSELECT 'v_listings_detail' AS view, group_id, CAST(count(*) AS BIGINT) AS rows FROM detail m WHERE"
    + _RULE.format(p=DEFAULT_VIEW_PRINCIPAL)
    + " GROUP BY group_id"
    + "\nUNION ALL SELECT 'v_concession_daily_kpis', group_id, CAST(count(*) AS BIGINT) FROM kpis m WHERE"
    + _RULE.format(p=DEFAULT_VIEW_PRINCIPAL)
    + " GROUP BY group_id"
    + "\nUNION ALL SELECT 'v_group_scorecard', group_id, CAST(count(*) AS BIGINT) FROM scorecard m WHERE"
    + _RULE.format(p=DEFAULT_VIEW_PRINCIPAL)
    + " GROUP BY group_id"
    + "\nUNION ALL SELECT 'v_model_performance', CAST(NULL AS VARCHAR), CAST(count(*) AS BIGINT) FROM models"
)

TENANT_VIEWS_SQL = (
    "WITH "
    + MARTS_CTE
    + """
SELECT r.sp_role, 'listings_detail' AS mart, CAST((SELECT count(*) FROM detail m WHERE m.group_id = r.group_id) AS BIGINT) AS rows FROM role_grants r
UNION ALL SELECT r.sp_role, 'concession_daily_kpis', CAST((SELECT count(*) FROM kpis m WHERE m.group_id = r.group_id) AS BIGINT) FROM role_grants r
UNION ALL SELECT r.sp_role, 'group_scorecard', CAST((SELECT count(*) FROM scorecard m WHERE m.group_id = r.group_id) AS BIGINT) FROM role_grants r"""
)

MEMBERSHIP_CLOSURE_SQL = """
WITH RECURSIVE edges AS (SELECT DISTINCT principal, member_of FROM memberships),
walk(principal, member_of, depth) AS (
  SELECT principal, member_of, 1 FROM edges
  UNION
  SELECT w.principal, e.member_of, w.depth + 1
  FROM walk w JOIN edges e ON e.principal = w.member_of
  WHERE w.depth < 64)
SELECT principal, member_of, CAST(min(depth) AS INTEGER) AS depth FROM walk GROUP BY principal, member_of"""

ENTITLEMENT_UPSERT_SQL = """
WITH last AS (
  SELECT * FROM grant_changes QUALIFY row_number() OVER (PARTITION BY user_or_group ORDER BY change_id DESC) = 1)
SELECT user_or_group, group_id, group_name, is_admin FROM entitlements
WHERE user_or_group NOT IN (SELECT user_or_group FROM last)
UNION ALL
SELECT user_or_group, group_id, group_name, is_admin FROM last WHERE action = 'upsert'"""

ENTITLEMENT_AUDIT_SQL = """
WITH e AS (SELECT e.*, g.group_name AS known_name, g.group_id AS known_id FROM entitlements e
           LEFT JOIN dealer_groups g ON g.group_id = e.group_id)
SELECT user_or_group, 'unknown_group' AS issue FROM e WHERE group_id IS NOT NULL AND known_id IS NULL
UNION ALL SELECT user_or_group, 'missing_group_name' FROM e WHERE group_id IS NOT NULL AND group_name IS NULL
UNION ALL SELECT user_or_group, 'no_rights' FROM e WHERE group_id IS NULL AND is_admin IS NOT TRUE
UNION ALL SELECT user_or_group, 'name_mismatch' FROM e WHERE group_name <> known_name
UNION ALL SELECT user_or_group, 'case_variant' FROM e
  WHERE EXISTS (SELECT 1 FROM entitlements o WHERE lower(o.user_or_group) = lower(e.user_or_group)
                AND o.user_or_group <> e.user_or_group)"""

ENSURE_ENTITLEMENT_TABLE_SQL = "SELECT user_or_group, group_id, group_name, is_admin FROM entitlements"

PAGED_DETAIL_READ_SQL = (
    "WITH "
    + DETAIL_CTE
    + """,
visible AS (SELECT listing_id, sale_date, concession_id, price FROM detail
            WHERE group_id IN (SELECT group_id FROM role_grants WHERE group_id = 'GRP-03'))
SELECT v.*, (SELECT CAST(count(*) AS BIGINT) FROM visible) AS total FROM visible v
ORDER BY sale_date DESC, listing_id ASC, price ASC LIMIT 50 OFFSET 100"""
)

_RULE_FOR = """
  (EXISTS (SELECT 1 FROM {ent} e WHERE e.user_or_group = {p} AND e.is_admin)
   OR EXISTS (SELECT 1 FROM {ent} e
              WHERE e.group_id = m.group_id
                AND (e.user_or_group = {p}
                     OR e.user_or_group IN (SELECT member_of FROM memberships WHERE principal = {p}))))"""

TENANT_PARTITION_CHECK_SQL = (
    "WITH "
    + MARTS_CTE
    + """,
gp AS (SELECT DISTINCT user_or_group AS p FROM entitlements WHERE regexp_full_match(user_or_group, 'dealer_group_[0-9]+')),
checks AS (
"""
    + "\nUNION ALL\n".join(
        f"""  SELECT '{mart}' AS mart,
         (SELECT count(*) FROM {cte}) AS admin_rows,
         (SELECT count(*) FROM gp, {cte} m WHERE {_RULE_FOR.format(ent='entitlements', p='gp.p')}) AS sum_group_rows,
         (SELECT count(*) FROM {cte} WHERE group_id IS NULL) AS null_group_rows"""
        for mart, cte in (
            ("listings_detail", "detail"),
            ("concession_daily_kpis", "kpis"),
            ("group_scorecard", "scorecard"),
        )
    )
    + """)
SELECT mart, CAST(admin_rows AS BIGINT) AS admin_rows, CAST(sum_group_rows AS BIGINT) AS sum_group_rows,
       CAST(null_group_rows AS BIGINT) AS null_group_rows, CAST(admin_rows - sum_group_rows AS BIGINT) AS unmatched_rows
FROM checks"""
)

ENTITLEMENT_REASSIGN_SQL = (
    "WITH "
    + MARTS_CTE
    + """,
ent AS (
  SELECT * FROM entitlements WHERE NOT coalesce(user_or_group = 'dealer_group_01', false)
  UNION ALL
  SELECT 'dealer_group_01', 'GRP-02', (SELECT group_name FROM dealer_groups WHERE group_id = 'GRP-02'), false),
sg AS (SELECT DISTINCT group_id FROM scorecard WHERE group_id IS NOT NULL),
pr AS (SELECT DISTINCT user_or_group AS p FROM ent)
SELECT p AS user_or_group,
       CAST((SELECT count(*) FROM sg m WHERE """
    + _RULE_FOR.format(ent="ent", p="pr.p")
    + """) AS BIGINT) AS visible_groups
FROM pr"""
)
