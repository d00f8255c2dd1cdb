"""Named data-quality rules and the bronze and silver listing stages.

A rule is a SQL predicate with an action.  ``warn`` rules only count their
violations; ``drop`` rules also remove failing rows.  A NULL predicate result
is a violation.  Violations can be counted in a separate aggregate (batch) or
attached to the data with ``DataFrame.observe`` (streams), so counting never
needs a second pass over a stream.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from forecourt.functions import labels
from forecourt.functions.columns import directory_date, parse_int, violation
from forecourt.sources.tables import LISTING_TEXT_COLUMNS

WARN = "warn"
DROP = "drop"


@dataclass(frozen=True)
class Rule:
    """A named predicate over typed listing columns, with its action."""

    name: str
    predicate_sql: str
    action: str

    def predicate(self) -> Column:
        return F.expr(self.predicate_sql)


def _quoted(values: tuple[str, ...]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


# The three bronze rules, evaluated on the typed bronze columns.
BRONZE_RULES = (
    Rule("valid_concession_id", "concession_id IS NOT NULL", WARN),
    Rule("valid_model_id", "model_id IS NOT NULL", WARN),
    Rule("valid_price", "price > 0", DROP),
)

# The nine silver rules: four drop rules, then five warnings.
SILVER_RULES = (
    Rule("valid_listing_id", "listing_id IS NOT NULL", DROP),
    Rule("valid_sale_date", "sale_date IS NOT NULL", DROP),
    Rule("positive_price", "price > 0", DROP),
    Rule("non_negative_km", "km >= 0", DROP),
    Rule("valid_etat", f"etat IN ({_quoted(labels.CONDITIONS)})", WARN),
    Rule("valid_energy", f"energy IN ({_quoted(labels.ENERGIES)})", WARN),
    Rule("reasonable_price", "price < 200000", WARN),
    Rule("valid_year", f"year_immat BETWEEN {labels.MIN_YEAR} AND {labels.MAX_YEAR}", WARN),
    Rule("valid_photos", "nb_photos BETWEEN 1 AND 30", WARN),
)

INTEGER_COLUMNS = ("year_immat", "km", "price", "nb_photos")

BRONZE_COLUMNS = (
    "listing_id",
    "sale_date",
    "concession_id",
    "group_id",
    "model_id",
    "brand",
    "model",
    "version",
    "segment",
    "year_immat",
    "km",
    "energy",
    "etat",
    "price",
    "nb_photos",
    "source_file",
    "landed_at",
)

LISTING_COLUMNS = BRONZE_COLUMNS[:15]

SILVER_COLUMNS = LISTING_COLUMNS + ("age", "_ingestion_ts", "source_file", "landed_at")


def violation_counts(rules: tuple[Rule, ...] | list[Rule]) -> list[Column]:
    """One ``count_if`` per rule, named after the rule."""
    return [F.count_if(violation(r.predicate())).alias(r.name) for r in rules]


def expect_warn(df: DataFrame, rules, observation: Observation | None = None) -> DataFrame:
    """Keep every row; count violations into ``observation`` when given."""
    if observation is not None:
        df = df.observe(observation, *violation_counts(rules))
    return df


def expect_drop(df: DataFrame, rules, observation: Observation | None = None) -> DataFrame:
    """Drop rows failing any rule; count failures per rule into ``observation``."""
    df = expect_warn(df, rules, observation)
    keep = [F.coalesce(r.predicate(), F.lit(False)) for r in rules]
    return df.filter(reduce(lambda a, b: a & b, keep)) if keep else df


def expect(df: DataFrame, rules, observation: Observation | None = None) -> DataFrame:
    """Apply a mixed rule set: count all rules on the input, then drop on the drop rules."""
    df = expect_warn(df, rules, observation)
    return expect_drop(df, [r for r in rules if r.action == DROP])


def typed_listings(raw: DataFrame) -> DataFrame:
    """Type the landed text: four integer columns and the directory sale date.

    Text columns stay exactly as landed (no trimming, case folding or Unicode
    normalisation).  The sale date always comes from the landing directory,
    whatever date the file itself carries.
    """
    typed = {c: parse_int(c) for c in INTEGER_COLUMNS}
    typed["sale_date"] = directory_date("source_file")
    return raw.withColumns(typed).select(*BRONZE_COLUMNS)


def bronze_listings(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Bronze stage: typed listings with the three bronze rules applied."""
    return expect(typed_listings(raw), BRONZE_RULES, observation)


def with_silver_columns(bronze: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Add vehicle age (sale year minus registration year) and the ingestion time."""
    ts = F.current_timestamp() if ingested_at is None else ingested_at
    return bronze.withColumns(
        {
            "age": F.try_subtract(F.year("sale_date"), F.col("year_immat")),
            "_ingestion_ts": ts,
        }
    ).select(*SILVER_COLUMNS)


def silver_listings(
    bronze: DataFrame, ingested_at: Column | None = None, observation: Observation | None = None
) -> DataFrame:
    """Silver stage: drop rows failing the four drop rules, count the five warnings."""
    return expect(with_silver_columns(bronze, ingested_at), SILVER_RULES, observation)


def silver_from_landed(raw: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Bronze and silver stages in one pass over landed rows."""
    return silver_listings(bronze_listings(raw), ingested_at)


def unpivot_counts(df: DataFrame, keys: list[str]) -> DataFrame:
    """Turn ``stage|rule|action`` count columns into rows of (keys, stage, rule, action, violations)."""
    count_cols = [c for c in df.columns if c not in keys and c.count("|") == 2]
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(c.split("|")[0]).alias("stage"),
                    F.lit(c.split("|")[1]).alias("rule"),
                    F.lit(c.split("|")[2]).alias("action"),
                    F.col(f"`{c}`").cast("long").alias("violations"),
                )
                for c in count_cols
            ]
        )
    )
    return df.select(*keys, rows.alias("_r")).select(*keys, "_r.*")


def rule_violation_report(raw: DataFrame) -> DataFrame:
    """Violations of all twelve rules over one load, with each rule's stage and action.

    Bronze rules are counted over the landed rows and silver rules over the
    bronze output, before any silver drop.  Both counts come from a single
    scan: each landed row contributes to the silver counts only when it
    passes the bronze drop rule.
    """
    typed = with_silver_columns(typed_listings(raw), F.lit(None).cast("timestamp"))
    bronze_keep = reduce(
        lambda a, b: a & b,
        [F.coalesce(r.predicate(), F.lit(False)) for r in BRONZE_RULES if r.action == DROP],
    )
    counts = [F.count_if(violation(r.predicate())).alias(f"bronze|{r.name}|{r.action}") for r in BRONZE_RULES] + [
        F.count_if(bronze_keep & violation(r.predicate())).alias(f"silver|{r.name}|{r.action}")
        for r in SILVER_RULES
    ]
    return unpivot_counts(typed.agg(*counts), [])


__all__ = [
    "BRONZE_RULES",
    "SILVER_RULES",
    "LISTING_TEXT_COLUMNS",
    "Rule",
    "bronze_listings",
    "silver_listings",
    "silver_from_landed",
    "rule_violation_report",
    "expect_warn",
    "expect_drop",
]
