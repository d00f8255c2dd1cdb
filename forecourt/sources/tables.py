"""Input tables: names, declared schemas and readers.

A table folder holds one Parquet file (or directory) per table, named
``<table>.parquet``.  Readers select only the declared columns, so Spark
prunes every other column at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_B = T.BooleanType()
_TS = T.TimestampType()

LISTING_TEXT_COLUMNS = (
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
)

# Landed listings: every CSV value still text, plus where and when the file landed.
LANDED_LISTINGS = T.StructType(
    [T.StructField(c, _S) for c in LISTING_TEXT_COLUMNS]
    + [T.StructField("source_file", _S), T.StructField("landed_at", _TS)]
)

DEALERS = T.StructType(
    [
        T.StructField("concession_id", _S),
        T.StructField("concession_name", _S),
        T.StructField("city", _S),
        T.StructField("region", _S),
        T.StructField("country", _S),
        T.StructField("group_id", _S),
        T.StructField("group_name", _S),
        T.StructField("size", _S),
    ]
)

DEALER_GROUPS = T.StructType(
    [
        T.StructField("group_id", _S),
        T.StructField("group_name", _S),
        T.StructField("regions", T.ArrayType(_S)),
    ]
)

VEHICLE_MODELS = T.StructType(
    [
        T.StructField("model_id", _S),
        T.StructField("brand", _S),
        T.StructField("model", _S),
        T.StructField("version", _S),
        T.StructField("segment", _S),
        T.StructField("price_min", _L),
        T.StructField("price_max", _L),
        T.StructField("year_min", _L),
        T.StructField("year_max", _L),
    ]
)

CALENDAR_DAYS = T.StructType(
    [
        T.StructField("date_key", _S),
        T.StructField("day_of_week", _L),
        T.StructField("day_name", _S),
        T.StructField("is_weekend", _B),
        T.StructField("week_iso", _L),
        T.StructField("month", _L),
        T.StructField("quarter", _L),
        T.StructField("year", _L),
    ]
)

ENTITLEMENTS = T.StructType(
    [
        T.StructField("user_or_group", _S),
        T.StructField("group_id", _S),
        T.StructField("group_name", _S),
        T.StructField("is_admin", _B),
    ]
)

ROLE_GRANTS = T.StructType([T.StructField("sp_role", _S), T.StructField("group_id", _S)])

MEMBERSHIPS = T.StructType([T.StructField("principal", _S), T.StructField("member_of", _S)])

GRANT_CHANGES = T.StructType(
    [
        T.StructField("change_id", _L),
        T.StructField("user_or_group", _S),
        T.StructField("group_id", _S),
        T.StructField("group_name", _S),
        T.StructField("is_admin", _B),
        T.StructField("action", _S),
        T.StructField("changed_at", _TS),
    ]
)

_QUANTITY = T.DecimalType(38, 18)

BILLING_USAGE = T.StructType(
    [
        T.StructField("record_id", _S),
        T.StructField("workspace_id", _L),
        T.StructField("sku_name", _S),
        T.StructField("billing_origin_product", _S),
        T.StructField("usage_start_time", _TS),
        T.StructField("usage_end_time", _TS),
        T.StructField("usage_date", T.DateType()),
        T.StructField("usage_unit", _S),
        T.StructField("usage_quantity", _QUANTITY),
        T.StructField("custom_tags", T.MapType(_S, _S)),
        T.StructField(
            "usage_metadata",
            T.StructType(
                [
                    T.StructField("job_id", _S),
                    T.StructField("warehouse_id", _S),
                    T.StructField("dlt_pipeline_id", _S),
                    T.StructField("endpoint_name", _S),
                ]
            ),
        ),
        T.StructField("record_type", _S),
    ]
)

LIST_PRICES = T.StructType(
    [
        T.StructField("sku_name", _S),
        T.StructField("price_start_time", _TS),
        T.StructField("price_end_time", _TS),
        T.StructField("pricing", T.StructType([T.StructField("default", _QUANTITY)])),
        T.StructField("currency_code", _S),
        T.StructField("usage_unit", _S),
    ]
)

RESOURCE_REGISTRY = T.StructType(
    [
        T.StructField("pipeline_id", _S),
        T.StructField("name", _S),
        T.StructField("pipeline_type", _S),
        T.StructField("tags", T.MapType(_S, _S)),
        T.StructField("change_time", _TS),
        T.StructField("delete_time", _TS),
    ]
)

_WRITE = T.StructType([T.StructField("mart", _S), T.StructField("rows_written", _L)])

REFRESH_RUNS = T.StructType(
    [
        T.StructField("run_id", _L),
        T.StructField("pipeline_id", _S),
        T.StructField("started_at", _TS),
        T.StructField("ended_at", _TS),
        T.StructField("state", _S),
        T.StructField("full_refresh", _B),
        T.StructField("writes", T.ArrayType(_WRITE)),
    ]
)

REFRESH_RUN_USAGE = T.StructType([T.StructField("record_id", _S), T.StructField("run_id", _L)])

SCHEMAS: dict[str, T.StructType] = {
    "landed_listings": LANDED_LISTINGS,
    "dealers": DEALERS,
    "dealer_groups": DEALER_GROUPS,
    "vehicle_models": VEHICLE_MODELS,
    "calendar_days": CALENDAR_DAYS,
    "entitlements": ENTITLEMENTS,
    "role_grants": ROLE_GRANTS,
    "memberships": MEMBERSHIPS,
    "grant_changes": GRANT_CHANGES,
    "billing_usage": BILLING_USAGE,
    "list_prices": LIST_PRICES,
    "resource_registry": RESOURCE_REGISTRY,
    "refresh_runs": REFRESH_RUNS,
    "refresh_run_usage": REFRESH_RUN_USAGE,
}


# A file counts however old its modification time is.
ANY_AGE = "1000000d"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _declared(df: DataFrame, name: str) -> DataFrame:
    schema = SCHEMAS.get(name)
    if schema is None:
        return df
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared column list."""
    return _declared(spark.read.parquet(table_path(root, name)), name)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The rows of one table of a table folder as a stream, whatever the age of its files."""
    stored = spark.read.parquet(table_path(root, name)).schema
    # Only as a pattern may the path name a single file.
    pattern = table_path(root, f"{{{name}}}")
    return _declared(spark.readStream.schema(stored).option("maxFileAge", ANY_AGE).parquet(pattern), name)


class Tables:
    """Lazy accessors for every table of one table folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
