"""A folder of Parquet tables: versioned writes, clustered marts, snapshots and DDL.

* :func:`write_version` writes a table's next version to a new folder and
  never overwrites the folder being read, so readers of the previous version
  are unaffected and a failed write leaves it intact.
* :func:`materialize` writes a mart range-partitioned and sorted by its
  clustering keys, so files hold contiguous key ranges and scans can skip.
* :func:`write_parts` writes a table by the values of one column, unsorted.
* :func:`publish_snapshot` checks a primary key before replacing a serving
  copy; a rejected table leaves the previous copy untouched.
* :func:`ensure_table` creates a catalog table only when absent.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Files that a task of ``write_parts`` writes side by side.
OPEN_PARTS = 16
_VERSION_DIR = re.compile(r"version=(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file in one step; raises ``FileExistsError`` if there is one already."""
    fs, p = _fs(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode("utf-8")))
    stream.close()
    # Some stores let a rename replace a file, so look first.
    if fs.exists(p) or not fs.rename(draft, p):
        raise FileExistsError(f"{path} was written by another run")


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and its parents) without running a Spark job."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def stamp(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Size, number of files and modification time of a file or folder: they tell when it was rewritten."""
    fs, p = _fs(spark, path)
    summary = fs.getContentSummary(p)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(p).getModificationTime()


def files_until(spark: SparkSession, path: str, newest: int) -> tuple[list[int], list[int]]:
    """Number, size and newest modification time of a table's files: of those up to ``newest``, and of all."""
    fs, p = _fs(spark, path)
    found, files = fs.listFiles(p, True), []
    while found.hasNext():
        status = found.next()
        if not status.getPath().getName().startswith(("_", ".")):
            files.append((status.getLen(), status.getModificationTime()))
    parts = [f for f in files if f[1] <= newest], files
    return tuple([len(part), sum(n for n, _ in part), max((t for _, t in part), default=0)] for part in parts)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder within one file system; its data stay where they are."""
    fs, p = _fs(spark, source)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)):
        raise OSError(f"cannot move {source} to {target}")


def set_modified(spark: SparkSession, folder: str, seconds: float) -> None:
    """Set the modification time of the files in a folder."""
    fs, p = _fs(spark, folder)
    for status in fs.listStatus(p):
        fs.setTimes(status.getPath(), int(seconds * 1000), -1)


def glob_matches(spark: SparkSession, pattern: str) -> bool:
    """True when a path pattern (with ``*``) matches at least one path."""
    fs, p = _fs(spark, pattern)
    found = fs.globStatus(p)
    return found is not None and len(found) > 0


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    """All versions begun, oldest first."""
    return sorted(int(m.group(1)) for d in list_dirs(spark, table_dir) if (m := _VERSION_DIR.match(d)))


def latest_version(spark: SparkSession, table_dir: str) -> int | None:
    """The newest version whose write ended; one that broke off is passed over."""
    for version in reversed(_versions(spark, table_dir)):
        if path_exists(spark, f"{table_dir.rstrip('/')}/version={version}/_SUCCESS"):
            return version
    return None


def write_version(df: DataFrame, table_dir: str) -> str:
    """Write ``df`` as the next version of the table in ``table_dir``; return its folder."""
    spark = df.sparkSession
    begun = _versions(spark, table_dir)
    path = f"{table_dir.rstrip('/')}/version={begun[-1] + 1 if begun else 0}"
    df.write.mode("errorifexists").parquet(path)
    return path


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    current = latest_version(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"no version of {table_dir}")
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={current}")


def materialize(
    df: DataFrame,
    path: str,
    cluster_by: tuple[str, ...] | list[str],
    partition_by: tuple[str, ...] | list[str] = (),
    num_partitions: int | None = None,
    ranged: bool = True,
    replace_partitions: bool = False,
    append: bool = False,
) -> str:
    """Write a table ordered by its clustering keys.

    Range partitioning samples the keys to pick balanced boundaries, so a key
    holding many rows does not make one oversized file group, and each file
    covers a narrow key range that scans can skip; ``ranged=False`` hash
    partitions instead, which needs no sampling pass.  Rows are sorted within
    each file.  With ``replace_partitions`` only the ``partition_by`` values
    present in ``df`` are replaced (dynamic overwrite), with ``append`` nothing
    is; otherwise the whole table is.
    """
    keys = [*partition_by, *cluster_by]
    # Without a number given, adaptive execution fits the partitions to the data.
    number = [num_partitions] if num_partitions else []
    spread = df.repartitionByRange(*number, *keys) if ranged else df.repartition(*number, *keys)
    writer = spread.sortWithinPartitions(*keys).write.mode("append" if append else "overwrite")
    if replace_partitions:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def write_parts(df: DataFrame, path: str, part: str) -> None:
    """Replace the table at ``path`` with ``df``, one folder for each value of the column ``part``.

    Tasks keep a file open for every value they meet.  Spark would sort all rows
    of a task first, which takes memory that grows with the largest file read; so
    it does only with the rows of values beyond ``OPEN_PARTS``.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.maxConcurrentOutputFileWriters"
    before = conf.get(setting)
    conf.set(setting, str(OPEN_PARTS))
    try:
        df.write.mode("overwrite").partitionBy(part).parquet(path)
    finally:
        conf.set(setting, before)


def key_check(df: DataFrame, keys: list[str] | tuple[str, ...]) -> DataFrame:
    """One row: ``rows``, ``null_keys`` and ``duplicate_keys`` of a candidate primary key.

    ``duplicate_keys`` counts every row whose full key occurs more than once.
    Rows are first counted per key (partially aggregated map-side), so the
    check shuffles one row per key per task.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in keys]) if len(keys) > 1 else F.col(keys[0]).isNull()
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).cast("long").alias("null_keys"),
        F.coalesce(F.sum(F.when(~F.col("_null") & (F.col("_n") > 1), F.col("_n"))), F.lit(0))
        .cast("long")
        .alias("duplicate_keys"),
    )


def publish_snapshot(df: DataFrame, target: str, keys: list[str] | tuple[str, ...]) -> dict:
    """Replace the serving copy at ``target`` with ``df`` when its key is clean.

    The table is checked first; a table with NULL or repeated keys is rejected
    and the previous copy stays in place.  An accepted table is written to a
    new version folder and becomes the copy readers see, so a rerun replaces
    the copy instead of appending to it.
    """
    check = key_check(df, keys).first()
    result = check.asDict()
    result["published"] = result["null_keys"] == 0 and result["duplicate_keys"] == 0
    if result["published"]:
        write_version(df, target)
    return result


def ensure_table(spark: SparkSession, name: str, schema: T.StructType, location: str) -> bool:
    """Create a database and Parquet table if absent; return True when it was created.

    An existing table keeps its rows.  A new database is placed beside the
    table's folder, so nothing is written under the session's default
    warehouse.
    """
    if "." in name:
        database = name.split(".", 1)[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location.rstrip('/')}_database'")
    if spark.catalog.tableExists(name):
        return False
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return True


def ensure_database(spark: SparkSession, database: str, location: str) -> None:
    """Create a database whose managed tables live under ``location``."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")


def load_dimension(
    df: DataFrame, name: str, schema: T.StructType, comment: str, properties: dict[str, str]
) -> DataFrame:
    """Replace a dimension table's rows and schema, then set its comment and properties.

    ``name`` is a catalog table name (``database.table``).  The rows are cast
    to the declared schema and overwrite the table whole, so a rerun gives the
    same table rather than twice the rows.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("overwrite").format("parquet").saveAsTable(name)
    settings = {"comment": comment, **properties}
    assignments = ", ".join(f"'{k}' = :p{i}" for i, k in enumerate(settings))
    args = {f"p{i}": v for i, v in enumerate(settings.values())}
    spark = df.sparkSession
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ({assignments})", args=args)
    return spark.table(name)


def table_properties(spark: SparkSession, name: str) -> dict[str, str]:
    """A table's properties, with its comment under ``comment``."""
    props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}
    description = spark.catalog.getTable(name).description
    if description is not None:
        props["comment"] = description
    return props
