"""Publishing staged tables without a table format.

A table folder holds ``versions/<version>/`` (Parquet partitioned by month)
and ``_latest/`` (numbered one-row JSON pointers, of which the highest names the
current version). A run writes a new version and then adds a pointer, so readers
never see a half-written table or miss the pointer, and no job overwrites the path
it reads. Assumes a single writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from citewise.functions.sequence import with_sequence
from citewise.tables import stable

OUTPUT_ROOT_CONF = "spark.citewise.outputRoot"
PARTITION_COLUMN = "year_month_key"


def output_root(spark: SparkSession) -> str:
    """Where jobs publish: the configured root, else a folder under the SQL warehouse."""
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/citewise"


def version_name(run_ts: str) -> str:
    """Version folder name for a run time, e.g. 'v20260301T060000'."""
    digits = "".join(ch for ch in run_ts if ch.isdigit())
    return f"v{digits[:8]}T{digits[8:14].ljust(6, '0')}"


POINTER = "number bigint, version string, path string, replaced array<struct<month: bigint, path: string>>"


class ChecksFailed(RuntimeError):
    """The new version failed its checks, so the latest pointer still names the version before it."""


def latest_pointer(spark: SparkSession, table_dir: str) -> dict | None:
    """Version and path that are latest, and the months that are read from paths of their own instead."""
    try:
        row = spark.read.schema(POINTER).json(f"{table_dir}/_latest").orderBy(F.desc_nulls_last("number")).first()
    except AnalysisException:
        return None
    return row.asDict(recursive=True) if row else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame:
    p = latest_pointer(spark, table_dir)
    if p is None:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    whole = spark.read.parquet(p["path"])
    replaced = p["replaced"] or []
    if replaced:
        key = F.col(PARTITION_COLUMN)
        whole = whole.where(key.isNull() | ~key.isin(*[r["month"] for r in replaced]))
    for r in replaced:
        whole = whole.unionByName(spark.read.parquet(r["path"]), allowMissingColumns=True)
    return whole


def _switch(spark: SparkSession, table_dir: str, version: str, path: str, replaced: list[dict] | None = None) -> None:
    before = latest_pointer(spark, table_dir)
    number = (before["number"] or 0) + 1 if before else 1
    row = (number, version, path, [(r["month"], r["path"]) for r in replaced or []])
    spark.createDataFrame([row], POINTER).coalesce(1).write.mode("append").json(f"{table_dir}/_latest")


def _new_path(table_dir: str, version: str) -> str:
    """A folder no other run writes to, however its version is called."""
    return f"{table_dir}/versions/{version}-{uuid.uuid4().hex[:12]}"


def publish_snapshot(
    df: DataFrame, table_dir: str, version: str, partition_by: str | None = PARTITION_COLUMN,
    checks: Callable[[DataFrame], list[str]] | None = None, gathered: bool = False,
) -> str:
    """Write ``df`` as a new version and point ``_latest`` at it; returns the version path.

    Every call writes a folder of its own, so a rerun publishes what it read and
    never touches files being read. ``checks`` names what is wrong with the
    written rows; if anything is, ChecksFailed is raised and the pointer stays.
    Each partition's rows are gathered first, so that tasks don't write a small file
    for each of them; a large one is still split. ``gathered`` says that they are.
    """
    spark = df.sparkSession
    path = _new_path(table_dir, version)
    if partition_by and partition_by in df.columns:
        rows = df if gathered else df.hint("rebalance", partition_by)
        rows.write.partitionBy(partition_by).parquet(path)
    else:
        df.write.parquet(path)
    failed = checks(spark.read.parquet(path)) if checks else []
    if failed:
        raise ChecksFailed(f"{table_dir} keeps its latest version; {version} failed: {', '.join(failed)}")
    _switch(spark, table_dir, version, path)
    return path


def publish_month(df: DataFrame, table_dir: str, year_month_key: int, checks: Callable[[DataFrame], list[str]] | None = None) -> bool:
    """Replace one month of the latest version by that month's rows of ``df``, if it has any. Returns whether it did.

    The month is written to a folder of its own and the pointer then names it
    beside the unchanged version, so no published file is overwritten or copied.
    """
    spark = df.sparkSession
    current = latest_pointer(spark, table_dir)
    if current is None:
        raise FileNotFoundError(f"nothing published under {table_dir}")
    path = _new_path(table_dir, f"{current['version']}-month-{year_month_key}")
    df.where(F.col(PARTITION_COLUMN) == year_month_key).write.parquet(path)
    month = spark.read.schema(df.schema).parquet(path)
    if month.isEmpty():
        return False
    failed = checks(month) if checks else []
    if failed:
        raise ChecksFailed(f"{table_dir} keeps month {year_month_key} as it was; the new rows failed: {', '.join(failed)}")
    others = [r for r in current["replaced"] or [] if r["month"] != year_month_key]
    _switch(spark, table_dir, current["version"], current["path"], [*others, {"month": year_month_key, "path": path}])
    return True


def seed_once(df: DataFrame, log_dir: str) -> bool:
    """Write ``df`` as the starting content of an append-only table unless it was seeded before.

    A marker beside the table is written after the copy, so a run that dies
    in between seeds again from scratch. Returns whether it wrote.
    """
    spark = df.sparkSession
    marker = f"{log_dir}_seed"
    if latest_pointer(spark, marker) is not None:
        return False
    df.write.mode("overwrite").parquet(log_dir)
    _switch(spark, marker, "seed", log_dir)
    return True


def append_new_log_rows(new_rows: DataFrame, log_dir: str, keys: tuple[str, ...] = ("logged_number", "log_date")) -> DataFrame:
    """Append rows whose trimmed number and date (nulls included) are not logged yet; returns the rows appended.

    Of ``keys``, the columns that both tables have are compared. A log with a
    log_id gives new rows the numbers after its largest. A rerun appends nothing.
    Repeats inside one batch stay, as in the log's history. Assumes a single writer.
    """
    spark = new_rows.sparkSession
    try:
        log = spark.read.parquet(log_dir)
    except AnalysisException:
        log = None
    fresh = new_rows
    if log is not None:
        trimmed = lambda c: F.regexp_replace(F.col(c).cast("string"), r"^\s+|\s+$", "")
        shared = [k for k in keys if k in log.columns and k in new_rows.columns]
        logged = log.select(*(trimmed(k).alias(f"_{k}") for k in shared)).distinct()
        same = reduce(and_, (trimmed(k).eqNullSafe(F.col(f"_{k}")) for k in shared))
        # Null-safe: a row without a key is logged once, like any other key.
        fresh = new_rows.join(logged, same, "left_anti")
        if "log_id" in log.columns and "log_id" not in new_rows.columns:
            last = log.agg(F.coalesce(F.max("log_id"), F.lit(0))).first()[0]
            numbered = with_sequence(fresh, [F.col(c) for c in fresh.columns], "log_id")
            fresh = numbered.withColumn("log_id", F.col("log_id") + last)
    # Fix the batch before writing, so the log it was compared with is not the one it extends.
    fresh = stable(fresh)
    fresh.write.mode("append").parquet(log_dir)
    return fresh
