"""Serving tables kept as versioned Parquet folders.

A table lives in ``<table_dir>/version=<n>/``.  Each merge writes the whole
merged table as the next version and never overwrites the folder it read, so
a failed or retried write leaves the previous version intact and readers
always see a complete table.  Versions increase by one per merge, across
restarts and replays alike; because merges are idempotent, re-running a
merge after a failure writes an equal table.
"""

from __future__ import annotations

import re

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import existing_table

_VERSION = re.compile(r"/version=(\d+)/")


def _complete(spark: SparkSession, folder: str) -> bool:
    """Whether a version folder carries the writer's success marker."""
    try:
        spark.read.format("text").load(f"{folder}/_SUCCESS")
        return True
    except AnalysisException:
        return False


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest complete version written to ``table_dir``, or None when there is none.

    ``before`` leaves out that version and later ones.

    Uses the driver's file listing only; no data is read.  A version whose
    write did not finish (no success marker, as after a crash) is skipped,
    and the next merge writes over it.  When the writer's markers are
    switched off, the newest version is taken as it is.
    """
    table = existing_table(spark, table_dir)
    if table is None:
        return None
    files = table.inputFiles()
    versions = sorted({int(m.group(1)) for f in files if (m := _VERSION.search(f))}, reverse=True)
    if before is not None:
        versions = [v for v in versions if v < before]
    for version in versions:
        if _complete(spark, f"{table_dir.rstrip('/')}/version={version}"):
            return version
    return versions[0] if versions else None


def read_version(spark: SparkSession, table_dir: str, version: int | None,
                 initial: DataFrame | None = None) -> DataFrame | None:
    """Version ``version`` of the table, or ``initial`` when there is none yet."""
    if version is None:
        return initial
    return spark.read.parquet(f"{table_dir.rstrip('/')}/version={version}")


def read_current(spark: SparkSession, table_dir: str, initial: DataFrame | None = None) -> DataFrame | None:
    """The newest version of the table, or ``initial`` before the first write."""
    return read_version(spark, table_dir, latest_version(spark, table_dir), initial)


def write_next(spark: SparkSession, table: DataFrame, table_dir: str, current: int | None = None) -> int:
    """Write ``table`` as the version after ``current`` (looked up when not given); return its number."""
    if current is None:
        current = latest_version(spark, table_dir)
    version = 1 if current is None else current + 1
    table.write.mode("overwrite").parquet(f"{table_dir.rstrip('/')}/version={version}")
    return version


def with_table_types(table: DataFrame, dimension: str) -> DataFrame:
    """Cast a table to the serving schema: id, key, status, count, audit columns."""
    return table.select(
        F.col("id").cast("bigint").alias("id"),
        F.col(dimension).cast("string" if dimension == "operator" else "int").alias(dimension),
        F.col("status").cast("int").alias("status"),
        F.col("count").cast("bigint").alias("count"),
        F.col("create_dt").cast("timestamp").alias("create_dt"),
        F.col("update_dt").cast("timestamp").alias("update_dt"),
    )
