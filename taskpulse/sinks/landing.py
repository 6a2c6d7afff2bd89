"""The lasting change table: each record of the log is landed once, whichever export or micro-batch brings it.

A folder holds three tables, and each run adds a ``version`` to them: the valid
``changes`` by day, the ``quarantine`` of rejected records, and the log
``positions`` of all records seen.  Positions are written last; a version
without them doesn't count, and the next run writes over it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.operators.records import LOG_COLUMNS, check_records, decoded_fields, one_per_record
from taskpulse.schema import CHANGE_SCHEMA, MESSAGE_SCHEMA, RECORD_KEY
from taskpulse.sinks.snapshot import latest_version

_PARTS = [T.StructField("version", T.IntegerType()), T.StructField("day", T.DateType())]
_LOG = [MESSAGE_SCHEMA[c] for c in LOG_COLUMNS]
CHANGES = T.StructType([*_LOG, *CHANGE_SCHEMA.fields, *_PARTS])
QUARANTINE = T.StructType([*[MESSAGE_SCHEMA[c] for c in (*RECORD_KEY, "value")], T.StructField("reject_reason", T.StringType()), _PARTS[0]])
POSITIONS = T.StructType([*[MESSAGE_SCHEMA[c] for c in RECORD_KEY], _PARTS[0]])


def _read(spark: SparkSession, folder: str, name: str, schema: T.StructType, last: int | None) -> DataFrame:
    if not last:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{folder}/{name}").where(F.col("version") <= last)


def landed_version(spark: SparkSession, folder: str) -> int:
    """The number of the last complete run into ``folder``, or 0."""
    return latest_version(spark, f"{folder}/positions") or 0


def landed_changes(spark: SparkSession, folder: str, last: int | None = None) -> DataFrame:
    """The valid changes of all runs up to ``last``, by default the last complete one."""
    return _read(spark, folder, "changes", CHANGES, landed_version(spark, folder) if last is None else last)


def landed_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """The rejected records of all runs, with payload and reason."""
    return _read(spark, folder, "quarantine", QUARANTINE, landed_version(spark, folder))


def land_records(messages: DataFrame, folder: str, use: Callable[[int], None] | None = None) -> int:
    """Add the records of ``messages`` that no earlier run has seen; return the last version.

    A record seen before is not taken again, also if it was rejected or its copy
    differs.  ``use`` is called with the new version when its changes are
    stored, and before it counts as landed: if it fails, the run can be
    repeated with the same messages.
    """
    spark = messages.sparkSession
    last = landed_version(spark, folder)
    # Exports and retried batches overlap at their ends, so only the newest stored positions are compared.
    least = messages.agg(F.min("offset")).first()[0]
    if least is None:
        return last
    known = _read(spark, folder, "positions", POSITIONS, last).where(F.col("offset") >= least).select(*RECORD_KEY)
    positions = one_per_record(messages.select(*RECORD_KEY)).join(known, RECORD_KEY, "left_anti").checkpoint()
    if positions.isEmpty():
        return last

    checked = check_records(messages, keep=LOG_COLUMNS + ["value"])
    # Only rejected records keep their payload, so that few bytes are moved.
    narrow = checked.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
    records = one_per_record(narrow).join(known, RECORD_KEY, "left_anti").checkpoint()
    valid = records.where("reject_reason is null").select(*LOG_COLUMNS, *decoded_fields(), F.to_date("change_dt").alias("day"))
    valid.repartitionByRange("change_dt").write.mode("overwrite").partitionBy("day").parquet(f"{folder}/changes/version={last + 1}")
    records.where("reject_reason is not null").select(*RECORD_KEY, "value", "reject_reason").write.mode("overwrite").parquet(
        f"{folder}/quarantine/version={last + 1}")
    if use:
        use(last + 1)
    positions.write.mode("overwrite").parquet(f"{folder}/positions/version={last + 1}")
    return last + 1
