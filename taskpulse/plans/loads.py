"""Jobs that add one topic export after the other to lasting tables.

Everything lies in the folder ``target``, or in a fresh one under
``spark.checkpoint.dir``: the landed records (``sinks/landing.py``), the window
statistics by dimension and day, and the serving tables in key buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import use_rocksdb_state, use_utc, work_dir
from taskpulse.operators import windows
from taskpulse.operators.records import LOG_COLUMNS, check_records, decoded_fields, one_per_record, valid_changes
from taskpulse.operators.upsert import table_as_members
from taskpulse.sinks.buckets import BUCKETS, BucketTable
from taskpulse.sinks.folders import export_by_day, with_day
from taskpulse.sinks.landing import land_records, landed_changes
from taskpulse.sources.streams import read_topic_stream
from taskpulse.sources.tables import read_department_table, read_operator_table, read_table
from taskpulse.streaming.ingest import run_ingest

DIMENSIONS = ("operator", "department")
WINDOW_COLUMNS = ["dimension", "window_start", "window_end", "member", "status", "count"]


def bucket_tables(spark: SparkSession, data_dir: str, folder: str, buckets: int = BUCKETS) -> dict[str, BucketTable]:
    """Both serving tables in ``folder``, at first as in ``data_dir``."""
    initial = {"operator": read_operator_table(spark, data_dir), "department": read_department_table(spark, data_dir)}
    return {d: BucketTable(f"{folder}/{d}_statistics", d, initial[d], buckets) for d in DIMENSIONS}


def _of_dimension(stats: DataFrame, dimension: str) -> DataFrame:
    key = F.col("member").cast("string" if dimension == "operator" else "int")
    return stats.where(F.col("dimension") == dimension).select(key.alias(dimension), "status", "window_end", "count")


def load_export(messages: DataFrame, folder: str, tables: dict[str, BucketTable]) -> None:
    """Add the new records of ``messages`` to the change table, the window statistics and the serving tables in ``folder``.

    The days that have new changes are counted again from all their landed
    changes.  Counts so stay right when a run is repeated after a failure, and
    late changes reach the windows of earlier runs.
    """
    spark = messages.sparkSession

    def count(version: int) -> None:
        landed = landed_changes(spark, f"{folder}/records", version)
        new = landed.where(F.col("version") == version)
        # There are few days: a join that deals changes by day would leave most tasks without any.
        days = F.broadcast(new.select("day").distinct())
        stats = windows.dimension_window_stats(landed.join(days, "day", "left_semi"), largest=("version",)).checkpoint()
        export_by_day(with_day(stats), f"{folder}/windows")
        touched = stats.where(F.col("version") == version).drop("version").checkpoint()
        for dimension, table in tables.items():
            table.merge(_of_dimension(touched, dimension))

    land_records(messages, f"{folder}/records", count)


def stored_windows(spark: SparkSession, folder: str) -> DataFrame:
    """The window statistics that all runs into ``folder`` have added up to."""
    return spark.read.parquet(f"{folder}/windows").select(*WINDOW_COLUMNS)


def task_stats_batch_backfill(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The job as one batch over the whole topic: all windows, written and merged.

    Every window counts, including the last ones a stream would leave open, and
    late changes count too.  A run on a later export adds to what is in ``target``.
    """
    return task_stats_daily_load(spark, data_dir, target, ("change_messages",))


def task_stats_daily_load(spark: SparkSession, data_dir: str, target: str | None = None,
                          exports: tuple[str, ...] = ("change_messages", "change_messages_next")) -> DataFrame:
    """Load each export in turn into the same tables; return the stored window statistics.

    A record in two exports counts once, and late changes are added to the
    windows they belong to.
    """
    use_utc(spark)
    folder = target or work_dir(spark, "daily-load")
    tables = bucket_tables(spark, data_dir, folder)
    for name in exports:
        load_export(read_table(spark, data_dir, name), folder, tables)
    return stored_windows(spark, folder)


def ingest_next_export(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Land the next export in the change table that holds the first; return the whole table.

    A record of the first export is not taken again.  Rejected records go to
    the quarantine of the same folder.
    """
    use_utc(spark)
    use_rocksdb_state(spark)
    folder = target or work_dir(spark, "ingest-exports")
    for name in ("change_messages", "change_messages_next"):
        run_ingest(read_topic_stream(spark, data_dir, name=name), f"{folder}/records", f"{folder}/checkpoint/{name}")
    return landed_changes(spark, f"{folder}/records").select("partition", "offset", *decoded_fields())


def merge_serving_table_buckets(spark: SparkSession, data_dir: str, target: str | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Merge the next export into both serving tables, and say which buckets were written anew."""
    use_utc(spark)
    tables = bucket_tables(spark, data_dir, target or work_dir(spark, "table-buckets"), buckets)
    checked = one_per_record(check_records(read_table(spark, data_dir, "change_messages_next")))
    stats = windows.dimension_window_stats(valid_changes(checked).select(*LOG_COLUMNS, *decoded_fields())).checkpoint()
    parts = []
    for dimension, table in tables.items():
        written = table.merge(_of_dimension(stats, dimension))
        rows = table.read(spark)
        parts.append(table_as_members(rows, dimension, "bucket").withColumn("rewritten", F.col("bucket").isin(written)))
    return parts[0].unionByName(parts[1])
