"""Batch jobs that maintain the serving tables and the exported statistics.

Writers put their output in the folder ``target``, where a later run meets it
again, or else in a fresh one under ``spark.checkpoint.dir``: serving tables as
versioned snapshot folders, window statistics as folders partitioned by day.
A table starts from the one in the
data folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import use_rocksdb_state, use_utc, work_dir
from taskpulse.operators import reports, windows
from taskpulse.operators.topic_reports import broadcast_if_bounded
from taskpulse.operators.upsert import merge_windows, snapshot_changes
from taskpulse.sinks.folders import export_by_day, with_day
from taskpulse.sinks.snapshot import read_current, with_table_types, write_next
from taskpulse.sources.streams import kafka_offsets_option, read_topic_stream
from taskpulse.sources.tables import (
    read_changes, read_department_table, read_messages, read_operator_table, read_table,
)
from taskpulse.streaming.job import ServingTables, final_tables, run_task_stats_job

STALE_HOURS = 24
STATS_GROUP = "task-stats"


def _merged_table(spark: SparkSession, table: DataFrame, stats: DataFrame, dimension: str, folder: str) -> DataFrame:
    """Merge window statistics into the table in ``folder``, at first ``table``; write a new version and read it back."""
    merged = merge_windows(with_table_types(read_current(spark, folder, table), dimension), stats, dimension)
    write_next(spark, with_table_types(merged, dimension), folder)
    return read_current(spark, folder)


def upsert_operator_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge each operator key's latest window into the operator serving table."""
    use_utc(spark)
    stats = windows.operator_window_stats(read_changes(spark, data_dir))
    folder = f"{target or work_dir(spark, 'upsert-operator')}/operator_statistics"
    merged = _merged_table(spark, read_operator_table(spark, data_dir), stats, "operator", folder)
    return merged.select("operator", "status", "count", "create_dt", "update_dt")


def upsert_department_table(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge each department key's latest window into the department serving table."""
    use_utc(spark)
    stats = windows.department_window_stats(read_changes(spark, data_dir))
    folder = f"{target or work_dir(spark, 'upsert-department')}/department_statistics"
    merged = _merged_table(spark, read_department_table(spark, data_dir), stats, "department", folder)
    return merged.select("department", "status", "count", "create_dt", "update_dt")


def table_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key of the merged operator table: inserted, updated or the same."""
    use_utc(spark)
    stored = with_table_types(read_operator_table(spark, data_dir), "operator")
    stats = windows.operator_window_stats(read_changes(spark, data_dir))
    folder = f"{work_dir(spark, 'snapshot-changes')}/operator_statistics"
    merged = _merged_table(spark, stored, stats, "operator", folder)
    return snapshot_changes(stored, merged, "operator")


def _split_dimensions(stats: DataFrame, dimension: str) -> DataFrame:
    key_type = "string" if dimension == "operator" else "int"
    return stats.where(F.col("dimension") == F.lit(dimension)).select(
        F.col("member").cast(key_type).alias(dimension), "status", "window_start", "window_end", "count")


def _merge_both(spark: SparkSession, data_dir: str, stats: DataFrame, folder: str) -> DataFrame:
    """Merge dimension window statistics into both serving tables; return them as members."""
    tables = ServingTables(f"{folder}/operator_statistics", f"{folder}/department_statistics",
                           read_operator_table(spark, data_dir), read_department_table(spark, data_dir))
    for dimension in ("operator", "department"):
        tables.write(spark, dimension,
                     merge_windows(tables.current(spark, dimension), _split_dimensions(stats, dimension), dimension))
    return final_tables(spark, tables)


def backfill_statistics_from_archive(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Backfill both serving tables from the typed archive, every window included."""
    use_utc(spark)
    folder = target or work_dir(spark, "backfill-archive")
    stats = windows.dimension_window_stats(read_changes(spark, data_dir)).checkpoint()
    return _merge_both(spark, data_dir, stats, folder)


def stale_table_keys(spark: SparkSession, data_dir: str, hours: int = STALE_HOURS) -> DataFrame:
    """Serving-table rows unchanged for ``hours`` before their table's latest update."""
    use_utc(spark)
    return (reports.stale_rows(read_operator_table(spark, data_dir), "operator", hours)
            .unionByName(reports.stale_rows(read_department_table(spark, data_dir), "department", hours)))


def export_window_stats_by_day(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Write both window statistics partitioned by day, replacing only the days of this run."""
    use_utc(spark)
    folder = f"{target or work_dir(spark, 'export-by-day')}/windows"
    stats = with_day(windows.dimension_window_stats(read_changes(spark, data_dir)))
    export_by_day(stats, folder)
    return spark.read.parquet(folder).select(
        "dimension", "day", "window_start", "window_end", "member", "status", "count")


def pending_ranges(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Per (topic, partition): what ``group`` has not read yet, up to the last record present."""
    committed = (offsets.where(F.col("group_id") == F.lit(group)).groupBy("topic", "partition")
                 .agg(F.max("committed_offset").alias("start_offset")))
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    return ends.join(committed, ["topic", "partition"], "left").where("start_offset is null or start_offset < end_offset")


def records_within(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The records in the offset range of their partition; ``ranges`` has a row per partition."""
    joined = messages.join(broadcast_if_bounded(ranges), ["topic", "partition"])
    return joined.where("(start_offset is null or offset >= start_offset) and offset < end_offset").drop("start_offset", "end_offset")


def commit_ranges(offsets: DataFrame, ranges: DataFrame, group: str) -> DataFrame:
    """The offsets table after ``group`` has read ``ranges``."""
    keys = ["topic", "partition"]
    mine = offsets.where(F.col("group_id") == F.lit(group)).groupBy(*keys).agg(
        F.max("committed_offset").alias("committed_offset"),
        F.max_by(F.struct("commit_ts", "metadata"), "committed_offset").alias("last"))
    updated = mine.join(ranges.select(*keys, "end_offset"), keys, "full_outer").select(
        F.lit(group).alias("group_id"), *keys, F.coalesce("end_offset", "committed_offset").alias("committed_offset"),
        F.when(F.col("end_offset").isNull(), F.col("last.commit_ts")).otherwise(F.current_timestamp()).alias("commit_ts"),
        F.col("last.metadata").alias("metadata"))
    others = offsets.where(~F.col("group_id").eqNullSafe(F.lit(group)))
    return others.select(*updated.columns).unionByName(updated)


def task_stats_resume_committed_offsets(spark: SparkSession, data_dir: str, group: str = STATS_GROUP,
                                        kafka: dict | None = None, topic: str = "wo.task-changes",
                                        partitions: list[int] | None = None, target: str | None = None) -> DataFrame:
    """Resume the job from the group's committed offsets, upsert the tables, commit new positions.

    What to read is fixed before the job starts: from the committed offsets to
    the last records present.  Exactly this is processed and then committed;
    records that arrive meanwhile are left to the next run.  Tables and
    offsets stay in ``target``, whose offsets the next run starts from.

    With ``kafka`` options the topic is read from the broker.  If ``partitions``
    names all partitions of ``topic``, the broker skips what is committed.
    """
    use_utc(spark)
    use_rocksdb_state(spark)
    run = work_dir(spark, "resume-offsets")
    work = target or run
    offsets = read_current(spark, f"{work}/consumer_offsets", read_table(spark, data_dir, "consumer_offsets"))
    tables = ServingTables(f"{work}/operator_statistics", f"{work}/department_statistics",
                           read_operator_table(spark, data_dir), read_department_table(spark, data_dir))
    if kafka:
        start = "earliest"
        if partitions:
            mine = offsets.where((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
            positions = {r["partition"]: r["next"] for r in mine.groupBy("partition").agg(F.max("committed_offset").alias("next")).collect()}
            start = kafka_offsets_option(topic, partitions, positions)
        present = spark.read.format("kafka").option("startingOffsets", start).options(**kafka).load()
        stream = read_topic_stream(spark, kafka=kafka, starting_offsets=start)
    else:
        present, stream = read_messages(spark, data_dir), read_topic_stream(spark, data_dir)
    ranges = pending_ranges(present, offsets, group).checkpoint()
    run_task_stats_job(records_within(stream, ranges), tables, f"{run}/checkpoint", f"{run}/quarantine", print_all=False)
    write_next(spark, commit_ranges(offsets, ranges, group), f"{work}/consumer_offsets")
    return final_tables(spark, tables)
