"""Batch statistics over the typed change archive ``task_changes``.

Every job reads the whole archive; a change counts when its status,
department, active flag and change time are all set, repeated rows count
each time, change times are read as UTC, and windows are one minute long,
aligned to whole minutes, with the last window included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import OPERATOR_MAX_CHARS, WATERMARK_DELAY_MS, use_utc
from taskpulse.functions.changes import (
    constraint_violation, counted_changes, department_key_kept, operator_key_kept, operator_member, signed_one,
)
from taskpulse.functions.timefn import utc_instant
from taskpulse.operators import latest, reports, windows
from taskpulse.sources.tables import read_changes

DEFAULT_AS_OF = dt.datetime(2026, 3, 5, 0, 0, 0)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_changes(spark, data_dir)


def signed_count_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change in active tasks per status over the whole archive."""
    return windows.signed_count_by_status(_changes(spark, data_dir))


def operator_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per one-minute window, operator and status (the operator statistic stream in batch)."""
    return windows.operator_window_stats(_changes(spark, data_dir))


def department_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per one-minute window, department and status."""
    return windows.department_window_stats(_changes(spark, data_dir))


def operator_window_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator window statistics less the keys the hyphen-joined key loses."""
    return windows.operator_window_stats(_changes(spark, data_dir), compat=True)


def department_window_stats_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department window statistics less negative departments and statuses."""
    return windows.department_window_stats(_changes(spark, data_dir), compat=True)


def status_window_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change and number of changes per window and status."""
    return windows.status_window_totals(_changes(spark, data_dir))


def window_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every change with a time, with its one-minute window."""
    return windows.window_assignment(_changes(spark, data_dir))


def operator_hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per hour, operator and status."""
    return windows.operator_hourly_rollup(_changes(spark, data_dir))


def department_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change and number of changes per UTC day, department and status."""
    return windows.department_daily_rollup(_changes(spark, data_dir))


def operator_sliding_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net change per operator and status over 30-minute windows sliding by a minute."""
    return windows.operator_sliding_stats(_changes(spark, data_dir))


def operator_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each operator key's count from its latest window: what the operator table holds."""
    stats = windows.operator_window_stats(_changes(spark, data_dir))
    return latest.latest_per_key(stats, ["operator", "status"])


def department_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department key's count from its latest window."""
    stats = windows.department_window_stats(_changes(spark, data_dir))
    return latest.latest_per_key(stats, ["department", "status"])


def _changes_before(spark: SparkSession, data_dir: str, as_of: dt.datetime) -> DataFrame:
    """Changes whose one-minute window ends by ``as_of``: those before ``as_of``'s whole minute.

    The bound is a literal on ``change_dt``, so Parquet skips the row groups
    after it instead of the aggregate discarding their windows.
    """
    cutoff = as_of.replace(second=0, microsecond=0).strftime("%Y-%m-%d %H:%M:%S")
    return _changes(spark, data_dir).where(F.col("change_dt") < F.lit(cutoff).cast("timestamp_ntz"))


def operator_latest_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What the operator table held at ``as_of`` (UTC): latest window closed by then."""
    stats = windows.operator_window_stats(_changes_before(spark, data_dir, as_of))
    return latest.latest_as_of(stats, ["operator", "status"], utc_instant(as_of))


def department_latest_as_of(spark: SparkSession, data_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """What the department table held at ``as_of`` (UTC)."""
    stats = windows.department_window_stats(_changes_before(spark, data_dir, as_of))
    return latest.latest_as_of(stats, ["department", "status"], utc_instant(as_of))


def operator_audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The operator table's audit columns with window ends as the clock."""
    stats = windows.operator_window_stats(_changes(spark, data_dir))
    return latest.audit_timestamps(stats, ["operator", "status"])


def department_audit_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The department table's audit columns with window ends as the clock."""
    stats = windows.department_window_stats(_changes(spark, data_dir))
    return latest.audit_timestamps(stats, ["department", "status"])


def operator_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net number of active tasks per operator and status, window after window."""
    stats = windows.operator_window_stats(_changes(spark, data_dir))
    return latest.running_total(stats, ["operator", "status"])


def department_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net number of active tasks per department and status."""
    stats = windows.department_window_stats(_changes(spark, data_dir))
    return latest.running_total(stats, ["department", "status"])


def status_running_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running net number of active tasks per status, window after window, from the archive's start.

    The backlog view of status_window_totals: each row adds its window's net
    change to all earlier windows of the same status.
    """
    totals = windows.status_window_totals(_changes(spark, data_dir))
    return latest.running_total(totals, ["status"]).select(
        "window_start", "window_end", "status", "count", "running_total")


def status_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many tasks moved from each status to each other status."""
    return reports.status_moves(counted_changes(_changes(spark, data_dir)))


def operator_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which (operator, status) keys the hyphen-joined string key loses."""
    rows = counted_changes(_changes(spark, data_dir)).select(
        operator_member().alias("operator"), F.col("status").cast("int").alias("status"))
    return rows.distinct().withColumn("kept", operator_key_kept())


def department_key_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which (department, status) keys the string key loses."""
    rows = counted_changes(_changes(spark, data_dir)).select(
        "department", F.col("status").cast("int").alias("status"))
    return rows.distinct().withColumn("kept", department_key_kept())


def check_table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest-window rows the serving tables would refuse, with the broken rule.

    Whether a key breaks a rule depends on the key alone, so the changes are
    cut to the offending keys before any aggregate; the status rule also
    reaches the Parquet scan.
    """
    changes = _changes(spark, data_dir)
    bad_operator = (F.col("status") < 0) | (F.char_length(operator_member()) > F.lit(OPERATOR_MAX_CHARS))
    op = latest.latest_per_key(windows.operator_window_stats(changes.where(bad_operator)), ["operator", "status"])
    dep = latest.latest_per_key(windows.department_window_stats(changes.where(F.col("status") < 0)),
                                ["department", "status"])
    op_rows = op.select(F.lit("operator").alias("dimension"), F.col("operator").alias("member"), "status", "count",
                        constraint_violation("status", "operator").alias("violation"))
    dep_rows = dep.select(F.lit("department").alias("dimension"), F.col("department").cast("string").alias("member"),
                          "status", "count", constraint_violation("status").alias("violation"))
    return op_rows.unionByName(dep_rows).where(F.col("violation").isNotNull())


def dimension_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows and statuses where the two key-guarded statistics disagree.

    Both sums are linear in the changes, so one aggregate computes both sides
    at once instead of aggregating two statistics and joining them.
    """
    events = windows.with_event_time(counted_changes(_changes(spark, data_dir)))
    sign = signed_one()
    w = F.window("event_time", "1 minute")
    sums = events.groupBy(w.start.alias("window_start"), F.col("status").cast("int").alias("status")).agg(
        F.coalesce(F.sum(F.when(operator_key_kept(operator_member()), sign)), F.lit(0)).cast("bigint")
        .alias("operator_count"),
        F.coalesce(F.sum(F.when(department_key_kept(), sign)), F.lit(0)).cast("bigint").alias("department_count"),
    )
    return sums.where(F.col("operator_count") != F.col("department_count"))


def open_windows_at_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows a stream over the archive leaves open at the end of its input.

    The bound is the watermark after the last change: the largest change time
    minus the allowed disorder, computed as a scalar subquery.  Changes are
    cut to the open windows before aggregating, so only the tail of the
    archive reaches a shuffle.
    """
    events = windows.with_event_time(counted_changes(_changes(spark, data_dir)))
    latest_time = events.select(F.max("event_time")).scalar()
    bound = latest_time - F.expr(f"INTERVAL {WATERMARK_DELAY_MS} MILLISECONDS")
    # Every change of an open window lies in the tail, so only the tail is aggregated.
    tail = events.where(F.window("event_time", "1 minute").end > bound).drop("event_time")
    return windows.dimension_window_stats(tail)


def hot_operator_report(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Operators carrying at least ``min_share`` of all counted changes."""
    return reports.hot_keys(counted_changes(_changes(spark, data_dir)), operator_member().alias("operator"),
                            min_share)


def hot_department_report(spark: SparkSession, data_dir: str, min_share: float = 0.02) -> DataFrame:
    """Departments carrying at least ``min_share`` of all counted changes."""
    return reports.hot_keys(counted_changes(_changes(spark, data_dir)), F.col("department"), min_share)


def approx_distinct_tasks_per_operator_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct tasks per UTC day and operator (HyperLogLog)."""
    return reports.approx_tasks_per_operator_day(counted_changes(_changes(spark, data_dir)))


def collation_collision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator texts that a case-insensitive collation would merge into one key."""
    return reports.collation_collisions(counted_changes(_changes(spark, data_dir)))


def operator_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Operator texts naming the same person once blanks, composition and case are ignored."""
    return reports.identity_groups(counted_changes(_changes(spark, data_dir)))

