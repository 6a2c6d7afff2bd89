"""Net task-change counts per event-time window and key.

All aggregates here are plain ``groupBy`` sums of +1/-1, so Spark runs a
partial aggregate before the shuffle: a hot operator that carries a large
share of the changes costs one row per map task and window, not one row per
change.  Windows are the built-in ``window()`` expression, aligned to the
epoch (whole minutes, whole hours), identical in batch and streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.config import WINDOW_DURATION
from taskpulse.functions.changes import (
    both_dimensions, counted_changes, department_key_kept, operator_key_kept, operator_member, signed_count,
)
from taskpulse.functions.timefn import local_to_instant, window_bounds

#: Minutes of window starts whose sliding sums are made together: a day.
SLIDING_STRETCH = 1440


def session_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def with_event_time(changes: DataFrame, source_tz: str = "UTC", column: str = "change_dt") -> DataFrame:
    """Add ``event_time``: the change time read as wall-clock time in ``source_tz``."""
    return changes.withColumn("event_time", local_to_instant(column, source_tz, session_zone(changes)))


def keyed_window_counts(events: DataFrame, keys: list[Column | str], duration: str = WINDOW_DURATION,
                        slide: str | None = None, extra: list[Column] | None = None) -> DataFrame:
    """``groupBy(window(event_time), keys).agg(count)`` with flat window bounds."""
    window = F.window("event_time", duration, slide) if slide else F.window("event_time", duration)
    aggs = [signed_count().alias("count")] + (extra or [])
    grouped = events.groupBy(window.alias("window"), *keys).agg(*aggs)
    rest = [c for c in grouped.columns if c != "window"]
    return grouped.select(*window_bounds(), *rest)


def operator_window_stats(changes: DataFrame, compat: bool = False, source_tz: str = "UTC") -> DataFrame:
    """Net change per one-minute window, operator and status.

    A null operator is the text 'null'; operators compare as exact text.
    ``compat`` drops the keys that the job's hyphen-joined string key loses.
    """
    events = with_event_time(counted_changes(changes), source_tz)
    events = events.select("event_time", operator_member().alias("operator"),
                           F.col("status").cast("int").alias("status"), "active")
    if compat:
        events = events.where(operator_key_kept())
    return keyed_window_counts(events, ["operator", "status"])


def department_window_stats(changes: DataFrame, compat: bool = False, source_tz: str = "UTC") -> DataFrame:
    """Net change per one-minute window, department and status.

    Computed from the changes themselves; ``compat`` drops negative
    departments and statuses as the job's string key does.
    """
    events = with_event_time(counted_changes(changes), source_tz)
    events = events.select("event_time", "department", F.col("status").cast("int").alias("status"), "active")
    if compat:
        events = events.where(department_key_kept())
    return keyed_window_counts(events, ["department", "status"])


def dimension_window_stats(changes: DataFrame, source_tz: str = "UTC", largest: tuple[str, ...] = ()) -> DataFrame:
    """Both statistics in one aggregate: ``dimension``, window, ``member``, status, count.

    ``member`` is the operator text (null as 'null') or the department in
    decimal.  One scan and one shuffle serve both dimensions.  Columns named in
    ``largest`` are kept, each with its largest value among the counted changes.
    """
    events = with_event_time(counted_changes(changes), source_tz)
    rows = both_dimensions(events, ["event_time", F.col("status").cast("int").alias("status"), "active", *largest])
    counts = keyed_window_counts(rows, ["dimension", "member", "status"], extra=[F.max(c).alias(c) for c in largest])
    return counts.select("dimension", "window_start", "window_end", "member", "status", "count", *largest)


def status_window_totals(changes: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Net change and number of changes per window and status, over all keys."""
    events = with_event_time(counted_changes(changes), source_tz)
    events = events.select("event_time", F.col("status").cast("int").alias("status"), "active")
    return keyed_window_counts(events, ["status"], extra=[F.count(F.lit(1)).alias("changes")])


def operator_hourly_rollup(changes: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Net change per hour, operator and status, straight from the changes.

    Summing the sixty minute windows of an hour gives the same count; reading
    the changes once with an hourly window avoids materialising the minutes.
    """
    events = with_event_time(counted_changes(changes), source_tz)
    events = events.select("event_time", operator_member().alias("operator"),
                           F.col("status").cast("int").alias("status"), "active")
    hourly = keyed_window_counts(events, ["operator", "status"], duration="1 hour")
    return hourly.select(F.col("window_start").alias("hour_start"), "operator", "status", "count")


def department_daily_rollup(changes: DataFrame) -> DataFrame:
    """Net change and number of changes per UTC day, department and status."""
    rows = counted_changes(changes).select(
        F.to_date("change_dt").alias("day"), "department", F.col("status").cast("int").alias("status"), "active")
    return rows.groupBy("day", "department", "status").agg(
        signed_count().alias("count"), F.count(F.lit(1)).alias("changes"))


def operator_sliding_stats(changes: DataFrame, length_minutes: int = 30, source_tz: str = "UTC") -> DataFrame:
    """Net change per operator and status over windows of ``length_minutes`` sliding by a minute.

    A minute's count enters the sum at the first window that holds the minute
    and leaves it after the last one.  Between two such steps all windows have
    the same count, so sums are made once a step, and a step is spread over its
    windows only in the result.  Each key's window starts are cut into stretches
    of ``SLIDING_STRETCH`` minutes that are summed apart from each other, so a
    hot operator is dealt over many tasks.
    """
    minutes = operator_window_stats(changes, source_tz=source_tz)
    minutes = minutes.select("operator", "status", "count", F.floor(F.unix_seconds("window_start") / 60).alias("last"))
    first = F.col("last") - (length_minutes - 1)
    stretch = lambda start: F.floor(start / SLIDING_STRETCH)
    minutes = minutes.withColumn("stretch", F.explode(F.sequence(stretch(first), stretch(F.col("last")))))
    keys = ["operator", "status", "stretch"]
    enters = F.greatest(first, F.col("stretch") * SLIDING_STRETCH)
    leaves = F.least(F.col("last"), (F.col("stretch") + 1) * SLIDING_STRETCH - 1) + 1
    steps = minutes.repartition(*keys).select(*keys, F.inline(F.array(
        F.struct(enters.alias("start"), F.col("count").alias("change"), F.lit(1).alias("held")),
        F.struct(leaves.alias("start"), (-F.col("count")).alias("change"), F.lit(-1).alias("held")))))

    order = Window.partitionBy(*keys).orderBy("start")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = steps.select("operator", "status", "start", F.lead("start").over(order).alias("next"),
                        F.sum("change").over(so_far).alias("count"), F.sum("held").over(so_far).alias("held"))
    # Windows that hold no minute have no row, whatever their sum; a count of zero has one.
    spread = sums.where("held > 0 and next > start").select(
        F.explode(F.sequence("start", F.col("next") - 1)).alias("start"), "operator", "status", "count")
    at = lambda minute: F.timestamp_seconds(minute * 60)
    return spread.select(at(F.col("start")).alias("window_start"), at(F.col("start") + length_minutes).alias("window_end"),
                         "operator", "status", "count")


def window_assignment(changes: DataFrame, source_tz: str = "UTC") -> DataFrame:
    """Each change with a time, placed in its half-open one-minute window."""
    events = with_event_time(changes.where(F.col("change_dt").isNotNull()), source_tz)
    w = F.window("event_time", WINDOW_DURATION)
    return events.select("task_no", "change_dt", w.start.alias("window_start"), w.end.alias("window_end"))


def signed_count_by_status(changes: DataFrame) -> DataFrame:
    """Net change per status over the whole archive."""
    rows = counted_changes(changes).select(F.col("status").cast("int").alias("status"), "active")
    return rows.groupBy("status").agg(signed_count().alias("count"))
