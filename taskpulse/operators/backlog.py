"""Open tasks: snapshots carried forward by changes, backlogs counted from a snapshot, and stays in a status.

A snapshot (``task_no``, ``status``, ``operator``, ``department``, ``since``)
holds the tasks open at its time; changes before it are in it, later ones are not.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.functions.changes import counted_changes, operator_member, signed_one


def _between(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Counted changes from ``start`` on and before ``end``; the bounds reach the Parquet scan."""
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp_ntz")
    return counted_changes(changes).where((F.col("change_dt") >= time(start)) & (F.col("change_dt") < time(end)))


def _smallest(*columns: str) -> Column:
    """The smallest values by the first of ``columns``, then the next; null comes last."""
    return F.min(F.struct(*[x for c in columns for x in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]))


def roll_snapshot(snapshot: DataFrame, changes: DataFrame, start: dt.datetime, until: dt.datetime) -> DataFrame:
    """The snapshot at ``until``, from the one at ``start`` and the changes between.

    A task is in the status of its latest activation (on a tie the greatest
    status), unless it left this status later.  Three aggregates by ever
    shorter keys find it, each with partial sums, so that neither repeated rows
    nor a task with many changes gather in one place.
    """
    rows = _between(changes, start, until).where("task_no is not null").select(
        "task_no", "status", "operator", "department", "active", F.col("change_dt").alias("since"))
    rows = rows.unionByName(snapshot.select("task_no", "status", "operator", "department", F.lit(True).alias("active"), "since"))
    moments = rows.groupBy("task_no", "status", "since", "active").agg(_smallest("operator", "department").alias("who"))
    statuses = moments.groupBy("task_no", "status").agg(F.max(F.when(F.col("active"), F.struct("since", "who"))).alias("entered"),
                                                        F.max(F.when(~F.col("active"), F.col("since"))).alias("left"))
    current = statuses.where("entered is not null").groupBy("task_no").agg(
        F.max(F.struct("entered.since", "status", "entered.who", "left")).alias("now"))
    return current.where("now.left is null or now.left <= now.since").select(
        "task_no", "now.status", "now.who.operator", "now.who.department", "now.since")


def _net_changes(changes: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    """Changes between two times as +1 or -1; copies of a row count once, as a copy is no further task."""
    return _between(changes, start, end).distinct().withColumn("tasks", signed_one())


def operator_backlog(snapshot: DataFrame, changes: DataFrame, start: dt.datetime, as_of: dt.datetime) -> DataFrame:
    """Open tasks per operator and status at ``as_of``: those of the snapshot plus the net changes since."""
    key = [operator_member().alias("operator"), F.col("status").cast("int").alias("status")]
    rows = snapshot.select(*key, F.lit(1).alias("tasks")).unionByName(_net_changes(changes, start, as_of).select(*key, "tasks"))
    return rows.groupBy("operator", "status").agg(F.sum("tasks").alias("tasks"))


def open_tasks_by_minute(snapshot: DataFrame, changes: DataFrame, start: dt.datetime, until: dt.datetime) -> DataFrame:
    """Open tasks per status at the end of every minute, also of minutes without changes.

    Changes are summed by minute first; the running total then reads a row per
    minute and status, however many changes there are.
    """
    status, minute = F.col("status").cast("int").alias("status"), F.expr("interval 1 minute")
    time = lambda t: F.lit(t.isoformat(sep=" ")).cast("timestamp")
    rows = _net_changes(changes, start, until).select(status, (F.date_trunc("minute", F.col("change_dt").cast("timestamp")) + minute).alias("minute_end"), "tasks")
    known = snapshot.select(status, time(start).alias("minute_end"), F.lit(1).alias("tasks"))
    net = rows.unionByName(known).groupBy("status", "minute_end").agg(F.sum("tasks").alias("tasks"))
    grid = net.select("status").distinct().select("status", F.explode(F.sequence(time(start), time(until), minute)).alias("minute_end"))
    so_far = F.sum("tasks").over(Window.partitionBy("status").orderBy("minute_end").rowsBetween(Window.unboundedPreceding, 0))
    totals = grid.join(net, ["status", "minute_end"], "left").select("minute_end", "status", F.coalesce(so_far, F.lit(0)).alias("tasks"))
    return totals.where(F.col("minute_end") > time(start))


def status_durations(changes: DataFrame, percent: int = 95) -> DataFrame:
    """How long tasks stayed in a status, per status and day on which they left it.

    A stay is an activation directly followed by a deactivation of the same
    task and status.  Lengths are counted before they are ranked, which makes
    the percentile exact without a list of all stays.
    """
    rows = counted_changes(changes).where("task_no is not null").select("task_no", F.col("status").cast("int").alias("status"), "change_dt", "active").distinct()
    order = Window.partitionBy("task_no", "status").orderBy("change_dt", "active")  # false first
    pairs = rows.withColumn("next", F.lead(F.struct("change_dt", "active")).over(order)).where("active and not next.active")
    seconds = F.unix_timestamp(F.col("next.change_dt").cast("timestamp")) - F.unix_timestamp(F.col("change_dt").cast("timestamp"))
    key = ["day", "status"]
    lengths = pairs.select(F.to_date("next.change_dt").alias("day"), "status", seconds.alias("seconds")).groupBy(*key, "seconds").agg(F.count("*").alias("n"))
    ranked = lengths.withColumn("up_to", F.sum("n").over(Window.partitionBy(*key).orderBy("seconds"))).withColumn("all", F.sum("n").over(Window.partitionBy(*key)))
    return ranked.groupBy(*key).agg(F.sum("n").alias("stays"), (F.sum(F.col("seconds") * F.col("n")) / F.sum("n")).alias("avg_seconds"),
                                    F.min(F.when(F.col("up_to") * 100 >= F.col("all") * percent, F.col("seconds"))).alias(f"p{percent}_seconds"),
                                    F.max("seconds").alias("max_seconds"))
