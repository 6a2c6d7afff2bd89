"""Jobs on open tasks, from the snapshot ``open_tasks`` and the archive ``task_changes``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import existing_table, use_utc, work_dir
from taskpulse.operators import backlog
from taskpulse.sources.tables import read_changes, read_table

SNAPSHOT_TIME = dt.datetime(2026, 3, 2)
ARCHIVE_END = dt.datetime(2026, 3, 8)


def roll_open_tasks_snapshot(spark: SparkSession, data_dir: str, until: dt.datetime = ARCHIVE_END, target: str | None = None,
                             start: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """The tasks open at ``until``, rolled forward from the last snapshot before.

    Snapshots are kept side by side in ``target``, a folder for each time.  The
    first run starts from ``open_tasks``, which is as of ``start``.
    """
    use_utc(spark)
    folder = f"{target or work_dir(spark, 'open-tasks')}/open_tasks"
    name = lambda t: f"{t:%Y%m%dT%H%M%S}"
    snapshot, stored = read_table(spark, data_dir, "open_tasks"), existing_table(spark, folder)
    if stored is not None:
        last = stored.where(F.col("as_of") <= name(until)).agg(F.max("as_of")).first()[0]
        if last:
            snapshot, start = stored.where(F.col("as_of") == last).drop("as_of"), dt.datetime.strptime(last, "%Y%m%dT%H%M%S")
    if start > until:
        raise ValueError(f"no snapshot before {until}")
    path = f"{folder}/as_of={name(until)}"
    if stored is None or start < until:
        backlog.roll_snapshot(snapshot, read_changes(spark, data_dir), start, until).write.parquet(path)
    return spark.read.parquet(path)


def open_tasks_by_status(spark: SparkSession, data_dir: str, until: dt.datetime = ARCHIVE_END, start: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Open tasks per status at the end of every minute from ``start`` to ``until``."""
    use_utc(spark)
    return backlog.open_tasks_by_minute(read_table(spark, data_dir, "open_tasks"), read_changes(spark, data_dir), start, until)


def operator_backlog_snapshot(spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2026, 3, 5), start: dt.datetime = SNAPSHOT_TIME) -> DataFrame:
    """Open tasks per operator and status at ``as_of``."""
    use_utc(spark)
    return backlog.operator_backlog(read_table(spark, data_dir, "open_tasks"), read_changes(spark, data_dir), start, as_of)


def task_status_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number, mean, 95th percentile and maximum of stays per status and day on which they ended."""
    use_utc(spark)
    return backlog.status_durations(read_changes(spark, data_dir))
