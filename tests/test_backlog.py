"""Open tasks and stays against reference SQL, and the laws that tie them together."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import diff, duck, duck_rows, spark_rows
from taskpulse.operators import backlog as B
from taskpulse.plans import backlog, backlog_sql

JOBS = {
    backlog.roll_open_tasks_snapshot: backlog_sql.ROLL_OPEN_TASKS_SNAPSHOT_SQL,
    backlog.open_tasks_by_status: backlog_sql.OPEN_TASKS_BY_STATUS_SQL,
    backlog.operator_backlog_snapshot: backlog_sql.OPERATOR_BACKLOG_SNAPSHOT_SQL,
    backlog.task_status_durations: backlog_sql.TASK_STATUS_DURATIONS_SQL,
}


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
@pytest.mark.parametrize("job", JOBS, ids=lambda f: f.__name__)
def test_matches_reference_sql(spark, request, folder, job):
    data_dir = request.getfixturevalue(folder)
    found = job(spark, data_dir)
    got, want = spark_rows(found), duck_rows(duck(data_dir), JOBS[job], found.columns)
    assert want and got == want, diff(got, want)


def test_rolling_in_two_steps_gives_the_same_snapshot(spark, odd, tmp_path):
    whole = spark_rows(backlog.roll_open_tasks_snapshot(spark, odd))
    first = backlog.roll_open_tasks_snapshot(spark, odd, dt.datetime(2026, 3, 4, 7, 30), str(tmp_path))
    before = spark_rows(first)
    assert spark_rows(backlog.roll_open_tasks_snapshot(spark, odd, target=str(tmp_path))) == whole != before
    assert spark_rows(backlog.roll_open_tasks_snapshot(spark, odd, target=str(tmp_path))) == whole
    assert spark_rows(first) == before
    with pytest.raises(ValueError):
        backlog.roll_open_tasks_snapshot(spark, odd, dt.datetime(2026, 3, 1), str(tmp_path))


def test_minutes_are_sums_over_operators(spark, sf0001):
    minutes = backlog.open_tasks_by_status(spark, sf0001).persist()
    for time in (dt.datetime(2026, 3, 2, 0, 1), dt.datetime(2026, 3, 4, 13, 37), dt.datetime(2026, 3, 8)):
        sums = backlog.operator_backlog_snapshot(spark, sf0001, time).groupBy("status").agg(F.sum("tasks").alias("tasks"))
        want = {r.status: r.tasks for r in sums.collect()}
        assert {r.status: r.tasks for r in minutes.where(F.col("minute_end") == F.lit(time.isoformat(sep=" ")).cast("timestamp")).collect() if r.status in want or r.tasks} == want
    minutes.unpersist()
    start = backlog.operator_backlog_snapshot(spark, sf0001, backlog.SNAPSHOT_TIME)
    assert start.agg(F.sum("tasks")).first()[0] == spark.read.parquet(f"{sf0001}/open_tasks.parquet").count()


def test_stays_pair_changes_in_time_order(spark):
    """Made-up changes of one task: repeats, equal seconds and changes without a partner."""
    at = lambda s: dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)
    moves = [(0, True), (5, True), (5, True), (9, False), (9, True), (9, False), (20, False), (30, False), (40, True)]
    rows = [("t", 1, "a", 1, active, at(s)) for s, active in moves] + [("u", 1, None, 1, True, at(0)), ("u", 1, None, 1, False, at(86400)), (None, 1, "a", 1, True, at(1))]
    changes = spark.createDataFrame(rows, "task_no string, status tinyint, operator string, department int, active boolean, change_dt timestamp_ntz")
    day = dt.date(2026, 3, 2)
    assert spark_rows(B.status_durations(changes)) == Counter([(day, 1, 2, 7.5, 11, 11), (dt.date(2026, 3, 3), 1, 1, 86400.0, 86400, 86400)])
