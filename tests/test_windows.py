"""Window statistics and reports over changes that the tests make up."""

import datetime as dt

from pyspark.sql import functions as F

from taskpulse.operators import latest, reports, windows
from taskpulse.schema import CHANGE_SCHEMA

START = dt.datetime(2026, 3, 1)


def test_sliding_windows_of_one_operator_are_dealt_over_tasks(spark):
    minutes = [0, 1, 1, 29, 31, 1439, 1440, 3000, 3029, 9000]
    changes = spark.createDataFrame([("T", 1, "hot", 7, k % 3 != 1, START + dt.timedelta(minutes=m, seconds=k))
                                     for k, m in enumerate(minutes)], CHANGE_SCHEMA)
    want = {}
    for k, m in enumerate(minutes):
        for start in range(m - 29, m + 1):
            want[start] = want.get(start, 0) + (1 if k % 3 != 1 else -1)
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        rows = windows.operator_sliding_stats(changes).select(
            (F.unix_seconds("window_start") / 60).cast("int").alias("start"), (F.col("window_end") - F.col("window_start")).alias("length"),
            "count", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.unset(coalesce)
    first = int((START - dt.datetime(1970, 1, 1)).total_seconds()) // 60
    assert sorted((r.start - first, r["count"]) for r in rows) == sorted(want.items())
    assert {r.length for r in rows} == {dt.timedelta(minutes=30)}
    assert len({r.task for r in rows}) > 1


def test_long_histories_are_summed_up_day_by_day(spark):
    # Counts by hour since the start; the last change falls on a start of day, within a day, or nowhere.
    histories = {"midnight": {0: 1, 5: 2, 24: 3, 30: 3, 49: 3}, "within": {1: 1, 25: 1, 26: 2, 60: 2}, "never": {3: 4, 27: 4, 51: 4}, "once": {7: 1}}
    end = lambda hour: START + dt.timedelta(hours=hour)
    rows = spark.createDataFrame([(k, 1, end(h), c) for k, counts in histories.items() for h, c in counts.items()],
                                 "operator string, status int, window_end timestamp, count long")
    summary = latest.window_change_summary(rows, ["operator", "status"])
    assert {r.operator: (r.first_count, r.first_end, r.new_count, r.changed_end) for r in summary.collect()} == {
        "midnight": (1, end(0), 3, end(24)), "within": (1, end(1), 2, end(26)), "never": (4, end(3), 4, None), "once": (1, end(7), 1, None)}
    sorts = [line for line in summary._jdf.queryExecution().optimizedPlan().toString().split("\n") if "window_end" in line and "lag(" in line]
    assert sorts and all("day" in line for line in sorts)  # no task sorts a key's whole history


def test_sketches_of_few_tasks_are_small(spark):
    tasks = [None, "", "a", "a", "b"]
    changes = spark.createDataFrame([(t, 1, "o", 7, True, START) for t in tasks], CHANGE_SCHEMA)
    counted = reports.approx_tasks_per_operator_day(changes)
    assert [r.tasks for r in counted.collect()] == [3]
    # Sketches of a fixed size would show up as columns of a hash aggregate, for every operator and day at once.
    assert "ObjectHashAggregate" in counted._jdf.queryExecution().executedPlan().toString()
