"""Streaming jobs against the batch statistics and a plain-Python model of the job."""

import datetime as dt
import glob
import os
import shutil
import tempfile
from collections import Counter

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import job_model as jm
import payload_model as model
from helpers import diff, spark_rows
from taskpulse.plans import archive, loads, tables
from taskpulse.sinks.snapshot import latest_version, read_current


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_resume_from_committed_offsets_matches_model(spark, data_dir):
    offsets = pd.read_parquet(f"{data_dir}/consumer_offsets.parquet")
    mine = offsets[offsets["group_id"] == "task-stats"].groupby(["topic", "partition"])["committed_offset"].max()
    committed = {k: int(v) for k, v in mine.items()}

    def pending(r):
        start = committed.get((r["topic"], r["partition"]))
        return start is None or r["offset"] >= start

    changes = [d[1:] for _, d in jm.valid_records(data_dir, pending)]
    want = Counter(jm.merged(data_dir, jm.closed(jm.windows(changes), changes)))
    got = spark_rows(tables.task_stats_resume_committed_offsets(spark, data_dir))
    assert got == want, diff(got, want)


def test_backfill_from_topic_keeps_every_window(spark, data_dir):
    changes = [d[1:] for _, d in jm.valid_records(data_dir)]
    wins = jm.windows(changes)
    want = Counter({(k[0], k[1], k[1] + jm.MINUTE, k[2], k[3], v): 1 for k, v in wins.items()})
    got = spark_rows(loads.task_stats_batch_backfill(spark, data_dir))
    assert got == want, diff(got, want)


def test_backfill_from_archive_merges_latest_windows(spark, data_dir):
    changes = jm.archive_changes(data_dir)
    want = Counter(jm.merged(data_dir, jm.windows(changes)))
    got = spark_rows(tables.backfill_statistics_from_archive(spark, data_dir))
    assert got == want, diff(got, want)


# The small change log below is made up for the test: it covers both window
# edges, a repeated row, a zero, a negative, disorder inside an open window,
# an overwrite, a stale key, a repeated count and a last window left open.
GOLDEN = [
    ("T1", 1, "u1", 10, True, "2024-08-08 18:06:00"),
    ("T2", 1, "u1", 10, True, "2024-08-08 18:06:30"),
    ("T2", 1, "u1", 10, True, "2024-08-08 18:06:30"),
    ("T3", 2, "u2", 10, True, "2024-08-08 18:06:40"),
    ("T3", 2, "u2", 10, False, "2024-08-08 18:06:59"),
    ("T4", 1, "u3", 10, True, "2024-08-08 18:06:05"),
    ("T1", 1, "u1", 10, False, "2024-08-08 18:07:00"),
    ("T1", 2, "u1", 20, True, "2024-08-08 18:07:00"),
    ("T5", 1, "u3", 20, True, "2024-08-08 18:07:10"),
    ("T6", 5, "u9", 90, True, "2024-08-08 18:08:01"),
]


@pytest.fixture(scope="module")
def golden_dir():
    folder = tempfile.mkdtemp(prefix="taskpulse-golden-")
    rows = [dict(zip(["task_no", "status", "operator", "department", "active", "change_dt"],
                     r[:5] + (dt.datetime.fromisoformat(r[5]),))) for r in GOLDEN]
    schema = pa.schema([("task_no", pa.string()), ("status", pa.int8()), ("operator", pa.string()),
                        ("department", pa.int32()), ("active", pa.bool_()), ("change_dt", pa.timestamp("us"))])
    pq.write_table(pa.Table.from_pylist(rows, schema=schema), os.path.join(folder, "task_changes.parquet"))
    empty_ops = pa.schema([("id", pa.int64()), ("operator", pa.string()), ("status", pa.int32()),
                           ("count", pa.int64()), ("create_dt", pa.timestamp("us", tz="UTC")),
                           ("update_dt", pa.timestamp("us", tz="UTC"))])
    pq.write_table(empty_ops.empty_table(), os.path.join(folder, "operator_statistics.parquet"))
    empty_dep = pa.schema([("id", pa.int64()), ("department", pa.int32()), ("status", pa.int32()),
                           ("count", pa.int64()), ("create_dt", pa.timestamp("us", tz="UTC")),
                           ("update_dt", pa.timestamp("us", tz="UTC"))])
    pq.write_table(empty_dep.empty_table(), os.path.join(folder, "department_statistics.parquet"))
    return folder


def _t(hhmm: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"2024-08-08 {hhmm}:00")


def test_golden_batch_windows_include_the_open_one(spark, golden_dir):
    ops = spark_rows(archive.operator_window_stats(spark, golden_dir).select("window_start", "operator",
                                                                             "status", "count"))
    assert ops[(_t("18:08"), "u9", 5, 1)] == 1
    assert sum(ops.values()) == 7


def test_a_later_run_starts_at_the_committed_offsets(spark, odd, tmp_path):
    data, target = tmp_path / "data", str(tmp_path / "target")
    data.mkdir()
    for name in ("operator_statistics", "department_statistics", "consumer_offsets"):
        shutil.copy(f"{odd}/{name}.parquet", data)
    messages = pq.read_table(f"{odd}/change_messages.parquet")
    offsets = messages.column("offset").to_pylist()
    middle = sorted(offsets)[len(offsets) // 2]

    def run(upto):
        pq.write_table(messages.filter([o < upto for o in offsets]), data / "change_messages.parquet")
        rows = spark_rows(tables.task_stats_resume_committed_offsets(spark, str(data), target=target))
        committed = read_current(spark, f"{target}/consumer_offsets").where(F.col("group_id") == tables.STATS_GROUP)
        return rows, {(r["topic"], r["partition"]): r["committed_offset"] for r in committed.collect()}

    def ends(upto, before):
        found = dict(before)
        for r in messages.to_pylist():
            if r["offset"] < upto:
                key = (r["topic"], r["partition"])
                found[key] = max(found.get(key) or 0, r["offset"] + 1)
        return found

    stored = {}
    for r in pq.read_table(f"{odd}/consumer_offsets.parquet").to_pylist():
        if r["group_id"] == tables.STATS_GROUP:
            key = (r["topic"], r["partition"])
            stored[key] = max(stored.get(key) or 0, r["committed_offset"] or 0)
    _, first = run(middle)
    assert first == ends(middle, stored)
    rows, second = run(max(offsets) + 1)
    assert second == ends(max(offsets) + 1, first)
    version = latest_version(spark, f"{target}/operator_statistics")
    assert run(max(offsets) + 1) == (rows, second)
    assert latest_version(spark, f"{target}/operator_statistics") == version  # nothing was left to process


def test_tables_in_a_lasting_folder_are_merged_again(spark, odd, tmp_path):
    first, again = (spark_rows(tables.upsert_operator_table(spark, odd, target=str(tmp_path))) for _ in range(2))
    assert first == again
    days, same = (spark_rows(tables.export_window_stats_by_day(spark, odd, target=str(tmp_path))) for _ in range(2))
    assert days == same
