"""Exports loaded one after the other into lasting tables, against a plain-Python model."""

import datetime as dt
import glob
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import job_model as jm
import payload_model as model
from helpers import diff, spark_rows
from taskpulse.operators.records import one_per_record
from taskpulse.plans import loads
from taskpulse.sinks.buckets import BucketTable
from taskpulse.sinks.landing import landed_quarantine
from taskpulse.sources.tables import read_table

EXPORTS = ("change_messages", "change_messages_next")


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def decoded(data_dir, exports=EXPORTS):
    """Every log record in the first export that has it, decoded."""
    seen = {}
    for name in exports:
        for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist():
            seen.setdefault((r["partition"], r["offset"]), model.decode(r["value"]))
    valid = {k: d for k, d in seen.items() if d is not model.SKIP and model.reason(d) is None}
    return valid, {k: model.reason(d) for k, d in seen.items() if d is not model.SKIP and model.reason(d)}


def files(folder):
    return {p: os.stat(p).st_mtime_ns for p in glob.glob(f"{folder}/**/*.parquet", recursive=True)}


def test_two_loads_add_up(spark, data_dir, tmp_path):
    valid, rejected = decoded(data_dir)
    wins = jm.windows([d[1:] for d in valid.values()])
    want = Counter({(k[0], k[1], k[1] + jm.MINUTE, k[2], k[3], v): 1 for k, v in wins.items()})
    folder = str(tmp_path)
    loads.task_stats_batch_backfill(spark, data_dir, folder)
    got = spark_rows(loads.task_stats_daily_load(spark, data_dir, folder))
    assert got == want, diff(got, want)
    quarantine = {(r.partition, r.offset): r.reject_reason for r in landed_quarantine(spark, f"{folder}/records").collect()}
    assert quarantine == rejected

    # Keys, whose serving row holds the count of the latest window over both exports.
    tables = loads.bucket_tables(spark, data_dir, folder)
    rows = [x for d, t in tables.items() for x in t.read(spark).select(F.lit(d), F.col(d).cast("string"), "status", "count").collect()]
    assert Counter(map(tuple, rows)) == Counter(jm.merged(data_dir, wins))

    before = files(folder)
    assert spark_rows(loads.task_stats_daily_load(spark, data_dir, folder)) == want
    assert files(folder) == before


def test_a_load_that_failed_is_repeated_whole(spark, sf0001, tmp_path):
    folder = str(tmp_path)
    loads.task_stats_batch_backfill(spark, sf0001, folder)
    tables = loads.bucket_tables(spark, sf0001, folder)

    class Failing:
        def merge(self, windows):
            raise RuntimeError("disk full")

    with pytest.raises(RuntimeError, match="disk full"):
        loads.load_export(read_table(spark, sf0001, EXPORTS[1]), folder, tables | {"department": Failing()})
    got = spark_rows(loads.task_stats_daily_load(spark, sf0001, folder))
    assert got == spark_rows(loads.task_stats_daily_load(spark, sf0001))
    rows = lambda where: [spark_rows(t.read(spark).drop("id")) for t in loads.bucket_tables(spark, sf0001, where).values()]
    once = str(tmp_path / "once")
    loads.task_stats_daily_load(spark, sf0001, once)
    assert rows(folder) == rows(once)


def test_a_differing_copy_is_not_taken(spark, tmp_path):
    """Made-up payloads: the second export repeats two records with other contents."""
    from taskpulse.schema import MESSAGE_SCHEMA
    from taskpulse.sinks.landing import land_records, landed_changes, landed_version

    def export(*records):
        body = '{{"taskNo":"{}","status":1,"operator":"a","department":1,"active":true,"changeDt":"2026-03-09 10:00:00"}}'
        value = lambda x: body.format(x).encode() if x.startswith("T") else x.encode()
        return spark.createDataFrame([("t", 0, k, None, 0, None, value(x)) for k, x in records], MESSAGE_SCHEMA)

    folder = str(tmp_path)
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    land_records(export((0, "T0"), (1, "broken"), (2, "null")), folder)
    land_records(export((0, "T9"), (1, "T1"), (2, "T2"), (3, "T3"), (3, "T3")), folder)
    assert sorted((r.offset, r.task_no) for r in landed_changes(spark, folder).collect()) == [(0, "T0"), (3, "T3")]
    assert landed_quarantine(spark, folder).count() == 1
    assert land_records(export(), folder) == land_records(export((1, "T1")), folder) == landed_version(spark, folder) == 2


def test_windows_with_new_changes_are_found_while_counting(spark, tmp_path, monkeypatch):
    """Made-up changes: the second export adds to one of two minutes, repeats a record and has a null operator."""
    from taskpulse.schema import MESSAGE_SCHEMA

    def export(*records):
        body = '{{"taskNo":"T","status":1,"operator":{},"department":1,"active":true,"changeDt":"2026-03-09 10:{}:00"}}'
        return spark.createDataFrame([("t", 0, k, None, 0, None, body.format(who, minute).encode()) for k, who, minute in records], MESSAGE_SCHEMA)

    class Noted:
        def merge(self, windows):
            self.rows = sorted(tuple(r)[0::3] + (r.window_end.minute,) for r in windows.collect())

    counted = []
    count = loads.windows.dimension_window_stats
    monkeypatch.setattr(loads.windows, "dimension_window_stats", lambda *a, **b: counted.append(1) or count(*a, **b))
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    tables = {"operator": Noted(), "department": Noted()}
    loads.load_export(export((0, '"a"', "00"), (1, '"a"', "01")), str(tmp_path), tables)
    assert tables["operator"].rows == [("a", 1, 1), ("a", 1, 2)]
    loads.load_export(export((1, '"a"', "01"), (2, '"a"', "01"), (2, '"a"', "01"), (3, "null", "01")), str(tmp_path), tables)
    assert tables["operator"].rows == [("a", 2, 2), ("null", 1, 2)]
    assert tables["department"].rows == [(1, 3, 2)]
    assert len(counted) == 2


def test_a_late_window_leaves_a_key_alone(spark, tmp_path):
    """Made-up counts: the end of a key's latest window is kept, with its count."""
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))
    at = lambda minute: dt.datetime(2026, 3, 9, 10, minute)
    first = spark.createDataFrame([(1, "c", 1, 6, at(0), at(0))], "id long, operator string, status int, count long, create_dt timestamp, update_dt timestamp")
    table = BucketTable(str(tmp_path / "table"), "operator", first, 2)
    for windows in ([("a", 5, 7)], [("a", 3, 9), ("b", 3, 1)], [("b", 2, 4), ("b", 4, 2)]):
        table.merge(spark.createDataFrame([(k, 1, at(minute), n) for k, minute, n in windows], "operator string, status int, window_end timestamp, count long"))
    rows = {r.operator: (r["count"], r.window_end) for r in table.read(spark).collect()}
    assert rows == {"a": (7, at(5)), "b": (2, at(4)), "c": (6, None)}


def test_only_touched_buckets_are_written(spark, data_dir, tmp_path):
    folder = str(tmp_path)
    tables = loads.bucket_tables(spark, data_dir, folder, 160)
    for table in tables.values():
        table.read(spark)
    before = files(folder)
    found = loads.merge_serving_table_buckets(spark, data_dir, folder, 160).collect()
    changes = [d[1:] for d in decoded(data_dir, EXPORTS[1:])[0].values()]
    wins = jm.windows(changes)
    assert Counter((r.dimension, r.member, r.status, r["count"]) for r in found) == Counter(jm.merged(data_dir, wins))
    touched = {(r.dimension, r.bucket) for r in found if (r.dimension, r.member, r.status) in jm.latest(wins)}
    assert touched == {(r.dimension, r.bucket) for r in found if r.rewritten}
    same = {p for p, time in files(folder).items() if before.get(p) == time}
    kept = {p for p in before if not any(f"/{d}_statistics/bucket={b}/" in p for d, b in touched)}
    assert same == kept
    again = loads.merge_serving_table_buckets(spark, data_dir, folder, 160).collect()
    assert Counter(again) == Counter(found)


def test_rows_of_a_record_meet_before_they_are_collapsed(spark):
    rows = one_per_record(spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 0, 2)], "topic string, partition int, offset long"))
    plan = rows._jdf.queryExecution().executedPlan().toString()  # from the result down to the input
    assert 0 <= plan.rfind("HashAggregate") < plan.find("Exchange")
    assert sorted(r.offset for r in rows.collect()) == [1, 2]
