"""Serving-table merges, corrections, exports and reports against brute-force Python."""

import datetime as dt
import os
import tempfile
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import job_model as jm
from helpers import diff, spark_rows
from taskpulse.plans import archive, loads, tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def _audit_model(data_dir, dimension):
    wins = defaultdict(list)
    for (dim, w, member, status), count in jm.windows(jm.archive_changes(data_dir)).items():
        if dim != dimension or not jm.allowed((dim, w, member, status)):
            continue
        key = member if dimension == "operator" else int(member)
        wins[(key, status)].append((w + jm.MINUTE, count))
    name = "operator_statistics" if dimension == "operator" else "department_statistics"
    stored = {(r[dimension], r["status"]): r for r in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()}
    out = Counter()
    for key in set(wins) | set(stored):
        old = stored.get(key)
        if key not in wins:
            out[key + (old["count"], jm.utc(old["create_dt"]), jm.utc(old["update_dt"]))] += 1
            continue
        ws = sorted(wins[key])
        prev = old["count"] if old else None
        update = jm.utc(old["update_dt"]) if old else None
        for end, count in ws:
            if prev is None or count != prev:
                update = end
            prev = count
        create = jm.utc(old["create_dt"]) if old else ws[0][0]
        out[key + (ws[-1][1], create, update)] += 1
    return out


def test_upsert_operator_table_audit_columns(spark, data_dir):
    want = _audit_model(data_dir, "operator")
    got = spark_rows(tables.upsert_operator_table(spark, data_dir))
    assert got == want, diff(got, want)


def test_upsert_department_table_audit_columns(spark, data_dir):
    want = _audit_model(data_dir, "department")
    got = spark_rows(tables.upsert_department_table(spark, data_dir))
    assert got == want, diff(got, want)


def test_snapshot_changes_label_every_key(spark, data_dir):
    stored = {(r["operator"], r["status"]): r["count"]
              for r in pq.read_table(f"{data_dir}/operator_statistics.parquet").to_pylist()}
    for r in tables.table_snapshot_changes(spark, data_dir).collect():
        old = stored.get((r["operator"], r["status"]))
        assert r["old_count"] == old
        assert r["change"] == ("insert" if old is None else "update" if old != r["new_count"] else "same")


def test_identity_groups_match_python(spark, data_dir):
    per_text = Counter(c[2] for c in jm.archive_changes(data_dir) if c[2] is not None)
    groups = defaultdict(set)
    for text in per_text:
        identity = unicodedata.normalize("NFC", text.strip()).casefold()
        if identity:
            groups[identity].add(text)
    want = Counter({(i, tuple(sorted(v, key=lambda s: s.encode("utf-8"))), sum(per_text[t] for t in v)): 1
                    for i, v in groups.items() if len(v) >= 2})
    got = spark_rows(archive.operator_identity_groups(spark, data_dir))
    assert got == want, diff(got, want)


def test_approx_distinct_tasks_within_error(spark, data_dir):
    exact = defaultdict(set)
    keys = set()
    for task, _, operator, _, _, change in jm.archive_changes(data_dir):
        key = (change.date(), "null" if operator is None else operator)
        keys.add(key)
        if task is not None:
            exact[key].add(task)
    rows = archive.approx_distinct_tasks_per_operator_day(spark, data_dir).collect()
    assert {(r["day"], r["operator"]) for r in rows} == keys
    close = 0
    for r in rows:
        e = len(exact[(r["day"], r["operator"])])
        assert abs(r["tasks"] - e) <= max(2, 0.15 * e)
        close += abs(r["tasks"] - e) <= max(2, 0.05 * e)
    assert close >= 0.95 * len(rows)


def test_export_by_day_holds_both_statistics(spark, sf001):
    got = tables.export_window_stats_by_day(spark, sf001)
    ops = archive.operator_window_stats(spark, sf001)
    want = spark_rows(ops.select(F.lit("operator"), F.to_date(F.col("window_start").cast("timestamp_ntz")),
                                 "window_start", "window_end", "operator", "status", "count"))
    assert spark_rows(got.where("dimension = 'operator'")) == want


def test_an_unfinished_version_is_skipped(spark):
    from taskpulse.sinks.snapshot import latest_version, write_next

    folder = os.path.join(tempfile.mkdtemp(prefix="taskpulse-versions-"), "table")
    table = spark.createDataFrame([("a", 1, 5)], "operator string, status int, count bigint")
    assert latest_version(spark, folder) is None
    assert write_next(spark, table, folder) == 1
    assert write_next(spark, table, folder) == 2
    # A third version whose writer died before committing: data files, no marker.
    os.makedirs(os.path.join(folder, "version=3"))
    table.toPandas().to_parquet(os.path.join(folder, "version=3", "part-00000.parquet"))
    assert latest_version(spark, folder) == 2
    assert write_next(spark, table, folder) == 3
    assert latest_version(spark, folder) == 3
