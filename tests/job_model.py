"""A plain-Python statement of the job's window and table rules, for brute-force checks."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pyarrow.parquet as pq

import payload_model as model

DELAY = dt.timedelta(milliseconds=200)
MINUTE = dt.timedelta(minutes=1)


def minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


def utc(t: dt.datetime) -> dt.datetime:
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None) if t.tzinfo else t


def valid_records(data_dir: str, keep=lambda r: True):
    """(record, decoded change) for every valid record, one per (topic, partition, offset)."""
    seen = {}
    for r in pq.read_table(f"{data_dir}/change_messages.parquet").to_pylist():
        seen.setdefault((r["topic"], r["partition"], r["offset"]), r)
    out = []
    for r in seen.values():
        if not keep(r):
            continue
        d = model.decode(r["value"])
        if d is not model.SKIP and model.reason(d) is None:
            out.append((r, d))
    return out


def archive_changes(data_dir: str):
    """Counted archive rows as (task_no, status, operator, department, active, change_dt)."""
    rows = pq.read_table(f"{data_dir}/task_changes.parquet").to_pylist()
    return [(r["task_no"], r["status"], r["operator"], r["department"], r["active"], r["change_dt"])
            for r in rows if None not in (r["status"], r["department"], r["active"], r["change_dt"])]


def windows(changes):
    """{(dimension, window_start, member, status): count} over decoded or archive changes."""
    out = defaultdict(int)
    for _, status, operator, department, active, change_dt in changes:
        w = minute(change_dt)
        sign = 1 if active else -1
        out[("operator", w, "null" if operator is None else operator, int(status))] += sign
        out[("department", w, str(department), int(status))] += sign
    return dict(out)


def closed(wins, changes):
    bound = max(c[5] for c in changes) - DELAY
    return {k: v for k, v in wins.items() if k[1] + MINUTE <= bound}


def allowed(key) -> bool:
    dimension, _, member, status = key
    return status >= 0 and (dimension != "operator" or len(member) <= 32)


def latest(wins):
    best = {}
    for (dimension, w, member, status), count in wins.items():
        if not allowed((dimension, w, member, status)):
            continue
        k = (dimension, member, status)
        if k not in best or w > best[k][0]:
            best[k] = (w, count)
    return {k: v[1] for k, v in best.items()}


def snapshot(data_dir: str):
    out = {}
    for r in pq.read_table(f"{data_dir}/operator_statistics.parquet").to_pylist():
        out[("operator", r["operator"], r["status"])] = r["count"]
    for r in pq.read_table(f"{data_dir}/department_statistics.parquet").to_pylist():
        out[("department", str(r["department"]), r["status"])] = r["count"]
    return out


def merged(data_dir: str, wins):
    table = snapshot(data_dir)
    table.update(latest(wins))
    return {k + (v,): 1 for k, v in table.items()}
