"""Topic decoding, validation and arrival-order jobs against brute-force Python."""

import datetime as dt
from collections import Counter

import pandas as pd
import pyarrow.parquet as pq
import pytest

import payload_model as model
from helpers import diff, norm
from taskpulse.functions.payload import decode_payloads
from taskpulse.sources.tables import read_messages


def records(data_dir):
    """One row per log record of change_messages, as Python tuples."""
    table = pq.read_table(f"{data_dir}/change_messages.parquet").to_pylist()
    seen = {}
    for row in table:
        seen.setdefault((row["topic"], row["partition"], row["offset"]), row)
    return list(seen.values())


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data(request):
    data_dir = request.getfixturevalue(request.param)
    return data_dir, records(data_dir)


def test_payloads_are_parsed_once(spark, sf0001, capsys):
    decode_payloads(read_messages(spark, sf0001)).explain()
    assert capsys.readouterr().out.count("(mode,PERMISSIVE)") == 1


def _valid_in_arrival_order(recs):
    rows = []
    for r in recs:
        d = model.decode(r["value"])
        if d is not model.SKIP and model.reason(d) is None:
            ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
            rows.append((ts, r["partition"], r["offset"], d[6]))
    return sorted(rows)
