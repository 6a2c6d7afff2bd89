"""Column functions on small hand-built rows, including awkward ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from taskpulse.functions.changes import constraint_violation, department_key_kept, operator_key_kept
from taskpulse.functions.payload import decode_payloads, encode_change, is_null_literal, reject_reason
from taskpulse.functions.timefn import local_to_instant, parse_change_time
from taskpulse.operators.topic_reports import json_field_map
from taskpulse.schema import CHANGE_SCHEMA

# Payloads in this module are put together for the tests, including the deliberately broken ones; operator 104074 and the change time are typical of the feed.
BASE = '"taskNo":"T1","operator":"a","department":10,"active":true,"changeDt":"2024-08-08 18:06:01"'


def decode_one(spark, payload: bytes):
    df = spark.createDataFrame([(payload,)], "value binary")
    row = decode_payloads(df.where(~is_null_literal()), keep=[]).withColumn("reason", reject_reason()).collect()
    return row[0] if row else None


@pytest.mark.parametrize("payload, field, expected", [
    (b'{"status":1,' + BASE.encode() + b'}', "status", 1),
    (b'{"status":"1",' + BASE.encode() + b'}', "status", 1),
    (b'{"status":1.9,' + BASE.encode() + b'}', "status", 1),
    (b'{"status":"2.9",' + BASE.encode() + b'}', "status", 2),
    (b'{"status":-1,' + BASE.encode() + b'}', "status", -1),
    (b'{"status":200,' + BASE.encode() + b'}', "status", None),
    (b'{"status":300,' + BASE.encode() + b'}', "status", None),
    (b'{"status":true,' + BASE.encode() + b'}', "status", None),
    (b'{"Status":1,' + BASE.encode() + b'}', "status", None),
    (b'{"status":1,"status":3,' + BASE.encode() + b'}', "status", 3),
    (b'{"status":1,"taskNo":"T1","operator":104074,"department":"7","active":1,"changeDt":"2024-08-08 18:06:01"}',
     "operator", "104074"),
    (b'{"status":1,"taskNo":"T1","operator":"a","department":"7","active":1,"changeDt":"2024-08-08 18:06:01"}',
     "department", 7),
    (b'{"status":1,"taskNo":"T1","operator":"a","department":7,"active":0,"changeDt":"2024-08-08 18:06:01"}',
     "active", False),
    (b'{"status":1,"taskNo":"T1","operator":"a","department":7,"active":"true","changeDt":"2024-08-08 18:06:01"}',
     "active", True),
    (b'{"status":1,"taskNo":"T1","operator":"a","department":7,"active":"yes","changeDt":"2024-08-08 18:06:01"}',
     "active", None),
    (b'{"status":1,' + BASE.encode() + b'} trailing text', "parsed", True),
    (b'{"status":1,"taskNo":"T\xc3\xa9cnico","operator":"t\\u00e9","department":7,"active":true,'
     b'"changeDt":"2024-08-08 18:06:01"}', "operator", "té"),
    (b'{"operator":500019569.0}', "operator", "500019569.0"),
    (b'{"operator":1.50,"more":{"operator":2.5}}', "operator", "1.50"),
    (b'{"operator":"1.50"}', "operator", "1.50"),
    (b'{"taskNo":12e3}', "task_no", "12e3"),
    (b'{"operator":"true","more":{"operator":true}}', "operator", "true"),
    (b'{"operator":true}', "operator", None),
    (b'{"operator":{"a":1}}', "operator", None),
    (b'{"operator":[1]}', "operator", None),
    (b'{"operator":"[1]"}', "operator", "[1]"),
    (b'{"operator":"{}"}', "operator", "{}"),
])
def test_lenient_decoding(spark, payload, field, expected):
    assert decode_one(spark, payload)[field] == expected


@pytest.mark.parametrize("value, raw", [
    (b'"2024-08-08"', "2024-08-08"), (b'"12"', "12"), (b'12', None), (b'1.5', None), (b'true', None), (b'"true"', "true"), (b'null', None), (b'{"a":1}', None),
])
def test_only_strings_count_as_change_times(spark, value, raw):
    df = spark.createDataFrame([(b'{"changeDt":' + value + b'}',)], "value binary")
    assert decode_payloads(df, keep=[], with_raw_time=True).first()["change_dt_raw"] == raw


# Deliberately corrupted payloads, made up for the test.
@pytest.mark.parametrize("payload", [
    b"", b"{bad", b"[{\"status\":1}]", b"{'status':1}", b'{"status":1,"taskNo":"T1","oper',
    b'{"taskNo":"a\xff","status":1}',
])
def test_malformed_payloads(spark, payload):
    row = decode_one(spark, payload)
    assert row["parsed"] is False and row["reason"] == "malformed" and row["status"] is None


def test_literal_null_payload_is_skipped(spark):
    assert decode_one(spark, b"null") is None


@pytest.mark.parametrize("text, expected", [
    ("2024-08-08 18:06:01", dt.datetime(2024, 8, 8, 18, 6, 1)),
    (" 2024-08-08 18:06:01 ", dt.datetime(2024, 8, 8, 18, 6, 1)),
    ("2024-02-29 23:59:59", dt.datetime(2024, 2, 29, 23, 59, 59)),
    ("2024-08-08T18:06:01", None),
    ("2024-08-08 18:06:01.5", None),
    ("2024-8-8 18:06:01", None),
    ("2024-02-30 00:00:00", None),
    ("2023-02-29 00:00:00", None),
    ("2024-08-08 24:00:00", None),
    ("2024-08-08 23:59:60", None),
    ("\t2024-08-08 18:06:01", None),
    ("", None),
])
def test_parse_change_time(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(parse_change_time("t").alias("v")).first()["v"] == expected


def test_local_time_in_new_york(spark):
    rows = [(dt.datetime(2026, 3, 8, 1, 59, 59),), (dt.datetime(2026, 3, 8, 2, 30),),
            (dt.datetime(2026, 3, 8, 3, 0),), (dt.datetime(2026, 11, 1, 1, 30),), (dt.datetime(2026, 7, 1, 12, 0),)]
    df = spark.createDataFrame(rows, "local timestamp_ntz")
    got = [r["t"] for r in df.select(local_to_instant("local", "America/New_York", "UTC").alias("t")).collect()]
    assert got == [dt.datetime(2026, 3, 8, 6, 59, 59), dt.datetime(2026, 3, 8, 7, 30), dt.datetime(2026, 3, 8, 7, 0),
                   dt.datetime(2026, 11, 1, 5, 30), dt.datetime(2026, 7, 1, 16, 0)]
    same = df.select(local_to_instant("local", "UTC", "UTC").alias("t")).first()["t"]
    assert same == dt.datetime(2026, 3, 8, 1, 59, 59)


def test_encode_then_decode_gives_the_change_back(spark):
    # Made-up changes: nulls, blanks, case and composed/decomposed accents.
    rows = [("T1", 1, "a", 10, True, dt.datetime(2024, 8, 8, 18, 6, 1)),
            (None, -1, None, -5, False, dt.datetime(2000, 1, 1, 0, 0, 0)),
            ("T3", 9, " Telka_0012\t", 0, True, dt.datetime(2026, 3, 1, 23, 59, 59)),
            ("T4", 2, "técnico", 7, False, dt.datetime(2026, 3, 2, 0, 0, 0)),
            ("T5", 3, "作业员", 7, True, dt.datetime(2026, 3, 2, 0, 0, 0))]
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    messages = changes.select(encode_change().cast("binary").alias("value"))
    back = decode_payloads(messages, keep=[]).drop("parsed")
    assert sorted(map(tuple, back.collect()), key=str) == sorted(rows, key=str)
    text = changes.select(encode_change().alias("v")).collect()[1]["v"]
    assert "taskNo" not in text and "operator" not in text


def test_key_guards_and_constraints(spark):
    rows = [("a", 10, 1), ("a-b", 10, 1), ("", 10, 1), ("null", -5, 1), ("a", 10, -1), ("x" * 33, 10, 1),
            ("é" * 32, 10, 1)]
    df = spark.createDataFrame(rows, "operator string, department int, status int")
    got = df.select(operator_key_kept().alias("o"), department_key_kept().alias("d"),
                    constraint_violation("status", "operator").alias("v")).collect()
    assert [(r["o"], r["d"], r["v"]) for r in got] == [
        (True, True, None), (False, True, None), (True, True, None), (True, False, None),
        (False, False, "status"), (True, True, "length"), (True, True, None)]


def test_json_field_map(spark):
    # Made-up payloads for the schema-less dump.
    rows = [(b'{"a":"x","n":2.50,"b":true,"z":null,"o":{"k":[1, 2]},"a":"y"}',), (b' {"s":"\\u00e9"} ',),
            (b'{"a":1} tail',), (b"[1]",), (b"",), (b"null",), (b'{"a":"\xff"}',)]
    df = spark.createDataFrame(rows, "value binary")
    got = [r["m"] for r in df.select(json_field_map(F.col("value")).alias("m")).collect()]
    assert got[0] == {"a": "y", "n": "2.50", "b": "true", "z": "null", "o": '{"k":[1,2]}'}
    assert got[1] == {"s": "é"}
    assert got[2:] == [None, None, None, None, None]


@pytest.mark.parametrize("operator, expected", [
    (b'true', None), (b'false', None), (b'{"id":1}', None), (b'[1,2]', None),
    (b'"true"', "true"), (b'"{x"', "{x"), (b'"[team]"', "[team]"), (b'12', "12"),
])
def test_operator_must_be_text_or_number(spark, operator, expected):
    payload = (b'{"status":1,"taskNo":"T1","department":7,"active":true,"changeDt":"2024-08-08 18:06:01",'
               b'"note":"quoted \\"operator\\": true inside","operator":' + operator + b'}')
    assert decode_one(spark, payload)["operator"] == expected
