"""Properties that hold for any change log."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from helpers import spark_rows
from taskpulse.functions.payload import decode_payloads, encode_change
from taskpulse.plans import archive
from taskpulse.schema import CHANGE_COLUMNS, CHANGE_SCHEMA


def test_both_dimensions_sum_to_the_status_totals(spark, sf001):
    totals = archive.status_window_totals(spark, sf001).select("window_start", "status", "count")
    for stats in (archive.operator_window_stats(spark, sf001), archive.department_window_stats(spark, sf001)):
        summed = stats.groupBy("window_start", "status").agg(F.sum("count").cast("bigint").alias("count"))
        assert spark_rows(summed) == spark_rows(totals)
    by_status = archive.signed_count_by_status(spark, sf001)
    from_windows = totals.groupBy("status").agg(F.sum("count").cast("bigint").alias("count"))
    assert spark_rows(by_status) == spark_rows(from_windows)


texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
changes = st.tuples(
    texts,
    st.integers(-128, 127),
    texts,
    st.integers(-2**31, 2**31 - 1),
    st.booleans(),
    st.datetimes(min_value=dt.datetime(1970, 1, 1), max_value=dt.datetime(2999, 12, 31)).map(
        lambda t: t.replace(microsecond=0)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(changes, min_size=1, max_size=200))
def test_decoding_undoes_encoding(spark, rows):
    df = spark.createDataFrame(rows, CHANGE_SCHEMA)
    messages = df.select(encode_change().cast("binary").alias("value"))
    back = decode_payloads(messages, keep=[]).select(*CHANGE_COLUMNS)
    assert spark_rows(back) == spark_rows(df)
