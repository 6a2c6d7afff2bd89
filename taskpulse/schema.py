"""Schemas of the change records, the message log and the serving tables."""

from pyspark.sql import types as T

# Typed task change: one row per received change.
CHANGE_SCHEMA = T.StructType([
    T.StructField("task_no", T.StringType()),
    T.StructField("status", T.ByteType()),
    T.StructField("operator", T.StringType()),
    T.StructField("department", T.IntegerType()),
    T.StructField("active", T.BooleanType()),
    T.StructField("change_dt", T.TimestampNTZType()),
])
CHANGE_COLUMNS = [f.name for f in CHANGE_SCHEMA.fields]

# Record schema of the change topic, as a message-log reader returns it.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])
RECORD_KEY = ["topic", "partition", "offset"]

# JSON field names on the wire, in the order of CHANGE_COLUMNS.
WIRE_FIELDS = ["taskNo", "status", "operator", "department", "active", "changeDt"]
