"""Health reports over the change topic: copies, offsets, consumer lag, rejects."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.schema import RECORD_KEY

# A broadcast side must have a known bound; above this many rows the join
# falls back to a shuffle join.
BROADCAST_ROW_LIMIT = 200_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only after counting that it has at most ``max_rows`` rows."""
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def _digest() -> F.Column:
    """SHA-256 of the payload; absent payloads form one group of their own."""
    return F.coalesce(F.sha2("value", 256), F.lit("no payload"))


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Payloads delivered more than once: by retries at new offsets or repeated rows.

    Rows are grouped by a SHA-256 digest of the payload, so the shuffles move
    32-byte digests instead of payloads of up to kilobytes.  The payload bytes
    are fetched afterwards from the first record of each repeated digest, so a
    payload that makes up much of the topic is moved once.
    """
    keyed = messages.select(_digest().alias("digest"), *RECORD_KEY, "timestamp")
    per_record = keyed.groupBy("digest", *RECORD_KEY).agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("timestamp"))
    per_payload = per_record.groupBy("digest").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("n").cast("bigint").alias("rows"),
        F.min(F.struct("timestamp", "partition", "offset", "topic")).alias("first"),
    )
    repeated = per_payload.where((F.col("records") > 1) | (F.col("rows") > F.col("records")))
    payloads = (messages.select(*RECORD_KEY, _digest().alias("digest"), "value")
                .join(repeated.select("digest", *[F.col(f"first.{c}").alias(c) for c in RECORD_KEY]), ["digest", *RECORD_KEY], "left_semi")
                .dropDuplicates(["digest"]))
    return repeated.join(payloads.select("digest", "value"), "digest").select(
        "value", "records", "rows",
        F.col("first.partition").alias("first_partition"),
        F.col("first.offset").alias("first_offset"),
    )


def partition_summary(messages: DataFrame) -> DataFrame:
    """Per log partition: rows, records, offset range, gaps, repeats, time range.

    Counting distinct offsets is done in two aggregation steps so that a large
    partition is spread over many tasks before its totals are combined.
    """
    per_offset = messages.groupBy("topic", "partition", "offset").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("t0"), F.max("timestamp").alias("t1"))
    summary = per_offset.groupBy("topic", "partition").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("t0").alias("first_ts"),
        F.max("t1").alias("last_ts"),
    )
    return summary.select(
        "topic", "partition", "rows", "records", "first_offset", "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
        (F.col("rows") - F.col("records")).alias("repeated"),
        "first_ts", "last_ts",
    )


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Records each consumer group still has to read, per partition of the topic.

    ``offsets`` holds one committed offset per (group, topic, partition); a
    partition without one is read from its start.  The lag is the number of
    distinct offsets of the partition minus those below the committed offset.
    The committed offsets are a small table (groups times partitions): after
    a row-count check they are broadcast to the records, so the records are
    never shuffled by partition and a hot partition stays spread over its
    scan tasks.  The record deduplication runs once and feeds both counts.
    """
    keys = ["group_id", "topic", "partition"]
    records = messages.select("topic", "partition", "offset").distinct()
    per_partition = records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("offsets"), (F.max("offset") + 1).alias("log_end_offset"))
    below = (records.join(broadcast_if_bounded(offsets.select(*keys, "committed_offset")), ["topic", "partition"])
             .where(F.col("offset") < F.col("committed_offset"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("below")))
    # Every group has a row for every partition, also one that has only read other topics; both tables are small.
    groups = offsets.select("group_id").distinct()
    grid = (groups.crossJoin(per_partition)
            .join(offsets.select(*keys, "committed_offset"), keys, "left")
            .join(below, keys, "left"))
    return grid.select(
        *keys,
        F.coalesce("committed_offset", F.lit(0)).cast("bigint").alias("committed_offset"),
        "log_end_offset",
        (F.col("offsets") - F.coalesce("below", F.lit(0))).cast("bigint").alias("lag"),
    )


def reject_summary(checked: DataFrame) -> DataFrame:
    """Rejected records per partition and reason, with their share of the partition.

    ``checked`` has one row per record with ``reject_reason``.  After the
    aggregate there are at most six rows per partition, so the share is a
    window over that small table.
    """
    per = checked.groupBy("partition", "reject_reason").agg(F.count(F.lit(1)).alias("n"))
    total = F.sum("n").over(Window.partitionBy("partition"))
    return (per.withColumn("checked", total)
            .where(F.col("reject_reason").isNotNull())
            .select("partition", "reject_reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("checked")).alias("share")))


def json_field_map(value: F.Column) -> F.Column:
    """A payload as a schema-less map of its top-level fields, as a console consumer shows it.

    Null unless the payload is valid UTF-8 whose whole text, apart from
    surrounding white space, is one JSON object.  Strings map to their text;
    numbers keep their written form; other values become compact JSON.  A
    repeated name keeps its last value.  Spark's JSON reader rewrites numbers
    and rejects repeated map keys, so this inspection tool uses Python's
    parser in an Arrow-batched UDF.
    """
    def dump(values: pd.Series) -> pd.Series:
        import json

        class Raw(str):
            pass

        def refuse(_):
            raise ValueError("not JSON")

        def compact(v):
            if isinstance(v, Raw):
                return str(v)
            if isinstance(v, str):
                return json.dumps(v, ensure_ascii=False)
            if v is True:
                return "true"
            if v is False:
                return "false"
            if v is None:
                return "null"
            if isinstance(v, dict):
                return "{" + ",".join(json.dumps(k, ensure_ascii=False) + ":" + compact(x) for k, x in v.items()) + "}"
            return "[" + ",".join(compact(x) for x in v) + "]"

        def safe(text):
            return text.encode("utf-8", "surrogatepass").decode("utf-8", "replace")

        def one(b):
            if b is None:
                return None
            try:
                obj = json.loads(bytes(b).decode("utf-8"), parse_int=Raw, parse_float=Raw, parse_constant=refuse)
            except (ValueError, RecursionError):
                return None
            if not isinstance(obj, dict):
                return None
            return {safe(k): safe(v if isinstance(v, str) and not isinstance(v, Raw) else compact(v))
                    for k, v in obj.items()}

        return values.map(one)

    return F.pandas_udf(dump, T.MapType(T.StringType(), T.StringType()))(value)
