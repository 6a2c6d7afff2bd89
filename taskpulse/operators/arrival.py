"""Event time as the stream sees it: scans in arrival order.

The job's watermark after a record is the largest change time among the
records that arrived before it, minus the allowed disorder.  Reproducing it
in batch needs a running maximum over the whole log in arrival order (log
timestamp, then partition, then offset).  A window function without a
partition key would pull every record into one task, so the scan is
distributed instead:

1. range-partition the records on the arrival order, so each partition is a
   contiguous, similarly sized slice of the log, sorted inside;
2. materialise that layout with a reliable checkpoint, which fixes the
   slice numbers;
3. scan each slice with an Arrow-batched running maximum (``mapInPandas``);
4. add the maximum of all earlier slices from a table with one row per
   slice -- its size is the number of slices, so broadcasting it is safe.

Hot keys do not matter here: the order key is unique per record.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskpulse.config import WATERMARK_DELAY_MS, WINDOW_DURATION, checkpoint_root
from taskpulse.functions.timefn import local_to_instant

ARRIVAL_ORDER = ["timestamp", "partition", "offset"]
_NEVER = np.iinfo(np.int64).min  # before every time in microseconds


def _slices(df: DataFrame) -> int:
    conf = df.sparkSession.conf
    return max(1, int(conf.get("spark.sql.shuffle.partitions")))


def prefix_max(records: DataFrame, value: str, order: list[str] | None = None, out: str = "earlier_max",
               slices: int | None = None) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly before each row in ``order``.

    Null for the first row.  ``value`` must be a TIMESTAMP_NTZ column.
    """
    order = ARRIVAL_ORDER if order is None else order
    n = slices or _slices(records)
    checkpoint_root(records.sparkSession)
    ranged = (records.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("_slice", F.spark_partition_id())
              .checkpoint())

    per_slice = ranged.groupBy("_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_slice.select("_slice", F.max("_slice_max").over(earlier).alias("_carry"))

    schema = T.StructType(ranged.schema.fields + [T.StructField("_local", T.TimestampNTZType())])

    def scan(batches):
        running = _NEVER
        for batch in batches:
            micros = batch.column(batch.schema.get_field_index(value)).cast(pa.int64()).fill_null(_NEVER).to_numpy()
            seen = np.maximum.accumulate(np.concatenate(([running], micros)))
            running = seen[-1]
            local = pa.array(seen[:-1], mask=seen[:-1] == _NEVER).cast(pa.timestamp("us"))
            yield pa.RecordBatch.from_arrays([*batch.columns, local], schema.fieldNames())

    scanned = ranged.mapInArrow(scan, schema)
    joined = scanned.join(F.broadcast(carry), "_slice")
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry", "_slice")


def _delay() -> F.Column:
    return F.expr(f"INTERVAL {WATERMARK_DELAY_MS} MILLISECONDS")


def _as_utc(df: DataFrame, ntz: str | F.Column) -> F.Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ) as an instant, whatever the session's time zone."""
    return local_to_instant(ntz, "UTC", df.sparkSession.conf.get("spark.sql.session.timeZone"))


def watermark_trace(valid: DataFrame) -> DataFrame:
    """The watermark held after each valid record: the largest change time so
    far, this record included, minus the allowed disorder."""
    scanned = prefix_max(valid.select("partition", "offset", "timestamp", "change_dt"), "change_dt")
    seen = F.greatest("earlier_max", "change_dt")
    return scanned.select("partition", "offset", "change_dt", (_as_utc(scanned, seen) - _delay()).alias("watermark"))


def with_lateness(valid: DataFrame, keep: list[str]) -> DataFrame:
    """Add the watermark a record met on arrival and whether it was dropped as late.

    A record is late when its one-minute window had already closed, that is
    when the window's end is at or before the watermark; a record behind the
    watermark whose window is still open counts.
    """
    cols = list(dict.fromkeys(["partition", "offset", "timestamp", "change_dt"] + keep))
    scanned = prefix_max(valid.select(*cols), "change_dt")
    watermark = _as_utc(scanned, F.col("earlier_max")) - _delay()
    window_end = F.window(_as_utc(scanned, "change_dt"), WINDOW_DURATION).end
    return (scanned.withColumn("watermark", watermark)
            .withColumn("late", F.coalesce(window_end <= F.col("watermark"), F.lit(False))))


def disorder_lags(valid: DataFrame) -> DataFrame:
    """How far, in seconds, each valid record arrives behind the latest change time seen."""
    scanned = prefix_max(valid.select("partition", "offset", "timestamp", "change_dt"), "change_dt")
    behind = (F.unix_micros(_as_utc(scanned, "earlier_max")) - F.unix_micros(_as_utc(scanned, "change_dt"))) / F.lit(1e6)
    return scanned.select(F.greatest(F.coalesce(behind, F.lit(0.0)), F.lit(0.0)).alias("lag_seconds"))


def lag_quantiles(lags: DataFrame, quantiles: list[float], accuracy: int = 100000) -> DataFrame:
    """Approximate lag quantiles (relative rank error 1/accuracy); q = 1 is the exact maximum."""
    inner = [q for q in quantiles if q < 1.0]
    row = lags.agg(F.percentile_approx("lag_seconds", inner, accuracy).alias("approx"),
                   F.max("lag_seconds").alias("maximum"))
    pairs = [F.struct(F.lit(float(q)).alias("q"), F.col("approx")[i].cast("double").alias("lag_seconds"))
             for i, q in enumerate(inner)]
    pairs += [F.struct(F.lit(float(q)).alias("q"), F.col("maximum").cast("double").alias("lag_seconds"))
              for q in quantiles if q >= 1.0]
    return row.select(F.inline(F.array(*pairs)))
