"""Serving tables stored in key buckets: a merge writes anew only the buckets that hold a touched key.

A key, member and status, always lies in the same bucket, a folder of its own.
Beside the columns of a serving table, a row holds the end of the window that
its count comes from, so that late changes to older windows leave it alone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import existing_table
from taskpulse.operators.upsert import merge_windows, refuse_constraint_breakers, table_keys
from taskpulse.sinks.snapshot import with_table_types

BUCKETS = 64


@dataclass
class BucketTable:
    """One serving table in ``folder``, at first ``initial``; ``buckets`` is fixed for the life of the folder."""

    folder: str
    dimension: str
    initial: DataFrame
    buckets: int = BUCKETS

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(*table_keys(self.dimension)), F.lit(self.buckets)).cast("int")

    def _write(self, rows: DataFrame) -> None:
        """Replace the buckets that ``rows`` belong to, and no others."""
        (rows.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("bucket").parquet(self.folder))

    def read(self, spark: SparkSession) -> DataFrame:
        stored = existing_table(spark, self.folder)
        if stored is None:
            first = with_table_types(self.initial, self.dimension)
            self._write(first.withColumn("window_end", F.lit(None).cast("timestamp")).withColumn("bucket", self._bucket()))
            stored = spark.read.parquet(self.folder)
        return stored

    def merge(self, windows: DataFrame) -> list[int]:
        """Give each key in ``windows`` the count of its latest window; return the buckets written.

        Merging the same windows again changes no row.
        """
        spark, keys = windows.sparkSession, table_keys(self.dimension)
        table = self.read(spark)
        windows = refuse_constraint_breakers(windows, self.dimension).select(*keys, "window_end", "count")
        touched = sorted(r[0] for r in windows.select(self._bucket()).distinct().collect())
        if not touched:
            return []
        stored = table.where(F.col("bucket").isin(touched))
        last = stored.select(*keys, F.col("window_end").alias("last_end"))
        newer = windows.join(last, keys, "left").where("last_end is null or window_end >= last_end").drop("last_end")
        largest_id = table.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        merged = merge_windows(stored, newer, self.dimension, largest_id=largest_id)
        # Windows older than the stored one can't be the latest, so all of them can be compared without the join above.
        ends = windows.select(*keys, "window_end").unionByName(stored.select(*keys, "window_end")).groupBy(*keys).agg(F.max("window_end").alias("window_end"))
        rows = with_table_types(merged, self.dimension).join(ends, keys, "left").withColumn("bucket", self._bucket())
        # The rows come from the files that are about to be replaced.
        self._write(rows.checkpoint())
        return touched
