"""What the serving tables hold: latest window per key, audit columns, totals.

The inputs are window statistics (one row per window and key), so the
per-key steps here work on already aggregated rows: a key contributes at
most one row per minute of event time, however many changes it carries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Each key's count from its latest window (greatest ``window_end``).

    Earlier windows do not add to it: the table holds the last window, not a
    running total.  ``max_by`` aggregates partially on the map side.
    """
    return windows.groupBy(*keys).agg(
        F.max_by("count", "window_end").alias("count"),
        F.max("window_end").alias("last_window_end"),
    )


def latest_as_of(windows: DataFrame, keys: list[str], as_of: Column) -> DataFrame:
    """Latest window per key among the windows that had closed by ``as_of``."""
    return latest_per_key(windows.where(F.col("window_end") <= as_of), keys)


def audit_timestamps(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Audit columns with window ends as the clock.

    ``create_dt`` is the end of the key's first window; ``update_dt`` the end
    of the latest window whose count differs from the key's previous window
    (the first window counts as a change), so an equal count leaves it.
    """
    return window_change_summary(windows, keys).select(
        *keys, F.col("new_count").alias("count"), F.col("first_end").alias("create_dt"),
        F.coalesce("changed_end", "first_end").alias("update_dt"))


def running_total(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``running_total``: the sum of counts of the key's windows up to this one."""
    order = Window.partitionBy(*keys).orderBy("window_end").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return windows.withColumn("running_total", F.sum("count").over(order).cast("bigint"))


def _day_summary(windows: DataFrame, keys: list[str]) -> DataFrame:
    """The change summary of each key and UTC day by itself."""
    days = windows.withColumn("day", F.to_date("window_end"))
    before = F.lag("count").over(Window.partitionBy(*keys, "day").orderBy("window_end"))
    return days.withColumn("before", before).groupBy(*keys, "day").agg(
        F.max_by("count", "window_end").alias("new_count"),
        F.min_by("count", "window_end").alias("first_count"),
        F.min("window_end").alias("first_end"),
        F.max(F.when(F.col("count") != F.col("before"), F.col("window_end"))).alias("changed_end"),
    )


def window_change_summary(windows: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: first and latest window with their counts, and the last change.

    ``changed_end`` is the end of the latest window whose count differs from
    the key's previous window in ``windows``; whether the first window
    differs depends on the stored row and is decided by the merge.

    Days are summed up first and then compared with each other, so that no
    task sorts all minutes of a key with a long history.
    """
    before = F.lag("new_count").over(Window.partitionBy(*keys).orderBy("day"))
    days = _day_summary(windows, keys).withColumn("before", before)
    starts_changed = F.when(F.col("first_count") != F.col("before"), F.col("first_end"))
    return days.groupBy(*keys).agg(
        F.max_by("new_count", "day").alias("new_count"),
        F.min_by("first_count", "day").alias("first_count"),
        F.min("first_end").alias("first_end"),
        F.max(F.coalesce("changed_end", starts_changed)).alias("changed_end"),
    )
