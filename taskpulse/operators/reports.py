"""Workload and data-quality reports over changes and serving tables."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.changes import operator_member
from taskpulse.functions.text import collation_fold, operator_identity

# Sketches of up to 2**12 registers: a relative standard deviation below 2%,
# well inside 15% at three sigma.
DISTINCT_TASKS_LOG_REGISTERS = 12


def hot_keys(changes: DataFrame, key: Column, min_share: float) -> DataFrame:
    """Keys whose changes make at least ``min_share`` of all changes.

    Counting per key aggregates map-side first, so a hot key costs one row
    per task.  The total is the sum of these counts, a scalar subquery, so
    the changes are scanned once.  The threshold is compared in integers, ``changes * q >= total * p`` for ``min_share = p / q``, so
    a key at exactly the share is kept.
    """
    per_key = changes.groupBy(key).agg(F.count(F.lit(1)).alias("changes"))
    total = per_key.select(F.sum("changes")).scalar()
    p, q = Fraction(str(min_share)).limit_denominator(1_000_000).as_integer_ratio()
    with_total = per_key.withColumn("_total", total)
    return (with_total.where(F.col("changes") * F.lit(q) >= F.col("_total") * F.lit(p))
            .select(*[c for c in per_key.columns], (F.col("changes") / F.col("_total")).alias("share")))


def approx_tasks_per_operator_day(changes: DataFrame, log_registers: int = DISTINCT_TASKS_LOG_REGISTERS) -> DataFrame:
    """Approximate distinct task numbers per UTC day and operator.

    HyperLogLog sketches merge across partitions, so no task list is ever
    gathered per group; null task numbers are not counted.  Most operators have
    few tasks a day, and a sketch of few values holds only these instead of all
    its registers, so a task can hold the sketches of very many operators.
    """
    # Sketches leave out empty texts, so task numbers go in as hashes.
    task = F.when(F.col("task_no").isNotNull(), F.xxhash64("task_no"))
    rows = changes.select(F.to_date("change_dt").alias("day"), operator_member().alias("operator"), task.alias("task"))
    return rows.groupBy("day", "operator").agg(F.hll_sketch_estimate(F.hll_sketch_agg("task", log_registers)).alias("tasks"))


def _variant_groups(per_text: DataFrame, key_name: str) -> DataFrame:
    grouped = per_text.groupBy(key_name).agg(
        F.array_sort(F.collect_list("operator")).alias("variants"),
        F.sum("n").cast("bigint").alias("changes"),
    )
    return grouped.where(F.size("variants") >= 2)


def _operator_texts(changes: DataFrame) -> DataFrame:
    """Distinct non-null operator texts with their number of changes."""
    return (changes.where(F.col("operator").isNotNull())
            .groupBy("operator").agg(F.count(F.lit(1)).alias("n")))


def collation_collisions(changes: DataFrame) -> DataFrame:
    """Operator texts that differ exactly but fold to one case-insensitive key.

    Changes are first reduced to distinct texts, so the grouping by folded
    key only sees a handful of variants per key.
    """
    per_text = _operator_texts(changes).withColumn("folded", collation_fold())
    return _variant_groups(per_text, "folded").select("folded", "variants", "changes")


def identity_groups(changes: DataFrame) -> DataFrame:
    """Operator texts that name the same identity (trimmed, NFC, case-folded)."""
    per_text = _operator_texts(changes).withColumn("identity", operator_identity(F.col("operator")))
    per_text = per_text.where(F.col("identity") != F.lit(""))
    return _variant_groups(per_text, "identity").select("identity", "variants", "changes")


def stale_rows(table: DataFrame, dimension: str, hours: int) -> DataFrame:
    """Rows whose ``update_dt`` is more than ``hours`` before the table's latest update."""
    newest = table.select(F.max("update_dt")).scalar()
    bound = newest - F.make_dt_interval(hours=F.lit(hours))
    return table.where(F.col("update_dt") < bound).select(
        F.lit(dimension).alias("dimension"),
        F.col(dimension).cast("string").alias("member"),
        F.col("status").cast("int").alias("status"),
        F.col("count").cast("bigint").alias("count"),
        F.col("update_dt").cast("timestamp").alias("update_dt"),
    )


def status_moves(changes: DataFrame) -> DataFrame:
    """Status transitions per UTC day: how many tasks moved from one status to another.

    A move sends the old status inactive and the new status active for the
    same task at the same change time.  Grouping by (task, change time) pairs
    them without a join: ``from_status`` is the status left, ``to_status`` the
    status entered; a creation has no ``from_status`` and a closing no
    ``to_status``.  Exact repeated rows fall into the same group and count
    once.  Several moves within one second are paired in the order
    of their statuses, so 1 to 2 to 3 gives 1 to 2 and 2 to 3.  Changes without a task number cannot be paired.
    """
    status = F.col("status").cast("int")
    left = F.when(~F.col("active"), status)
    entered = F.when(F.col("active"), status)
    groups = changes.where(F.col("task_no").isNotNull()).groupBy("task_no", "change_dt").agg(
        F.array_sort(F.collect_set(left)).alias("from_status"), F.array_sort(F.collect_set(entered)).alias("to_status"))
    moves = groups.select(F.to_date("change_dt").alias("day"), F.inline(F.arrays_zip("from_status", "to_status")))
    return moves.groupBy("day", "from_status", "to_status").agg(F.count(F.lit(1)).alias("moves"))
