"""Column expressions over typed task changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.config import OPERATOR_MAX_CHARS


def is_counted() -> Column:
    """A change takes part in the statistics when its four key fields are set.

    A null status, department, active flag or change time makes the record
    invalid; task number and operator may be null.
    """
    return (F.col("status").isNotNull() & F.col("department").isNotNull()
            & F.col("active").isNotNull() & F.col("change_dt").isNotNull())


def counted_changes(changes: DataFrame) -> DataFrame:
    """Keep the changes that count; the null checks reach the Parquet scan."""
    return changes.where(is_counted())


def signed_one(active: str | Column = "active") -> Column:
    """+1 for an activation, -1 for a deactivation, null when unknown."""
    a = F.col(active) if isinstance(active, str) else active
    return F.when(a, F.lit(1)).when(~a, F.lit(-1))


def signed_count(active: str | Column = "active") -> Column:
    """Net change of active tasks: activations minus deactivations.

    Not floored at zero and not deduplicated by task, so repeated changes
    count each time.  Partial sums add, so Spark aggregates map-side.
    """
    return F.sum(signed_one(active)).cast("bigint")


def operator_member(col: str = "operator") -> Column:
    """The operator key as the job builds it: a null operator becomes 'null'."""
    return F.coalesce(F.col(col), F.lit("null"))


def department_member(col: str = "department") -> Column:
    """A department key as decimal text, the member of the department dimension."""
    return F.col(col).cast("string")


def both_dimensions(changes: DataFrame, keep: list[str]) -> DataFrame:
    """One row per change and dimension: ``dimension`` and ``member`` columns.

    Feeding both dimensions through one aggregate reads and shuffles the
    changes once instead of twice; the ``dimension`` column splits them again.
    """
    dims = F.array(
        F.struct(F.lit("operator").alias("dimension"), operator_member().alias("member")),
        F.struct(F.lit("department").alias("dimension"), department_member().alias("member")),
    )
    return changes.select(*keep, F.inline(dims))


def operator_key_kept(operator: str | Column = "operator", status: str | Column = "status") -> Column:
    """Whether ``operator-status`` splits back into two parts on '-'.

    A hyphen in the operator or a negative status adds parts, and the string
    key of the job then silently loses the row.
    """
    op = F.col(operator) if isinstance(operator, str) else operator
    st = F.col(status) if isinstance(status, str) else status
    return ~op.contains("-") & (st >= 0)


def department_key_kept(department: str | Column = "department", status: str | Column = "status") -> Column:
    """Whether ``department-status`` splits back into two parts on '-'."""
    d = F.col(department) if isinstance(department, str) else department
    st = F.col(status) if isinstance(status, str) else status
    return (d >= 0) & (st >= 0)


def constraint_violation(status: str = "status", operator: str | None = None) -> Column:
    """Which serving-table constraint a statistic row breaks, or null.

    'status' for a negative status, else 'length' for an operator over the
    column width, counted in characters (code points), not bytes.
    """
    reason = F.when(F.col(status) < 0, F.lit("status"))
    if operator is not None:
        reason = reason.when(F.char_length(F.col(operator)) > OPERATOR_MAX_CHARS, F.lit("length"))
    return reason
