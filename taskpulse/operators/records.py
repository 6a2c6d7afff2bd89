"""From raw log records to checked and valid changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.functions.payload import DECODED_COLUMNS, decode_payloads, is_null_literal, reject_reason

LOG_COLUMNS = ["topic", "partition", "offset", "timestamp"]


def check_records(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode every record and name the first reason it is refused.

    Literal ``null`` payloads are skipped.  Records are not deduplicated here:
    decoding is a narrow step, so callers deduplicate the small decoded rows
    afterwards instead of shuffling whole payloads.
    """
    keep = LOG_COLUMNS if keep is None else keep
    decoded = decode_payloads(messages.where(~is_null_literal()), keep=keep)
    return decoded.withColumn("reject_reason", reject_reason())


def one_per_record(df: DataFrame) -> DataFrame:
    """Collapse repeated rows of a log record.

    Repeated rows of a record are exact copies, so they decode to identical
    rows and ``distinct`` collapses them.  Unlike ``dropDuplicates`` on the
    record key, which keeps the first value of every other column through a
    sort-based aggregate, ``distinct`` runs as a hash aggregate.  Records are
    dealt out by log position first: few rows repeat, so collapsing them before
    the shuffle would only hold all rows of a scan task in memory.
    """
    return df.repartition("partition", "offset").distinct()


def valid_changes(checked: DataFrame) -> DataFrame:
    """Records that pass validation, with the six typed change fields."""
    return checked.where(F.col("reject_reason").isNull())


def decoded_fields() -> list[str]:
    return [c for c in DECODED_COLUMNS if c != "parsed"]
