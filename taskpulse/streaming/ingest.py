"""Landing the change topic as a typed change table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from taskpulse.config import stream_partitions
from taskpulse.sinks.landing import land_records
from taskpulse.streaming.stats import run_until_caught_up


def start_ingest(messages: DataFrame, folder: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Decode and validate every record, and land it in the tables of ``folder``.

    A batch retried after a failure, or a record that comes again later, adds
    nothing: the tables know which log positions they hold.
    """
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: land_records(batch, folder) and None)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    with stream_partitions(messages.sparkSession):
        return writer.start()


def run_ingest(messages: DataFrame, folder: str, checkpoint: str) -> None:
    run_until_caught_up(start_ingest(messages, folder, checkpoint))
