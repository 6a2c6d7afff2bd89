"""Batch readers for the Parquet tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.schema import CHANGE_COLUMNS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed change archive ``task_changes`` (change_dt as TIMESTAMP_NTZ)."""
    df = read_table(spark, data_dir, "task_changes")
    return df.select(*[F.col(c) for c in CHANGE_COLUMNS])


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exported change topic ``change_messages``, one row per received row."""
    return read_table(spark, data_dir, "change_messages")


def read_operator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "operator_statistics")


def read_department_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "department_statistics")


def read_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Committed consumer-group positions, one row per (group, topic, partition)."""
    offsets = read_table(spark, data_dir, "consumer_offsets")
    return (offsets.groupBy("group_id", "topic", "partition")
            .agg(F.max("committed_offset").alias("committed_offset")))
