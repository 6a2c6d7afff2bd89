"""Session settings and working folders shared by all jobs."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Defaults of the job: one-minute tumbling windows, 200 ms of allowed disorder.
WINDOW_DURATION = "1 minute"
WATERMARK_DELAY = "200 milliseconds"
WATERMARK_DELAY_MS = 200
# Serving-table limits: operator varchar(32), unsigned status.
OPERATOR_MAX_CHARS = 32

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Stored change times are wall-clock UTC and every job reports absolute
    timestamps; a UTC session makes casts, day boundaries and displayed
    values agree across machines.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming window state in RocksDB with changelog checkpoints.

    Only applied when no provider was chosen for the session; a checkpoint
    made with one provider cannot be resumed with another.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB_PROVIDER)
            spark.conf.set(
                "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled", "true")
        except Exception:  # the provider is fixed once a stream has run in the session
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system or object store); a
    machine-local temporary folder would lose data when an executor is lost.
    Only a local session without the setting gets a fresh temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running taskpulse jobs")
        root = tempfile.mkdtemp(prefix="taskpulse-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    root = checkpoint_root(spark)
    sep = "" if root.endswith("/") else "/"
    return f"{root}{sep}taskpulse/{job}/{uuid.uuid4().hex}"


def existing_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if nothing has been written there; any other failure is raised."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as failure:
        if failure.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so a local folder can be created with ``os``."""
    return path[len("file:"):] if path.startswith("file:") else path


@contextmanager
def stream_partitions(spark: SparkSession, partitions: int | None = None):
    """Start streaming queries with ``partitions`` state and shuffle partitions.

    A stateful query keeps one state store per shuffle partition for its
    whole life, so the count should follow the cluster's cores rather than
    a batch-sized default; it defaults to the context's default parallelism.
    A query copies the session's settings when it starts, so the setting is
    changed only around ``start()`` and restored afterwards.  A query
    restarted from a checkpoint keeps the count it was created with.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(partitions or spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(key, before)
