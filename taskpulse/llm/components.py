"""Connected components of a graph that lies in a table of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.store import saved

CHUNK_EDGES = 1 << 22


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest ``root`` that each ``node`` reaches by ``edges`` (``a``, ``b``: long).

    Nodes without an edge, and roots themselves, have no row.  Every task first
    links the nodes of its own edges to the smallest that these reach.  What
    spans tasks is joined by two steps that take turns until every node is
    linked to its root alone: every node links its larger neighbours, then
    itself and its smaller ones, to the smallest.  Each step moves one row per
    edge, however many edges a node has.
    """
    current = _contracted(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while not _is_solved(current):
        both = current.unionByName(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        current = _contracted(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        linked = current.join(current.groupBy("a").agg(F.min("b").alias("m")), "a")
        current = _contracted(linked.select("a", F.col("m").alias("b")).unionByName(linked.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))))
    return current.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _contracted(edges: DataFrame) -> DataFrame:
    """The distinct edges, each task's own ones replaced by links to the smallest node that they reach.

    There is a task for each core at most: the more edges meet, the fewer
    turns follow, and an edge is only two numbers.
    """
    cores = edges.sparkSession.sparkContext.defaultParallelism
    return saved(edges.distinct().coalesce(cores).mapInArrow(_link_to_smallest, "a long, b long"), "edges")


def _link_to_smallest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, count = [], 0
    for batch in batches:
        held.append(np.stack([batch.column(k).to_numpy(zero_copy_only=False) for k in range(2)]))
        count += len(batch)
        if count >= CHUNK_EDGES:
            yield _forest(np.concatenate(held, axis=1))
            held, count = [], 0
    if count:
        yield _forest(np.concatenate(held, axis=1))


def _forest(edges: np.ndarray) -> pa.RecordBatch:
    nodes, ends = np.unique(edges, return_inverse=True)
    ends, root = ends.reshape(2, -1), np.arange(len(nodes))
    while (ends := ends[:, root[ends[0]] != root[ends[1]]]).size:
        low, high = np.sort(root[ends], axis=0)
        np.minimum.at(root, high, low)
        while (root != (above := root[root])).any():
            root = above
    linked = root != np.arange(len(nodes))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def _is_solved(edges: DataFrame) -> bool:
    """Whether every node has one smaller neighbour at most, and none if it is one itself."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(edges.select(F.col("b").alias("a"), F.lit(0).alias("up"), F.lit(1).alias("down")))
    return ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up > 1 or up + down > 1").isEmpty()
