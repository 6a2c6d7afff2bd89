"""Exact top-k search by inner product, by distributed histogram selection.

Every task scores its vectors against a block of queries and counts the scores
of each query in a histogram.  The sum of these tells in which bin the query's
k-th best score lies, and the next turn divides this bin, until it holds one
score alone.  A last turn then takes what scores as much or more.  Scores are
whole numbers and are computed again in each turn: no score is stored or moved.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.config import work_dir

BINS = 512
#: A block has about so many queries and components: this bounds what is broadcast and collected.
BLOCK_QUERIES, BLOCK_COMPONENTS = 16_384, 1 << 23
TILE_SCORES = 1 << 22  # computed in one go


def whole_vectors(ids: pa.Array, vectors: pa.Array, scale: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ids and vectors of floor(``scale`` * component), for each length of vectors.

    Vectors that are null, or hold a null or a component that isn't finite, are left out.
    """
    sizes = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    ids = ids.to_numpy(zero_copy_only=False)
    for size in np.unique(sizes[sizes >= 0]):
        at = np.flatnonzero(sizes == size)
        values = vectors.take(pa.array(at)).flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(at), size)
        good = np.isfinite(values).all(1)
        yield ids[at[good]], np.floor(values[good] * scale)


@dataclass
class Block:
    """Queries of one length of vectors, and where their k-th best score lies: in ``width`` scores from ``low`` on."""

    first: int
    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    width: np.ndarray
    need: np.ndarray  # how many scores within that range, from the top, are among the best


def _scores(block: Block, part: slice, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products as whole numbers; a query's own row has the least number there is."""
    queries = block.vectors[part]
    bound = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    if bound >= 2.0 ** 63:
        raise OverflowError("scores of these vectors do not fit into 64 bits")
    exact = bound < 2.0 ** 53
    scores = (queries @ vectors.T).astype(np.int64) if exact else queries.astype(np.int64) @ vectors.astype(np.int64).T
    own = np.isin(ids, block.ids[part])
    if own.any():
        at = np.flatnonzero(own)
        same = block.ids[part][:, None] == ids[at][None, :]
        rows, columns = np.nonzero(same)
        scores[rows, at[columns]] = np.iinfo(np.int64).min
    return scores


def _tiles(block: Block, batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    for ids, vectors in batches:
        if vectors.shape[1] != block.vectors.shape[1] or not len(ids):
            continue
        step = max(1, TILE_SCORES // len(ids))
        for k in range(0, len(block.ids), step):
            part = slice(k, min(k + step, len(block.ids)))
            yield part, ids, _scores(block, part, ids, vectors)


def _histograms(sent, scale: int, size: int):
    """Each task's histogram of scores of every query, from the top down to the bin that holds enough."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = sent.value
        counts = [np.zeros((len(b.ids), size), np.int64) for b in blocks]
        floors = [b.low.copy() for b in blocks]
        for batch in batches:
            found = list(whole_vectors(batch.column("id"), batch.column("vector"), scale))
            for block, own, floor in zip(blocks, counts, floors, strict=True):
                step = -(-block.width // size)
                for part, _, scores in _tiles(block, found):
                    # Scores below a bin that is known to suffice can't be among the best.
                    rows, columns = np.nonzero((scores >= floor[part, None]) & (scores < (block.low + block.width)[part, None]))
                    bins = (scores[rows, columns] - block.low[part][rows]) // step[part][rows]
                    own[part] += np.bincount(rows * size + bins, minlength=scores.shape[0] * size).reshape(-1, size)
                np.copyto(floor, np.maximum(floor, block.low + step * _enough(own, block.need)))
        for block, own in zip(blocks, counts, strict=True):
            rows, bins = np.nonzero(own * (np.arange(size) >= _enough(own, block.need)[:, None]))
            yield pa.RecordBatch.from_arrays([pa.array(rows + block.first), pa.array(bins), pa.array(own[rows, bins]), pa.array(block.need[rows])],
                                             ["query", "bin", "n", "need"])

    return count


def _enough(counts: np.ndarray, need: np.ndarray) -> np.ndarray:
    """The highest bin from which on upward there are ``need`` scores, or the first one."""
    above = np.cumsum(counts[:, ::-1], axis=1)[:, ::-1]
    return np.maximum((above >= need[:, None]).sum(1) - 1, 0)


def _best(sent, scale: int):
    """Scores above the k-th best, and of those equal to it the smallest ids."""

    def take(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(whole_vectors(batch.column("id"), batch.column("vector"), scale))
            for block in sent.value:
                for part, ids, scores in _tiles(block, found):
                    rows, columns = np.nonzero((scores >= block.low[part, None]) & (scores > np.iinfo(np.int64).min))
                    scores = scores[rows, columns]
                    order = np.lexsort((ids[columns], -scores, rows))
                    rows, columns, scores = rows[order], columns[order], scores[order]
                    tied = scores == block.low[part][rows]
                    before = np.cumsum(tied) - tied
                    starts = np.searchsorted(rows, rows)  # the first line of the same query
                    keep = ~tied | (before - before[starts] < block.need[part][rows])
                    yield pa.RecordBatch.from_arrays([pa.array(block.ids[part][rows[keep]]), pa.array(rows[keep] + part.start + block.first),
                                                      pa.array(ids[columns[keep]]), pa.array(scores[keep])], ["query_id", "query", "vec_id", "score"])

    return take


def _blocks(queries: pa.Table, reach: dict[int, float], k: int, scale: int) -> list[Block]:
    blocks, first = [], 0
    columns = [queries.column(name).combine_chunks() for name in ("id", "vector")]
    for ids, vectors in whole_vectors(*columns, scale):
        if len(ids) and vectors.shape[1] in reach:
            # No inner product is larger than the product of both lengths.
            bound = (np.linalg.norm(vectors, axis=1) * reach[vectors.shape[1]] * (1 + 1e-9) + 1).astype(np.int64) + 1
            blocks.append(Block(first, ids, vectors, -bound, 2 * bound + 1, np.full(len(ids), k)))
            first += len(ids)
    return blocks


def _reach(vectors: DataFrame, scale: int) -> dict[int, float]:
    """The greatest Euclidean length of the vectors that have a given number of components."""

    def longest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(v.shape[1], float(np.linalg.norm(v, axis=1).max())) for _, v in whole_vectors(batch.column("id"), batch.column("vector"), scale) if len(v)]
            yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in found], pa.int64()), pa.array([x for _, x in found], pa.float64())], ["size", "reach"])

    found = vectors.mapInArrow(longest, "size long, reach double").groupBy("size").agg(F.max("reach").alias("reach"))
    return {r["size"]: r["reach"] for r in found.collect()}


def search_top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding",
                 bins: int = BINS, block_queries: int = BLOCK_QUERIES) -> DataFrame:
    """For each row that ``is_query``, the ``k`` rows with the highest inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Components count as floor(``scale`` * component).  All rows are searched but
    those with the query's own id; with fewer than ``k``, all are returned.
    Ties go to the smaller id.  Vectors that are null or hold null or a number
    that isn't finite take no part, nor do rows without an id; vectors of
    different lengths are not compared.  Repeated rows are found as often as
    they occur, and are one query.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), is_query.alias("query")).where(
        "id is not null and vector is not null")
    queries, rows = rows.where("query").select("id", "vector").distinct(), rows.select("id", "vector")
    n, components = queries.agg(F.count("*"), F.coalesce(F.sum(F.size("vector")), F.lit(0))).first()
    reach = _reach(rows, scale) if n else {}
    count = max(1, -(-n // block_queries), -(-components // BLOCK_COMPONENTS))
    path, schema = work_dir(spark, "top-k"), "query_id long, rank int, vec_id long, score long"
    spark.createDataFrame([], schema).write.parquet(f"{path}/block=-1")
    for part in range(count if n else 0):
        own = queries.where(F.pmod(F.xxhash64("id", "vector"), F.lit(count)) == part)
        blocks = _blocks(own.toArrow(), reach, k, scale)
        while any((b.width > 1).any() for b in blocks):
            _narrow(rows, blocks, scale, bins)
        sent = spark.sparkContext.broadcast(blocks)
        found = rows.mapInArrow(_best(sent, scale), "query_id long, query long, vec_id long, score long")
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
        best = found.withColumn("rank", rank).where(F.col("rank") <= k)
        best.select("query_id", "rank", "vec_id", "score").write.parquet(f"{path}/block={part}")
        sent.unpersist()
    return spark.read.schema(schema).parquet(path).select("query_id", "rank", "vec_id", "score")


def _narrow(rows: DataFrame, blocks: list[Block], scale: int, size: int) -> None:
    """Cut the range in which each query's k-th best score lies down to one bin."""
    sent = rows.sparkSession.sparkContext.broadcast(blocks)
    counts = rows.mapInArrow(_histograms(sent, scale, size), "query long, bin long, n long, need long").groupBy("query", "bin", "need").agg(F.sum("n").alias("n"))
    upward = counts.withColumn("above", F.sum("n").over(Window.partitionBy("query").orderBy(F.desc("bin"))))
    found = upward.where("above >= need").groupBy("query").agg(F.max(F.struct("bin", (F.col("above") - F.col("n")).alias("higher"))).alias("top")).select(
        "query", "top.*").toArrow()
    query, bins, higher = (found.column(name).to_numpy() for name in ("query", "bin", "higher"))
    sent.unpersist()
    for block in blocks:
        own = (query >= block.first) & (query < block.first + len(block.ids))
        at, step = query[own] - block.first, -(-block.width // size)
        few = np.ones(len(block.ids), bool)
        few[at] = False
        block.low[at] += bins[own] * step[at]
        block.need[at] -= higher[own]
        block.width[at] = np.minimum(step[at], block.width[at] - bins[own] * step[at])  # the last bin may reach beyond the range
        block.width[few] = 1
        # With fewer rows than asked for, all are among the best.
        block.low[few] = np.iinfo(np.int64).min + 1
