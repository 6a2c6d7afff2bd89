"""Near duplicates by an LSH forest and an exact join, confirmed on the full shingle sets.

Every distinct shingle set gets a signature of min-hashes, cut into trees.  For
each tree all signatures are sorted; sets that share a long prefix then lie side
by side.  Neighbours are candidates, and so is the first set of the region
with the same leading values.  In crowded regions neighbours share longer
prefixes, so the depth that is compared adapts by itself, and the number of
candidates grows with the number of sets, not of pairs.

The forest joins most of each group but can miss links.  Those between sets
that are still apart are found exactly: two sets that are alike enough share
one of their rarest shingles, so sets are compared wherever they share one of
these.  Bit maps of the sets rule out most pairs before texts are read.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm import words
from taskpulse.llm.components import connected_components
from taskpulse.llm.store import keep_rows, saved, text_hash

TREES, DEPTH = 12, 6
LEAST_DEPTH = 3
PARTNERS_FIRST = 2
MAP_BITS = 2048
SLICE_BYTES = 1 << 18  # of text that is hashed in one go
BLOCK_SETS = 1024  # that share a shingle and are compared in one go
#: Every text's shingles are counted, by the last bits of their hash.
COUNTERS = 1 << 20
_VALUES = words.fold_case()


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted hashes of each text's distinct ``size``-word shingles, in lower case (A-Z).

    A text with fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    for first, last, data, offsets in words.slices(texts, SLICE_BYTES):
        starts, ends, bounds = words.find_words(data, offsets)
        hashes = words.hash_spans(data, starts, ends, _VALUES)
        windows = words.hash_windows(hashes, size)
        for k in range(last - first):
            a, b = bounds[k], bounds[k + 1]
            yield np.unique(windows[a:b - size + 1]) if b - a >= size else words.hash_windows(hashes[a:b], b - a) if b > a else hashes[:0]


def _count_shingles(size: int):
    """Counts the shingles of a task's texts; besides the counters, memory holds a slice of text at a time."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for own in shingle_sets(batch.column(0), size):
                np.add.at(counts, (own % np.uint64(COUNTERS)).astype(np.int64), 1)
        used = np.flatnonzero(counts)
        for k in range(0, len(used), 1 << 16):
            part = used[k:k + (1 << 16)]
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), pa.array(counts[part])], ["counter", "n"])

    return count


def _shingle_counts(docs: DataFrame, text: str, size: int) -> np.ndarray:
    """How often a shingle of each counter occurs, over all texts; a text counts each of its shingles once.

    Shingles that share a counter count as equally common.  Counts only say in
    which order a set's shingles are taken, and any order finds all links.
    """
    # Few tasks, a task for each core at most, add up more before counts are moved.
    counted = docs.select(text).coalesce(docs.sparkSession.sparkContext.defaultParallelism).mapInArrow(_count_shingles(size), "counter int, n long")
    summed = counted.groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[summed.column("counter").to_numpy()] = summed.column("n").to_numpy()
    return counts


def _rarest(own: np.ndarray, counts: np.ndarray, percent: int) -> np.ndarray:
    """So many of a set's rarest shingles that any set alike enough has one of them among its own rarest."""
    own = own[np.argsort(counts[own % np.uint64(COUNTERS)], kind="stable")]
    return own[:len(own) + percent * len(own) // -100 + 1] if len(own) else own


def _sketches(docs: DataFrame, text: str, size: int, percent: int) -> DataFrame:
    shingle_counts = docs.sparkSession.sparkContext.broadcast(_shingle_counts(docs, text, size))
    seeds = np.random.default_rng(5).integers(1, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, keys, signatures, maps, rarest = [], [], [], [], []
            for own in shingle_sets(batch.column("text"), size):
                counts.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest() if len(own) else None)
                least = np.full(len(seeds), np.iinfo(np.uint64).max)
                for k in range(0, len(own), 4096):
                    part = own[k:k + 4096]
                    np.minimum(least, (part[None, :] * seeds[:, None]).min(1), out=least)
                signatures.append((least >> np.uint64(32)).astype(">u4").tobytes() if len(own) else None)
                maps.append(np.packbits(np.bincount((own % np.uint64(MAP_BITS)).astype(np.int64), minlength=MAP_BITS) & 1).tobytes())
                rarest.append(_rarest(own, shingle_counts.value, percent).astype(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
                                              pa.array(keys, pa.binary()), pa.array(signatures, pa.binary()), pa.array(maps, pa.binary()),
                                              pa.array(rarest, pa.list_(pa.int64()))],
                                             ["doc_id", "text_hash", "n_shingles", "set_key", "signature", "map", "rarest"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(text).alias("text_hash"), F.col(text).alias("text"))
    return rows.mapInArrow(sketch, "doc_id long, text_hash long, n_shingles long, set_key binary, signature binary, map binary, rarest array<long>")


def _neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs from rows sorted by tree and signature: next to each other, or a region's first row with the others."""
    held: np.ndarray | None = None  # the last row: tree and signature, id
    leader = -1
    width = 1 + DEPTH
    for batch in batches:
        if not len(batch):
            continue
        order = np.frombuffer(b"".join(batch.column("order").to_pylist()), ">u4").reshape(-1, width)
        ids = batch.column("id").to_numpy(zero_copy_only=False)
        if held is not None:
            order, ids = np.vstack((held[0], order)), np.concatenate((held[1], ids))
        same = np.cumprod(order[1:] == order[:-1], axis=1).sum(1)  # the tree counts as one
        near = np.concatenate(([False], same > LEAST_DEPTH))
        heads = np.maximum.accumulate(np.where(near, 0, np.arange(len(ids))))
        leaders = ids[heads]
        if held is not None and leader >= 0:
            leaders[heads == 0] = leader
        at = np.flatnonzero(near)
        a, b = np.concatenate((ids[at - 1], leaders[at])), np.concatenate((ids[at], ids[at]))
        pairs = np.unique(np.stack((np.minimum(a, b), np.maximum(a, b))), axis=1) if len(a) else np.zeros((2, 0), np.int64)
        pairs = pairs[:, pairs[0] != pairs[1]]
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])
        held, leader = (order[-1:], ids[-1:]), int(leaders[-1])


def _pairs_apart(sets: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """All pairs of sets with different roots that may be alike enough, with the number of rarest shingles they share.

    Sets that share a shingle are dealt into blocks, and each two blocks meet in
    one task, so a common shingle is compared by many.
    """
    lines = sets.select(F.explode("rarest").alias("shingle"), "id")
    often = saved(lines.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1"), "shared")
    of = roots.select(F.col("node").alias("id"), "root")
    lines = saved(lines.join(often.select("shingle"), "shingle").join(of, "id", "left").select("shingle", "id", F.coalesce("root", "id").alias("root")), "lines")
    shared = lines.groupBy("shingle").agg(F.count("*").alias("n"), F.min("root").alias("low"), F.max("root").alias("high")).where(
        "low < high").select("shingle", F.ceil(F.col("n") / BLOCK_SETS).alias("blocks"))
    dealt = lines.join(shared, "shingle").withColumn("own", F.pmod(F.xxhash64("id"), "blocks")).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = saved(dealt.select("shingle", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "own", "root", "id"), "dealt")
    cell = ["shingle", "low", "high"]
    met = dealt.join(sets.select("id", "n_shingles", "map"), "id").select(*cell, "own", "root", "id", "n_shingles", "map")
    return met.repartition(*cell).sortWithinPartitions(*cell, "root").mapInArrow(_alike(percent), "a long, b long").groupBy("a", "b").agg(F.count("*").alias("trees"))


def _alike(percent: int):
    def compare(rows: np.ndarray, maps: np.ndarray) -> pa.RecordBatch:
        """Rows are sorted by cell and root; each is compared with those of its cell that have a larger root."""
        shingle, low, high, own, root, ids, sizes = rows
        new = np.append((rows[:3, 1:] != rows[:3, :-1]).any(0), True)
        next_of = lambda ends: (np.flatnonzero(ends) + 1)[np.cumsum(ends) - ends]
        end, right = next_of(new), next_of(new | np.append(root[1:] != root[:-1], True))
        left, found = np.arange(len(ids)), [np.zeros((2, 0), np.int64)]
        while len(left := left[inside := right < end[left]]):
            right = right[inside]
            a, b = np.stack((left, right))[:, ((low == high)[left] | (own[left] != own[right])) & (
                100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right]))]
            # Bits that differ are at most as many as shingles that only one of the two has.
            near = np.bitwise_count(maps[a] ^ maps[b]).sum(1, dtype=np.int64) * (100 + percent) <= (sizes[a] + sizes[b]) * (100 - percent)
            found.append(np.sort(np.stack((ids[a[near]], ids[b[near]])), axis=0))
            right = right + 1
        pairs = np.concatenate(found, axis=1)
        return pa.RecordBatch.from_arrays([pa.array(pairs[0]), pa.array(pairs[1])], ["a", "b"])

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, maps = np.zeros((7, 0), np.int64), np.zeros((0, MAP_BITS // 64), np.uint64)
        for batch in batches:
            rows = np.concatenate((rows, np.stack([x.to_numpy(zero_copy_only=False) for x in batch.columns[:7]])), axis=1)
            maps = np.concatenate((maps, np.frombuffer(b"".join(batch.column("map").to_pylist()), np.uint64).reshape(-1, MAP_BITS // 64)))
            # The last cell may go on in the next batch.
            whole = int(np.argmax((rows[:3] == rows[:3, -1:]).all(0))) if rows.size else 0
            if whole:
                yield compare(rows[:, :whole], maps[:whole])
                rows, maps = rows[:, whole:], maps[whole:]
        if rows.size:
            yield compare(rows, maps)

    return cells


def _confirm(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Of ``pairs`` (``a``, ``b``), those whose full sets are as similar as asked."""

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = [100 * (both := len(np.intersect1d(x, y, assume_unique=True))) >= percent * (len(x) + len(y) - both) for x, y in zip(
                shingle_sets(batch.column("text_a"), size), shingle_sets(batch.column("text_b"), size), strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
    return with_a.join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _joined(pairs: DataFrame, roots: DataFrame | None, sets: DataFrame, bodies: DataFrame, size: int, percent: int) -> DataFrame:
    """The components of ``roots`` (``node``, ``root``) and those of ``pairs`` that are alike enough."""
    # Only texts with a candidate are moved, and each is moved once.
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()
    samples = saved(sets.join(wanted, "id").select("id", "sample"), "samples")
    # The plan is the same whether few or many have one.
    texts = saved(samples.hint("merge").join(bodies, "sample").dropDuplicates(["id"]).select("id", "text"), "texts")

    # The likeliest partners come first; of the other pairs, only those between groups still apart are compared.
    likely = F.row_number().over(Window.partitionBy("b").orderBy(F.desc("trees"), "a")) <= PARTNERS_FIRST
    pairs = pairs.withColumn("first", likely)
    edges = lambda: roots.select(F.col("node").alias("a"), F.col("root").alias("b"))
    found = _confirm(pairs.where("first").select("a", "b"), texts, size, percent)
    roots = connected_components(edges().unionByName(found) if roots else found)
    of = lambda side: roots.select(F.col("node").alias(side), F.col("root").alias(f"root_{side}"))
    apart = pairs.where("not first").join(of("a"), "a", "left").join(of("b"), "b", "left").where(
        F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
    return connected_components(edges().unionByName(_confirm(apart, texts, size, percent)))


def group_near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """One line per row of ``docs``: ``doc_id``, ``text_hash``, ``n_shingles``, ``component_id`` and ``kept``.

    Texts are linked if 100 * shared shingles >= ``percent`` * all shingles of
    both.  ``component_id`` is the smallest id that links reach, and the row
    with that id is kept.  Texts without words are linked with nothing.  Rows
    without an id count in links but not as the smallest id; a group without
    any id has a null one and is kept.
    """
    rows = saved(_sketches(docs, text, size, percent).withColumn("id", F.monotonically_increasing_id()), "sketches")
    groups = saved(rows.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min("id").alias("id")), "groups")
    # One row stands for all that have its set; its wide columns are read from where they were first written.
    sets = rows.join(groups.select("id"), "id", "left_semi").withColumn("sample", F.struct("doc_id", "text_hash"))

    cut = [F.struct(F.concat(F.lit(bytearray(k.to_bytes(4, "big"))), F.substring("signature", k * DEPTH * 4 + 1, DEPTH * 4)).alias("order"), "id")
           for k in range(TREES)]
    order = sets.select(F.inline(F.array(*cut))).repartitionByRange("order", "id").sortWithinPartitions("order", "id")
    pairs = saved(order.mapInArrow(_neighbours, "a long, b long").groupBy("a", "b").agg(F.count("*").alias("trees")), "pairs")

    bodies = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id"), text_hash(text).alias("text_hash")).alias("sample"), F.col(text).alias("text"))
    roots = _joined(pairs, None, sets, bodies, size, percent)
    roots = _joined(saved(_pairs_apart(sets, roots, percent), "pairs"), roots, sets, bodies, size, percent)

    members = saved(groups.join(roots, groups["id"] == roots["node"], "left").select("set_key", "first_id", F.coalesce("root", "id").alias("root")), "members")
    smallest = saved(members.groupBy("root").agg(F.min("first_id").alias("component_id")), "members")
    found = saved(members.join(smallest, "root").select("set_key", "component_id"), "members")
    return rows.join(found, "set_key", "left").select("doc_id", "text_hash", "n_shingles", F.when(
        F.col("set_key").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, text: str = "text", size: int = 5, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` that :func:`group_near_duplicates` keeps, with all their columns."""
    found = group_near_duplicates(docs, text, size, percent)
    return keep_rows(docs, found.where("kept").groupBy("doc_id", "text_hash").agg((F.count("*") > 1).alias("repeated")), text)
