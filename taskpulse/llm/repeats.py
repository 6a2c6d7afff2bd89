"""Passages that occur elsewhere too, found without comparing documents in pairs.

Texts are sequences of units: bytes or words.  A window is a fixed number of
consecutive units.  Each window belongs to the smallest hash among the short
sequences in it; windows side by side with the same one form a run.  Equal
windows belong to equal hashes, so runs can be dealt out by theirs, and only
runs whose hash occurs again need their contents compared.

Documents lie in parts, runs are sent to buckets.  Everything that moves
between the two is packed into one binary row for each part and bucket, and
equal runs of a part are sent once, so a passage that many documents share
costs little more than a rare one.  A short line that is common in different
surroundings would bring all of these together.  Runs with such a hash are sent
window by window, each to the bucket of its own contents.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm import words
from taskpulse.llm.store import text_hash

PART_BYTES = 1 << 22
BUCKETS_PER_PART = 2
COMMON_RUNS = 2048  # different runs with one hash, from which on their windows are dealt out singly
_PACKED = "part int, bucket int, packed binary"
_NO_ID = np.iinfo(np.int64).max
_ALL = np.iinfo(np.uint32).max  # as the end of a range: up to the last window


class Kind(NamedTuple):
    """What repeats: windows of ``size`` units, told apart by sequences of ``seed`` units; whether starts within a document count."""

    by_word: bool
    size: int
    seed: int
    by_start: bool
    solve: Callable  # (data, offsets, ids, starts, size) -> snippet and window number of each repeat


class Runs(NamedTuple):
    row: np.ndarray  # of the part
    start: np.ndarray  # unit of the row
    count: np.ndarray  # windows
    low: np.ndarray  # bytes of the row: first, and after the last
    high: np.ndarray
    seed: np.ndarray
    content: np.ndarray  # hash of all units
    again: np.ndarray  # whether the hash may occur again in the same row


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    step = 1
    while 2 * step <= width:
        values, step = np.minimum(values[:-step], values[step:]), 2 * step
    return np.minimum(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def _units(data: np.ndarray, offsets: np.ndarray, by_word: bool) -> tuple[np.ndarray, ...]:
    """Start, end and hash of every unit, and the number of units before each row."""
    if by_word:
        starts, ends, bounds = words.find_words(data, offsets)
        return starts, ends, bounds, words.hash_spans(data, starts, ends)
    return np.arange(len(data)), np.arange(1, len(data) + 1), offsets, words.mix(data.astype(np.uint64) + np.uint64(7))


def _runs_of(data: np.ndarray, offsets: np.ndarray, kind: Kind) -> Runs | None:
    starts, ends, bounds, units = _units(data, offsets, kind.by_word)
    if len(units) < kind.size:
        return None
    seeds = words.hash_windows(units, kind.seed)
    least = _least(seeds, kind.size - kind.seed + 1)
    rows = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(least)]
    valid = np.arange(len(least)) + kind.size <= bounds[rows + 1]
    new = valid.copy()
    new[1:] &= ~valid[:-1] | (least[1:] != least[:-1]) | (rows[1:] != rows[:-1])
    first = np.flatnonzero(new)
    if not len(first):
        return None
    count = np.diff(np.append(np.cumsum(valid)[first] - 1, valid.sum()))
    last = first + count + kind.size - 1  # unit after the run
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(units * words.powers(len(units)), dtype=np.uint64)))
    content = words.mix((sums[last] - sums[first]) * words.powers(len(units), inverse=True)[first]) + count.astype(np.uint64)
    row = rows[first]
    again = np.zeros(len(first), bool)
    if kind.by_start:
        values, counts = np.unique(seeds, return_counts=True)
        again = np.isin(least[first], values[counts > 1])
    return Runs(row, first - bounds[row], count, starts[first] - offsets[row], ends[last - 1] - offsets[row], least[first], content, again)


def _part(table: pa.Table, kind: Kind) -> tuple[pa.Table, np.ndarray, Runs]:
    """The rows of a part in order, their ids, and all runs."""
    table = table.sort_by([("doc_id", "ascending"), ("text_hash", "ascending")]).combine_chunks()
    ids = table.column("doc_id").fill_null(_NO_ID).to_numpy()
    found = []
    for first, _, data, offsets in words.slices(table.column("text")):
        if (runs := _runs_of(data, offsets, kind)) is not None:
            found.append(runs._replace(row=runs.row + first))
    return table, ids, Runs(*(np.concatenate(x) for x in zip(*found, strict=True))) if found else Runs(*(np.zeros(0, np.int64),) * 5, *(np.zeros(0, np.uint64),) * 2, np.zeros(0, bool))


def _first_equal(runs: Runs) -> np.ndarray:
    """For each run, the number of the first one with the same content; rows are sorted by id."""
    _, first, inverse = np.unique(runs.content, return_index=True, return_inverse=True)
    return first[inverse]


class Windows(NamedTuple):
    """Windows that are sent singly."""

    run: np.ndarray
    shift: np.ndarray  # number within the run
    hash: np.ndarray
    bodies: list[bytes]


def _single_windows(bodies: list[np.ndarray], split: np.ndarray, runs: Runs, ids: np.ndarray, kind: Kind) -> tuple[Windows, list[np.ndarray]]:
    """The first ones of equal windows in the runs ``split``; and run, begin and end of those that start later in this part."""
    data, offsets = np.concatenate(bodies), np.cumsum([0, *map(len, bodies)])
    starts, ends, bounds, units = _units(data, offsets, kind.by_word)
    count = runs.count[split]
    run = np.repeat(np.arange(len(split)), count)
    shift = np.arange(len(run)) - np.repeat(np.cumsum(count) - count, count)
    at = bounds[run] + shift
    hashes = words.hash_windows(units, kind.size)[at]
    run = split[run]
    own, place = ids[runs.row[run]], runs.start[run] + shift
    order = np.lexsort((place, own, hashes))
    new = np.concatenate(([True], hashes[order[1:]] != hashes[order[:-1]]))
    first = np.zeros(len(order), np.int64)
    first[order] = order[np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))]
    later = (own > own[first]) | (kind.by_start & (own == own[first]) & (place > place[first]))
    sent, found = np.flatnonzero(~later), np.flatnonzero(later)
    low, high = starts[at[sent]].tolist(), ends[at[sent] + kind.size - 1].tolist()
    body = data.tobytes()
    windows = Windows(run[sent], shift[sent], hashes[sent], [body[a:b] for a, b in zip(low, high, strict=True)])
    return windows, [run[found].astype(np.uint32), shift[found].astype(np.uint32), (shift[found] + 1).astype(np.uint32)]


def _pack(part: int, groups: np.ndarray, columns: list[np.ndarray], to_part: bool) -> pa.Table:
    """One row for each value of ``groups``, with its share of the columns."""
    order = np.argsort(groups, kind="stable")
    keys, begins = np.unique(groups[order], return_index=True)
    packed = [b"".join(c[order[a:b]].tobytes() for c in columns) for a, b in zip(begins, np.append(begins, len(order))[1:], strict=True)]
    here, there = pa.array(np.full(len(keys), part, np.int32)), pa.array(keys.astype(np.int32))
    return pa.table({"part": there if to_part else here, "bucket": here if to_part else there, "packed": pa.array(packed, pa.binary())})


def _unpack(packed: bytes, kinds: str) -> list[np.ndarray]:
    types = [np.dtype(k) for k in kinds.split()]
    count, at, found = len(packed) // sum(t.itemsize for t in types), 0, []
    for kind in types:
        found.append(np.frombuffer(packed, kind, count, at))
        at += count * kind.itemsize
    return found


def find_repeats(docs: DataFrame, kind: Kind, finish: Callable, result: str, text: str = "text") -> DataFrame:
    """Apply ``finish`` to every text and the units of it that repeated windows cover.

    A window is repeated if it also starts in a row with a smaller ``doc_id``,
    or, with ``by_start``, at a smaller unit of a row with the same id.  Rows
    without an id come last.  ``finish`` gets a text as bytes, the starts and
    ends of its units, and whether each is covered; ``result`` names its columns.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_hash(text).alias("text_hash"), F.coalesce(text, F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts, common_runs = max(1, -(-size // PART_BYTES)), COMMON_RUNS
    rows = rows.select(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(parts)).cast("int").alias("part"), "*")
    bucket_of = lambda seeds: (seeds % np.uint64(parts * BUCKETS_PER_PART)).astype(np.int64)
    short = lambda seeds: (seeds >> np.uint64(32)).astype(np.uint32)

    def seeds_of(key: tuple, table: pa.Table) -> pa.Table:
        runs = _part(table, kind)[2]
        seeds, inverse, counts = np.unique(runs.seed, return_inverse=True, return_counts=True)
        more = (counts > 1) | (np.bincount(inverse, runs.again, len(seeds)) > 0)
        different = np.bincount(inverse, _first_equal(runs) == np.arange(len(inverse)), len(seeds))
        return _pack(key[0].as_py(), bucket_of(seeds), [short(seeds), more.astype(np.uint8), different.astype(np.uint32)], to_part=False)

    def recurring(key: tuple, table: pa.Table) -> pa.Table:
        found = [_unpack(x, "u4 u1 u4") for x in table.column("packed").to_pylist()]
        seeds, more, different = (np.concatenate(x) for x in zip(*found, strict=True))
        owner = np.repeat(table.column("part").to_numpy(), [len(x[0]) for x in found])
        values, inverse, counts = np.unique(seeds, return_inverse=True, return_counts=True)
        again = (counts + np.bincount(inverse, more, len(values)) > 1)[inverse]
        common = (np.bincount(inverse, different, len(values)) > common_runs)[inverse]
        return _pack(key[0].as_py(), owner[again], [seeds[again], common[again].astype(np.uint8)], to_part=True)

    def contents(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return _pack(0, np.zeros(0, np.int64), [], to_part=False)
        table, ids, runs = _part(left, kind)
        found = [_unpack(x, "u4 u1") for x in right.column("packed").to_pylist()]
        known = np.concatenate([x.astype(np.int64) + (b << 32) for b, (x, _) in zip(right.column("bucket").to_pylist(), found, strict=True)])
        common = np.concatenate([x for _, x in found]) > 0
        bucket, names = bucket_of(runs.seed), short(runs.seed).astype(np.int64)
        names += bucket << 32
        first = _first_equal(runs) == np.arange(len(runs.row))
        sent, split = np.flatnonzero(first & np.isin(names, known[~common])), np.flatnonzero(first & np.isin(names, known[common]))
        bodies, pieces = table.column("text").combine_chunks(), {}
        to_split = []
        for begin, end, data, offsets in words.slices(bodies):
            body = lambda k: data[offsets[runs.row[k] - begin] + runs.low[k]:offsets[runs.row[k] - begin] + runs.high[k]]
            within = lambda numbers: numbers[np.searchsorted(runs.row[numbers], begin):np.searchsorted(runs.row[numbers], end)].tolist()
            for k in within(sent):
                pieces.setdefault(int(bucket[k]), []).append((k, 0, body(k).tobytes()))
            to_split += [body(k) for k in within(split)]
        local = _pack(0, np.zeros(0, np.int64), [], to_part=False)
        if to_split:
            windows, later = _single_windows(to_split, split, runs, ids, kind)
            for b, *window in zip(bucket_of(windows.hash).tolist(), windows.run.tolist(), (windows.shift + 1).tolist(), windows.bodies, strict=True):
                pieces.setdefault(b, []).append(window)
            # What is settled here already goes back to this part through a bucket of its own.
            local = _pack(key[0].as_py(), np.full(len(later[0]), -1 - key[0].as_py()), later, to_part=False)
        packed = []
        for own in pieces.values():
            k, single = np.array([x for x, _, _ in own]), np.array([x for _, x, _ in own])
            start = runs.start[k] + np.maximum(single - 1, 0)
            head = (np.array([len(k)], "i8"), ids[runs.row[k]], *(x.astype("u4") for x in (k, start, np.array([len(x) for _, _, x in own]), single)))
            packed.append(b"".join((*(x.tobytes() for x in head), *(x for _, _, x in own))))
        return pa.concat_tables([local, pa.table({"part": pa.array([key[0].as_py()] * len(packed), pa.int32()), "bucket": pa.array(list(pieces), pa.int32()),
                                                  "packed": pa.array(packed, pa.binary())})])

    def solved(key: tuple, table: pa.Table) -> pa.Table:
        if key[0].as_py() < 0:
            return table
        numbers, ids, starts, sizes, singles, bodies, owners = [], [], [], [], [], [], []
        for part, packed in zip(table.column("part").to_pylist(), table.column("packed").to_pylist(), strict=True):
            count = int(np.frombuffer(packed, "i8", 1)[0])
            ids.append(np.frombuffer(packed, "i8", count, 8))
            for into, own in zip((numbers, starts, sizes, singles), np.frombuffer(packed, "u4", 4 * count, 8 + 8 * count).reshape(4, count), strict=True):
                into.append(own.astype(np.int64))
            bodies.append(memoryview(packed)[8 + 24 * count:])
            owners.append(np.full(count, part))
        numbers, ids, starts, singles, owners = (np.concatenate(x) for x in (numbers, ids, starts, singles, owners))
        body, offsets = b"".join(bodies), np.concatenate(([0], np.cumsum(np.concatenate(sizes)))).tolist()
        # Of equal snippets only the earliest is searched.
        distinct, source = {}, np.zeros(len(ids), np.int64)
        for k in np.lexsort((starts, ids)).tolist():
            source[k] = distinct.setdefault(body[offsets[k]:offsets[k + 1]], k)
        searched = np.array(list(distinct.values()))
        snippet, window = kind.solve(np.frombuffer(b"".join(distinct), np.uint8), np.cumsum([0, *map(len, distinct)]), ids[searched], starts[searched], kind.size)
        by = np.lexsort((window, searched[snippet]))
        snippet, window = searched[snippet][by], window[by]
        joined = (snippet[1:] == snippet[:-1]) & (window[1:] == window[:-1] + 1)
        first, last = np.flatnonzero(np.append(True, ~joined)[:len(by)]), np.flatnonzero(np.append(~joined, True)[:len(by)])
        snippet, begin, end = snippet[first], window[first], window[last] + 1
        # The later ones are repeated as a whole; one that stands at the same place shares what was found.
        later = (ids > ids[source]) | (kind.by_start & (ids == ids[source]) & (starts > starts[source]))
        same = np.flatnonzero(~later & (source != np.arange(len(ids))))
        low, high = np.searchsorted(snippet, source[same], "left"), np.searchsorted(snippet, source[same], "right")
        shared = np.repeat(low - np.cumsum(high - low) + (high - low), high - low) + np.arange((high - low).sum())
        later = np.flatnonzero(later)
        found = (np.concatenate((snippet, np.repeat(same, high - low), later)), np.concatenate((begin, begin[shared], np.zeros(len(later), np.int64))),
                 np.concatenate((end, end[shared], np.full(len(later), _ALL))))
        single = singles[found[0]]  # 0 for a whole run, else the number of the window, from 1
        begin, end = np.where(single > 0, single - 1, found[1]), np.where(single > 0, single, found[2])
        return _pack(key[0].as_py(), owners[found[0]], [x.astype(np.uint32) for x in (numbers[found[0]], begin, end)], to_part=True)

    def finished(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        table, ids, runs = _part(left, kind)
        first = _first_equal(runs)
        bounds = np.concatenate(([0], np.cumsum(runs.count)))
        change = np.zeros(bounds[-1] + 1, np.int32)
        for packed in right.column("packed").to_pylist():
            number, begin, end = _unpack(packed, "u4 u4 u4")
            np.add.at(change, bounds[number] + begin, 1)
            np.add.at(change, bounds[number] + np.minimum(end, runs.count[number]), -1)
        repeated = np.cumsum(change[:-1]) > 0
        # A run that has been seen in this part before is repeated as a whole, or else shares what was found for the first.
        own, before = ids[runs.row], ids[runs.row[first]]
        whole = (own > before) | (kind.by_start & (own == before) & (runs.start > runs.start[first]))
        source = np.repeat(bounds[first] - bounds[:-1], runs.count) + np.arange(bounds[-1])
        repeated = repeated[source] | np.repeat(whole, runs.count)
        at = np.repeat(runs.start - bounds[:-1], runs.count) + np.arange(bounds[-1])
        rows = np.repeat(runs.row, runs.count)
        limits = np.searchsorted(rows, np.arange(len(table) + 1))
        lines = []
        for begin, end, data, offsets in words.slices(table.column("text")):
            if kind.by_word:
                starts, ends, units = words.find_words(data, offsets)
            else:
                starts, ends, units = np.arange(len(data)), np.arange(1, len(data) + 1), offsets
            for row in range(begin, end):
                a, b, low = units[row - begin], units[row - begin + 1], offsets[row - begin]
                change = np.zeros(b - a + 1, np.int64)
                hits = at[limits[row]:limits[row + 1]][repeated[limits[row]:limits[row + 1]]]
                np.add.at(change, hits, 1)
                np.add.at(change, hits + kind.size, -1)
                lines.append(finish(data[low:offsets[row - begin + 1]], starts[a:b] - low, ends[a:b] - low, np.cumsum(change[:-1]) > 0))
        names = [x.split()[0] for x in result.split(", ")]
        return pa.table([table.column("doc_id"), *(pa.array(x) for x in zip(*lines, strict=True))], ["doc_id", *names])

    by_part = rows.groupBy("part")
    again = by_part.applyInArrow(seeds_of, _PACKED).groupBy("bucket").applyInArrow(recurring, _PACKED)
    sent = by_part.cogroup(again.groupBy("part")).applyInArrow(contents, _PACKED)
    spans = sent.groupBy("bucket").applyInArrow(solved, _PACKED)
    return by_part.cogroup(spans.groupBy("part")).applyInArrow(finished, f"doc_id long, {result}")
