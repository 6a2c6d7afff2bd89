"""Sampled SentencePiece segmentations without replacement, and back to text.

A text's segmentations form a lattice of vocabulary pieces.  An A* search over
it, with Gumbel-perturbed bounds, emits distinct segmentations in the order of a
draw without replacement.  All random numbers come from the row's key, so a row
gets the same segmentations wherever and whenever it is processed.
"""

from __future__ import annotations

import heapq
import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.words import SLICE_BYTES, mix

SPACE = "▁"
#: No piece has a space mark behind another letter, so segmentations of these units are independent.
_UNITS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
_STEP, _UNIT_STEP = 0x9E3779B97F4A7C15, np.uint64(0xD1B54A32D192ED03)

_BELOW_ONE = 1 - 2.0 ** -28  # still below one when a state's number is added


class Vocabulary:
    """The pieces of a SentencePiece model with byte fallback; a piece's weight falls with its rank."""

    def __init__(self, model: str):
        codec = sentencepiece.SentencePieceProcessor(model_file=model)
        names = [codec.id_to_piece(k) for k in range(codec.get_piece_size())]
        plain = [k for k in range(len(names)) if not (codec.IsControl(k) or codec.IsUnknown(k) or codec.IsUnused(k))]
        self.log_weights = -np.log(np.arange(len(names)) + 2.0) - math.log(math.log(len(names)))
        self.byte_ids = np.zeros(256, np.int64)
        self.contents = [b""] * len(names)
        openings: dict[int, int] = {}  # hash of each piece and of what pieces begin with: id, or -1
        for k in plain:
            if codec.IsByte(k):
                self.contents[k] = bytes([int(names[k][3:5], 16)])
                self.byte_ids[self.contents[k][0]] = k
                continue
            self.contents[k], known = names[k].encode().replace(SPACE.encode(), b" "), 0
            for letter in names[k]:
                known = int(_longer(np.array([known], np.uint64), np.array([ord(letter)]))[0])
                openings.setdefault(known, -1)
            openings[known] = k
        self.hashes = np.array(sorted(openings), np.uint64)
        self.pieces = np.array([openings[x] for x in self.hashes.tolist()])
        self.buckets = np.searchsorted(self.hashes, np.arange(1 << 20, dtype=np.uint64) << np.uint64(44))  # by the leading 20 bits
        self.most = int(np.diff(self.buckets, append=len(self.hashes)).max())

    def places(self, hashes: np.ndarray) -> np.ndarray:
        """Where in ``self.hashes`` each hash stands, if it does."""
        place = np.minimum(self.buckets[hashes >> np.uint64(44)], len(self.hashes) - 1)
        for _ in range(self.most - 1):
            place = np.minimum(place + (self.hashes[place] < hashes), len(self.hashes) - 1)
        return place

    def decode(self, ids: list[int]) -> str:
        """The text that ids stand for, without the space that every text is given in front."""
        return b"".join(map(self.contents.__getitem__, ids)).decode("utf-8", "replace")[1:]


def _longer(hashes: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return mix(hashes * np.uint64(0x9FB21C651E98DF25) + letters.astype(np.uint64) + np.uint64(1))


class Lattice:
    """All pieces that may follow at every letter of some words, with their probabilities.

    States are letters, sorted by how many lie behind them in the word.  What
    no piece covers is spelt in bytes; such an edge has the letter, negated, as its id.
    """

    def __init__(self, vocabulary: Vocabulary, words: list[str]):
        letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        sizes = np.array([len(x) for x in words], np.int64)
        ends, count = np.repeat(np.cumsum(sizes), sizes), len(letters)
        left = ends - np.arange(count)
        order = np.argsort(left, kind="stable")
        state = np.empty(count + 1, np.int64)
        state[order] = np.arange(count)
        self.first_states = state[np.cumsum(sizes) - sizes]

        at, hashes, size, found = np.arange(count), np.zeros(count, np.uint64), 0, []
        covered = np.zeros(count, bool)
        while len(at):
            hashes = _longer(hashes, letters[at + size])
            size += 1
            place = vocabulary.places(hashes)
            goes_on = vocabulary.hashes[place] == hashes
            at, hashes, ids = at[goes_on], hashes[goes_on], vocabulary.pieces[place[goes_on]]
            found.append((at[ids >= 0], np.full((ids >= 0).sum(), size), ids[ids >= 0]))
            if size == 1:
                covered[found[0][0]] = True
            goes_on = left[at] > size
            at, hashes = at[goes_on], hashes[goes_on]
        spelt = np.flatnonzero(~covered)
        found.append((spelt, np.ones(len(spelt), np.int64), -letters[spelt]))
        starts, lengths, ids = (np.concatenate(x) for x in zip(*found[::-1], strict=True))  # long pieces, the likeliest, come first
        weights = vocabulary.log_weights[np.maximum(ids, 0)]
        odd, which = np.unique(-ids[ids < 0], return_inverse=True)
        weights[ids < 0] = np.array([vocabulary.log_weights[vocabulary.byte_ids[list(chr(x).encode("utf-8", "replace"))]].sum() for x in odd.tolist()])[which]

        by_state = np.argsort(state[starts], kind="stable")
        starts, lengths, self.ids, weights = starts[by_state], lengths[by_state], ids[by_state], weights[by_state]
        self.states = state[starts]
        self.next = np.where(left[starts] > lengths, state[np.minimum(starts + lengths, count)], -1)
        self.first_edge = np.searchsorted(self.states, np.arange(count + 1))
        total = np.zeros(count + 1)  # log weight of all ways from a state to the end of its word; the last entry is the end
        bounds = np.concatenate(([0], np.cumsum(np.bincount(left, minlength=1)[1:])))
        for low, high in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if low < high:
                first, last = self.first_edge[low], self.first_edge[high]
                ways, own = weights[first:last] + total[self.next[first:last]], self.first_edge[low:high] - first
                top = np.maximum.reduceat(ways, own)
                total[low:high] = top + np.log(np.add.reduceat(np.exp(ways - np.repeat(top, np.diff(np.append(own, last - first)))), own))
        self.logs = weights + total[self.next] - total[self.states]
        sums = np.concatenate(([0.0], np.cumsum(np.exp(self.logs))))
        self.keys = self.states + np.minimum(sums[1:] - sums[self.first_edge[self.states]], 1.0)  # a state plus the probability up to here
        self.keys[self.first_edge[1:] - 1] = np.arange(count) + 1.0

    def walk(self, states: np.ndarray, seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """A random way through each word: its edges, and the number of the first one of each word."""
        owners, found, active, step, states = [], [], np.arange(len(states)), 0, states.copy()
        while len(active):
            chance = uniform(seeds[active] + np.uint64(step * _STEP % (1 << 64)))
            edges, sought = self.first_edge[states[active]], states[active] + np.minimum(chance, _BELOW_ONE)
            further = np.flatnonzero(self.keys[edges] <= sought)
            while len(further):
                edges[further] += 1
                further = further[self.keys[edges[further]] <= sought[further]]
            owners.append(active)
            found.append(edges)
            states[active] = self.next[edges]
            active, step = active[states[active] >= 0], step + 1
        if not owners:
            return np.zeros(0, np.int64), np.zeros(1, np.int64)
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(found)[order], np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(states)))))


def uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers in [0, 1) that depend on the seeds alone."""
    return (mix(mix(seeds)) >> np.uint64(12)) / float(1 << 52)


def draw(lattice: Lattice, walks: list[tuple[np.ndarray, np.ndarray]], first: int, last: int, seed: int, count: int) -> list[tuple[np.ndarray, float, float]]:
    """Distinct segmentations of the words ``first`` to ``last``: edges, log probability, log inclusion probability.

    A subtree of the lattice is bounded by the time at which its first
    segmentation arrives, exp(-Gumbel); the search always opens the earliest.
    """
    rng = np.random.default_rng(seed)
    if first == last:
        return [(np.zeros(0, np.int64), 0.0, 0.0)]
    queue = [(rng.exponential(), 0, None, 0, ())]
    found: list[tuple[np.ndarray, float, float]] = []
    while queue and len(found) < count:
        time, _, path, at, barred = heapq.heappop(queue)
        edges, bounds = walks[len(found)]
        if path is None:
            path, at = edges[bounds[first]:bounds[last]], 0
        else:
            # Leave the path at this piece: take another one there, end the word, and go on as drawn beforehand.
            owner = first + int(np.searchsorted(path[1], at, "right")) - 1
            state = lattice.states[barred[0]]
            own = np.arange(lattice.first_edge[state], lattice.first_edge[state + 1])
            own = own[~np.isin(own, barred)]
            weights = np.exp(lattice.logs[own])
            taken = [int(own[min(np.searchsorted(np.cumsum(weights), rng.random() * weights.sum(), "right"), len(own) - 1)])]
            while (state := lattice.next[taken[-1]]) >= 0:
                taken.append(int(np.searchsorted(lattice.keys, state + min(rng.random(), _BELOW_ONE), "right")))
            path = np.concatenate((path[0][:at], taken, edges[bounds[owner + 1]:bounds[last]]))
        logs = lattice.logs[path]
        found.append((path, float(logs.sum()), time))
        # What is left of this subtree, by the piece at which a segmentation leaves the path.
        before = np.concatenate(([0.0], np.cumsum(logs[:-1])))[at:]
        rest = -np.expm1(logs[at:])
        if barred:
            rest[0] -= np.exp(lattice.logs[list(barred)]).sum()
        starts = _word_starts(lattice, path)
        with np.errstate(divide="ignore", over="ignore"):
            times = time + np.where(rest > 1e-12, rng.exponential(size=len(rest)) / np.maximum(rest, 1e-300) * np.exp(np.minimum(-before, 700.0)), np.inf)
        wanted = min(count + 1 - len(found), len(times))
        for k in np.argpartition(times, wanted - 1)[:wanted]:
            if times[k] < np.inf:
                heapq.heappush(queue, (float(times[k]), len(found) * 1_000_000_007 + int(k), (path, starts), at + int(k), (*(barred if k == 0 else ()), int(path[at + k]))))
    after = queue[0][0] if queue else math.inf  # the next one's arrival decides how likely each was to be among these
    return [(path, log, _log_included(log, after)) for path, log, _ in found]


def _word_starts(lattice: Lattice, path: np.ndarray) -> np.ndarray:
    return np.concatenate(([0], np.flatnonzero(lattice.next[path[:-1]] < 0) + 1))


def _log_included(log: float, after: float) -> float:
    if after == math.inf:
        return 0.0
    rate = log + math.log(after)
    return rate if rate < -30 else math.log(-math.expm1(-math.exp(min(rate, 700.0))))


@lru_cache(1)
def _vocabulary(model: str) -> Vocabulary:
    return Vocabulary(model)


def sample_segmentations(docs: DataFrame, model: str, count: int = 2, text: str = "text", key: str = "doc_id", seed: int = 11) -> DataFrame:
    """Up to ``count`` distinct segmentations of every row: ``doc_id``, ``sample`` (from 0), ``ids``, ``log_prob``, ``log_inclusion``, ``decoded``.

    ``model`` is a SentencePiece model file with byte fallback.  ``decoded``
    tells whether the ids give back the text; a text that holds the mark
    U+2581, which stands for a space, does not come back.  A null or empty text
    has one segmentation, without ids.  Rows that repeat key and text get equal ones.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(model)
    name = model.rsplit("/", 1)[-1]

    def sample(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(SparkFiles.get(name))
        for batch in batches:
            keys, seeds, texts = (batch.column(k) for k in range(3))
            held = begin = 0
            for end in range(1, len(batch) + 1):
                held += len(texts[end - 1].as_buffer() or b"") if texts[end - 1].is_valid else 0
                if held >= SLICE_BYTES // 2 or end == len(batch):
                    yield _sample(vocabulary, keys.slice(begin, end - begin), seeds.slice(begin, end - begin).to_pylist(), texts.slice(begin, end - begin).to_pylist(), count)
                    begin, held = end, 0

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(F.col(key).alias("doc_id"), F.xxhash64(F.lit(seed), key).alias("seed"), F.col(text).alias("text")).mapInArrow(
        sample, f"doc_id {kind}, sample int, ids array<int>, log_prob double, log_inclusion double, decoded boolean")


def _sample(vocabulary: Vocabulary, keys: pa.Array, seeds: list[int], texts: list[str | None], count: int) -> pa.RecordBatch:
    spelt, bounds = [], [0]
    for text in texts:
        spelt += _UNITS.findall(SPACE + text.replace(" ", SPACE)) if text else ()
        bounds.append(len(spelt))
    known = {x: k for k, x in enumerate(dict.fromkeys(spelt))}
    units = np.fromiter(map(known.__getitem__, spelt), np.int64, len(spelt))
    lattice = Lattice(vocabulary, list(known))
    states, sizes = lattice.first_states[units], np.diff(bounds)
    own = np.repeat(np.array(seeds, np.int64).view(np.uint64), sizes) + (np.arange(len(units)) - np.repeat(bounds[:-1], sizes)).astype(np.uint64) * _UNIT_STEP
    walks = [lattice.walk(states, mix(own + np.uint64(k))) for k in range(count)]
    rows, numbers, ids, logs, included, decoded = [], [], [], [], [], []
    for row, text in enumerate(texts):
        for number, (path, log, inclusion) in enumerate(draw(lattice, walks, bounds[row], bounds[row + 1], seeds[row] & (1 << 63) - 1, count)):
            rows.append(row)
            numbers.append(number)
            ids.append(_spelt_out(vocabulary, lattice.ids[path]))
            logs.append(log)
            included.append(inclusion)
            decoded.append(vocabulary.decode(ids[-1].tolist()) == (text or ""))
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int64)).cast(pa.int32()))
    return pa.RecordBatch.from_arrays([keys.take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), lists, pa.array(logs, pa.float64()), pa.array(included, pa.float64()),
                                       pa.array(decoded, pa.bool_())], ["doc_id", "sample", "ids", "log_prob", "log_inclusion", "decoded"])


def _spelt_out(vocabulary: Vocabulary, ids: np.ndarray) -> np.ndarray:
    """Ids with every letter that no piece covers as the ids of its bytes."""
    odd = np.flatnonzero(ids < 0)
    if not len(odd):
        return ids
    parts, before = [], 0
    for k in odd.tolist():
        parts += [ids[before:k], vocabulary.byte_ids[list(chr(-ids[k]).encode("utf-8", "replace"))]]
        before = k + 1
    return np.concatenate((*parts, ids[before:]))
