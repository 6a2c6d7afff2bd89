"""Benchmark questions in a corpus, also with their numbers, names and units replaced.

Texts are turned into templates: numbers, names and units become placeholders.
Windows of template words are joined with those of the benchmark by their
hashes, which gives each document the items that it may hold.  Only these are
compared with it: what fills the placeholders must do so consistently, so that
one filler of the question always stands for the same filler in the document.
Quotes are found by their words alone, also where they hold only a part of a
long item.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm import words
from taskpulse.llm.store import free_name, saved

WINDOW, LITERAL_WORDS, LEAST_SHARE = 8, 4, 0.5
QUOTED_WORDS = 13  # so many words in a row, or a shorter item as a whole, are a quote
PHRASE_WORDS = 5  # an item of fewer words must fill a sentence or line, as it may be a common expression
ITEMS_AT_ONCE = 1_000  # about so many items at most are compared with a document in one go
PLACES = 1 << 27  # bits in the table of benchmark windows that every task holds

#: Units of measure, time and money that may follow a number.
UNITS = ("mm cm m km in ft yd mi inch inches foot feet yard yards mile miles meter meters metre metres kilometer kilometers "
         "g kg mg lb lbs oz gram grams kilogram kilograms pound pounds ounce ounces ton tons l ml liter liters litre litres gallon gallons "
         "s sec second seconds min minute minutes h hour hours day days week weeks month months year years "
         "dollar dollars cent cents euro euros usd eur percent degrees mph kmh").split()

_VALUES = words.fold_case()
_GAP = np.ones(256, bool)
_GAP[[*b"0123456789", *range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = False
_NUMBER, _NAME, _UNIT = (np.uint64(k) for k in (1, 2, 3))


def _among(codes: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


_DIGIT, _UPPER, _LOWER, _STOP = _among(b"0123456789"), _among(bytes(range(65, 91))), _among(bytes(range(97, 123))), _among(b".!?:;\n\"")


def _unit_hashes() -> np.ndarray:
    data, offsets = np.frombuffer("".join(UNITS).encode(), np.uint8), np.cumsum([0, *map(len, UNITS)])
    return words.hash_spans(data, offsets[:-1], offsets[1:], _VALUES)


def templates(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Template words in two readings, what they stand for, the number of words before each row, and which words start a sentence or line.

    A name is a capitalised word.  At the start of a sentence it may be any
    other word too: the first reading takes it as that, the second as a name.
    """
    starts, ends, bounds = words.find_words(data, offsets, _GAP)
    fillers = words.hash_spans(data, starts, ends, _VALUES)
    if not len(starts):
        return fillers, fillers, fillers, bounds, np.zeros(0, bool)
    sums = lambda table: np.concatenate(([0], np.cumsum(table[data])))
    digits, stops = sums(_DIGIT), sums(_STOP)
    number = digits[ends] - digits[starts] == ends - starts
    follows = np.ones(len(starts), bool)
    follows[np.minimum(bounds[:-1], len(starts) - 1)] = False  # a row's first word
    before = np.concatenate(([0], ends[:-1]))
    second = np.minimum(starts + 1, len(data) - 1)
    capital = _UPPER[data[starts]] & _LOWER[data[second]] & (ends - starts > 1)
    begins = ~follows | (stops[starts] != stops[before])
    name = capital & ~begins
    unit = np.isin(fillers, _unit_hashes()) & follows & np.concatenate(([False], number[:-1]))
    plain, named = (np.select([number, x, unit], [_NUMBER, _NAME, _UNIT], fillers) for x in (name, capital))
    return plain, named, fillers, bounds, begins


def _windows(template: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each window, and whether it has enough literal words to tell anything."""
    literal = np.concatenate(([0], np.cumsum(template > _UNIT)))
    return words.hash_windows(template, WINDOW), literal[WINDOW:] - literal[:-WINDOW] >= LITERAL_WORDS


class Questions:
    """The template windows of benchmark items, and the runs of words that quote them."""

    def __init__(self, items: Sequence[tuple[int, str]]):
        self.ids = [k for k, _ in items]
        self.parts, hashes, places = [], [], []
        quotes: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
        for number, (_, text) in enumerate(items):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            plain, named, fillers, _, _ = templates(data, np.array([0, len(data)]))
            if size := min(len(fillers), QUOTED_WORDS):
                own = words.hash_windows(fillers, size)
                quotes[size].append((own, np.stack((np.full(len(own), number), np.arange(len(own))))))
            telling = np.zeros(0, bool)
            for reading, template in enumerate((plain, named)):
                if len(template) >= WINDOW:
                    own, enough = _windows(template)
                    telling = telling if reading else enough
                    hashes.append(own[enough])
                    places.append(np.stack((np.full(enough.sum(), number), np.flatnonzero(enough), np.full(enough.sum(), reading))))
            self.parts.append((plain, named, fillers, int(telling.sum())))
        hashes, places = np.concatenate(hashes or [np.zeros(0, np.uint64)]), np.concatenate(places, 1) if places else np.zeros((3, 0), int)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.places = hashes[order], places[:, order]
        self.quotes = {}
        for size, found in quotes.items():
            own, places = (np.concatenate(x, axis=-1) for x in zip(*found, strict=True))
            order = np.argsort(own, kind="stable")
            self.quotes[size] = own[order], places[:, order]

    def quoted_in(self, fillers: np.ndarray, bounds: np.ndarray, begins: np.ndarray) -> set[tuple[int, int, int]]:
        """Row, item and shift of every quote."""
        found, edges = set(), _quotes_end(begins, bounds)
        for size, (known, places) in self.quotes.items():
            hashes = words.hash_windows(fillers, size)
            at = np.flatnonzero(known[np.minimum(np.searchsorted(known, hashes), len(known) - 1)] == hashes)
            rows = np.searchsorted(bounds, at, "right") - 1
            inside = at + size <= bounds[rows + 1]
            if size < PHRASE_WORDS:
                inside &= edges[at] & edges[at + size]
            at, rows = at[inside], rows[inside]
            for place, row, left, right in zip(at.tolist(), rows.tolist(), np.searchsorted(known, hashes[at], "left"), np.searchsorted(known, hashes[at], "right"), strict=True):
                found.update((row, item, place - own) for item, own in places[:, left:right].T.tolist())
        return found

    def found_in(self, fillers: np.ndarray, at: np.ndarray, hashes: np.ndarray) -> tuple[list[tuple[int, float]], set[tuple[int, int]]]:
        """Items whose windows the text has, with the share found, and item and shift where fillers contradict each other.

        ``at`` and ``hashes`` are the text's windows that match any.
        """
        by_shift: dict[tuple[int, int], tuple[set[int], set[int]]] = defaultdict(lambda: (set(), set()))
        for place, left, right in zip(at, np.searchsorted(self.hashes, hashes, "left"), np.searchsorted(self.hashes, hashes, "right"), strict=True):
            for item, own, reading in self.places[:, left:right].T.tolist():
                by_shift[item, int(place) - own][reading].add(own)
        covered: dict[int, set[int]] = defaultdict(set)
        refuted = set()
        for (item, shift), (as_plain, as_named) in by_shift.items():
            plain, named, asked_fillers, _ = self.parts[item]
            # Capitalised words that start a sentence count as names if all that they stand for agrees with it.
            for asked, places in ((named, as_plain | as_named), (plain, as_plain)):
                stands_for: dict[int, set[int]] = defaultdict(set)
                for k in {p + j for p in places for j in range(WINDOW)}:
                    if asked[k] <= _UNIT:
                        stands_for[int(asked_fillers[k])].add(int(fillers[k + shift]))
                if all(len(x) == 1 for x in stands_for.values()):
                    covered[item] |= places
                    break
            else:
                refuted.add((item, shift))
        return sorted((self.ids[k], len(x) / self.parts[k][3]) for k, x in covered.items()), refuted


def _quotes_end(begins: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Before which words, and after the last, a sentence, line or row begins or ends."""
    edges = np.append(begins, True)
    edges[bounds] = True
    return edges


def _keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Join keys of quotes of ``size`` words, or of template windows for 0."""
    return words.mix(hashes ^ np.uint64(size))


def _asked_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The join keys of every item: of its quotes, with their size, and of its telling template windows, with their number."""
    for batch in batches:
        for item, text in zip(batch.column("item").to_pylist(), batch.column("question").to_pylist(), strict=True):
            data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
            plain, named, fillers, _, _ = templates(data, np.array([0, len(data)]))
            size = min(len(fillers), QUOTED_WORDS)
            quotes = np.unique(_keys(words.hash_windows(fillers, size), size)) if size else np.zeros(0, np.uint64)
            lines = [(quotes, np.zeros(len(quotes), np.int64), size, 0)]
            if len(plain) >= WINDOW:
                count = int(_windows(plain)[1].sum())
                for template in (plain, named):
                    hashes, telling = _windows(template)
                    lines.append((_keys(hashes[telling], 0), np.flatnonzero(telling), 0, count))
            for keys, places, size, count in lines:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys), item)), pa.array(keys.view(np.int64)), pa.array(places),
                                                  pa.array(np.full(len(keys), size)), pa.array(np.full(len(keys), count))], ["item", "key", "place", "size", "of"])


def _lookups(items: DataFrame, least_share: float) -> DataFrame:
    """Keys of which a document with an item has at least one: ``key``, ``item``, ``size``.

    A document with ``least_share`` of an item's windows has one of any set that
    leaves out fewer than these.  The windows that most other items have too,
    such as those of common instructions, are left out.
    """
    asked = saved(items.mapInArrow(_asked_windows, "item long, key long, place long, size long, of long"), "asked-windows")
    windows = asked.where("size = 0")
    shared = windows.groupBy("key").agg(F.count("*").alias("shared"))
    places = windows.join(shared, "key").groupBy("item", "place", "of").agg(F.sum("shared").alias("shared"), F.collect_set("key").alias("keys"))
    number = F.row_number().over(Window.partitionBy("item").orderBy("shared", "place"))
    needed = F.ceil(F.col("of") * F.lit(least_share) - F.lit(1e-9))
    rare = places.withColumn("number", number).where(F.col("number") <= F.col("of") - needed + 1)
    return saved(asked.where("size > 0").select("key", "item", "size").unionByName(
        rare.select(F.explode("keys").alias("key"), "item", F.lit(0).cast("long").alias("size"))).distinct(), "benchmark-windows")


def _table_of(lookups: DataFrame) -> np.ndarray:
    """A bit for every place that a key falls on, 64 to a number; its size does not depend on the benchmark's."""
    number = F.shiftright(F.col("key").bitwiseAND(PLACES - 1), 6).alias("number")
    found = lookups.groupBy(number).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("bits")).toArrow()
    table = np.zeros(PLACES // 64, np.uint64)
    table[found.column("number").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _search(sent: Broadcast, sizes: list[int]):
    """Texts that may have windows of the benchmark, with the keys of these."""

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = sent.value
        for batch in batches:
            for first, _, data, offsets in words.slices(batch.column("text")):
                plain, named, fillers, bounds, begins = templates(data, offsets)
                edges, rows, keys = _quotes_end(begins, bounds), [], []
                for size in sizes:
                    width = size or WINDOW
                    for template in (fillers,) if size else (plain, named):
                        if len(template) < width:
                            continue
                        hashes, telling = (words.hash_windows(template, size), True) if size else _windows(template)
                        own = _keys(hashes, size)
                        place = own & np.uint64(PLACES - 1)
                        at = np.flatnonzero(telling & ((table[(place >> np.uint64(6)).astype(np.int64)] >> (own & np.uint64(63))) & np.uint64(1) > 0))
                        row = np.searchsorted(bounds, at, "right") - 1
                        inside = at + width <= bounds[row + 1]
                        if 0 < size < PHRASE_WORDS:
                            inside &= edges[at] & edges[at + size]
                        rows.append(row[inside])
                        keys.append(own[at[inside]].view(np.int64))
                if not sum(map(len, rows)):
                    continue
                found = np.unique(np.stack((np.concatenate(rows), np.concatenate(keys))), axis=1)
                own, starts = np.unique(found[0], return_index=True)
                lists = pa.ListArray.from_arrays(pa.array(np.append(starts, found.shape[1]).astype(np.int32)), pa.array(found[1]))
                texts = batch.select(["text_key", "text"]).take(pa.array(own + first))
                yield pa.RecordBatch.from_arrays([*texts.columns, lists], ["text_key", "text", "keys"])

    return search


@lru_cache(256)
def _questions(items: tuple[tuple[int, str], ...]) -> Questions:
    return Questions(items)


def _leaks_in(text: str, asked: Questions, least_share: float) -> list[int]:
    """The ids of the items that a text holds."""
    data = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    plain, named, fillers, bounds, begins = templates(data, np.array([0, len(data)]))
    places, matched = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for template in (plain, named) if len(plain) >= WINDOW and len(asked.hashes) else ():
        hashes, telling = _windows(template)
        near = np.minimum(np.searchsorted(asked.hashes, hashes), len(asked.hashes) - 1)
        at = np.flatnonzero(telling & (asked.hashes[near] == hashes))
        places.append(at)
        matched.append(hashes[at])
    shares, refuted = asked.found_in(fillers, np.concatenate(places), np.concatenate(matched))
    quoted = {asked.ids[item] for _, item, shift in asked.quoted_in(fillers, bounds, begins) if (item, shift) not in refuted}
    return sorted(quoted | {k for k, share in shares if share >= least_share})


def _compare(least_share: float):
    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_leaks_in(text, _questions(tuple(sorted((x["item_id"], x["question"]) for x in items))), least_share)
                     for text, items in zip(batch.column("text").to_pylist(), batch.column("items").to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), pa.array(found, pa.list_(pa.int64()))], ["text_key", "found"])

    return compare


def mark_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", least_share: float = LEAST_SHARE,
               name: str = "leaked_items") -> DataFrame:
    """Add ``leaked_items``: ids of the benchmark items of which a row has at least ``least_share`` of the windows, or a quote.

    A quote is ``QUOTED_WORDS`` words in a row, or the whole of a shorter item;
    one of fewer than ``PHRASE_WORDS`` words must fill a sentence or line.  It does not count where the words around it are the
    item's with contradictory fillers.  ``benchmark`` has ``item_id`` and ``text``; items
    without words, and null texts, match nothing.  Equal texts are compared
    once.  The column is called ``name``; one of that name is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop(name)
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").alias("question")).dropna().distinct()
    items = saved(items.withColumn("item", F.xxhash64("item_id", "question")), "benchmark")
    lookups = _lookups(items, least_share)
    sizes = sorted(r.size for r in lookups.select(F.col("size").alias("size")).distinct().collect())
    sent = spark.sparkContext.broadcast(_table_of(lookups))
    text_key = F.sha2(F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8"), 256)
    near = saved(docs.where(F.col(text).isNotNull()).select(text_key.alias("text_key"), F.col(text).alias("text")).mapInArrow(
        _search(sent, sizes), "text_key string, text string, keys array<long>"), "texts-with-windows")
    sent.unpersist()

    blocks = F.lit(-(-items.count() // ITEMS_AT_ONCE) or 1)
    pairs = near.select("text_key", F.explode("keys").alias("key")).distinct().join(lookups.select("key", "item").distinct(), "key").select("text_key", "item").distinct()
    asked = pairs.join(items, "item").groupBy("text_key", F.pmod("item", blocks).alias("block")).agg(F.collect_list(F.struct("item_id", "question")).alias("items"))
    once = near.groupBy("text_key").agg(F.first("text").alias("text"))
    found = once.join(asked, "text_key").select("text_key", "text", "items").mapInArrow(_compare(least_share), "text_key string, found array<long>")
    leaks = saved(found.where("size(found) > 0").groupBy("text_key").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found")), "leaks")

    none = F.array().cast("array<long>")
    key = free_name(docs.withColumn(name, none), "text_key")
    marked = docs.withColumn(key, text_key).join(leaks.select(F.col("text_key").alias(key), F.col("found").alias(name)), key, "left")
    return marked.drop(key).withColumn(name, F.coalesce(F.col(name), none))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` in which no benchmark item is found."""
    name = free_name(docs, "leaked_items")
    return mark_leaks(docs, benchmark, text, name=name).where(F.size(name) == 0).drop(name)
