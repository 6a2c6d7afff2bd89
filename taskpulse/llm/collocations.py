"""Collocations: frequent phrases of two to four words that hold together, found by dynamic itemset counting.

The texts lie in shards that are scanned in turn, over and over.  Single words
are counted from the start.  A longer phrase is counted as soon as the phrases
without its last and without its first word have both been seen often enough,
from the next shard on, until it has been through every shard once.  Phrases of
all lengths are so counted side by side, and most of them never.

What has been seen often enough is marked, with the step of it, in a table of
fixed size that phrases share by hash.  A wrong mark costs a needless count, no
more.  Until the end phrases go by keys of 64 bits; only frequent ones are
spelled out.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.config import work_dir
from taskpulse.llm import words
from taskpulse.llm.store import saved

SHARDS = 2
MARKS = 1 << 25  # places in the table of frequent phrases, a byte each
EARLY = 16  # one text in so many is read first to spell out phrases
RANKED_PARTS = 64  # of each language's phrases, ranked apart first
UNKNOWN_LANGUAGE = "und"

#: Bytes that end a piece of text; no phrase goes across them.
BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_VALUES = words.fold_case()


def _salt(lang: str) -> int:
    return int.from_bytes(hashlib.blake2b(lang.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little")


class Phrases:
    """The words of some texts, and keys of the phrases that begin at each."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, salts: np.ndarray):
        self.data = data
        self.starts, self.ends, bounds = words.find_words(data, offsets, _GAPS)
        self.rows = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
        self.pieces = np.cumsum(BREAKS[data])[self.starts] + self.rows
        self.hashes, self.salts = words.hash_spans(data, self.starts, self.ends, _VALUES), salts
        self.keys, self.whole = [], []

    def lengthen(self) -> None:
        """Add the keys of phrases one word longer, and whether these lie within a piece."""
        n = len(self.keys) + 1
        keys = words.hash_windows(self.hashes, n)
        self.keys.append(words.mix(keys ^ self.salts[self.rows[:len(keys)]] ^ np.uint64(n)))
        self.whole.append(self.pieces[:len(keys)] == self.pieces[n - 1:][:len(keys)])

    def spelled(self, firsts: np.ndarray, n: int) -> pa.Array:
        """The phrases of ``n`` words from these words on, in lower case, with one space between words."""
        solid = ~_GAPS[self.data]
        solid[self.ends[self.ends < len(self.data)]] = True
        clean = np.where(_GAPS[self.data], 0x20, self.data)[solid]
        clean = np.where((clean >= ord("A")) & (clean <= ord("Z")), clean + 32, clean).astype(np.uint8)
        place = np.append(0, np.cumsum(solid))
        starts, ends = place[self.starts[firsts]], place[self.ends[firsts + n - 1]]
        offsets = np.append(0, np.cumsum(ends - starts))
        letters = clean[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], ends - starts)]
        return pa.Array.from_buffers(pa.large_string(), len(firsts), [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)]).cast(pa.string())


def _read(batch: pa.RecordBatch) -> Iterator[tuple[Phrases, pa.Array]]:
    langs = batch.column("lang")
    known = langs.dictionary_encode()
    salts = np.array([_salt(x) for x in known.dictionary.to_pylist()], np.uint64)[known.indices.to_numpy(zero_copy_only=False)] if len(langs) else np.zeros(0, np.uint64)
    for first, last, data, offsets in words.slices(batch.column("text")):
        yield Phrases(data, offsets, salts[first:last]), langs.slice(first, last - first)


def _packed(marks: np.ndarray) -> bytes:
    """Most places are free, so what is sent to the tasks is small."""
    return zlib.compress(marks, 1)


def _unpacked(sent: Broadcast) -> np.ndarray:
    return np.frombuffer(zlib.decompress(sent.value), np.uint8)


def _marked(marks: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return marks[(keys & np.uint64(len(marks) - 1)).astype(np.int64)]


def _count_active(step: int, sent: Broadcast, longest: int, shards: int):
    """Counts the phrases whose turn through all shards includes this step."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = _unpacked(sent)
        for batch in batches:
            for found, _ in _read(batch):
                for n in range(1, longest + 1):
                    if n > 1:
                        parts = _marked(marks, found.keys[n - 2])
                        if not parts.any():
                            break  # nor can longer ones be active
                    found.lengthen()
                    keys, active = found.keys[n - 1], found.whole[n - 1]
                    since = np.zeros(len(keys), np.uint8)
                    if n > 1:
                        since = np.maximum(parts[:-1], parts[1:])[:len(keys)]
                        active = active & (parts[:-1] > 0)[:len(keys)] & (parts[1:] > 0)[:len(keys)]
                    active = active & (step - since.astype(np.int64) < shards)
                    own, first, times = np.unique(keys[active], return_index=True, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(since[active][first].astype(np.int32)),
                                                      pa.array(np.full(len(own), n, np.int32)), pa.array(times)], ["key", "since", "words", "n"])

    return count


def _name_marked(sent: Broadcast, longest: int):
    """Spells out marked phrases, with 0 for ``n``; a line with an empty phrase counts the words of a language."""

    def name(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks, names = _unpacked(sent), ["key", "lang", "phrase", "n"]
        for batch in batches:
            for found, langs in _read(batch):
                used, times = np.unique(found.rows, return_counts=True)
                none = np.zeros(len(used), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(none), langs.take(pa.array(used)), pa.array([""] * len(used), pa.string()), pa.array(times)], names)
                for n in range(1, longest + 1):
                    found.lengthen()
                    at = np.flatnonzero(found.whole[n - 1] & (_marked(marks, found.keys[n - 1]) > 0))
                    own, first = np.unique(found.keys[n - 1][at], return_index=True)
                    yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), langs.take(pa.array(found.rows[at[first]])), found.spelled(at[first], n),
                                                      pa.array(np.zeros(len(own), np.int64))], names)

    return name


def _places(keys: DataFrame, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the marks of these keys are, and whether longer phrases may follow; there are no more of them than places."""
    place = F.col("key").bitwiseAND(MARKS - 1).cast("int").alias("place")
    found = keys.groupBy(place).agg(F.min("words").alias("words")).toArrow()
    return found.column("place").to_numpy(), found.column("words").to_numpy() < longest


def count_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, shards: int = SHARDS) -> DataFrame:
    """Every phrase of up to ``longest`` words that occurs ``least`` times or more in a language: ``lang``, ``phrase``, ``words``, ``n``.

    A line with 0 words and an empty phrase holds how many words a language
    has.  Null text counts as empty, and null language as ``und``.
    """
    spark = docs.sparkSession
    path = work_dir(spark, "shards")
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text"))
    number = F.monotonically_increasing_id()
    rows.where("text is not null").withColumn("shard", number % shards).withColumn("early", F.floor(number / shards) % EARLY == 0).write.partitionBy(
        "shard", "early").parquet(path)
    texts = spark.read.schema("lang string, text string, shard int, early boolean").parquet(path)

    marks = np.zeros(MARKS, np.uint8)
    held, frequent, step, last = None, None, 0, shards - 1
    while step <= last:
        sent = spark.sparkContext.broadcast(_packed(marks))
        counted = texts.where(F.col("shard") == step % shards).select("lang", "text").mapInArrow(
            _count_active(step, sent, longest, shards), "key long, since int, words int, n long")
        counts = (held.unionByName(counted) if held else counted).groupBy("key", "since", "words").agg(F.sum("n").alias("n"))
        # A rare phrase that has been through every shard is not needed again.
        counts = saved(counts.where((F.col("n") >= least) | (F.col("since") + shards > step + 1)), "phrase-counts")
        often = counts.where(F.col("n") >= least)
        places, grows = _places(often, longest)
        new = marks[places] == 0
        step += 1
        if (new & grows).any():
            last = max(last, step + shards - 1)
        marks[places[new]] = step
        held = counts.where(F.col("since") + shards > step)
        done = often.where(F.col("since") + shards <= step).select("key", "words", "n")
        frequent = frequent.unionByName(done) if frequent else done
        sent.unpersist()

    # Some of the texts have nearly all frequent phrases; the others are asked for the rest only.
    frequent, names = saved(frequent, "frequent"), None
    for early in (True, False):
        wanted = frequent.join(names, "key", "left_anti") if names else frequent
        marks = np.zeros(MARKS, np.uint8)
        marks[_places(wanted, longest)[0]] = 1
        sent = spark.sparkContext.broadcast(_packed(marks))
        found = texts.where(F.col("early") == early).select("lang", "text").mapInArrow(_name_marked(sent, longest), "key long, lang string, phrase string, n long")
        found = saved(found.groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")), "names")
        names = names.unionByName(found).groupBy("key", "lang", "phrase").agg(F.sum("n").alias("n")) if names else found
    sizes = names.where("phrase = ''").select("lang", "phrase", F.lit(0).alias("words"), "n")
    return saved(names.where("phrase <> ''").drop("n").join(frequent, "key").select("lang", "phrase", "words", "n").unionByName(sizes), "phrases")


def _with_cuts(phrases: DataFrame) -> DataFrame:
    """A line for every way to cut a phrase in two: after ``k`` words, into ``left`` and ``right``."""
    parts = F.split("phrase", " ")
    lines = phrases.where("words > 1").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    return lines.select("*", F.array_join(F.slice(parts, F.lit(1), F.col("k")), " ").alias("left"),
                        F.array_join(F.slice(parts, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("right"))


def _within_longer(phrases: DataFrame) -> DataFrame:
    """For phrases inside longer ones, how often the most frequent of these occurs: ``lang``, ``phrase``, ``longer``."""
    parts = F.split("phrase", " ")
    spans = F.expr("filter(flatten(transform(sequence(1, words), i -> transform(sequence(2, words), m -> named_struct('i', i, 'm', m)))),"
                   " s -> s.m < words and s.i + s.m - 1 <= words)")
    lines = phrases.where("words > 2").select("lang", "n", parts.alias("parts"), F.explode(spans).alias("s"))
    inner = lines.select("lang", F.array_join(F.slice("parts", F.col("s.i"), F.col("s.m")), " ").alias("phrase"), "n")
    return inner.groupBy("lang", "phrase").agg(F.max("n").alias("longer"))


def mine_collocations(docs: DataFrame, text: str = "text", lang: str = "lang", longest: int = 4, least: int = 30, inside: int = 80, top: int = 2000,
                      shards: int = SHARDS) -> DataFrame:
    """The ``top`` collocations of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n``, ``score``.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into
    words at spaces and tabs; A-Z count as a-z.  A phrase occurs ``a`` times.
    Cut in two parts that occur ``l`` and ``r`` times, it scores
    2,000,000 a / (l + r), rounded down; its weakest cut counts.  A phrase is
    left out if a longer one around it occurs ``inside`` percent as often.
    Ties go to the more frequent phrase, then to the first by its bytes.
    Languages without frequent phrases, and empty tables, have no lines.
    """
    counts = count_phrases(docs, text, lang, longest, least, shards)
    phrases = counts.where("words > 0")
    part = lambda side: phrases.select("lang", F.col("phrase").alias(side), F.col("n").alias(side[0]))
    cuts = _with_cuts(phrases).join(part("left"), ["lang", "left"]).join(part("right"), ["lang", "right"])
    score = F.expr("(2000000 * cast(n as decimal(20, 0))) div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    alone = weakest.join(_within_longer(phrases), ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer").cast("decimal(20,0)") * 100 < F.col("a").cast("decimal(20,0)") * inside))
    # A language may have any number of phrases: only the first ones of each part of them meet in one task.
    order = [F.desc("cut.score"), F.desc("a"), F.asc("phrase")]
    best = alone.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col("rank") <= top)
    sizes = counts.where("words = 0").select("lang", F.col("n").alias("n"))
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
