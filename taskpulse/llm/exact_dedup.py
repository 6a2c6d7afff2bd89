"""Exact duplicates by deterministic naming of text blocks.

Texts are cut into blocks of fixed size.  The distinct blocks are sorted and
numbered, then the distinct pairs of adjacent numbers are, and so on until one
number is left for each text.  Numbers stand for contents, not for hashes: two
texts get the same one exactly if they are equal.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.llm.store import keep_rows, saved, text_hash

BLOCK_BYTES = 16_384


def normalised(text: str | Column) -> Column:
    """The text with every run of white space as one space; null counts as empty.

    Runs that are one space already are not touched.
    """
    column = F.col(text) if isinstance(text, str) else text
    return F.coalesce(F.regexp_replace(column, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "), F.lit(""))


def name_texts(docs: DataFrame, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One line per row of ``docs``: ``level`` and ``name`` are the text's identity, ``row`` is unique."""
    bodies = docs.select("doc_id", text_hash(text).alias("text_hash"), F.encode(normalised(text), "UTF-8").alias("body"))
    last = F.greatest(F.lit(0), F.floor((F.length("body") - 1) / block_bytes).cast("int"))
    blocks = F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(F.col("body"), k * block_bytes + 1, F.lit(block_bytes)))

    for seed in count():
        # Blocks are sorted by hash, and numbered once no two of them share one; else another hash is taken.
        # Equal blocks merge where they lie, before their contents are moved.
        hashed = lambda block, seed=seed: F.xxhash64(F.lit(seed), block)
        contents = bodies.select(F.explode(blocks).alias("block")).groupBy(hashed(F.col("block")).alias("hash")).agg(
            F.size(F.collect_set("block")).alias("contents"))
        numbers = saved(contents.sortWithinPartitions("hash").withColumn("name", F.monotonically_increasing_id()), "names")
        if numbers.where("contents > 1").isEmpty():
            break
    texts = saved(bodies.select("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"), F.sha2("body", 256).alias("text_sha256"),
                                F.transform(blocks, lambda block: hashed(block)).alias("hashes")), "texts")
    current = saved(texts.select("row", F.size("hashes").alias("left"), F.posexplode("hashes").alias("place", "hash"))
                    .join(numbers, "hash").select("row", "left", "place", "name"), "names")

    named = current.where("left = 1").select("row", F.lit(0).alias("level"), "name")
    for level in count(1):
        if (rest := current.where("left > 1")).isEmpty():
            break
        at = lambda odd: F.max(F.when(F.col("place") % 2 == odd, F.col("name")))
        pairs = saved(rest.groupBy("row", F.ceil(F.col("left") / 2).cast("int").alias("left"), F.floor(F.col("place") / 2).cast("int").alias("place"))
                      .agg(at(0).alias("a"), F.coalesce(at(1), F.lit(-1)).alias("b")), "pairs")
        numbers = saved(pairs.select("a", "b").distinct().sortWithinPartitions("a", "b").withColumn("name", F.monotonically_increasing_id()), "names")
        current = saved(pairs.join(numbers, ["a", "b"]).select("row", "left", "place", "name"), "names")
        named = named.unionByName(current.where("left = 1").select("row", F.lit(level).alias("level"), "name"))
    return texts.drop("hashes").join(named, "row")


def find_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """One line per row of ``docs``: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` and ``text_hash``.

    Of equal texts, the row with the smallest ``doc_id`` is kept; rows without
    an id come last, and of rows that repeat an id one is kept.  Null and
    empty texts are equal.
    """
    named = saved(name_texts(docs, text), "identities")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    groups = saved(named.groupBy("level", "name").agg(first.alias("first"), F.count("*").alias("group_size")), "groups")
    return named.join(groups, ["level", "name"]).select(
        "doc_id", F.col("first.doc_id").alias("keep_id"), "group_size", (F.col("row") == F.col("first.row")).alias("kept"), "text_sha256", "text_hash")


def drop_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that :func:`find_duplicates` keeps, with all their columns."""
    found = find_duplicates(docs, text)
    return keep_rows(docs, found.groupBy("doc_id", "text_hash").agg(
        F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).where("kept"), text)
