"""A uniform shuffle of all rows into shards of exact sizes.

How many rows each input block sends to each shard is drawn first, from the
multivariate hypergeometric distribution that a uniform shuffle has.  Every
block permutes its rows and deals them out by these counts; every shard then
permutes what it got.  All orders are equally likely, and no shard is ever over
or under its size.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taskpulse.llm.store import saved

MAX_BLOCKS = 4096  # bounds the matrix, which every task gets
RUN_ROWS = 1_000_000


def draw_hypergeometric(rng: random.Random, good: int, bad: int, drawn: int) -> int:
    """How many of ``drawn`` items, taken without return from ``good + bad``, are good; for any size.

    Rejection from an envelope that holds for every log-concave distribution.
    """
    low, high = max(0, drawn - bad), min(good, drawn)
    if low == high:
        return low
    choose = lambda n, k: math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
    whole = choose(good + bad, drawn)
    chance = lambda k: math.exp(choose(good, k) + choose(bad, drawn - k) - whole)
    mode = min(high, max(low, (drawn + 1) * (good + 1) // (good + bad + 2)))
    top = chance(mode)
    width = 1 + top / 2
    while True:
        if rng.random() <= width / (1 + width):
            far = rng.random() * width / top
        else:
            far = (width - math.log(1 - rng.random())) / top
        k = mode + rng.choice((-1, 1)) * round(far)
        if low <= k <= high and rng.random() * min(1.0, math.exp(width - top * far)) <= chance(k) / top:
            return k


def draw_matrix(rows: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows that each block sends to each shard; lines sum to ``rows``, columns to ``shards``."""
    rng, room, matrix = random.Random(seed), list(shards), []
    for count in rows:
        line, left, others = [], count, sum(room)
        for k, size in enumerate(room):
            others -= size
            line.append(draw_hypergeometric(rng, size, others, left))
            left -= line[-1]
            room[k] -= line[-1]
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 17) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (0, 1, ... within the shard) to every row.

    Shard sizes differ by one row at most.  Every row counts for itself, so
    repeated rows and nulls in any column change nothing.  Columns named
    ``shard`` and ``slot`` are replaced.  The same stored input and seed give
    the same result.
    """
    spark, columns = rows.sparkSession, [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    held = saved(rows.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"), F.monotonically_increasing_id().alias("at"),
                             F.pmod(F.spark_partition_id(), F.lit(MAX_BLOCKS)).alias("block")), "shards")
    counts = {r.block: r.n for r in held.groupBy("block").agg(F.count("*").alias("n")).collect()}  # at most MAX_BLOCKS
    total, blocks = sum(counts.values()), sorted(counts)
    sizes = [total * (k + 1) // shards - total * k // shards for k in range(shards)]
    dealt = []
    for block, line in zip(blocks, draw_matrix([counts[b] for b in blocks], sizes, seed), strict=True):
        dealt.append({"block": block, "upto": [sum(line[:k + 1]) for k in range(shards)]})
    matrix = spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(dealt)), "array<struct<block int, upto array<long>>>")).alias("m")).select("m.*")

    place = F.row_number().over(Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "at"), "at"))
    sent = held.withColumn("place", place).join(F.broadcast(matrix), "block").select(
        "row", "at", F.size(F.filter("upto", lambda end: end < F.col("place"))).alias("shard"))

    # A shard's order is cut into runs by the leading part of the random key, so that no task sorts a whole shard.
    runs = max(1, math.ceil(total / shards / RUN_ROWS))
    key = F.xxhash64(F.lit(seed + 1), "at")
    sent = saved(sent.withColumn("key", key).withColumn("run", F.floor((F.shiftrightunsigned("key", 11) / float(1 << 53)) * runs).cast("int")), "shards")
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = sent.groupBy("shard", "run").agg(F.count("*").alias("n")).select(
        "shard", "run", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = F.row_number().over(Window.partitionBy("shard", "run").orderBy("key", "at"))
    return sent.withColumn("within", within).join(starts, ["shard", "run"]).select(
        "row.*", "shard", (F.col("start") + F.col("within") - 1).alias("slot"))
