"""Top-k search against scores of all pairs; all vectors are made up for the tests."""

import math
import random

import pytest
from pyspark.sql import functions as F

from taskpulse.llm import top_k


def expected(rows, is_query, k, scale=256):
    good = [(i, [math.floor(scale * x) for x in v]) for i, v in rows if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, v in good:
        if is_query(i):
            best = sorted((-sum(a * b for a, b in zip(v, w)), j) for j, w in good if j != i and len(w) == len(v))[:k]
            found |= {(i, rank, j, -score) for rank, (score, j) in enumerate(best, 1)}
    return found


def vectors():
    rng = random.Random(2)
    rows = [(i, [rng.gauss(0, 0.2) for _ in range(8)]) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 420)]  # copies, so that many scores are equal
    rows += [(500, None), (501, [None] * 8), (502, [math.nan] * 8), (503, [math.inf] + [0.0] * 7), (510, [0.0] * 8), (None, [0.1] * 8)]
    return rows + [(520, []), (530, []), (540, [0.5, -0.5]), (541, [1.0, 1.0]), (550, [1000.0] * 8), (551, [-3e5] * 8)]


@pytest.mark.parametrize("k, bins, block", [(5, 512, 1 << 14), (3, 64, 20), (130, 4096, 1 << 14)])
def test_equals_scores_of_all_pairs(spark, k, bins, block):
    table = spark.createDataFrame([(i, v, "x") for i, v in vectors()], "vec_id long, embedding array<double>, query string").repartition(6)
    found = [tuple(r) for r in top_k.search_top_k(table, F.col("vec_id") % 10 == 0, k, bins=bins, block_queries=block).collect()]
    want = expected(vectors(), lambda i: i % 10 == 0, k)
    assert len(found) == len(set(found)) and set(found) == want


def test_repeated_rows_and_empty_tables(spark):
    schema = "vec_id long, embedding array<float>"
    assert top_k.search_top_k(spark.createDataFrame([], schema), F.col("vec_id") == 0).count() == 0
    rows = [(0, [1.0]), (0, [1.0]), (1, [2.0]), (1, [2.0]), (2, [3.0])]
    found = top_k.search_top_k(spark.createDataFrame(rows, schema), F.col("vec_id") == 0, 2, scale=1).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 2, 3), (0, 2, 1, 2)]


def test_scores_beyond_64_bits_are_refused(spark):
    table = spark.createDataFrame([(0, [1e12]), (1, [1e12])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="64 bits"):
        top_k.search_top_k(table, F.col("vec_id") == 0).count()
