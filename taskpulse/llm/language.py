"""Language identification by rank-order n-gram profiles.

A profile lists the most frequent 1- to 3-letter sequences of a language in
order.  A document is compared with each profile by the out-of-place distance:
the sum, over the document's own most frequent sequences, of how far each lies
from its place in the profile.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROFILE_SIZE = 300
TRAINING_ROWS = 20_000
UNKNOWN = "und"
_GAP = 1  # stands for everything between two words


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct sequences of a text, packed into integers, and their counts."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    if not letter.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    line = np.full(len(points) + 2, _GAP, np.int64)
    line[1:-1][letter] = points[letter]
    line = line[np.concatenate(([True], (line[1:] != _GAP) | (line[:-1] != _GAP)))]
    inner = line[1:-1] != _GAP
    pairs = line[:-1] << 21 | line[1:]
    return np.unique(np.concatenate((line[line != _GAP], pairs, (pairs[:-1] << 21 | line[2:])[inner])), return_counts=True)


def most_frequent(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent sequences in order; ties go by their letters."""
    return grams[np.lexsort((grams, -counts))[:size]]


def train_profiles(labelled: DataFrame, text: str = "text", lang: str = "lang", size: int = PROFILE_SIZE,
                   max_rows: int = TRAINING_ROWS) -> dict[str, list[int]]:
    """Profiles of all languages in ``labelled``, each from about ``max_rows`` texts at most.

    Rows without a text or language are left out.  Which rows are taken
    depends on their text alone.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    share = rows.groupBy("lang").agg(F.least(F.lit(1.0), max_rows / F.count("*")).alias("share"))
    picked = rows.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.col("share") * (1 << 20)).select("lang", "text")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, dict[int, int]] = {}
        for batch in batches:
            for name, body in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
                own = totals.setdefault(name, {})
                for gram, n in zip(*(x.tolist() for x in ngrams(body.as_py())), strict=True):
                    own[gram] = own.get(gram, 0) + n
        for name, own in totals.items():
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(own)), pa.array(list(own), pa.int64()),
                                              pa.array(list(own.values()), pa.int64())], ["lang", "gram", "n"])

    counted = picked.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    profiles: dict[str, list[int]] = {}
    for row in counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).orderBy("lang", "rank").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


class Identifier:
    """Compares texts with language profiles."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size, self.names = size, sorted(profiles)
        self.grams = np.unique(np.array([g for own in profiles.values() for g in own], np.int64))
        self.places = np.full((len(self.names), len(self.grams) + 1), -1, np.int64)
        for k, name in enumerate(self.names):
            self.places[k, np.searchsorted(self.grams, profiles[name])] = np.arange(len(profiles[name]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The language and, from 0 to 1, how well its profile fits; ``und`` and 0 without letters."""
        own = most_frequent(*ngrams(text), self.size)
        if not len(own) or not self.names:
            return UNKNOWN, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        places = self.places[:, at]
        distance = np.where(places < 0, self.size, np.abs(places - np.arange(len(own)))).sum(1)
        best = int(distance.argmin())
        return self.names[best], float(1 - distance[best] / (self.size * len(own)))


def identify(docs: DataFrame, profiles: dict[str, list[int]], text: str = "text",
             names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """Add the predicted language and its score to every row, in columns of these ``names``; what has them is replaced.

    A null text, or one without any letter, gets ``und`` and score 0.  Equal
    distances go to the first language by name.
    """
    docs = docs.drop(*names)
    schema = T.StructType([*docs.schema, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Identifier(profiles)
        for batch in batches:
            found = [model(x.as_py()) for x in batch.column(batch.schema.get_field_index(text))]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())],
                schema.fieldNames())

    return docs.mapInArrow(predict, schema)
