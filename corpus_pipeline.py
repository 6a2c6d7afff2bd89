"""From raw documents to training tokens: one stage after the other, each on all that the one before has kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.llm import decontaminate, exact_dedup, language, near_dedup, segmentation
from taskpulse.llm.queries import piece_model, table
from taskpulse.llm.store import free_name, saved

#: Below this fit, a text is in none of the languages known.
LEAST_LANGUAGE_SCORE = 0.1


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents without letters and those unlike every language of the corpus.

    If no language can be learnt, since no document has a label, all with letters are kept.
    """
    profiles = language.train_profiles(docs)
    if not profiles:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    names = free_name(docs, "lang_pred"), free_name(docs, "score")
    known = (F.col(names[0]) != language.UNKNOWN) & (F.col(names[1]) >= LEAST_LANGUAGE_SCORE)
    return language.identify(docs, profiles, names=names).where(known).drop(*names)


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its 5-word shingles."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents that contain benchmark items."""
    return decontaminate.drop_leaks(docs, table(spark, data_dir, "benchmark"))


def segment(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Two sampled segmentations of each document into the ids of vocabulary pieces."""
    return segmentation.sample_segmentations(docs, piece_model())


STAGES = [
    ("language", keep_known_languages),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_benchmark_leaks),
    ("segmentation", segment),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; every result is stored before the next stage reads it."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
