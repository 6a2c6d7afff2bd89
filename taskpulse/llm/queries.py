"""The text operators applied to whole tables: functions of a session and a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskpulse.config import work_dir
from taskpulse.llm import (
    collocations, decontaminate, exact_dedup, extract, language, near_dedup, page_samples, phrases, segmentation, sharding, suffixes, top_k, warc,
)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_test_fold(doc_id: str = "doc_id"):
    """Whether a document is held out from training: a third, told by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by profiles learnt from the documents that are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang", in_test_fold().alias("held_out"))
    profiles = language.train_profiles(docs.where(~F.col("held_out")))
    return language.identify(docs.drop("lang"), profiles).select("doc_id", "held_out", "lang_pred", "score")


def shard_documents(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """A shard and a slot for every document, uniformly at random, with shard sizes at most one row apart."""
    body = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = table(spark, data_dir, "documents").select(
        "doc_id", (F.length(body) + 16).cast("long").alias("size"), F.crc32(body).alias("text_crc32"))
    return sharding.shuffle_into_shards(rows, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def find_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of equal texts that each document belongs to, and whether it stays."""
    return exact_dedup.find_duplicates(table(spark, data_dir, "documents")).drop("text_hash")


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, whether it contains benchmark items, and which."""
    marked = decontaminate.mark_leaks(table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    return marked.select("doc_id", (F.size("leaked_items") > 0).alias("contaminated"), "leaked_items")


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80 % alike."""
    return near_dedup.group_near_duplicates(table(spark, data_dir, "documents"), size=4, percent=80).drop("text_hash")


def extract_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, by a model trained on labelled sample pages."""
    model = extract.TreeModel(page_samples.labelled_pages())
    found = extract.extract_main_text(table(spark, data_dir, "pages").select("page_id", "url", "html"), model)
    return found.withColumn("n_chars", F.length("text").cast("long"))


def archive_pages(spark: SparkSession, data_dir: str, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """Write all pages as WARC files, and list the records that are read back from them."""
    folder = work_dir(spark, "warc")
    manifest = warc.write_archives(table(spark, data_dir, "pages"), folder, date)
    return warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_model(folder: str | None = None) -> str:
    """The SentencePiece model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def sample_segmentations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two distinct random segmentations of every document into vocabulary pieces."""
    return segmentation.sample_segmentations(table(spark, data_dir, "documents"), piece_model())


def remove_repeated_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 20-word phrases that occur earlier."""
    found = phrases.remove_repeated_phrases(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def remove_repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 50-byte strings of earlier documents."""
    found = suffixes.remove_repeated_strings(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of every language."""
    return collocations.mine_collocations(table(spark, data_dir, "documents"))


def search_nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five rows nearest to every fiftieth vector."""
    return top_k.search_top_k(table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
