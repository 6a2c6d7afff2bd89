"""Tables written between the steps of an operator, in the shared folder of the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskpulse.config import work_dir


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage, so a lost executor costs no recomputation of what
    lies before, fixes values that depend on how rows were dealt out, and
    gives the optimizer the table's true size.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it; case doesn't tell columns apart."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def text_hash(text: str = "text") -> Column:
    """Tells apart texts of rows that share an id; with the id, the key by which decisions find their rows."""
    return F.xxhash64(F.coalesce(F.col(text), F.lit("")))


def keep_rows(docs: DataFrame, kept: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` named by ``kept`` (``doc_id``, ``text_hash``), with all their columns.

    Of rows that repeat both id and text, one is kept.
    """
    keys = saved(kept.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(F.max("repeated").alias("repeated")), "kept")
    lines = docs.select(F.struct(F.col("doc_id"), text_hash(text).alias("text_hash")).alias("key"), F.struct("*").alias("row"))
    once = lines.join(keys.where("not repeated"), "key", "left_semi").select("row.*")
    again = keys.where("repeated")
    if again.isEmpty():
        return once
    return once.unionByName(lines.join(again, "key", "left_semi").groupBy("key").agg(F.first("row").alias("row")).select("row.*"))
