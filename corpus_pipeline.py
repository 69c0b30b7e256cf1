"""Turns the documents table into packed training sequences.

Each stage takes the documents that the one before has left, and returns a table that is written
before the next stage reads it. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm import line_dedup, near_dedup, packing, secret_scan, text_quality
from ordertide.llm.storage import joinable, saved
from ordertide.sources.tables import read_table


def _only(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The documents that ``decisions`` keeps, by ID; those without an ID stay."""
    gone = saved(decisions.where(~F.col("kept") & F.col("doc_id").isNotNull()).select("doc_id").distinct(), "rejected")
    return docs.join(joinable(gone), "doc_id", "left_anti")


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that do not read like those labelled good."""
    labels = read_table(spark, data_dir, "labels", ["doc_id", "quality"])
    return _only(docs, text_quality.classify_quality(docs, labels, F.col("quality") == 1))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take lines out of the texts that repeat an earlier line of the corpus."""
    shorter = line_dedup.without_repeated_lines(docs).drop("removed_lines")
    return shorter.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word shingles."""
    return _only(docs, near_dedup.near_duplicates(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials in the texts."""
    return secret_scan.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.byte_level_vocabulary())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_copies),
    ("secret masking", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
