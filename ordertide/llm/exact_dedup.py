"""Exact duplicates by a tree merge of digest runs.

Every partition of the input forms one run: its digests, each with the
smallest document ID that has it. Runs then meet in rounds. In a round, a run
exchanges entries with the ``fan_in`` runs whose numbers differ from its own in
one base-``fan_in`` digit, and keeps those whose digest has its digit there, so
one round does the work of log2(fan_in) binomial rounds. Every merge sorts its
entries by digest and keeps the smallest ID of each. After the last round each
digest lives in one run and no run holds more than its share.

The way back goes through the same runs: the merged entry joins each
partition's run, at most ``runs`` rows for a digest, and only then the documents
of that partition. A text that makes up a third of the corpus is therefore
spread over all partitions in every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.llm.storage import saved
from ordertide.sources.tables import read_table

RUNS = 256
FAN_IN = 16
WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _merge(entries: DataFrame) -> DataFrame:
    """One row for each run and digest. The struct makes Spark merge by sorting, and sorts null IDs last."""
    return (
        entries.groupBy("run", "digest")
        .agg(F.min("lowest").alias("lowest"), F.sum("copies").alias("copies"))
    )


def exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", runs: int = RUNS, fan_in: int = FAN_IN
) -> DataFrame:
    """One row per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after each stretch of ASCII white space
    becomes one space. The document with the smallest ID of a group is kept.
    Null texts count as empty. Rows that repeat an ID count as copies and are
    all marked like it; rows without an ID yield to any row with one. Other
    columns are ignored. ``runs`` must be a power of ``fan_in``.
    """
    text = F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), WHITE_SPACE, " ")
    digests = saved(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run"),
        ),
        "digests",
    )
    lowest = F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id")
    first = _merge(digests.select("run", "digest", lowest.alias("lowest"), F.lit(1).cast("long").alias("copies")))

    merged, place, home = first, 1, F.pmod(F.xxhash64("digest"), F.lit(runs)).cast("int")
    while place < runs:
        digit = lambda number, place=place: F.floor(number / place).cast("int") % fan_in
        merged = _merge(merged.withColumn("run", F.col("run") + (digit(home) - digit(F.col("run"))) * place))
        place *= fan_in

    kept = merged.select("digest", F.col("lowest.doc_id").alias("keep_id"), F.col("copies").alias("group_size"))
    answers = first.select("run", "digest").join(kept, "digest")
    return digests.join(answers, ["run", "digest"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
