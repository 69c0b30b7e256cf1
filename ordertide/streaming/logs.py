"""Append-only tables written from ``foreachBatch``, made idempotent by batch id.

Each micro-batch writes its rows to ``<table>/batch_id=<n>`` with overwrite, so
a batch replayed after a failure replaces its own earlier attempt instead of
adding to it. Readers merge the batches: sum partial aggregates, or keep the
newest version of each key (a keyed table with upsert semantics).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{table}/batch_id={batch_id}")


def read_batch(spark: SparkSession, table: str, schema: str, batch_id: int) -> DataFrame:
    """What one batch wrote; empty when it wrote nothing."""
    try:
        return spark.read.schema(schema).parquet(f"{table}/batch_id={batch_id}")
    except AnalysisException:
        return spark.createDataFrame([], schema)


def write_parts(df: DataFrame, table: str, part: str, batch_id: int) -> None:
    """Add the rows of one batch to a table kept in folders by the column ``part``; a repeated batch replaces its own rows."""
    # Rebalanced, the rows of a part are written by few tasks, and a large part by several.
    writer = df.hint("rebalance", part).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(part, "batch_id").parquet(table)


def read_parts(spark: SparkSession, table: str, schema: str, part: str, values: list[int | str]) -> DataFrame:
    """The rows of some parts, of all batches. Only the folders of these parts are listed, so the rest may grow."""
    full = f"{schema}, batch_id long"
    folders = [f"{table}/{part}={{{','.join(map(str, values[i : i + 500]))}}}" for i in range(0, len(values), 500)]
    found = spark.createDataFrame([], full)
    for folder in folders:
        try:
            rows = spark.read.schema(full).option("basePath", table).parquet(folder)
        except AnalysisException:  # nothing was written there yet
            continue
        found = found.union(rows.select(found.columns))
    return found


def held_messages(spark: SparkSession, table: str, schema: str, run: str, batch_id: int) -> DataFrame | None:
    """What a table of messages holds, without an earlier attempt at this batch; None before the first batch of all."""
    try:
        rows = spark.read.schema(f"{schema}, run string, batch_id long").parquet(table)
    except AnalysisException:
        return None
    return rows.where(~((F.col("run") == run) & (F.col("batch_id") == batch_id)))


def not_held(df: DataFrame, table: str, run: str, batch_id: int) -> DataFrame:
    """The messages of a batch, each once, that the table does not hold yet, whatever run wrote them.

    Messages are known by ``kafka_partition`` and ``kafka_offset``. Only the offset range that the batch has in each
    partition is looked up, so what earlier batches wrote is not compared again and again as the table grows. Parquet's
    statistics narrow the range over all partitions down to few files.
    """
    key = ["kafka_partition", "kafka_offset"]
    held = held_messages(df.sparkSession, table, "kafka_partition int, kafka_offset long", run, batch_id)
    if held is None:
        return df.dropDuplicates(key)
    span = df.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in key for f in (F.min, F.max)]).first()
    for c in key:
        held = held.where(F.col(c).between(span[f"min_{c}"], span[f"max_{c}"]))
    return df.dropDuplicates(key).join(in_offset_ranges(held.select(*key), df), key, "left_anti")


def in_offset_ranges(held: DataFrame, df: DataFrame) -> DataFrame:
    """The messages of ``held`` whose offsets lie between the least and the greatest that ``df`` has in their partition.

    There is one range for each topic partition, a number fixed by the topic's configuration, so the ranges are broadcast.
    """
    ranges = df.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
    inside = F.col("kafka_offset").between(F.col("first"), F.col("last"))
    return held.join(F.broadcast(ranges), "kafka_partition").where(inside).select(*held.columns)


def insert_new(df: DataFrame, table: str, run: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Add the messages of a batch that the table does not hold yet.

    Each batch of each run has a folder of its own, so a retried batch replaces only its own attempt.
    """
    write_batch(not_held(df, table, run, batch_id), f"{table}/run={run}", batch_id, partition_by)


def read_log(spark: SparkSession, table: str, schema: T.StructType | str) -> DataFrame:
    """All batches of a log table, with ``batch_id``; empty when nothing was written yet."""
    if isinstance(schema, str):
        full = f"{schema}, batch_id long"
    else:
        full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(table)
    except AnalysisException:
        return spark.createDataFrame([], full)


def latest(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Newest row per key: the greatest ``order`` tuple wins.

    Keys are unique in practice (a key is rewritten once per batch that
    touches it), so the window partitions are small.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")
