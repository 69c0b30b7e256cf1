"""Streaming sources for the two topics, and replays of topic dumps.

Live jobs read Kafka (``kafka_stream``); the message columns are the ones of
a topic dump, so the same transformations run on both. A dump is replayed as
a stream by staging it into files ordered by arrival time
(``stage_replay``) and reading them with the file source, a few files per
micro-batch, like a consumer catching up on a backlog.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordertide.functions.timefmt import floor_div

# The partition number of messages that only say what time it is.
HEARTBEAT = -1

# Staged files have row groups of this size in memory, so that several tasks can share a large file.
ROW_GROUP_BYTES = 8 * 1024 * 1024

MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType(), True),
        T.StructField("kafka_offset", T.LongType(), True),
        T.StructField("kafka_ts", T.TimestampType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
    ]
)


def kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str, starting_offsets: str = "latest") -> DataFrame:
    """A topic as a stream with the dump's columns (needs the Kafka connector on the classpath)."""
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_ts"),
        F.col("topic"),
        F.col("value").cast("string").alias("value"),
    ).withColumn("arrival_ms", F.unix_millis("kafka_ts"))


def files_at_once(spark: SparkSession) -> int:
    """Files of a micro-batch that keep all cores busy; a staged slice has no more of them."""
    return max(4, spark.sparkContext.defaultParallelism)


def file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """A folder as a stream of micro-batches; by default the cluster's size says how many files each one takes."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch or files_at_once(spark)).parquet(source_dir)


def message_stream(spark: SparkSession, source_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """A staged topic dump as a stream, with ``arrival_ms``."""
    return file_stream(spark, source_dir, MESSAGE_SCHEMA, files_per_batch).withColumn("arrival_ms", F.unix_millis("kafka_ts"))


def as_stream(spark: SparkSession, source: str | DataFrame, files_per_batch: int | None = None) -> DataFrame:
    """A stream of messages as it is, or a topic folder as a stream."""
    return message_stream(spark, source, files_per_batch) if isinstance(source, str) else source


def partitions(messages: DataFrame) -> list[int]:
    """The partitions of a topic dump; their number is set in the topic's configuration."""
    return sorted(row[0] for row in messages.select("kafka_partition").distinct().collect())


def heartbeats(spark: SparkSession) -> DataFrame:
    """A message without content every second, in a partition of its own, to be united with a live topic.

    Jobs whose windows fire by arrival time then go on when the topic is silent.
    """
    beats = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return beats.select(
        F.lit(HEARTBEAT).alias("kafka_partition"), F.col("value").alias("kafka_offset"), F.col("timestamp").alias("kafka_ts"),
        F.lit(None).cast("string").alias("topic"), F.lit(None).cast("string").alias("value"), F.unix_millis("timestamp").alias("arrival_ms"),
    )


def stage_replay(
    spark: SparkSession, df: DataFrame, time_ms: Column, slice_ms: int, staging_dir: str, source_dir: str, files: int | None = None
) -> str:
    """Stage ``df`` as files ordered by ``time_ms`` for a file-source replay.

    One job partitions the rows by time slice; each slice is then appended to
    ``source_dir`` in time order, so the file source (which lists files by
    modification time) replays slices oldest first. Rows inside a slice may
    be read in any order, so consumers allow ``slice_ms`` of disorder. The
    loop runs once per slice of the time span, not per row. Calling it again
    with later rows and the same ``source_dir`` extends the replay.

    A slice has at most ``files_at_once`` files, so the number of micro-batches follows the time
    span and not the number of rows. With ``files``, it has exactly that many, if it has as many rows.
    """
    small_groups = {"parquet.block.size": ROW_GROUP_BYTES}
    df.withColumn("_slice", floor_div(time_ms, slice_ms)).write.options(**small_groups).partitionBy("_slice").parquet(staging_dir)
    staged = spark.read.parquet(staging_dir)
    # Rows without a time (null slice) are replayed first.
    slices = sorted((r[0] for r in staged.select("_slice").distinct().collect()), key=lambda v: (v is not None, v or 0))
    for s in slices:
        rows = staged.where(F.col("_slice").eqNullSafe(F.lit(s))).drop("_slice")
        rows = rows.repartition(files) if files else rows.coalesce(files_at_once(spark))
        rows.write.options(**small_groups).mode("append").parquet(source_dir)
    return source_dir

