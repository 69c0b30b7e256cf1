"""Restarts the sales job from the offsets that its consumer group has committed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.functions.timefmt import beyond_cents, cents
from ordertide.operators import messages as msg
from ordertide.operators import sales
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir

COMMITTED = "consumer_group string, topic string, kafka_partition int, committed_offset long"
COUNTED = "order_date string, new_orders long"


def starting_offsets(committed: DataFrame, group: str, topic: str) -> str:
    """Where ``topics.kafka_stream`` has to start each partition of a topic; the earliest offset where none is committed."""
    rows = committed.where((F.col("consumer_group") == group) & (F.col("topic") == topic)).collect()
    return json.dumps({topic: {str(row["kafka_partition"]): -2 if row["committed_offset"] is None else row["committed_offset"] for row in rows}})


def is_unread(messages: DataFrame, committed: DataFrame, group: str) -> DataFrame:
    """``messages`` with the column ``unread``. A partition without a committed offset is unread as a whole.

    ``committed`` has one row per topic partition, so it is broadcast.
    """
    start = committed.where(F.col("consumer_group") == group).select("topic", "kafka_partition", "committed_offset")
    joined = messages.join(F.broadcast(start), ["topic", "kafka_partition"], "left")
    return joined.withColumn("unread", F.coalesce(F.col("kafka_offset") >= F.col("committed_offset"), F.lit(True))).drop("committed_offset")


class CatchUp:
    """Adds the unread orders of a topic to the totals that the read ones had, and commits what it has read.

    Every batch writes the offsets that it has reached after its totals. A job that stops in between reads
    the batch again under its number and replaces what it wrote.
    """

    def __init__(self, spark: SparkSession, run_dir: str, group: str):
        self.spark, self.group = spark, group
        self.sales = jobs.SalesTotals(spark, run_dir)
        self.checkpoint = f"{run_dir}/ckpt"
        self.offsets = f"{run_dir}/offsets"
        self.counted = f"{run_dir}/new_orders"

    def start_from(self, orders: DataFrame) -> None:
        """Take ``orders``, dated and with their arrival, as counted by the batch before the first."""
        ticked = orders.withColumn("tick_ms", sales.tick_of("arrival_ms"))
        buyers = jobs.held_in_few_parts(ticked.groupBy("order_date", "user_id").agg(
            F.min("tick_ms").alias("tick_ms"), F.max("tick_ms").alias("last_ms"), F.sum(cents("price")).alias("exact"), F.sum(beyond_cents("price")).alias("beyond")
        ))
        self.sales.remember(buyers.select("order_date", "user_id", "tick_ms"), -1)
        amounts = buyers.groupBy("order_date").agg(
            F.max("last_ms").alias("tick_ms"), F.sum("exact").cast("decimal(38,2)").alias("exact"),
            F.sum("beyond").alias("beyond"), F.count("user_id").alias("buyers"),
        )
        logs.write_batch(amounts, self.sales.totals, -1)
        buyers.unpersist()

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        self.sales.fold(batch, batch_id)
        orders = msg.with_order_date(batch.where(F.col("reason").isNull()).select(*codec.order_fields(codec.SALES_FORMAT)))
        logs.write_batch(orders.groupBy("order_date").agg(F.count(F.lit(1)).alias("new_orders")), self.counted, batch_id)
        reached = batch.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
        logs.write_batch(reached.select(F.lit(self.group).alias("consumer_group"), "topic", "kafka_partition", "committed_offset"), self.offsets, batch_id)
        batch.unpersist()

    def run(self, source: str | DataFrame, committed: DataFrame, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read the unread messages of a stream, or of a topic folder, to their end."""
        unread = is_unread(topics.as_stream(self.spark, source, files_per_batch), committed, self.group).where("unread").drop("unread")
        jobs.run_query(jobs.decoded(unread, codec.SALES_FORMAT).writeStream.foreachBatch(self._fold), self.checkpoint, trigger)

    def committed(self, before: DataFrame) -> DataFrame:
        """The committed offsets of all groups, ``before`` with what this group has read since."""
        key = ["consumer_group", "topic", "kafka_partition"]
        both = before.select(*key, "committed_offset").union(logs.read_log(self.spark, self.offsets, COMMITTED).select(*key, "committed_offset"))
        return both.groupBy(*key).agg(F.max("committed_offset").alias("committed_offset"))

    def changes(self) -> DataFrame:
        """``order_date, new_orders, gmv_before, buyers_before, gmv, buyers`` of each date with an unread order."""
        new = logs.read_log(self.spark, self.counted, COUNTED).groupBy("order_date").agg(F.sum("new_orders").alias("new_orders"))
        before = logs.read_batch(self.spark, self.sales.totals, jobs.DAY_TOTAL, -1).select("order_date", *sales.totals())
        before = before.withColumnsRenamed({"gmv": "gmv_before", "buyers": "buyers_before"})
        return (
            new.join(before, "order_date", "left").join(self.sales.table(), "order_date")
            .select("order_date", "new_orders", F.coalesce("gmv_before", F.lit(0.0)).alias("gmv_before"), F.coalesce("buyers_before", F.lit(0)).cast("long").alias("buyers_before"), "gmv", "buyers")
        )


def catch_up_sales_job(spark: SparkSession, data_dir: str, group: str = "sales-job") -> DataFrame:
    """How each date's sales change when the job reads what its consumer group has not read yet."""
    run_dir = fresh_dir(spark, "catch_up_sales")
    messages, committed = tables.order_messages(spark, data_dir), tables.committed_offsets(spark, data_dir)
    job = CatchUp(spark, run_dir, group)
    job.start_from(msg.with_order_date(msg.decode(is_unread(messages, committed, group).where("not unread"), codec.SALES_FORMAT)))
    job.run(jobs.stage_topic(spark, messages, run_dir), committed)
    job.committed(committed).write.parquet(f"{run_dir}/committed_offsets")
    return job.changes()
