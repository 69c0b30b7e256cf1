"""Jobs that put the order data right: repaired messages, and orders sent more than once."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.functions.timefmt import beyond_cents, cents, money
from ordertide.operators import messages as msg
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir

REJECTED = "kafka_partition int, kafka_offset long, value string, reason string, arrival_ms long"
COUNTED = (
    "sent struct<order_seq:long,kafka_partition:int,kafka_offset:long>, messages long, "
    "first struct<arrival:timestamp,kafka_partition:int,kafka_offset:long,order_date:string,user_id:long,price:double>"
)


def repair_rejected_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected orders that can be read after all, added to the order table.

    The sales topic is ingested first. Repaired orders then join the order table, which holds
    each offset once, and leave the quarantine.
    """
    run_dir = fresh_dir(spark, "repair_orders")
    orders, quarantine = f"{run_dir}/table", f"{run_dir}/quarantine"
    jobs.ingest_topic(spark, tables.stream_path(data_dir, "order_messages"), codec.SALES_FORMAT, orders, quarantine, f"{run_dir}/ckpt", True)
    run = repair_quarantine(spark, orders, quarantine)
    return jobs.read_ingested(spark, orders, True, run)


def quarantined(spark: SparkSession, quarantine: str) -> DataFrame:
    """The messages in a quarantine table, without those repaired since."""
    released = logs.read_log(spark, _released(quarantine), "kafka_partition int, kafka_offset long")
    return logs.read_log(spark, quarantine, REJECTED).drop("batch_id").join(released, list(msg.KEY), "left_anti")


def _released(quarantine: str) -> str:
    return f"{quarantine}_released"


def repair_quarantine(spark: SparkSession, orders: str, quarantine: str) -> str:
    """Move the messages of ``quarantine`` that can be repaired to the table ``orders``; returns the name of the run that holds them.

    They leave the quarantine once they are in the table. A run that stopped between the two steps is
    made good by the next one, as the table takes no offset twice.
    """
    run = f"repair-{uuid4().hex}"
    judged = msg.repaired(quarantined(spark, quarantine), codec.SALES_FORMAT)
    accepted = judged.where(F.col("reason").isNull()).select(*msg.KEY, *codec.order_fields(codec.SALES_FORMAT), "arrival_ms").persist()
    logs.insert_new(msg.with_order_date(accepted), orders, run, 0, partition_by=["order_date"])
    logs.write_batch(accepted.select(*msg.KEY), f"{_released(quarantine)}/run={run}", 0)
    accepted.unpersist()
    return run


def sales_once_per_order_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily GMV and buyers in which each order counts once, however often its message was sent."""
    stream = topics.file_stream(spark, tables.stream_path(data_dir, "keyed_order_messages"), tables.keyed_order_messages(spark, data_dir).schema)
    return count_each_order_once(spark, stream, fresh_dir(spark, "sales_once"))


def count_each_order_once(spark: SparkSession, messages: DataFrame, run_dir: str) -> DataFrame:
    """Read a stream of messages with ``order_seq`` to its end; returns ``order_date, orders, gmv, buyers, resends``.

    Each micro-batch writes one row per order it met, with the order's earliest message. Once the
    stream is read, the rows of all batches merge into the totals, so neither the batches nor
    the order in which partitions are read matter. Called again with the same ``run_dir``, it goes on
    where it stopped, and orders met before count no second time.
    """

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        jobs.quarantine(batch, f"{run_dir}/quarantine", batch_id)
        logs.write_batch(_orders_met(batch.where(F.col("reason").isNull())), f"{run_dir}/orders", batch_id)
        batch.unpersist()

    jobs.run_query(jobs.decoded(messages, codec.SALES_FORMAT).writeStream.foreachBatch(batch_fn), f"{run_dir}/ckpt", None)
    totals = f"{run_dir}/totals/version={uuid4().hex}"
    once_per_order(logs.read_log(spark, f"{run_dir}/orders", COUNTED)).write.parquet(totals)
    return spark.read.parquet(totals)


def _orders_met(accepted: DataFrame) -> DataFrame:
    """One row per order: its number of messages and the earliest. A message without a number is an order of its own."""
    own = F.col("order_seq").isNull()
    dated = msg.with_order_date(accepted.select("order_seq", *msg.KEY, "kafka_ts", *codec.order_fields(codec.SALES_FORMAT)))
    return dated.groupBy(
        F.struct("order_seq", *(F.when(own, F.col(name)).alias(name) for name in msg.KEY)).alias("sent")
    ).agg(
        F.count(F.lit(1)).alias("messages"),
        F.min(F.struct(F.col("kafka_ts").alias("arrival"), *msg.KEY, "order_date", "user_id", "price")).alias("first"),
    )


def once_per_order(met: DataFrame) -> DataFrame:
    """``order_date, orders, gmv, buyers, resends`` from the orders that all batches met."""
    merged = met.groupBy("sent").agg(F.sum("messages").alias("messages"), F.min("first").alias("first")).select("messages", "first.*")
    return (
        merged.groupBy("order_date")
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            F.count(F.lit(1)).alias("orders"),
            F.sum(cents("price")).alias("exact"),
            F.sum(beyond_cents("price")).alias("beyond"),
            F.sum(F.col("messages") - 1).alias("resends"),
        )
        .select("order_date", "orders", (money("exact") + F.col("beyond")).alias("gmv"), "buyers", "resends")
    )
