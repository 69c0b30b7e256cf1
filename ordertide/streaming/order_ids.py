"""Gives every order of a topic an ID of its own, as its messages carry none.

An ID is made of the arrival time and 22 more bits, those that name the worker and the sequence in other
time-ordered IDs. Here they number the orders that arrived in the same millisecond, from any partition of the topic.
Numbers go on from those in the table, which holds each order once. So an order that is read again, in other
batches or after a restart, keeps its ID.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.config import ID_EPOCH_MS, ID_TIME_SHIFT
from ordertide.functions import codec
from ordertide.operators import messages as msg
from ordertide.operators.ids import ID_TIME_LIMIT_MS
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir

ORDERS_PER_MS = 1 << ID_TIME_SHIFT
STAMPED = "kafka_partition int, kafka_offset long, order_id long, id_ms long"


def with_ids(orders: DataFrame, held: DataFrame | None = None) -> DataFrame:
    """Add ``order_id`` and ``id_ms`` to new orders; both are null if the arrival does not fit.

    ``held`` has the orders that have IDs already. More than 4,194,304 orders in one millisecond are an error.
    """
    fits = (F.col("arrival_ms") >= ID_EPOCH_MS) & (F.col("arrival_ms") < ID_TIME_LIMIT_MS)
    # Orders without an ID need no number; dealt by offset, below all times that fit, they do not meet in one task.
    instant = F.when(fits, F.col("arrival_ms")).otherwise(F.pmod("kafka_offset", F.lit(ID_EPOCH_MS)))
    in_order = Window.partitionBy("instant").orderBy("kafka_partition", "kafka_offset")
    numbered = orders.withColumn("instant", instant).withColumn("number", F.row_number().over(in_order).cast("long") - 1)
    if held is not None:
        # Joined by the column that the orders were dealt and sorted by, they are neither dealt nor sorted again.
        last = F.max(F.col("order_id").bitwiseAND(F.lit(ORDERS_PER_MS - 1)))
        taken = held.groupBy(F.col("id_ms").alias("instant")).agg((last + 1).alias("taken"))
        numbered = numbered.join(taken, "instant", "left").withColumn("number", F.col("number") + F.coalesce("taken", F.lit(0))).drop("taken")
    number = F.when(F.col("number") < ORDERS_PER_MS, F.col("number")).otherwise(F.raise_error(F.lit("too many orders in one millisecond")).cast("long"))
    order_id = F.when(fits, F.shiftleft(F.col("arrival_ms") - ID_EPOCH_MS, ID_TIME_SHIFT).bitwiseOR(number))
    return numbered.withColumn("order_id", order_id).withColumn("id_ms", F.when(fits, F.col("arrival_ms"))).drop("number", "instant")


def stamp_orders(
    spark: SparkSession, source: str | DataFrame, table: str, quarantine: str, checkpoint: str, trigger: dict | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Land the accepted orders of a topic with ``order_id`` and ``id_ms``; rejected messages go to ``quarantine``.

    Both tables hold each offset once, whatever run delivers it again.
    """
    run = jobs.run_name(checkpoint)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        rejected, accepted = batch.where(F.col("reason").isNotNull()), batch.where(F.col("reason").isNull())
        if not rejected.isEmpty():
            logs.insert_new(rejected.select(*msg.KEY, "value", "reason", "arrival_ms"), quarantine, run, batch_id)
        if not accepted.isEmpty():
            orders = accepted.select(*msg.KEY, *codec.order_fields(codec.SALES_FORMAT), "arrival_ms")
            held = logs.held_messages(spark, table, "order_id long, id_ms long", run, batch_id)
            if held is not None:
                span = accepted.agg(F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("last")).first()
                held = held.where(F.col("id_ms").between(span["first"], span["last"]))
            logs.write_batch(with_ids(logs.not_held(orders, table, run, batch_id), held), f"{table}/run={run}", batch_id)
        batch.unpersist()

    messages = jobs.decoded(topics.as_stream(spark, source, files_per_batch), codec.SALES_FORMAT)
    jobs.run_query(messages.writeStream.foreachBatch(batch_fn), checkpoint, trigger)


def stamp_order_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted order of the sales topic with a unique, time-ordered ID."""
    run_dir = fresh_dir(spark, "stamp_orders")
    stamp_orders(spark, tables.stream_path(data_dir, "order_messages"), f"{run_dir}/orders", f"{run_dir}/quarantine", f"{run_dir}/ckpt")
    return logs.read_log(spark, f"{run_dir}/orders", STAMPED).select("kafka_partition", "kafka_offset", "order_id", "id_ms")
