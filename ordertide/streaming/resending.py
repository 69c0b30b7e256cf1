"""Sends placed orders again that the keyed sales topic lacks or holds only in unreadable form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import KEYED_SALES_TOPIC
from ordertide.functions import codec
from ordertide.operators import messages as msg
from ordertide.plans.store import encoded_sales_messages
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir

ORDER = ["user_id", "item_id", "price", "qty", "event_ms"]
MESSAGE = "order_seq long, messages long, value string"


def refused_orders(placed: DataFrame) -> DataFrame:
    """``placed`` once for each order, with ``refused`` true if the sales job could not accept its message."""
    finite = ~F.isnan("price") & (F.abs("price") < float("inf"))
    usable = F.col("user_id").isNotNull() & F.col("event_ms").isNotNull() & F.coalesce(finite, F.lit(False))
    encoded = encoded_sales_messages(placed.dropDuplicates(["order_seq"]))
    return encoded.withColumn("refused", ~(usable & F.col("ok"))).drop("ok")


def lost_orders(placed: DataFrame, messages: DataFrame) -> DataFrame:
    """``order_seq, messages, value``: the message to send for each order that has not arrived.

    An order has arrived if a readable message carries its number, or carries none but the order's
    values. ``messages`` counts the unreadable ones under its number. Messages are reduced to one row per number, or per
    set of values, before they meet the orders, so an order sent any number of times is no burden.
    """
    read = msg.classify(messages, codec.SALES_FORMAT)
    numbered = read.where(F.col("order_seq").isNotNull()).groupBy("order_seq").agg(
        F.count(F.lit(1)).alias("messages"), F.bool_or(F.col("reason").isNull()).alias("arrived")
    )
    unnumbered = read.where(F.col("order_seq").isNull() & F.col("reason").isNull()).select(*codec.order_fields(codec.SALES_FORMAT))
    same = [F.col(f"order.{name}").eqNullSafe(F.col(f"sent.{name}")) for name in ORDER]
    due = refused_orders(placed).where(~F.col("refused")).join(numbered, "order_seq", "left").where(~F.coalesce("arrived", F.lit(False)))
    lost = due.alias("order").join(unnumbered.select(*ORDER).distinct().alias("sent"), same, "left_anti")
    return lost.select("order_seq", F.coalesce("messages", F.lit(0)).cast("long").alias("messages"), "value")


def resend_lost_orders(placed: DataFrame, messages: DataFrame, run_dir: str, write_messages=None) -> DataFrame:
    """Send the lost orders and return them; refused ones go to ``<run_dir>/refused``.

    What to send is decided once and kept in ``run_dir``. ``write_messages(rows, batch_id)`` receives ``order_seq, topic, value``
    in batches, by default for the folder ``<run_dir>/topic``. After a stop, another call with the same ``run_dir``
    goes on with the batch that was not finished; a writer that replaces or skips a repeated ``batch_id`` sends nothing twice.
    """
    spark, lost, decided = placed.sparkSession, f"{run_dir}/lost", f"{run_dir}/decided"
    if logs.read_log(spark, decided, "orders long").isEmpty():
        logs.write_batch(refused_orders(placed).where("refused").drop("refused", "value"), f"{run_dir}/refused", 0)
        logs.write_batch(lost_orders(placed, messages), lost, 0)
        logs.write_batch(logs.read_log(spark, lost, MESSAGE).agg(F.count(F.lit(1)).alias("orders")), decided, 0)
    write_messages = write_messages or (lambda rows, batch_id: logs.write_batch(rows, f"{run_dir}/topic", batch_id))
    kept = logs.read_log(spark, lost, MESSAGE).drop("batch_id")
    stream = topics.file_stream(spark, f"{lost}/batch_id=0", kept.schema)
    rows = stream.select("order_seq", F.lit(KEYED_SALES_TOPIC).alias("topic"), "value")
    jobs.run_query(rows.writeStream.foreachBatch(write_messages), f"{run_dir}/ckpt", None)
    return kept


def resend_lost_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The placed orders that had not reached the keyed topic, as they were sent again."""
    run_dir = fresh_dir(spark, "resend_orders")
    return resend_lost_orders(tables.placed_orders(spark, data_dir), tables.keyed_order_messages(spark, data_dir), run_dir)
