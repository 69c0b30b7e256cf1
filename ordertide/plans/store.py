"""Key-value store queries: merge job outputs into the store dump, compare, audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.operators import items as item_ops
from ordertide.operators import messages as msg
from ordertide.operators import sales as sales_ops
from ordertide.operators import store as store_ops
from ordertide.plans.items import final_item_keys, item_orders
from ordertide.plans.sales import sales_orders
from ordertide.sources import tables
from ordertide.streaming.workdir import fresh_dir


def daily_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two undated keys the sales job leaves after reading the whole topic."""
    orders = sales_orders(spark, data_dir)
    return sales_ops.served_daily_keys(orders, sales_ops.daily_metrics(orders))


def item_store_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-item keys the hot-item job leaves once every window has fired."""
    return final_item_keys(item_orders(spark, data_dir))


def _write_back(spark: SparkSession, merged: DataFrame, name: str) -> DataFrame:
    out = fresh_dir(spark, name)
    merged.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def upsert_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = store_ops.upsert(tables.kv_snapshot(spark, data_dir), daily_store_keys(spark, data_dir))
    return _write_back(spark, merged, "store_daily_metrics")


def upsert_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    merged = store_ops.upsert(tables.kv_snapshot(spark, data_dir), item_store_keys(spark, data_dir))
    return _write_back(spark, merged, "store_item_counts")


def store_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    before = tables.kv_snapshot(spark, data_dir)
    updates = daily_store_keys(spark, data_dir).unionByName(item_store_keys(spark, data_dir))
    after = store_ops.upsert(before, updates)
    return store_ops.changes(before, after)


def idle_item_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = item_orders(spark, data_dir)
    units = item_ops.units_as_of(orders, item_ops.last_closed_window_end(orders))
    after = store_ops.upsert(tables.kv_snapshot(spark, data_dir), final_item_keys(orders))
    return store_ops.stale_item_keys(after, units)


def kv_snapshot_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return store_ops.audit(tables.kv_snapshot(spark, data_dir))


def encoded_sales_messages(placed: DataFrame) -> DataFrame:
    """Placed orders as sales messages; ``ok`` is false when qty does not fit in 32 bits."""
    fits = F.col("qty").isNull() | F.col("qty").between(-(2**31), 2**31 - 1)
    value = codec.encode_sales(F.col("user_id"), F.col("item_id"), F.col("price"), F.col("qty"), F.col("event_ms"))
    return placed.withColumn("ok", fits).withColumn("value", F.when(fits, value))


def encoded_item_messages(placed: DataFrame) -> DataFrame:
    value = codec.encode_item(F.col("user_id"), F.col("item_id"), F.col("price"), F.col("qty"), F.col("event_ms"))
    return placed.withColumn("value", value)


def _holds_order(message: Column) -> Column:
    """Whether a parsed sales message has exactly the values of the placed order beside it; absent equals null only."""
    return (
        message["userId"].eqNullSafe(F.col("user_id"))
        & message["itemId"].eqNullSafe(F.col("item_id"))
        & message["price"].eqNullSafe(F.col("price"))
        & message["count"].cast("long").eqNullSafe(F.col("qty"))
        & message["time"].eqNullSafe(F.col("event_ms"))
    )


def publish_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders that do not survive encoding and decoding unchanged."""
    enc = encoded_sales_messages(tables.placed_orders(spark, data_dir))
    dec = msg.classify(enc, codec.SALES_FORMAT)
    same = _holds_order(F.col("_msg"))
    stage = F.when(~F.col("ok"), F.lit("encode")).when(F.col("reason").isNotNull() | ~same, F.lit("decode"))
    return dec.select("order_seq", stage.alias("stage")).where(F.col("stage").isNotNull())


def audit_order_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Placed orders that did not reach the keyed topic once and unchanged, and messages of unknown orders."""
    return delivery_problems(tables.placed_orders(spark, data_dir), tables.keyed_order_messages(spark, data_dir))


def delivery_problems(placed: DataFrame, messages: DataFrame) -> DataFrame:
    """``order_seq, problem, messages``; the first problem of ``unknown, missing, changed, repeated`` that applies.

    Equal messages of an order are counted before they are compared, so an order sent any
    number of times is compared once per version.
    """
    readable = F.col("reason").isNull() | (F.col("reason") == codec.MISSING_FIELD)
    versions = (
        msg.classify(messages.where(F.col("order_seq").isNotNull()), codec.SALES_FORMAT)
        .groupBy("order_seq", readable.alias("readable"), F.when(readable, F.col("_msg")).alias("_msg"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orders = placed.where(F.col("order_seq").isNotNull()).dropDuplicates(["order_seq"]).withColumn("placed", F.lit(True))
    matches = F.col("readable") & _holds_order(F.col("_msg"))
    judged = orders.join(versions, "order_seq", "full_outer").groupBy("order_seq").agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("messages"),
        F.bool_or("placed").alias("placed"),
        F.coalesce(F.bool_and(matches), F.lit(True)).alias("same"),
    )
    problem = (
        F.when(F.col("placed").isNull(), F.lit("unknown"))
        .when(F.col("messages") == 0, F.lit("missing"))
        .when(~F.col("same"), F.lit("changed"))
        .when(F.col("messages") > 1, F.lit("repeated"))
    )
    return judged.select("order_seq", problem.alias("problem"), "messages").where(F.col("problem").isNotNull())
