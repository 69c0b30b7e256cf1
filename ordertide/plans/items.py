"""Item-feed queries over ``item_messages``: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import ITEM_KEY_PREFIX
from ordertide.functions import codec
from ordertide.operators import items
from ordertide.operators import messages as msg
from ordertide.sources import tables


def item_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode(tables.item_messages(spark, data_dir), codec.ITEM_FORMAT)


def decode_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return item_orders(spark, data_dir)


def reject_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.rejects(tables.item_messages(spark, data_dir), codec.ITEM_FORMAT)


def item_units_per_pane(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_panes(item_orders(spark, data_dir)).select("item_id", "pane_end_ms", "qty")


def _points(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.change_points(items.item_panes(item_orders(spark, data_dir)))


def hot_items_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.sliding_windows(_points(spark, data_dir))


def hot_item_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.hot_item_changes(_points(spark, data_dir))


def top_items_per_window(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return items.top_items_per_window(_points(spark, data_dir), n)


def item_units_as_of_end(spark: SparkSession, data_dir: str) -> DataFrame:
    orders = item_orders(spark, data_dir)
    return items.units_as_of(orders, items.last_closed_window_end(orders))


def hot_items_now(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.hot_items_now(item_units_as_of_end(spark, data_dir), 10)


def item_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.item_daily_units(item_orders(spark, data_dir))


def top_items_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.top_items_per_day(item_daily_units(spark, data_dir), 10)


def event_time_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.event_time_counts(items.with_event_watermark(item_orders(spark, data_dir)))


def event_time_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return items.event_time_late(items.with_event_watermark(item_orders(spark, data_dir)))


def final_item_keys(orders: DataFrame) -> DataFrame:
    """Per item the value its key keeps once every window has fired.

    The last non-empty window of an item holds only its greatest pane, so the
    served value is that pane's units (never 0 for an idle item).
    """
    panes = items.item_panes(orders)
    last = panes.groupBy("item_id").agg(F.max_by("qty", "pane_end_ms").alias("qty"))
    return last.select(
        F.concat(F.lit(ITEM_KEY_PREFIX), F.col("item_id").cast("string")).alias("key"),
        F.col("qty").cast("string").alias("value"),
    )
