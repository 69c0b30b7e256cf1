"""Sales-feed queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

They read the sales topic dump ``order_messages``, decode it strictly and
aggregate the accepted orders by business date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.operators import messages as msg
from ordertide.operators import sales
from ordertide.sources import tables


def sales_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted sales orders with their business date."""
    return msg.with_order_date(msg.decode(tables.order_messages(spark, data_dir), codec.SALES_FORMAT))


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.decode(tables.order_messages(spark, data_dir), codec.SALES_FORMAT)


def reject_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return msg.rejects(tables.order_messages(spark, data_dir), codec.SALES_FORMAT)


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales_orders(spark, data_dir).select("kafka_partition", "kafka_offset", "order_date")


def daily_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_gmv(sales_orders(spark, data_dir))


def daily_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_buyers(sales_orders(spark, data_dir))


def daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.daily_metrics(sales_orders(spark, data_dir))


def daily_sales_by_zone(spark: SparkSession, data_dir: str, zones: tuple[str, ...] = ("Asia/Shanghai", "America/New_York")) -> DataFrame:
    return sales.daily_sales_by_zone(decode_order_messages(spark, data_dir), list(zones))


def metric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.metric_rows(daily_metrics(spark, data_dir))


def new_buyers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.new_buyers_per_day(sales_orders(spark, data_dir))


def buyer_retention_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.buyer_retention_next_day(sales_orders(spark, data_dir))


def buyer_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.buyer_summary(sales_orders(spark, data_dir))


def top_buyers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.top_buyers_per_day(sales_orders(spark, data_dir), 10)


def gmv_by_local_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.gmv_by_local_hour(sales_orders(spark, data_dir))


def arrival_lag_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.arrival_lag_by_hour(sales_orders(spark, data_dir))


def late_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.late_order_totals(sales_orders(spark, data_dir))


def orders_per_arrival_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.orders_per_arrival_day(sales_orders(spark, data_dir))


def running_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.running_daily_metrics(sales_orders(spark, data_dir))


def serve_daily_metrics_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    return sales.serve_by_tick(running_daily_metrics(spark, data_dir))


def deduplicated_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = tables.order_messages(spark, data_dir)
    accepted = (
        msg.classify(raw, codec.SALES_FORMAT)
        .where(F.col("reason").isNull())
        .select("value", *codec.order_fields(codec.SALES_FORMAT))
    )
    return sales.deduplicated_daily_metrics(msg.with_order_date(accepted))


def tap_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded orders as the inspection tap shows them (batch view)."""
    return decode_order_messages(spark, data_dir)
