"""Readers for the landed tables.

Every reader selects only the columns a job needs so that the Parquet scan
prunes the rest (``ReadSchema`` in the plan lists just those columns).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under ``data_dir`` (one Parquet dataset each)."""
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """Table ``name`` as a pattern: a file stream takes a plain path only if it is a folder, not a single file."""
    return os.path.join(data_dir, f"{name}[.]parquet")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """A topic dump with the message time as epoch milliseconds.

    ``arrival_ms`` is the broker timestamp; it does not depend on the session
    time zone because ``unix_millis`` works on instants.
    """
    df = read_table(spark, data_dir, table, ["kafka_partition", "kafka_offset", "kafka_ts", "topic", "value"])
    return df.withColumn("arrival_ms", F.unix_millis("kafka_ts"))


def order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir, "order_messages")


def item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_messages(spark, data_dir, "item_messages")


def keyed_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyed_order_messages", ["kafka_partition", "kafka_offset", "kafka_ts", "topic", "order_seq", "value"])


def placed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "placed_orders", ["order_seq", "user_id", "item_id", "price", "qty", "event_ms"])


def id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_requests", ["request_seq", "host", "dc", "machine", "ms", "purpose"])


def id_workers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "id_workers", ["host", "dc", "machine", "last_id"])


def kv_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "kv_snapshot", ["key", "value", "updated_ms"])


def committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "committed_offsets", ["consumer_group", "topic", "kafka_partition", "committed_offset"])
