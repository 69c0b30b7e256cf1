"""Builders of small message and order frames for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE = 1704067200000  # 2024-01-01 00:00:00 UTC
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, values: list[str | None], arrivals: list[int] | None = None, partition: int = 0) -> DataFrame:
    """A topic dump: one message per value, offsets 0.., arrival times in ms (default BASE + i s)."""
    arrivals = arrivals or [BASE + 1000 * i for i in range(len(values))]
    rows = [
        (partition, i, EPOCH + dt.timedelta(milliseconds=a), "t", v)
        for i, (v, a) in enumerate(zip(values, arrivals))
    ]
    df = spark.createDataFrame(rows, "kafka_partition int, kafka_offset long, kafka_ts timestamp, topic string, value string")
    return df.withColumn("arrival_ms", F.unix_millis("kafka_ts"))


def orders(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Decoded orders from (user_id, item_id, price, qty, event_ms, arrival_ms) tuples."""
    df = spark.createDataFrame(
        [(0, i, *r) for i, r in enumerate(rows)],
        "kafka_partition int, kafka_offset long, user_id long, item_id long, price double, qty long, event_ms long, arrival_ms long",
    )
    return df
