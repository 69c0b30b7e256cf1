"""Message-level operators: decode, quarantine and inspect the topic dumps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.functions.timefmt import local_date

KEY = ["kafka_partition", "kafka_offset"]
# Offsets of a topic partition that one task puts in order.
OFFSET_RANGE = 1_000_000
ORDER_SCHEMA_COLUMNS = KEY + codec.ORDER_COLUMNS + ["arrival_ms"]


def classify(messages: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Messages with ``_msg`` (typed struct) and ``reason`` (null when accepted)."""
    return codec.with_decoded(messages, fmt)


def decode(messages: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Accepted messages as typed orders, one row per message (resends stay separate)."""
    return (
        classify(messages, fmt)
        .where(F.col("reason").isNull())
        .select(*KEY, *codec.order_fields(fmt), "arrival_ms")
    )


def rejects(messages: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Messages that cannot be decoded, with the first reason that applies."""
    return classify(messages, fmt).where(F.col("reason").isNotNull()).select(*KEY, "value", "reason")


def repaired(rejected: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Rejected messages, judged again after mending quoted numbers and the letter case of field names.

    ``_msg`` and ``reason`` are as in ``classify``; ``value`` stays the original text.
    """
    mended = rejected.drop("reason").withColumn("_mended", codec.mended(F.col("value"), fmt))
    return codec.with_decoded(mended, fmt, "_mended").drop("_mended")


def with_order_date(orders: DataFrame) -> DataFrame:
    """Business date (UTC+8) that an order's totals count toward."""
    return orders.withColumn("order_date", local_date("event_ms"))


def duplicate_payloads(messages: DataFrame) -> DataFrame:
    """Payloads seen two or more times per topic, compared byte for byte.

    A two-stage aggregation: a payload repeated across the whole topic is
    combined map-side before the shuffle, so one hot payload costs one row per
    task, not one row per copy.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("arrival_ms").alias("first_arrival_ms"),
            F.max("arrival_ms").alias("last_arrival_ms"),
        )
        .where(F.col("copies") >= 2)
    )


def first_arrivals_by_day(messages: DataFrame) -> DataFrame:
    """``topic, arrival_date, first_seen``: how many payloads arrived for the first time on each date."""
    return (
        messages.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(F.min("arrival_date").alias("arrival_date"))
        .groupBy("topic", "arrival_date")
        .agg(F.count(F.lit(1)).alias("first_seen"))
    )


def quality_by_day(messages: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Per topic and arrival date: messages, decode outcomes and repeated payloads.

    All copies of a payload but the first are repeats, so a day's repeats are its
    payloads less those that arrived for the first time.
    """
    dated = messages.withColumn("arrival_date", local_date("arrival_ms"))
    outcome = lambda reason: F.count(F.when(F.col("reason") == reason, 1)).alias(reason)
    days = (
        classify(dated, fmt)
        .groupBy("topic", "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(F.col("reason").isNull(), 1)).alias("accepted"),
            *map(outcome, (codec.NOT_JSON, codec.BAD_TYPE, codec.MISSING_FIELD)),
            F.count("value").alias("_payloads"),
        )
    )
    repeats = F.col("_payloads") - F.coalesce("first_seen", F.lit(0))
    return days.join(first_arrivals_by_day(dated), ["topic", "arrival_date"], "left").select(
        *days.columns[:-1], repeats.alias("repeats")
    )


def field_census(messages: DataFrame) -> DataFrame:
    """``topic, field, messages, nulls, non_integer`` over the top-level fields of JSON objects.

    A field repeated in one message counts once, with its last value.
    """
    entries = (
        messages.where(codec.single_json_value(F.col("value")))
        .select("topic", codec.marked_fields(F.col("value")).alias("all"))
        .select("topic", "all", F.posexplode("all").alias("place", "entry"))
    )
    later = F.exists(F.slice("all", F.col("place") + 2, F.size("all")), lambda other: other["key"] == F.col("entry.key"))
    value = F.col("entry.value")
    return (
        entries.where(~later)
        .groupBy("topic", F.substring("entry.key", 2, 2**31 - 1).alias("field"))
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count(F.when(value.isNull(), 1)).alias("nulls"),
            F.count(F.when(~value.rlike("^-?[0-9]+$"), 1)).alias("non_integer"),
        )
    )


def offset_gaps(messages: DataFrame, range_size: int = OFFSET_RANGE) -> DataFrame:
    """Runs of missing offsets inside each (topic, partition).

    A topic has few partitions at any volume, so each partition's offsets are
    split into ranges. Gaps inside a range are found there; gaps between ranges
    follow from the first and last offset of each.
    """
    place = ["topic", "kafka_partition"]
    offsets = messages.select(*place, "kafka_offset", F.floor(F.col("kafka_offset") / range_size).alias("_range"))
    following = F.lead("kafka_offset").over(Window.partitionBy(*place, "_range").orderBy("kafka_offset"))
    inside = offsets.select(*place, F.col("kafka_offset").alias("_last"), following.alias("_next"))
    ends = offsets.groupBy(*place, "_range").agg(F.min("kafka_offset").alias("_first"), F.max("kafka_offset").alias("_last"))
    between = ends.select(*place, "_last", F.lead("_first").over(Window.partitionBy(*place).orderBy("_range")).alias("_next"))
    return (
        inside.union(between)
        .where(F.col("_next") > F.col("_last") + 1)
        .select(*place, (F.col("_last") + 1).alias("gap_start"), (F.col("_next") - F.col("_last") - 1).alias("missing"))
    )


def consumer_backlog(messages: DataFrame, committed: DataFrame) -> DataFrame:
    """Unread messages of each consumer group and topic partition, and how long the oldest has waited.

    A group without a committed offset has read nothing. Waiting is measured up to
    the topic's latest message, so the result does not depend on when it is asked for.
    """
    place = ["topic", "kafka_partition"]
    latest = messages.groupBy("topic").agg(F.max("arrival_ms").alias("latest_ms"))
    start = F.coalesce("committed_offset", F.lit(-(2**63)))
    unread = (
        messages.join(committed, place)
        .where(F.col("kafka_offset") >= start)
        .groupBy("consumer_group", *place)
        .agg(F.count(F.lit(1)).alias("unread"), F.min("arrival_ms").alias("oldest_unread_ms"))
    )
    return (
        committed.join(unread, ["consumer_group", *place], "left")
        .join(latest, "topic", "left")
        .select(
            "consumer_group",
            *place,
            F.coalesce("unread", F.lit(0).cast("long")).alias("unread"),
            "oldest_unread_ms",
            (F.col("latest_ms") - F.col("oldest_unread_ms")).alias("waited_ms"),
        )
    )
