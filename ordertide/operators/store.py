"""Key-value store operators: merge served keys, compare and audit a store dump.

The store is a ``(key, value)`` table. Keys match exactly: case and spaces
are part of a key, so ``"GMV ="`` and ``"GMV = "`` are different keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.config import GMV_KEY, ITEM_KEY_PREFIX, USER_COUNT_KEY

ITEM_KEY_PATTERN = r"^sku_id=[0-9]+$"
INTEGER_TEXT = r"^-?[0-9]+$"
# How Java writes a double: plain with at least one fraction digit, or scientific.
JAVA_DOUBLE_TEXT = r"^-?([0-9]+\.[0-9]+|[0-9]\.[0-9]+E-?[0-9]+|NaN|Infinity)$"


def upsert(store: DataFrame, updates: DataFrame) -> DataFrame:
    """Set every key of ``updates`` to its value, inserting missing keys.

    An anti join keeps the untouched keys; both sides are shuffled on ``key``
    (or the update side is broadcast when Spark measures it small).
    """
    kept = store.select("key", "value").join(updates.select("key"), "key", "left_anti")
    return kept.unionByName(updates.select("key", "value"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per key: 'added', 'changed' or 'same', with old and new values."""
    b = before.select("key", F.col("value").alias("old_value"))
    a = after.select("key", F.col("value").alias("new_value"))
    joined = a.join(b, "key", "full_outer")
    change = (
        F.when(F.col("old_value").isNull() & F.col("new_value").isNotNull(), F.lit("added"))
        .when(F.col("new_value").isNull(), F.lit("removed"))
        .when(F.col("old_value") != F.col("new_value"), F.lit("changed"))
        .otherwise(F.lit("same"))
    )
    return joined.select("key", change.alias("change"), "old_value", "new_value")


def stale_item_keys(store: DataFrame, units: DataFrame) -> DataFrame:
    """Item keys still showing a positive count for items idle in the last window.

    ``units`` is ``(item_id, qty)`` for every item with an accepted order; an
    item missing from it never sold.
    """
    items = store.where(F.col("key").rlike(ITEM_KEY_PATTERN) & F.col("value").rlike(INTEGER_TEXT)).select(
        "key",
        F.substring("key", len(ITEM_KEY_PREFIX) + 1, 64).try_cast("long").alias("item_id"),
        F.col("value").try_cast("long").alias("served"),
    )
    positive = items.where(F.col("served") > 0)
    joined = positive.join(units.select("item_id", F.col("qty").alias("_qty")), "item_id", "left")
    return joined.where(F.col("_qty").isNull() | (F.col("_qty") == 0)).select("key", "item_id", "served")


def audit(store: DataFrame) -> DataFrame:
    """Keys and values that the two analytics jobs could not have written.

    Issues: an item key that differs from ``sku_id=<digits>`` only by case or
    white space ('key_case', 'key_space'); an item value that is not a decimal
    integer ('item_value'); a sales key without its trailing space
    ('key_space'); a GMV value not written as Java writes a double or a buyer
    count that is not a non-negative integer ('metric_value'). Keys of other
    applications are not reported.
    """
    key = F.col("key")
    value = F.col("value")
    norm = F.lower(F.trim(key))
    looks_item = norm.rlike(ITEM_KEY_PATTERN)
    is_item = key.rlike(ITEM_KEY_PATTERN)
    issue = (
        F.when(is_item & ~value.rlike(INTEGER_TEXT), F.lit("item_value"))
        .when(looks_item & ~is_item & (F.trim(key) != key), F.lit("key_space"))
        .when(looks_item & ~is_item, F.lit("key_case"))
        .when((key == GMV_KEY) & ~value.rlike(JAVA_DOUBLE_TEXT), F.lit("metric_value"))
        .when((key == USER_COUNT_KEY) & ~value.rlike(r"^[0-9]+$"), F.lit("metric_value"))
        .when(
            (key != GMV_KEY) & (key != USER_COUNT_KEY) & F.lower(F.regexp_replace(key, r"\s", "")).isin("gmv=", "usercount="),
            F.lit("key_space"),
        )
    )
    return store.select("key", "value", issue.alias("issue")).where(F.col("issue").isNotNull())
