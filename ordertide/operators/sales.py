"""Daily sales aggregations over decoded orders.

GMV is the sum of order amounts rounded to cents and added as exact decimals,
so every partitioning gives the same total. Distinct buyers are exact: Spark
rewrites ``count(DISTINCT user_id)`` into a first aggregation by
``(order_date, user_id)`` (deduplicated map-side) and a second, small one per
date, so no task ever holds a whole day's buyers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.config import GMV_KEY, SALES_TICK_MS, USER_COUNT_KEY
from ordertide.functions.timefmt import beyond_cents, cents, floor_div, java_number, local_date, local_hour, local_midnight_ms, money, revenue, zone_date

# Lags are searched for their median in ranges of 2 ** LAG_RANGE_BITS milliseconds.
LAG_RANGE_BITS = 12


def daily_metrics(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(
        revenue("price").alias("gmv"),
        F.count_distinct("user_id").alias("buyers"),
    )


def daily_sales_by_zone(orders: DataFrame, zones: list[str]) -> DataFrame:
    """Orders, GMV and exact buyers per business day of each time zone; days may have 23 or 25 hours."""
    dates = F.array(*(F.struct(F.lit(zone).alias("zone"), zone_date("event_ms", zone).alias("order_date")) for zone in zones))
    dated = orders.select(F.inline(dates), "price", "user_id")
    return dated.groupBy("zone", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), revenue("price").alias("gmv"), F.count_distinct("user_id").alias("buyers")
    )


def daily_gmv(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(revenue("price").alias("gmv"))


def daily_buyers(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_date").agg(F.count_distinct("user_id").alias("buyers"))


def metric_rows(metrics: DataFrame) -> DataFrame:
    """Two text rows per date, ``userCount`` and ``gmv``, as the sales job emits them."""
    return metrics.select(
        "order_date",
        F.explode(
            F.array(
                F.struct(F.lit("userCount").alias("metric"), java_number("buyers").alias("value")),
                F.struct(F.lit("gmv").alias("metric"), java_number("gmv").alias("value")),
            )
        ).alias("m"),
    ).select("order_date", "m.metric", "m.value")


def buyer_first_dates(orders: DataFrame) -> DataFrame:
    """Distinct (user_id, order_date) pairs with the buyer's first date."""
    pairs = orders.select("user_id", "order_date").distinct()
    firsts = pairs.groupBy("user_id").agg(F.min("order_date").alias("first_date"))
    return pairs.join(firsts, "user_id")


def new_buyers_per_day(orders: DataFrame) -> DataFrame:
    """Per date: distinct buyers and how many of them order for the first time.

    Both sides of the join are keyed by ``user_id``; Spark shuffles each once
    and the join is co-partitioned. A heavy buyer is one row per date after
    the ``distinct``, so it cannot skew the join.
    """
    pairs = buyer_first_dates(orders)
    return (
        pairs.groupBy("order_date")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("order_date") == F.col("first_date"), 1)).alias("new_buyers"),
        )
        .withColumn("returning", F.col("buyers") - F.col("new_buyers"))
    )


def buyer_retention_next_day(orders: DataFrame) -> DataFrame:
    """Per date: buyers, and how many of them also order on the next calendar date."""
    pairs = orders.select("user_id", F.to_date("order_date").alias("d")).distinct()
    nxt = pairs.select("user_id", F.date_sub("d", 1).alias("d"), F.lit(1).alias("_back"))
    flagged = pairs.join(nxt, ["user_id", "d"], "left")
    return flagged.groupBy("d").agg(
        F.count(F.lit(1)).alias("buyers"),
        F.count("_back").alias("retained"),
    ).select(F.date_format("d", "yyyy-MM-dd").alias("order_date"), "buyers", "retained")


def buyer_summary(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"),
        revenue("price").alias("gmv"),
        F.coalesce(F.sum("qty"), F.lit(0)).cast("long").alias("units"),
        F.min("event_ms").alias("first_event_ms"),
        F.max("event_ms").alias("last_event_ms"),
    )


def top_buyers_per_day(orders: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` biggest-spending buyers per date.

    ``row_number() <= n`` lets Spark insert a partial per-task top-n
    (``WindowGroupLimit``) before the shuffle, so each date's shuffle carries at
    most ``n`` rows per map task.
    """
    spend = orders.groupBy("order_date", "user_id").agg(revenue("price").alias("gmv"))
    w = Window.partitionBy("order_date").orderBy(F.desc("gmv"), F.asc("user_id"))
    return (
        spend.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("order_date", "rank", "user_id", "gmv")
    )


def gmv_by_local_hour(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("hour", local_hour("event_ms"))
        .groupBy("order_date", "hour")
        .agg(F.count(F.lit(1)).alias("orders"), revenue("price").alias("gmv"))
    )


def _lag() -> Column:
    """Milliseconds from order time to arrival, held at the limits of 64 bits."""
    limit = F.when(F.col("event_ms") < 0, F.lit(2**63 - 1)).otherwise(F.lit(-(2**63)))
    return F.coalesce(F.try_subtract("arrival_ms", "event_ms"), limit)


def arrival_lag_by_hour(orders: DataFrame) -> DataFrame:
    """Lag from order time to arrival per arrival hour, with the exact lower median.

    Orders are counted per hour and lag. Running counts over ranges of lags tell
    which range holds the median, and only that range is then searched, so no
    task puts all lags of an hour in order.
    """
    counts = (
        orders.select(floor_div("arrival_ms", 3_600_000).alias("_h"), _lag().alias("lag_ms"))
        .groupBy("_h", "lag_ms")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("_range", F.shiftright("lag_ms", LAG_RANGE_BITS))
    )
    ranges = counts.groupBy("_h", "_range").agg(
        F.sum("n").alias("orders"), F.sum(F.when(F.col("lag_ms") > 60_000, F.col("n")).otherwise(0)).alias("late"), F.max("lag_ms").alias("most")
    )
    upto = lambda column, order: F.sum(column).over(Window.partitionBy("_h").orderBy(order))
    hours = ranges.groupBy("_h").agg(F.sum("orders").alias("orders"), F.sum("late").alias("over_minute"), F.max("most").alias("max_lag_ms"))
    middle = F.floor((F.col("total") + 1) / 2)
    holding = (
        ranges.withColumn("_upto", upto("orders", "_range"))
        .withColumn("total", F.sum("orders").over(Window.partitionBy("_h")))
        .where((F.col("_upto") >= middle) & (F.col("_upto") - F.col("orders") < middle))
        .select("_h", "_range", (middle - F.col("_upto") + F.col("orders")).alias("_place"))
    )
    medians = (
        counts.join(holding, ["_h", "_range"])
        .withColumn("_upto", upto("n", "lag_ms"))
        .where(F.col("_upto") >= F.col("_place"))
        .groupBy("_h")
        .agg(F.min("lag_ms").alias("median_lag_ms"))
    )
    return hours.join(medians, "_h").select(
        (F.col("_h") * 3_600_000).alias("arrival_hour_ms"), "orders", "over_minute", "median_lag_ms", "max_lag_ms"
    )


def late_order_totals(orders: DataFrame) -> DataFrame:
    late = local_date("arrival_ms") > F.col("order_date")
    return orders.groupBy("order_date").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(late, 1)).alias("late_orders"),
        revenue(F.when(late, F.col("price"))).alias("late_gmv"),
        F.max(F.when(late, _lag())).alias("max_lateness_ms"),
    )


def orders_per_arrival_day(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("window_start_ms", local_midnight_ms("arrival_ms"))
        .groupBy("window_start_ms")
        .agg(F.count(F.lit(1)).alias("orders"), revenue("price").alias("gmv"))
    )


def tick_of(arrival_ms: str = "arrival_ms", tick_ms: int = SALES_TICK_MS):
    return (floor_div(arrival_ms, tick_ms) + 1) * tick_ms


def running_daily_metrics(orders: DataFrame, tick_ms: int = SALES_TICK_MS) -> DataFrame:
    """Each date's cumulative GMV and distinct buyers after every refresh tick.

    Ticks are aggregated first: a (date, tick) row sums the tick's orders and
    counts the buyers first seen in that tick (a buyer's first tick per date
    comes from a ``min`` over the distinct pairs). The running sums then go
    over a window keyed by date whose rows are ticks, so a window partition
    is bounded by the time span (one row per 4 s), not by the order volume.
    """
    ticked = orders.withColumn("tick_ms", tick_of("arrival_ms", tick_ms))
    first_ticks = ticked.groupBy("order_date", "user_id").agg(F.min("tick_ms").alias("tick_ms"))
    return accumulate(changes_per_tick(ticked, first_ticks)).select("order_date", "tick_ms", *totals())


def changes_per_tick(ticked: DataFrame, first_ticks: DataFrame) -> DataFrame:
    """What each tick adds to a date: ``exact`` and ``beyond`` amounts, and ``buyers`` whose first tick it is."""
    return with_new_buyers(amounts_per_tick(ticked, "order_date"), first_ticks)


def amounts_per_tick(ticked: DataFrame, date: str) -> DataFrame:
    """``exact`` and ``beyond`` amounts of each tick by the column ``date``."""
    return ticked.groupBy(date, "tick_ms").agg(F.sum(cents("price")).alias("exact"), F.sum(beyond_cents("price")).alias("beyond"))


def with_new_buyers(amounts: DataFrame, first_ticks: DataFrame) -> DataFrame:
    """``amounts`` of dates and ticks with the number of ``buyers`` whose first tick it is."""
    new = first_ticks.groupBy("order_date", "tick_ms").agg(F.count(F.lit(1)).alias("buyers"))
    return amounts.join(new, ["order_date", "tick_ms"], "left").withColumn("buyers", F.coalesce("buyers", F.lit(0).cast("long")))


def accumulate(changes: DataFrame) -> DataFrame:
    """Running totals of ``exact``, ``beyond`` and ``buyers`` per date in tick order."""
    w = Window.partitionBy("order_date").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select(
        "order_date",
        "tick_ms",
        F.sum("exact").over(w).cast("decimal(38,2)").alias("exact"),
        F.sum("beyond").over(w).alias("beyond"),
        F.sum("buyers").over(w).cast("long").alias("buyers"),
    )


def totals() -> list:
    """The columns ``gmv`` and ``buyers`` of accumulated rows."""
    return [(money("exact") + F.col("beyond")).alias("gmv"), F.col("buyers")]


def serve_by_tick(running: DataFrame) -> DataFrame:
    """Values of the two undated store keys after each tick.

    The latest date written in a tick is the greatest date refreshed in it;
    ``max_by`` picks its totals with a plain aggregation.
    """
    last = running.groupBy("tick_ms").agg(
        F.max_by(F.struct("gmv", "buyers"), "order_date").alias("_v"),
    )
    return last.select(
        "tick_ms",
        F.explode(
            F.array(
                F.struct(F.lit(GMV_KEY).alias("key"), java_number("_v.gmv").alias("value")),
                F.struct(F.lit(USER_COUNT_KEY).alias("key"), java_number("_v.buyers").alias("value")),
            )
        ).alias("kv"),
    ).select("tick_ms", "kv.key", "kv.value")


def served_daily_keys(orders: DataFrame, metrics: DataFrame, tick_ms: int = SALES_TICK_MS) -> DataFrame:
    """The two undated keys after the last refresh: the totals of the greatest
    date among the orders of the greatest tick."""
    ticked = orders.select("order_date", tick_of("arrival_ms", tick_ms).alias("tick_ms"))
    latest = ticked.agg(F.max(F.struct("tick_ms", "order_date")).alias("_t")).select(F.col("_t.order_date").alias("order_date"))
    picked = metrics.join(latest, "order_date", "left_semi")
    return picked.select(
        F.explode(
            F.array(
                F.struct(F.lit(GMV_KEY).alias("key"), java_number("gmv").alias("value")),
                F.struct(F.lit(USER_COUNT_KEY).alias("key"), java_number("buyers").alias("value")),
            )
        ).alias("kv")
    ).select("kv.key", "kv.value")


def dated_keys(metrics: DataFrame) -> DataFrame:
    """Date-qualified keys, ``GMV:<date>`` and ``userCount:<date>``, with the tick of the date's last refresh."""
    return metrics.select(
        "tick_ms",
        F.explode(
            F.array(
                F.struct(F.concat(F.lit("GMV:"), "order_date").alias("key"), java_number("gmv").alias("value")),
                F.struct(F.concat(F.lit("userCount:"), "order_date").alias("key"), java_number("buyers").alias("value")),
            )
        ).alias("kv")
    ).select("tick_ms", "kv.key", "kv.value")


def deduplicated_daily_metrics(accepted_with_value: DataFrame) -> DataFrame:
    """Daily metrics counting each distinct payload once, and what resends add.

    Identical payloads decode to identical orders, so each payload's single
    copy is kept by a ``groupBy(value)`` (partial aggregation merges copies
    before the shuffle).
    """
    full = accepted_with_value.groupBy("order_date").agg(F.sum(cents("price")).alias("_all"), F.sum(beyond_cents("price")).alias("_all_beyond"))
    once = accepted_with_value.groupBy("value").agg(
        F.first("order_date").alias("order_date"),
        F.first("price").alias("price"),
        F.first("user_id").alias("user_id"),
    )
    dedup = once.groupBy("order_date").agg(
        F.sum(cents("price")).alias("_once"),
        F.sum(beyond_cents("price")).alias("_beyond"),
        F.count_distinct("user_id").alias("buyers"),
    )
    return dedup.join(full, "order_date").select(
        "order_date",
        (money("_once") + F.col("_beyond")).alias("gmv"),
        "buyers",
        (money(F.col("_all") - F.col("_once")) + F.col("_all_beyond") - F.col("_beyond")).alias("resent_gmv"),
    )
