"""Hot-item operators: 5 s panes, the sliding hour, rankings and event time.

The one-hour window sliding every 5 seconds puts each order in 720 windows.
Expanding every order 720 times (what a generic sliding-window operator
does) multiplies the data by 720 before any aggregation. Instead orders are
summed into 5 s panes first (partial aggregation, one row per item and pane),
and each pane is turned into two change points: ``+qty`` when its first
window ends and ``-qty`` one hour later. A running sum of the change points
per item is the trailing-hour count; it is a window over pane-level rows, so
its size per item is bounded by the time span, not by the item's order count.
The dense per-window form is generated from those runs with one
``sequence``/``explode`` per run, producing exactly the output rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordertide.config import EVENT_WINDOW_MS, PANE_MS, WATERMARK_DELAY_MS, WINDOW_MS
from ordertide.functions.timefmt import floor_div, floor_to, local_date
from ordertide.operators.scan import max_before

# Runs of window ends are cut into blocks of at most 2 ** TOP_LEVEL.
TOP_LEVEL = 9


def pane_end(arrival_ms: str = "arrival_ms", pane_ms: int = PANE_MS):
    return (floor_div(arrival_ms, pane_ms) + 1) * pane_ms


def item_panes(orders: DataFrame, pane_ms: int = PANE_MS) -> DataFrame:
    """(item_id, pane_end_ms, qty, orders) per non-empty pane of arrival time."""
    return (
        orders.withColumn("pane_end_ms", pane_end("arrival_ms", pane_ms))
        .groupBy("item_id", "pane_end_ms")
        .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("orders"))
    )


def change_points(panes: DataFrame, window_ms: int = WINDOW_MS) -> DataFrame:
    """Running trailing-window totals at every time where they change.

    Returns ``(item_id, t, qty, orders, next_t)``: from window end ``t`` until
    just before ``next_t`` the window ending there holds ``orders`` orders
    with ``qty`` units.
    """
    deltas = panes.select(
        "item_id",
        F.explode(
            F.array(
                F.struct(F.col("pane_end_ms").alias("t"), F.col("qty").alias("dq"), F.col("orders").alias("do")),
                F.struct(
                    (F.col("pane_end_ms") + window_ms).alias("t"),
                    (-F.col("qty")).alias("dq"),
                    (-F.col("orders")).alias("do"),
                ),
            )
        ).alias("d"),
    ).select("item_id", "d.t", "d.dq", "d.do")
    net = deltas.groupBy("item_id", "t").agg(F.sum("dq").alias("dq"), F.sum("do").alias("do"))
    net = net.where((F.col("dq") != 0) | (F.col("do") != 0))
    w = Window.partitionBy("item_id").orderBy("t")
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return net.select(
        "item_id",
        "t",
        "dq",
        F.sum("dq").over(running).alias("qty"),
        F.sum("do").over(running).alias("orders"),
        F.lead("t").over(w).alias("next_t"),
    )


def hot_item_changes(points: DataFrame) -> DataFrame:
    """Only the moments where an item's trailing-window units change."""
    return points.where(F.col("dq") != 0).select("item_id", F.col("t").alias("change_ms"), "qty")


def by_hour(stretches: DataFrame) -> DataFrame:
    """Cut stretches of window ends, ``first_ms`` to ``last_ms``, at full hours and bring those of an hour together.

    Written hour by hour, a file holds few different window ends at a time, which Parquet's dictionaries store
    in about a bit and a half each; item by item over the whole time span, each takes several bytes.
    """
    # A window that ends at a full hour belongs to the hour before.
    hours = F.sequence(floor_div(F.col("first_ms") - 1, WINDOW_MS), floor_div(F.col("last_ms") - 1, WINDOW_MS))
    start = F.col("hour") * WINDOW_MS
    cut = stretches.select("*", F.explode(hours).alias("hour"))
    cut = cut.withColumn("first_ms", F.greatest("first_ms", start + 1)).withColumn("last_ms", F.least("last_ms", start + WINDOW_MS))
    return cut.repartition("hour")


def window_ends(stretches: DataFrame, value: str, pane_ms: int = PANE_MS) -> DataFrame:
    """``item_id, window_end_ms`` and the value for each window end of stretches that ``by_hour`` has cut."""
    # The first window end of a later hour is the first multiple of the pane width in it.
    first = floor_to(F.col("first_ms") + (pane_ms - 1), pane_ms)
    ends = stretches.withColumn("first_ms", first).where(F.col("first_ms") <= F.col("last_ms")).sortWithinPartitions("hour", "item_id", "first_ms")
    return ends.select("item_id", F.explode(F.sequence("first_ms", "last_ms", F.lit(pane_ms).cast("long"))).alias("window_end_ms"), value)


def sliding_windows(points: DataFrame, pane_ms: int = PANE_MS) -> DataFrame:
    """Every non-empty window (item_id, window_end_ms, qty), from the change runs."""
    runs = points.where(F.col("orders") > 0).select("item_id", F.col("t").alias("first_ms"), (F.col("next_t") - pane_ms).alias("last_ms"), "qty")
    return window_ends(by_hour(runs), "qty", pane_ms)


def top_per_group(df: DataFrame, group: list[str], order, n: int) -> DataFrame:
    """Rows ranked 1..n per group; ``row_number() <= n`` gets a partial top-n before the shuffle."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def _best(rows: DataFrame, group: list[str], n: int) -> DataFrame:
    """Ranks 1..n per group by units, ties to the lower item id.

    ``n = 1`` is a plain hash aggregation of ``max(struct(qty, ~item_id))``
    (bitwise NOT reverses the id order without overflow).
    """
    if n > 1:
        return top_per_group(rows, group, [F.desc("qty"), F.asc("item_id")], n)
    best = rows.groupBy(*group).agg(F.max(F.struct("qty", F.bitwise_not("item_id").alias("nid"))).alias("_b"))
    return best.select(*group, F.lit(1).alias("rank"), F.bitwise_not("_b.nid").alias("item_id"), F.col("_b.qty").alias("qty"))


def _run_blocks(points: DataFrame, pane_ms: int) -> DataFrame:
    """Cut each run of equal totals into aligned blocks of 1, 2, 4 ... window ends.

    Returns ``(level, block, item_id, qty)``: the item has ``qty`` units at all
    ``2 ** level`` window ends from number ``block * 2 ** level`` on.
    """
    # As columns of their own, these numbers are worked out once for a run and not again for each level.
    runs = points.where(F.col("orders") > 0).select("item_id", "qty", floor_div("t", pane_ms).alias("first"), floor_div("next_t", pane_ms).alias("after"))
    first, after = F.col("first"), F.col("after")
    blocks = []
    for level in range(TOP_LEVEL + 1):
        start, stop = F.shiftright(first + (2**level - 1), level), F.shiftright(after, level)
        if level < TOP_LEVEL:
            # Whole pairs of blocks belong to the next level; a block without its pair stays here.
            single = F.array(F.when(start % 2 != 0, start), F.when(stop % 2 != 0, stop - 1))
        else:
            single = F.sequence(start, stop - 1)
        numbers = F.when(start < stop, single).otherwise(F.array().cast("array<bigint>"))
        blocks.append(F.arrays_zip(F.transform(numbers, lambda _: F.lit(level)).alias("level"), numbers.alias("block")))
    return (
        runs.select("item_id", "qty", F.explode(F.concat(*blocks)).alias("b"))
        .where(F.col("b.block").isNotNull())
        .select("b.level", "b.block", "item_id", "qty")
    )


def top_items_per_window(points: DataFrame, n: int = 1, pane_ms: int = PANE_MS) -> DataFrame:
    """Top ``n`` items per window end by units, ties to the lower item id, from the change runs.

    Items are ranked within blocks of window ends first, and only the best of
    each block are expanded to window ends. So the expansion grows with the
    time span and not with the number of items.
    """
    best = _best(_run_blocks(points, pane_ms), ["level", "block"], n)
    size = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("level"))
    ends = F.sequence(F.col("block") * size, F.col("block") * size + size - 1)
    windows = best.select(F.explode(ends).alias("end"), "item_id", "qty")
    return _best(windows, ["end"], n).select((F.col("end") * pane_ms).alias("window_end_ms"), "rank", "item_id", "qty")


def last_closed_window_end(orders: DataFrame, pane_ms: int = PANE_MS):
    """Scalar: the greatest multiple of the pane width at or below the latest arrival."""
    return orders.agg(floor_to(F.max("arrival_ms"), pane_ms).alias("e")).scalar()


def units_as_of(orders: DataFrame, end, window_ms: int = WINDOW_MS) -> DataFrame:
    """Each item's units in ``[end - window, end)``; 0 for items with no order there."""
    inside = (F.col("arrival_ms") >= end - window_ms) & (F.col("arrival_ms") < end)
    return orders.groupBy("item_id").agg(F.coalesce(F.sum(F.when(inside, F.col("qty"))), F.lit(0)).cast("long").alias("qty"))


def hot_items_now(units: DataFrame, n: int = 10) -> DataFrame:
    """Global top ``n`` items with positive units (a bounded ``TakeOrderedAndProject``)."""
    top = units.where(F.col("qty") > 0).orderBy(F.desc("qty"), F.asc("item_id")).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("qty"), F.asc("item_id")))).select(
        "rank", "item_id", "qty"
    )


def item_daily_units(orders: DataFrame) -> DataFrame:
    return (
        orders.withColumn("arrival_date", local_date("arrival_ms"))
        .groupBy("item_id", "arrival_date")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.sum("qty").alias("qty"),
            F.count_distinct("user_id").alias("buyers"),
        )
    )


def top_items_per_day(daily: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_per_group(daily, ["arrival_date"], [F.desc("qty"), F.asc("item_id")], n)
    return ranked.select("arrival_date", "rank", "item_id", "qty")


def with_event_watermark(
    orders: DataFrame,
    delay_ms: int = WATERMARK_DELAY_MS,
    window_ms: int = EVENT_WINDOW_MS,
    block_ms: int = 1000,
    seen_ms: int | None = None,
) -> DataFrame:
    """Orders in arrival order with the watermark each one meets, and whether it is dropped.

    The watermark before an order is the greatest ``event_ms`` of all earlier
    orders (by arrival time, partition, offset) minus ``delay_ms``. It is a
    global running maximum, computed as a blocked scan over arrival seconds so
    no task has to sort the whole feed. ``seen_ms`` is the greatest ``event_ms``
    of orders that arrived before all of these.
    """
    timed = orders.where(F.col("event_ms").isNotNull())
    scanned = max_before(
        timed,
        keys=[],
        order=["arrival_ms", "kafka_partition", "kafka_offset"],
        block=floor_div("arrival_ms", block_ms),
        value="event_ms",
        out="_max_before",
    )
    start = floor_to("event_ms", window_ms)
    return (
        scanned.withColumn("watermark_ms", F.greatest("_max_before", F.lit(seen_ms).cast("long")) - delay_ms)
        .withColumn("window_start_ms", start)
        .withColumn("dropped", F.coalesce(start + (window_ms - 1) <= F.col("watermark_ms"), F.lit(False)))
        .drop("_max_before")
    )


def event_time_counts(marked: DataFrame) -> DataFrame:
    return marked.where(~F.col("dropped")).groupBy("item_id", "window_start_ms").agg(F.sum("qty").alias("qty"))


def event_time_late(marked: DataFrame) -> DataFrame:
    return marked.where(F.col("dropped")).select(
        "kafka_partition",
        "kafka_offset",
        "item_id",
        "event_ms",
        (F.col("watermark_ms") - F.col("event_ms")).alias("behind_ms"),
    )
