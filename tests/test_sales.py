"""Daily sales: the twelve-order feed, late and duplicate orders, formatting."""

import pytest
from pyspark.sql import functions as F

from ordertide.functions.timefmt import java_number, local_date
from ordertide.operators import messages as msg
from ordertide.operators import sales
from tests.helpers import BASE, orders

# Twelve orders: (userId, itemId, price, count), stamped BASE, arriving 5 s apart.
TWELVE = [
    (1, 170170001, 100.0, 1),
    (1, 170170002, 200.0, 2),
    (1, 170170003, 300.0, 3),
    (1, 170170004, 400.0, 1),
    (1, 170170005, 500.0, 5),
    (1, 170170006, 600.0, 1),
    (1, 170170007, 700.0, 3),
    (1, 170170008, 100.0, 9),
    (2, 170170009, 100.0, 5),
    (3, 170170010, 100.0, 6),
    (2, 170170011, 100.0, 9),
    (2, 170170012, 100.0, 1),
]


def twelve(spark, extra=()):
    rows = [(u, i, p, c, BASE, BASE + 5000 * k) for k, (u, i, p, c) in enumerate(TWELVE)] + list(extra)
    return msg.with_order_date(orders(spark, rows))


def test_daily_metrics_of_twelve_orders(spark):
    r = sales.daily_metrics(twelve(spark)).collect()
    assert [(x.order_date, x.gmv, x.buyers) for x in r] == [("2024-01-01", 3300.0, 3)]


def test_running_metrics_follow_the_ticks(spark):
    r = sales.running_daily_metrics(twelve(spark)).orderBy("tick_ms").collect()
    ticks = [(x.tick_ms - BASE) // 1000 for x in r]
    assert ticks == [4, 8, 12, 16, 24, 28, 32, 36, 44, 48, 52, 56]
    assert [x.gmv for x in r] == [100, 300, 600, 1000, 1500, 2100, 2800, 2900, 3000, 3100, 3200, 3300]
    assert [x.buyers for x in r] == [1] * 8 + [2, 3, 3, 3]


def test_served_keys_after_the_last_tick(spark):
    o = twelve(spark)
    keys = {r.key: r.value for r in sales.served_daily_keys(o, sales.daily_metrics(o)).collect()}
    assert keys == {"GMV = ": "3300.0", "userCount = ": "3"}


def test_duplicate_message_counts_twice(spark):
    dup = [(1, 170170001, 100.0, 1, BASE, BASE + 60000)]
    r = sales.daily_metrics(twelve(spark, dup)).first()
    assert (r.gmv, r.buyers) == (3400.0, 3)


def test_late_order_joins_its_own_date(spark):
    day2 = BASE + 86_400_000
    extra = [(1, 1, 10.0, 1, day2, BASE + 60000), (4, 1, 50.0, 1, BASE, BASE + 120000)]
    o = twelve(spark, extra)
    m = {r.order_date: (r.gmv, r.buyers) for r in sales.daily_metrics(o).collect()}
    assert m["2024-01-01"] == (3350.0, 4)
    keys = {r.key: r.value for r in sales.served_daily_keys(o, sales.daily_metrics(o)).collect()}
    assert keys == {"GMV = ": "3350.0", "userCount = ": "4"}


def test_wide_user_ids_are_all_distinct(spark):
    ids = [0, 1, 1, -1, 32768, 32769, -32768, 2**32 + 1, 2**63 - 1, -(2**63)]
    o = msg.with_order_date(orders(spark, [(u, 1, 1.0, 1, BASE, BASE) for u in ids]))
    assert sales.daily_buyers(o).first().buyers == 9


@pytest.mark.parametrize("ms,date", [(1704124799999, "2024-01-01"), (1704124800000, "2024-01-02"), (1704038400000, "2024-01-01"), (1704038399999, "2023-12-31"), (-1, "1970-01-01"), (1740931211, "1970-01-21")])
def test_business_dates(spark, ms, date):
    assert spark.range(1).select(local_date(F.lit(ms)).alias("d")).first().d == date


@pytest.mark.parametrize("v,text", [(3300.0, "3300.0"), (2438.05, "2438.05"), (1e7, "1.0E7"), (12345678.9, "1.23456789E7")])
def test_java_number_text(spark, v, text):
    assert spark.range(1).select(java_number(F.lit(v)).alias("t")).first().t == text


def test_cents_round_half_up(spark):
    rows = [(1, 1, p, 1, BASE, BASE) for p in [0.125, 2.675, -2.675, 1.005]]
    r = sales.daily_gmv(msg.with_order_date(orders(spark, rows))).first()
    assert r.gmv == pytest.approx(0.13 + 2.68 - 2.68 + 1.01)


def test_metric_rows_long_form(spark):
    rows = {(r.metric, r.value) for r in sales.metric_rows(sales.daily_metrics(twelve(spark))).collect()}
    assert rows == {("userCount", "3"), ("gmv", "3300.0")}


def test_new_and_retained_buyers(spark):
    d = 86_400_000
    rows = [(1, 1, 1.0, 1, BASE, BASE), (2, 1, 1.0, 1, BASE, BASE), (1, 1, 1.0, 1, BASE + d, BASE + d), (3, 1, 1.0, 1, BASE + d, BASE + d)]
    o = msg.with_order_date(orders(spark, rows))
    nb = {r.order_date: (r.buyers, r.new_buyers, r.returning) for r in sales.new_buyers_per_day(o).collect()}
    assert nb == {"2024-01-01": (2, 2, 0), "2024-01-02": (2, 1, 1)}
    rt = {r.order_date: (r.buyers, r.retained) for r in sales.buyer_retention_next_day(o).collect()}
    assert rt == {"2024-01-01": (2, 1), "2024-01-02": (2, 0)}


def test_top_buyers_tie_break(spark):
    rows = [(u, 1, 10.0, 1, BASE, BASE) for u in range(15, 0, -1)]
    top = sales.top_buyers_per_day(msg.with_order_date(orders(spark, rows)), 10).orderBy("rank").collect()
    assert [r.user_id for r in top] == list(range(1, 11))


def test_extreme_times_and_prices_leave_other_dates_alone(spark):
    # Made-up orders: a time in nanoseconds, both 64-bit limits, and an amount no decimal holds.
    noon = 1_741_060_800_000
    times = [(1, noon, 10.1), (2, noon, 5.2), (3, noon * 1_000_000, 7.0), (4, 2**63 - 1, 7.0), (5, -(2**63), 7.0), (6, noon + 86_400_000, 1e40)]
    orders = spark.createDataFrame(times, "user_id long, event_ms long, price double")
    orders = orders.withColumn("order_date", local_date("event_ms"))
    found = {row["order_date"]: (row["gmv"], row["buyers"]) for row in sales.daily_metrics(orders).collect()}
    assert len(found) == 5
    assert found["2025-03-04"] == (15.3, 2)
    assert found["2025-03-05"] == (1e40, 1)
