"""Hot items: panes, the sliding hour, changes, rankings and the event-time watermark."""

import random

import pytest
from pyspark.sql import functions as F

from ordertide.operators import items
from ordertide.plans.items import final_item_keys
from tests.helpers import BASE, orders


def steady_feed(spark, n=4000):
    # One unit of item 100 per second, as the demo producer emits it.
    return orders(spark, [(1, 100, None, 1, BASE + 1000 * i, BASE + 1000 * i) for i in range(n)])


def test_sliding_hour_of_steady_feed(spark):
    w = items.sliding_windows(items.change_points(items.item_panes(steady_feed(spark))))
    got = {(r.window_end_ms - BASE) // 1000: r.qty for r in w.collect()}
    assert len(got) == 1519
    assert got[5] == 5 and got[10] == 10 and got[3600] == 3600 and got[4000] == 3600
    assert got[4005] == 3595 and got[7595] == 5


def test_final_served_value_is_last_pane(spark):
    r = final_item_keys(steady_feed(spark)).collect()
    assert [(x.key, x.value) for x in r] == [("sku_id=100", "5")]


def test_window_boundary(spark):
    w = items.sliding_windows(items.change_points(items.item_panes(orders(spark, [(1, 7, 1.0, 2, BASE, BASE + 5000)]))))
    ends = sorted((r.window_end_ms - BASE) // 1000 for r in w.collect())
    assert len(ends) == 720 and ends[0] == 10 and ends[-1] == 3605


def _random_orders(spark, seed=7, n=400):
    rnd = random.Random(seed)
    rows = []
    for _ in range(n):
        a = BASE + rnd.randrange(0, 3 * 3600 * 1000)
        rows.append((rnd.choice([1, 2, None]), rnd.choice([1, 2, 3, 4]), None, rnd.choice([1, 2, 0, -1, 3000000000]), a - rnd.randrange(-5000, 90000), a))
    return orders(spark, rows), rows


def test_sliding_and_changes_equal_brute_force(spark):
    df, rows = _random_orders(spark)
    dense = {}
    for _, item, _, q, _, a in rows:
        p = a // 5000
        for k in range(1, 721):
            key = (item, (p + k) * 5000)
            dense[key] = dense.get(key, 0) + q
    pts = items.change_points(items.item_panes(df))
    got = {(r.item_id, r.window_end_ms): r.qty for r in items.sliding_windows(pts).collect()}
    assert got == dense
    assert sum(got.values()) == 720 * sum(r[3] for r in rows)
    changes = {(r.item_id, r.change_ms): r.qty for r in items.hot_item_changes(pts).collect()}
    expect = {}
    for item in {r[1] for r in rows}:
        ts = sorted({t for (i, t) in dense if i == item} | {t + 5000 for (i, t) in dense if i == item})
        for t in ts:
            u, before = dense.get((item, t), 0), dense.get((item, t - 5000), 0)
            if u != before:
                expect[(item, t)] = u
    assert changes == expect


def test_top_items_tie_break(spark):
    df = orders(spark, [(1, 7, None, 2, BASE, BASE), (1, 3, None, 2, BASE, BASE)])
    top = items.top_items_per_window(items.change_points(items.item_panes(df)), 1).collect()
    assert {r.item_id for r in top} == {3} and len(top) == 720


def test_units_as_of_end_and_hot_items_now(spark):
    df = orders(spark, [(1, 1, None, 5, 0, BASE), (1, 2, None, 3, 0, BASE + 3_000_000), (1, 3, None, 1, 0, BASE + 4_000_001)])
    end = items.last_closed_window_end(df)
    units = {r.item_id: r.qty for r in items.units_as_of(df, end).collect()}
    assert units == {1: 0, 2: 3, 3: 0}
    now = items.hot_items_now(items.units_as_of(df, end)).collect()
    assert [(r.rank, r.item_id, r.qty) for r in now] == [(1, 2, 3)]


def test_event_time_watermark_equals_sequential_model(spark):
    df, rows = _random_orders(spark, seed=11, n=300)
    marked = items.with_event_watermark(df, block_ms=60_000)
    got = {r.kafka_offset: (r.dropped, r.watermark_ms) for r in marked.collect()}
    seq = sorted(range(len(rows)), key=lambda i: (rows[i][5], 0, i))
    mx = None
    for i in seq:
        ev = rows[i][4]
        wm = None if mx is None else mx - 30000
        w = ev - ev % 5000
        dropped = wm is not None and w + 4999 <= wm
        assert got[i] == (dropped, wm)
        mx = ev if mx is None else max(mx, ev)
    counts = items.event_time_counts(marked).agg(F.sum("qty")).first()[0]
    kept = sum(rows[i][3] for i in range(len(rows)) if not got[i][0])
    assert counts == kept


@pytest.mark.parametrize("n", [1, 3])
def test_top_items_equal_ranked_windows(spark, n):
    df, _ = _random_orders(spark, seed=5, n=200)
    # An item that sells the same in every pane has one run of over 2 ** TOP_LEVEL window ends.
    steady = orders(spark, [(1, 9, None, 1, 0, BASE + 5000 * i) for i in range(2500)])
    points = items.change_points(items.item_panes(df.union(steady)))
    ranked = items.top_per_group(items.sliding_windows(points), ["window_end_ms"], [F.desc("qty"), F.asc("item_id")], n)
    rows = lambda top: sorted((r.window_end_ms, r.rank, r.item_id, r.qty) for r in top.collect())
    assert rows(items.top_items_per_window(points, n)) == rows(ranked)


def test_the_window_numbers_of_a_run_are_worked_out_once(spark):
    points = items.change_points(items.item_panes(steady_feed(spark, 10))).persist()
    plan = items.top_items_per_window(points, 3)._jdf.queryExecution().optimizedPlan().toString()
    points.unpersist()
    above = plan[: plan.index("InMemoryRelation")]
    assert above.count(" div ") == 2  # of its first window end, and of the first one after it


def test_window_ends_take_little_space(spark, tmp_path):
    """Twenty items with an order in each of 200 hours: 144,000 different window ends, too many for one dictionary if written item by item."""
    rows = [(1, item, 1.0, 1, BASE, BASE + 3_600_000 * hour) for item in range(20) for hour in range(200)]
    windows = items.sliding_windows(items.change_points(items.item_panes(orders(spark, rows))))
    windows.write.parquet(str(tmp_path / "windows"))
    assert spark.read.parquet(str(tmp_path / "windows")).count() == 2_880_000
    assert sum(file.stat().st_size for file in (tmp_path / "windows").glob("*.parquet")) < 2 * 2_880_000
