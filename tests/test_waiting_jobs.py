"""Jobs that close, judge or rank by arrival give the same result however the topic partitions are read."""

from datetime import datetime, timedelta, timezone

import pytest
from helpers import messages
from pyspark.sql import functions as F

from ordertide.config import DAY_MS
from ordertide.functions.codec import ITEM_FORMAT
from ordertide.operators.items import change_points, item_panes, top_items_per_window
from ordertide.operators.messages import decode
from ordertide.plans import items as item_plans
from ordertide.plans import sales as sales_plans
from ordertide.sources import tables
from ordertide.streaming import closing, event_time, jobs, ranking, resending, topics
from ordertide.streaming.workdir import fresh_dir


def read_by_partition(spark, job, topic):
    """Read the first partition to its end before the others."""
    run, first = fresh_dir(spark, "test_waiting"), F.col("kafka_partition") == topics.partitions(topic)[0]
    for name, part in (("first", topic.where(first)), ("rest", topic.where(~first))):
        job.run(jobs.stage_topic(spark, part, run, part=name))
    return job


def test_sales_days_close_and_late_orders_are_set_aside(spark, sf0001):
    topic, grace = tables.order_messages(spark, sf0001), 3_600_000
    job = closing.ClosingSales(spark, fresh_dir(spark, "test_closing"), topics.partitions(topic), grace, jobs.REPLAY_SLICE_MS)
    got = {row.order_date: row[1:] for row in read_by_partition(spark, job, topic).figures().collect()}
    latest, expected = topic.agg(F.max("arrival_ms")).first()[0], {}
    for order in sales_plans.sales_orders(spark, sf0001).select("order_date", "user_id", "price", "event_ms", "arrival_ms").collect():
        closes = (order.event_ms + 28_800_000) // DAY_MS * DAY_MS + DAY_MS - 28_800_000 + grace
        counted, late, _ = expected.setdefault(order.order_date, ([], [], closes <= latest))
        (counted if order.arrival_ms < closes else late).append(order)
    assert got.keys() == expected.keys()
    assert any(late for _, late, _ in expected.values()) and job.final().count() > 5
    for date, (counted, late, closed) in expected.items():
        orders, gmv, buyers, late_orders, late_gmv, is_closed = got[date]
        assert (orders, buyers, late_orders, is_closed) == (len(counted), len({order.user_id for order in counted}), len(late), closed)
        assert gmv == pytest.approx(sum(order.price for order in counted), abs=0.01 * len(counted))
        assert late_gmv == pytest.approx(sum(order.price for order in late), abs=0.01 * len(late))


def test_event_time_windows_and_late_orders(spark, sf0001):
    topic = tables.item_messages(spark, sf0001)
    job = event_time.EventTimeItems(spark, fresh_dir(spark, "test_event_time"), topics.partitions(topic), jobs.REPLAY_SLICE_MS)
    got = read_by_partition(spark, job, topic).figures().persist()
    kept = got.where("orders > 0").select("item_id", "window_start_ms", "qty")
    expected = item_plans.event_time_item_counts(spark, sf0001)
    assert kept.exceptAll(expected).isEmpty() and expected.exceptAll(kept).isEmpty()
    late = item_plans.event_time_late_orders(spark, sf0001)
    late = late.groupBy("item_id", (F.col("event_ms") - F.pmod("event_ms", F.lit(5000))).alias("window_start_ms")).count()
    set_aside = got.where("late_orders > 0").select("item_id", "window_start_ms", "late_orders")
    assert set_aside.exceptAll(late).isEmpty() and late.exceptAll(set_aside).isEmpty()


def ranks_by_window(rows, until):
    """Carry each rank forward to its next change, as ``{(window end, rank): (item, units)}``."""
    changes, filled = {(row.window_end_ms, row.rank): (row.item_id, row.qty) for row in rows}, {}
    for rank in {rank for _, rank in changes}:
        times = sorted(time for time, r in changes if r == rank)
        for time, following in zip(times, [*times[1:], until + 5000], strict=True):
            if changes[time, rank][0] is not None:
                filled.update({(end, rank): changes[time, rank] for end in range(time, following, 5000)})
    return filled


@pytest.mark.parametrize("n", [1, 3])
def test_live_ranking_equals_the_ranking_of_every_window(spark, sf0001, n):
    topic = tables.item_messages(spark, sf0001).where(F.col("kafka_ts") < F.timestamp_millis(F.lit(1740931200000 + 2 * DAY_MS)))
    job = read_by_partition(spark, ranking.TopItems(spark, fresh_dir(spark, "test_ranking"), n), topic)
    job.finish()
    changes = job.history().collect()
    points = change_points(item_panes(decode(topic, ITEM_FORMAT)))
    expected = {(row.window_end_ms, row.rank): (row.item_id, row.qty) for row in top_items_per_window(points, n).collect()}
    assert ranks_by_window(changes, max(row.window_end_ms for row in changes)) == expected
    assert job.served().isEmpty()


def test_each_ranking_is_computed_once(spark):
    panes = spark.createDataFrame([(7, 5000, 2, 1), (8, 10_000, 2, 1), (9, 10_000, 2, 1)], jobs.PANE)
    changes = ranking.rank_changes(panes, 2, 0, 4_000_000)
    assert changes._jdf.queryExecution().optimizedPlan().collectLeaves().size() == 1
    got = {tuple(row) for row in changes.where("changed").collect()}
    assert got == {
        (5000, 1, 7, 2, True), (10_000, 2, 8, 2, True), (3_605_000, 1, 8, 2, True), (3_605_000, 2, 9, 2, True),
        (3_610_000, 1, None, None, True), (3_610_000, 2, None, None, True),
    }


def test_ranks_become_vacant_while_the_topic_is_silent(spark):
    topic = messages(spark, ['{"itemId":7,"count":2,"userId":1,"timeStamp":1}', '{"itemId":8,"count":3,"userId":1,"timeStamp":1}'])
    last = topic.agg(F.max("arrival_ms")).first()[0]
    beat = (topics.HEARTBEAT, 0, datetime.fromtimestamp(last / 1000, timezone.utc) + timedelta(hours=2), None, None)
    job, run = ranking.TopItems(spark, fresh_dir(spark, "test_silence"), 2), fresh_dir(spark, "test_silence")
    job.run(jobs.stage_topic(spark, topic, run))
    assert job.served().isEmpty()  # no window has ended yet
    job.run(jobs.stage_topic(spark, spark.createDataFrame([beat], topics.MESSAGE_SCHEMA), run, part="beat"))
    first = last // 5000 * 5000 + 5000
    rows = {tuple(row) for row in job.history().collect()}
    assert rows == {(first, 1, 8, 3), (first, 2, 7, 2), (first + 3_600_000, 1, None, None), (first + 3_600_000, 2, None, None)}
    assert topics.heartbeats(spark).columns == topics.as_stream(spark, run + "/source").columns


def test_lost_orders_are_sent_once(spark):
    order = lambda number, user=1, price=2.5, qty=1: (number, user, 5, price, qty, 1000)
    placed = spark.createDataFrame(
        [order(1), order(2), order(2), order(3, user=9), order(4), order(5, user=None), order(6, price=float("nan")), order(7, qty=2**31), order(8)],
        "order_seq long, user_id long, item_id long, price double, qty long, event_ms long",
    )
    text = '{{"count":1,"itemId":5,"price":2.5,"time":1000,"userId":{}}}'
    sent = spark.createDataFrame([(1, text.format(77)), (2, "{"), (2, None), (None, text.format(9)), (8, "[]"), (8, text.format(1))], "order_seq long, value string")
    run = fresh_dir(spark, "test_resend")
    got = resending.resend_lost_orders(placed, sent, run)
    assert {(row.order_seq, row.messages) for row in got.collect()} == {(2, 2), (4, 0)}
    written = spark.read.parquet(f"{run}/topic")
    assert {row.order_seq for row in spark.read.parquet(f"{run}/refused").collect()} == {5, 6, 7}
    assert resending.lost_orders(placed, sent.unionByName(written.select("order_seq", "value"))).isEmpty()
    resending.resend_lost_orders(placed, sent, run)
    assert spark.read.parquet(f"{run}/topic").count() == 2
