"""Catching up from committed offsets, order IDs, buyer sets, latency, and business days of other zones."""

import datetime as dt
from functools import reduce
from zoneinfo import ZoneInfo

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordertide.config import ID_EPOCH_MS
from ordertide.operators import sales
from ordertide.plans import sales as sales_plans
from ordertide.sources import tables
from ordertide.streaming import jobs, logs
from ordertide.streaming.buyer_sets import BuyerSets
from ordertide.streaming.catch_up import CatchUp, catch_up_sales_job, is_unread, starting_offsets
from ordertide.streaming.latency import sales_job_batch_latency
from ordertide.streaming.order_ids import STAMPED, stamp_orders, with_ids
from ordertide.streaming.workdir import fresh_dir
from tests.helpers import messages, orders


def test_catching_up_counts_unread_orders_once(spark, sf0001):
    got = {row.order_date: row for row in catch_up_sales_job(spark, sf0001).collect()}
    all_orders = sales_plans.sales_orders(spark, sf0001)
    committed = tables.committed_offsets(spark, sf0001)
    place = ["kafka_partition", "kafka_offset"]
    unread = {tuple(row) for row in is_unread(tables.order_messages(spark, sf0001), committed, "sales-job").where("unread").select(*place).collect()}
    read, new = {}, {}
    for order in all_orders.collect():
        (new if (order.kafka_partition, order.kafka_offset) in unread else read).setdefault(order.order_date, []).append(order)
    metrics = {row.order_date: row for row in sales_plans.daily_metrics(spark, sf0001).collect()}
    assert got.keys() == new.keys()
    for date, row in got.items():
        before = read.get(date, [])
        assert row.new_orders == len(new[date])
        assert row.buyers_before == len({order.user_id for order in before})
        assert row.gmv_before == pytest.approx(sum(order.price for order in before), abs=0.01 * len(before))
        assert (row.gmv, row.buyers) == (metrics[date].gmv, metrics[date].buyers)


def test_nothing_is_unread_after_catching_up(spark):
    order = '{"count":1,"itemId":5,"price":2.5,"time":1704067200000,"userId":%d}'
    topic = messages(spark, [order % i for i in range(6)] + ["broken"])
    committed = spark.createDataFrame([("g", "t", 0, 4), ("other", "t", 0, None)], "consumer_group string, topic string, kafka_partition int, committed_offset long")
    assert starting_offsets(committed, "g", "t") == '{"t": {"0": 4}}'
    assert starting_offsets(committed, "other", "t") == '{"t": {"0": -2}}'
    for expected in ([(2, 2)], []):
        run = fresh_dir(spark, "test_catch_up")
        job = CatchUp(spark, run, "g")
        job.run(jobs.stage_topic(spark, topic, run), committed)
        assert [(row.new_orders, row.buyers) for row in job.changes().collect()] == expected
        committed = job.committed(committed)
        assert {(row.consumer_group, row.committed_offset) for row in committed.collect()} == {("g", 7), ("other", None)}


def test_orders_keep_their_ids_when_read_in_other_batches(spark, sf0001):
    run, topic = fresh_dir(spark, "test_ids"), tables.order_messages(spark, sf0001)
    whole = jobs.stage_topic(spark, topic, run)
    stamp_orders(spark, whole, f"{run}/orders", f"{run}/rejected", f"{run}/first")
    read = lambda table: {tuple(row) for row in logs.read_log(spark, table, STAMPED).drop("batch_id", "run").collect()}
    first = read(f"{run}/orders")
    accepted = sales_plans.decode_order_messages(spark, sf0001).select("kafka_partition", "kafka_offset", "arrival_ms")
    assert sorted((p, o, ms) for p, o, _, ms in first) == sorted(map(tuple, accepted.collect()))
    assert len({order for _, _, order, _ in first}) == len(first)
    in_order = sorted(first, key=lambda row: row[2])
    assert all(a[3] <= b[3] for a, b in zip(in_order, in_order[1:], strict=False))
    assert all(order >> 22 == ms - ID_EPOCH_MS for _, _, order, ms in first)
    again = jobs.stage_topic(spark, topic.where("kafka_offset % 3 = 0"), f"{run}/again")
    stamp_orders(spark, again, f"{run}/orders", f"{run}/rejected", f"{run}/second", files_per_batch=1)
    assert read(f"{run}/orders") == first


def test_ids_need_a_time_in_range_and_enough_bits(spark):
    orders = [(0, 1, ID_EPOCH_MS - 1), (0, 1, ID_EPOCH_MS + 2**41), (63, 2**40 + 5, ID_EPOCH_MS), (2**31 - 1, 5, ID_EPOCH_MS)]
    rows = spark.createDataFrame(orders, "kafka_partition int, kafka_offset long, arrival_ms long")
    ids = lambda held: [row[0] for row in with_ids(rows, held).orderBy("kafka_partition", "arrival_ms").select("order_id").collect()]
    assert ids(None) == [None, None, 0, 1]
    held = spark.createDataFrame([(2**22 - 3, ID_EPOCH_MS)], "order_id long, id_ms long")
    assert ids(held) == [None, None, 2**22 - 2, 2**22 - 1]
    with pytest.raises(PySparkException, match="too many orders"):
        ids(held.selectExpr("order_id + 1 AS order_id", "id_ms"))


def test_orders_are_dealt_once_to_be_numbered_after_those_held(spark):
    """A time that fits no ID, however common, gets no number, and a repeated one goes on from the numbers that are taken."""
    at = "kafka_partition int, kafka_offset long, arrival_ms long"
    new = spark.createDataFrame([(0, 1, ID_EPOCH_MS + 7), (1, 1, ID_EPOCH_MS + 7), (0, 2, 0), (0, 3, 0), (0, 4, None)], at)
    held = spark.createDataFrame([((7 << 22) + 4, ID_EPOCH_MS + 7), (None, None)], "order_id long, id_ms long")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        stamped = with_ids(new, held)
        plan = stamped._jdf.queryExecution().executedPlan().toString()
        got = {tuple(row) for row in stamped.select("kafka_partition", "kafka_offset", "order_id", "id_ms").collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # The new orders and the numbers taken are dealt once each; only the numbers are sorted for the join.
    assert (plan.count("Exchange hashpartitioning"), plan.count("Sort [")) == (2, 2)
    assert got == {(0, 1, (7 << 22) + 5, ID_EPOCH_MS + 7), (1, 1, (7 << 22) + 6, ID_EPOCH_MS + 7), (0, 2, None, None), (0, 3, None, None), (0, 4, None, None)}


def test_only_offsets_near_those_of_the_batch_are_looked_up(spark, tmp_path):
    key = "kafka_partition int, kafka_offset long"
    frame = lambda rows: spark.createDataFrame(rows, key)
    held = frame([(0, n) for n in range(10)] + [(1, n) for n in range(1000, 1010)] + [(2, 5)])
    batch = frame([(0, 9), (0, 10), (0, 10), (1, 3), (1, 1001)])
    looked_up = {tuple(row) for row in logs.in_offset_ranges(held, batch).collect()}
    assert looked_up == {(0, 9), (1, 1000), (1, 1001)}
    assert logs.in_offset_ranges(held, frame([])).isEmpty()
    logs.insert_new(held, str(tmp_path / "held"), "a", 0)
    assert sorted(map(tuple, logs.not_held(batch, str(tmp_path / "held"), "a", 1).collect())) == [(0, 10), (1, 3)]


def test_orders_of_any_topic_partition_get_ids_of_their_own(spark):
    run = fresh_dir(spark, "test_many_partitions")
    value = '{"count":1,"itemId":1,"price":1.0,"time":1704067200000,"userId":1}'
    for part, numbers in enumerate(([5, 64, 1200], [7, 64, 99_999])):  # partition 64 is read again in the second run
        topic = reduce(DataFrame.union, [messages(spark, [value], partition=n) for n in numbers])
        stamp_orders(spark, jobs.stage_topic(spark, topic, f"{run}/{part}"), f"{run}/orders", f"{run}/rejected", f"{run}/ckpt{part}")
        found = {row["kafka_partition"]: row["order_id"] for row in logs.read_log(spark, f"{run}/orders", STAMPED).collect()}
        if part == 0:
            first = found
    assert found.keys() == {5, 7, 64, 1200, 99_999} and len(set(found.values())) == 5
    assert first.items() <= found.items()


def test_buyer_sets_merge_over_dates_and_repeated_batches(spark):
    day, ids = 86_400_000, [0, -1, 2**63 - 1, -(2**63), 5]
    start = 1704067200000
    placed = [(ids[0], 0), (ids[0], 0), (ids[1], 0), (ids[2], 1), (ids[0], 6), (ids[3], 6), (ids[4], 7), (ids[4], 0)]
    values = [f'{{"count":1,"itemId":5,"price":1.0,"time":{start + days * day},"userId":{user}}}' for user, days in placed]
    run = fresh_dir(spark, "test_sets")
    job = BuyerSets(spark, run)
    for i in range(2):
        job.run(jobs.stage_topic(spark, messages(spark, values[4 * i : 4 * i + 4], partition=i), run, part=str(i)))
    expected = {}
    for date in {days for _, days in placed}:
        name = (dt.date(2024, 1, 1) + dt.timedelta(days=date)).isoformat()
        expected[name] = (len({u for u, d in placed if d == date}), len({u for u, d in placed if date - 6 <= d <= date}))
    assert {row.order_date: tuple(row[1:]) for row in job.trailing(7).collect()} == expected


def test_business_days_of_23_and_25_hours(spark):
    zone, hour = "America/New_York", 3_600_000
    times = [1741496400000 + i * hour - 1 for i in range(-3, 27)] + [1730606400000 + i * hour for i in range(30)] + [0, -1, 1_741_000_000]
    rows = orders(spark, [(i, 1, 1.25, 1, ms, ms) for i, ms in enumerate(times)] + [(0, 1, 1.25, 1, 2**63 - 1, 0), (0, 1, 1.25, 1, -(2**63), 0)])
    got = sales.daily_sales_by_zone(rows, [zone, "Asia/Shanghai"]).where(F.col("zone") == zone).collect()
    expected = {}
    for ms in times:
        local = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(milliseconds=ms)
        expected.setdefault(local.astimezone(ZoneInfo(zone)).date().isoformat(), []).append(ms)
    found = {row.order_date: (row.orders, row.gmv, row.buyers) for row in got}
    assert {date: (len(x), 1.25 * len(x), len(x)) for date, x in expected.items()}.items() <= found.items()
    assert len(found) == len(expected) + 2


def test_the_business_zone_equals_the_daily_metrics(spark, sf0001):
    by_zone = sales_plans.daily_sales_by_zone(spark, sf0001)
    home = by_zone.where("zone = 'Asia/Shanghai'").select("order_date", "gmv", "buyers")
    assert sorted(map(tuple, home.collect())) == sorted(map(tuple, sales_plans.daily_metrics(spark, sf0001).select("order_date", "gmv", "buyers").collect()))
    assert len({row.n for row in by_zone.groupBy("zone").agg(F.sum("orders").alias("n")).collect()}) == 1


def test_every_batch_of_the_sales_job_is_timed(spark, sf0001):
    batches = sales_job_batch_latency(spark, sf0001).orderBy("batch_id").collect()
    assert [row.batch_id for row in batches] == list(range(len(batches)))
    assert sum(row.input_rows for row in batches) >= tables.order_messages(spark, sf0001).count()
    assert all(row.in_time == (row.duration_ms <= 4000) for row in batches)
