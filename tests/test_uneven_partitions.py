"""The streaming jobs give the batch results when topic partitions are read at different speeds."""

import pytest
from pyspark.sql import functions as F

from ordertide.plans import items as item_plans
from ordertide.plans import sales as sales_plans
from ordertide.plans import store as store_plans
from ordertide.sources import tables
from ordertide.streaming import jobs
from ordertide.streaming.workdir import fresh_dir


def same(a, b):
    b = b.select(*a.columns)
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def read_in_parts(spark, job, messages, shares):
    """Run the job once for each part of the topic; ``shares`` tell how the messages are divided."""
    run = fresh_dir(spark, "test_uneven")
    for i, share in enumerate(shares):
        job.run(jobs.stage_topic(spark, messages.where(share), run, part=str(i)))


@pytest.mark.parametrize("lateness_ms", [0, jobs.REPLAY_SLICE_MS])
def test_hot_items_with_one_partition_read_first(spark, sf0001, lateness_ms):
    job = jobs.HotItems(spark, fresh_dir(spark, "test_items"), lateness_ms)
    first = F.col("kafka_partition") == 1
    read_in_parts(spark, job, tables.item_messages(spark, sf0001), [first, ~first & (F.col("kafka_offset") % 3 == 0), ~first & (F.col("kafka_offset") % 3 > 0)])
    job.finish()
    assert same(job.served(), store_plans.item_store_keys(spark, sf0001))
    assert same(job.closed_panes(), item_plans.item_units_per_pane(spark, sf0001))
    windows = item_plans.hot_items_sliding(spark, sf0001).withColumn("value", F.col("qty").cast("string")).drop("qty")
    assert same(job.history(), windows)


def test_sales_with_one_partition_read_first(spark, sf0001):
    job = jobs.SalesTotals(spark, fresh_dir(spark, "test_sales"))
    first = F.col("kafka_partition") == 1
    # The rest is divided within ticks as well.
    read_in_parts(spark, job, tables.order_messages(spark, sf0001), [first, ~first & (F.col("kafka_offset") % 2 == 0), ~first & (F.col("kafka_offset") % 2 == 1)])
    assert same(job.served(), store_plans.daily_store_keys(spark, sf0001))
    assert same(job.table(), sales_plans.daily_metrics(spark, sf0001))


def test_panes_of_a_partition_that_was_out_of_reach(spark, sf0001):
    got = {(row.item_id, row.pane_end_ms): row[2:] for row in jobs.recover_hot_items_job(spark, sf0001).collect()}
    late, before = {}, {}
    orders = item_plans.item_orders(spark, sf0001).collect()
    least = min(row.kafka_partition for row in tables.item_messages(spark, sf0001).select("kafka_partition").distinct().collect())
    for order in orders:
        pane = (order.item_id, (order.arrival_ms // 5000 + 1) * 5000)
        (late if order.kafka_partition == least else before).setdefault(pane, []).append(order.qty)
    assert got == {pane: (len(units), sum(before.get(pane, [])), sum(units + before.get(pane, []))) for pane, units in late.items()}
