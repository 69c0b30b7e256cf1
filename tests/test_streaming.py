"""Streaming jobs replayed over the small tables equal their batch definitions."""

import pytest
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.plans import items as item_plans
from ordertide.plans import sales as sales_plans
from ordertide.plans import store as store_plans
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir


def rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.select(*cols).collect())


def test_sales_job_serves_batch_values(spark, sf0001):
    served = rows(jobs.daily_sales_job(spark, sf0001), ["key", "value"])
    assert served == rows(store_plans.daily_store_keys(spark, sf0001), ["key", "value"])


def test_streaming_totals_equal_daily_metrics(spark, sf0001):
    cols = ["order_date", "gmv", "buyers"]
    assert rows(jobs.streaming_daily_totals(spark, sf0001), cols) == rows(sales_plans.daily_metrics(spark, sf0001), cols)


@pytest.mark.parametrize("share", [0.0, 0.3, 0.9])
def test_resume_after_stop_equals_unbroken_run(spark, sf0001, share):
    cols = ["order_date", "gmv", "buyers"]
    got = rows(jobs.resume_daily_sales_after_stop(spark, sf0001, stop_share=share), cols)
    assert got == rows(sales_plans.daily_metrics(spark, sf0001), cols)


def test_dated_keys_cover_every_date(spark, sf0001):
    served = dict(rows(jobs.daily_sales_dated_job(spark, sf0001), ["key", "value"]))
    metrics = sales_plans.daily_metrics(spark, sf0001).collect()
    assert len(served) == 2 * len(metrics)
    for m in metrics:
        assert served[f"GMV:{m.order_date}"] == str(m.gmv) or float(served[f"GMV:{m.order_date}"]) == m.gmv
        assert served[f"userCount:{m.order_date}"] == str(m.buyers)


def test_hot_items_job_and_resume(spark, sf0001):
    expect = rows(store_plans.item_store_keys(spark, sf0001), ["key", "value"])
    assert rows(jobs.hot_items_job(spark, sf0001), ["key", "value"]) == expect
    assert rows(jobs.resume_hot_items_after_stop(spark, sf0001, stop_share=0.4), ["key", "value"]) == expect


def test_streamed_panes_equal_batch_panes(spark, sf0001):
    cols = ["item_id", "pane_end_ms", "qty"]
    assert rows(jobs.stream_item_panes(spark, sf0001), cols) == rows(item_plans.item_units_per_pane(spark, sf0001), cols)


def test_hot_item_history_survives_an_early_end(spark, sf0001):
    """A topic that was taken as ended, and then goes on, gives the values and panes of an unbroken run."""
    run = fresh_dir(spark, "test_items")
    first, rest = jobs._split_at_stop(tables.item_messages(spark, sf0001), 0.5)
    source = jobs.stage_topic(spark, first, run)
    job = jobs.HotItems(spark, run, lateness_ms=jobs.REPLAY_SLICE_MS)
    job.run(source)
    job.finish()
    jobs.stage_topic(spark, rest, run, part="rest")
    job.run(source)
    job.finish()
    job.finish()
    windows = item_plans.hot_items_sliding(spark, sf0001).select("item_id", "window_end_ms", F.col("qty").cast("string").alias("value"))
    assert job.history().exceptAll(windows).isEmpty() and windows.exceptAll(job.history()).isEmpty()
    closed = job.closed_panes()
    assert closed.count() == closed.select("item_id", "pane_end_ms").distinct().count()


def test_ingest_replay_leaves_table_unchanged(spark, sf0001):
    run = fresh_dir(spark, "test_ingest")
    source = jobs.stage_topic(spark, tables.order_messages(spark, sf0001), run)
    table = f"{run}/table"
    jobs.ingest_topic(spark, source, codec.SALES_FORMAT, table, f"{run}/q", f"{run}/ckpt1", True)
    cols = ["kafka_partition", "kafka_offset", "user_id", "price", "order_date"]
    first = rows(jobs.read_ingested(spark, table, True), cols)
    jobs.ingest_topic(spark, source, codec.SALES_FORMAT, table, f"{run}/q", f"{run}/ckpt2", True)
    assert rows(jobs.read_ingested(spark, table, True), cols) == first
    expect = rows(sales_plans.sales_orders(spark, sf0001), cols)
    assert first == expect


def test_published_messages_decode_back(spark, sf0001):
    pub = jobs.publish_order_messages(spark, sf0001)
    placed = tables.placed_orders(spark, sf0001)
    assert pub.count() == placed.where(F.col("qty").isNull() | F.col("qty").between(-(2**31), 2**31 - 1)).count()
    assert pub.where(~F.col("value").startswith("{")).count() == 0


def test_watermark_stream_never_exceeds_batch_counts(spark, sf0001):
    got = jobs.watermark_micro_batch(spark, sf0001)
    assert got.count() > 0
    full = item_plans.item_orders(spark, sf0001).agg(F.sum("qty")).first()[0]
    assert got.agg(F.sum("qty")).first()[0] <= full


def test_sales_job_history_equals_the_running_totals(spark, sf0001):
    job = jobs._sales_run(spark, sf0001, dated=False)
    cols = ["tick_ms", "key", "value"]
    assert rows(job.history(), cols) == rows(sales_plans.serve_daily_metrics_by_tick(spark, sf0001), cols)


def test_reading_some_offsets_again_changes_no_table(spark, sf0001):
    run, cols = fresh_dir(spark, "test_reread"), ["kafka_partition", "kafka_offset", "user_id", "price", "order_date"]
    messages = tables.order_messages(spark, sf0001)
    everything = jobs.stage_topic(spark, messages, run)
    jobs.ingest_topic(spark, everything, codec.SALES_FORMAT, f"{run}/table", f"{run}/rejected", f"{run}/first", True)
    before = rows(jobs.read_ingested(spark, f"{run}/table", True), cols)
    rejected = spark.read.parquet(f"{run}/rejected").count()
    tenth = jobs.stage_topic(spark, messages.where("kafka_offset % 10 = 3"), f"{run}/again")
    jobs.ingest_topic(spark, tenth, codec.SALES_FORMAT, f"{run}/table", f"{run}/rejected", f"{run}/second", True)
    assert rows(jobs.read_ingested(spark, f"{run}/table", True), cols) == before
    assert spark.read.parquet(f"{run}/rejected").count() == rejected


def test_tapped_orders_are_the_decoded_orders(spark, sf0001):
    tapped, decoded = jobs.tap_results(spark, sf0001), sales_plans.decode_order_messages(spark, sf0001)
    assert rows(tapped, decoded.columns) == rows(decoded, decoded.columns)


def test_item_history_takes_corrections_without_shuffling_window_ends(spark):
    job, hour = jobs.HotItems(spark, fresh_dir(spark, "test_history")), 3_600_000
    batches = [
        [("sku_id=7", "1", hour - 10_000, hour + 5_000), ("sku_id=8", "4", hour, hour)],
        [("sku_id=7", "2", hour + 10_000, hour + 15_000)],
        [("sku_id=7", "3", hour + 5_000, hour + 5_000), ("sku_id=7", "5", hour + 10_000, hour + 15_000), ("sku_id=7", "6", hour + 20_000, hour + 20_000)],
    ]
    for number, rows in enumerate(batches):
        logs.write_batch(spark.createDataFrame(rows, "key string, value string, since_ms long, tick_ms long"), job.store, number)
    history = job.history()
    values = {-10_000: "1", -5_000: "1", 0: "1", 5_000: "3", 10_000: "5", 15_000: "5", 20_000: "6"}
    assert sorted(map(tuple, history.collect())) == [(7, hour + after, value) for after, value in values.items()] + [(8, hour, "4")]
    plan = history._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "window_end_ms" in line]


def test_a_staged_slice_fits_one_micro_batch(spark, sf0001):
    run, most = fresh_dir(spark, "test_slices"), topics.files_at_once(spark)
    topic = tables.item_messages(spark, sf0001).repartition(3 * most).persist()
    slices = topic.selectExpr("floor(arrival_ms / 172800000)").distinct().count()
    source = jobs.stage_topic(spark, topic, run, files=most)
    files = spark.read.parquet(source).selectExpr("input_file_name() AS file", "floor(unix_millis(kafka_ts) / 172800000) AS slice").distinct()
    assert files.count() <= most * slices
    assert {row["count"] for row in files.groupBy("slice").count().collect()} <= set(range(1, most + 1))
