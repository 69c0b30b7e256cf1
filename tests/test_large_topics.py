"""Streaming jobs share large files among tasks, and hold no more of a micro-batch than they need."""

import glob

import pyarrow.parquet as pq
from pyspark import StorageLevel
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.streaming import catch_up, event_time, jobs, topics
from ordertide.streaming.workdir import fresh_dir
from tests.helpers import messages

ORDER = '{"count":1,"itemId":7,"price":2.5,"time":1704067200000,"userId":1}'


def test_several_tasks_can_read_a_large_staged_file(spark):
    text = F.concat(*(F.sha2(F.concat(F.col("id"), F.lit(i)), 512) for i in range(2)))
    topic = spark.range(0, 80_000, 1, 1).select(
        F.lit(0).alias("kafka_partition"), F.col("id").alias("kafka_offset"), F.timestamp_millis(F.lit(1704067200000)).alias("kafka_ts"), F.lit("t").alias("topic"), text.alias("value")
    )
    run = fresh_dir(spark, "test_large_file")
    source = jobs.stage_topic(spark, topic, run)
    [staged] = glob.glob(f"{run}/staging_all/*/*.parquet")
    assert pq.ParquetFile(staged).num_row_groups > 1
    assert spark.read.parquet(source).count() == 80_000


def test_only_rejected_messages_keep_their_text(spark):
    got = jobs.decoded(messages(spark, [ORDER, "no order", ORDER + " \n", None]), codec.SALES_FORMAT).orderBy("kafka_offset")
    assert [(row["value"], row["reason"]) for row in got.collect()] == [(None, None), ("no order", "not_json"), (None, None), (None, "not_json")]


def test_the_sales_job_holds_only_what_its_totals_need(spark):
    counted = jobs.SalesTotals.counted(jobs.decoded(messages(spark, [ORDER, "no order"]), codec.SALES_FORMAT)).orderBy("rejected")
    assert counted.columns == ["rejected", "day", "user_id", "price", "tick_ms"]
    accepted, rejected = counted.collect()
    assert accepted["rejected"] is None and tuple(accepted)[1:4] == (19723, 1, 2.5)
    assert (rejected["rejected"]["value"], rejected["rejected"]["reason"]) == ("no order", "not_json")


def test_sums_are_held_with_a_part_for_each_core(spark):
    cores = spark.sparkContext.defaultParallelism
    held = jobs.held_in_few_parts(spark.range(1000).repartition(10 * cores, "id"))
    assert held.rdd.getNumPartitions() <= cores and held.count() == 1000
    held.unpersist()


def test_a_batch_that_the_caller_holds_stays_held(spark):
    batch = jobs.decoded(messages(spark, [ORDER, ORDER]), codec.SALES_FORMAT).persist()
    job = catch_up.CatchUp(spark, fresh_dir(spark, "test_held_batch"), "sales-job")
    job.sales.fold(batch, 0)
    assert batch.storageLevel != StorageLevel.NONE
    batch.unpersist()
    assert [tuple(row) for row in job.sales.table().collect()] == [("2024-01-01", 5.0, 1)]


def test_counting_by_order_time_holds_nothing_after_a_batch(spark):
    topic = messages(spark, ['{"count":2,"itemId":7,"timeStamp":1704067200000,"userId":1}'])
    run, before = fresh_dir(spark, "test_held_counts"), len(spark.sparkContext._jsc.getPersistentRDDs())
    event_time.EventTimeItems(spark, run, topics.partitions(topic)).run(jobs.stage_topic(spark, topic, run))
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) == before
