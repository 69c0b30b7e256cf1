"""Both analytics jobs against one key-value store."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.sources import tables
from ordertide.streaming import jobs, logs
from ordertide.streaming.workdir import fresh_dir

WRITE = "key string, value string, tick_ms long"


def run_both_jobs(
    spark: SparkSession,
    sales_messages: str | DataFrame,
    item_messages: str | DataFrame,
    write_store: Callable[[str, DataFrame, int], None],
    run_dir: str,
    lateness_ms: int = 0,
) -> None:
    """Read both topics at the same time, to their end, and hand every refresh to ``write_store(job, rows, batch_id)``.

    ``rows`` holds ``key, value, tick_ms``. A batch repeated after a failure is written again under its
    number, and of several values of a key the one of the latest ``tick_ms`` counts, and then that of the greatest number. The topics are
    streams of messages, such as those of ``topics.kafka_stream``, or topic folders.
    """
    writer = lambda job: lambda rows, batch_id: write_store(job, rows.select("key", "value", "tick_ms"), batch_id)
    sales = jobs.SalesTotals(spark, f"{run_dir}/sales", writer("sales"))
    hot = jobs.HotItems(spark, f"{run_dir}/items", lateness_ms, writer("items"))
    with ThreadPoolExecutor(2) as pool:
        running = [pool.submit(sales.run, sales_messages), pool.submit(hot.run, item_messages)]
    for job in running:
        job.result()  # raises what stopped the job
    hot.finish()


def serve_store_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole store, ``key, value, updated_ms``, after both jobs have overwritten their keys."""
    run_dir = fresh_dir(spark, "serve_store")
    sales_topic = jobs.stage_topic(spark, tables.order_messages(spark, data_dir), f"{run_dir}/sales_topic")
    item_topic = jobs.stage_topic(spark, tables.item_messages(spark, data_dir), f"{run_dir}/item_topic")
    write = lambda job, rows, batch_id: logs.write_batch(rows, f"{run_dir}/store/job={job}", batch_id)
    run_both_jobs(spark, sales_topic, item_topic, write, run_dir, jobs.REPLAY_SLICE_MS)
    written = logs.read_log(spark, f"{run_dir}/store", WRITE).groupBy("key").agg(F.max(F.struct("tick_ms", "batch_id", "value")).alias("last"))
    before = tables.kv_snapshot(spark, data_dir).join(written, "key", "left_anti")
    return before.select("key", "value", "updated_ms").union(written.select("key", "last.value", "last.tick_ms"))
