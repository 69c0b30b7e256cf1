"""How long the micro-batches of a streaming job take."""

from __future__ import annotations

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQueryListener

from ordertide.config import SALES_TICK_MS
from ordertide.sources import tables
from ordertide.streaming import jobs
from ordertide.streaming.workdir import fresh_dir

BATCH = "batch_id long, input_rows long, duration_ms long, in_time boolean"


class BatchTimes(StreamingQueryListener):
    """Notes every micro-batch of the queries that run while it listens: its input rows, its duration and whether it met ``limit_ms``."""

    def __init__(self, limit_ms: int):
        self.limit_ms = limit_ms
        self.batches: list[tuple[int, int, int, bool]] = []
        self.ended = Event()

    def onQueryStarted(self, event):
        self.ended.clear()

    def onQueryProgress(self, event):
        took = event.progress.batchDuration
        self.batches.append((event.progress.batchId, event.progress.numInputRows, took, took <= self.limit_ms))

    def onQueryIdle(self, event):
        pass

    def onQueryTerminated(self, event):
        self.ended.set()


def sales_job_batch_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per micro-batch of the sales job over the whole topic: ``batch_id, input_rows, duration_ms, in_time``.

    ``in_time`` tells whether the batch took no longer than the interval at which the totals are refreshed.
    """
    run_dir = fresh_dir(spark, "sales_latency")
    source = jobs.stage_topic(spark, tables.order_messages(spark, data_dir), run_dir)
    times = BatchTimes(SALES_TICK_MS)
    spark.streams.addListener(times)
    try:
        jobs.SalesTotals(spark, run_dir).run(source)
        times.ended.wait(60)  # events arrive in order, a little after the query has ended
    finally:
        spark.streams.removeListener(times)
    return spark.createDataFrame(times.batches, BATCH)
