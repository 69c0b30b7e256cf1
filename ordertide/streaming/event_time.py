"""Item units in windows of order time, with the orders that come too late in a table of their own.

Spark's own watermark drops late rows silently, and what it drops depends on how a stream is cut into batches. Here the
watermark before an order follows from all orders that arrived earlier. So orders wait, in folders by
hour of arrival, until every topic partition has been read up to their time, and are then judged in order of arrival.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import EVENT_WINDOW_MS, HOUR_MS, WATERMARK_DELAY_MS
from ordertide.functions import codec
from ordertide.functions.timefmt import floor_div
from ordertide.operators import messages as msg
from ordertide.operators.items import with_event_watermark
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, progress, topics
from ordertide.streaming.workdir import fresh_dir

WAITING = "kafka_partition int, kafka_offset long, item_id long, qty long, event_ms long, arrival_ms long, hour long"
COUNTS = "item_id long, window_start_ms long, orders long, qty long"
LATE = "kafka_partition int, kafka_offset long, item_id long, qty long, event_ms long, window_start_ms long, watermark_ms long"


def _counted(orders: DataFrame) -> DataFrame:
    return orders.groupBy("item_id", "window_start_ms").agg(F.count(F.lit(1)).alias("orders"), F.sum("qty").alias("qty"))


class EventTimeItems:
    """Counts of each item and window; ``partitions`` lists those of the topic, which are all waited for.

    An order that arrives out of turn all the same, more than ``lateness_ms`` after its place, is judged by the
    watermark of that moment. None is lost.
    """

    def __init__(self, spark: SparkSession, run_dir: str, partitions: list[int], lateness_ms: int = 0):
        self.spark = spark
        self.partitions = partitions
        self.lateness_ms = lateness_ms
        self.checkpoint = f"{run_dir}/ckpt"
        self.waiting = f"{run_dir}/waiting"
        self.open = f"{run_dir}/open_windows"
        self.closed = f"{run_dir}/closed_windows"
        self.late = f"{run_dir}/late"
        self.untimed = f"{run_dir}/untimed"
        self.progress = f"{run_dir}/progress"
        self.quarantine = f"{run_dir}/quarantine"

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        held = [batch]
        jobs.quarantine(batch, self.quarantine, batch_id)
        orders = batch.where(F.col("reason").isNull()).select(*msg.KEY, *codec.order_fields(codec.ITEM_FORMAT), "arrival_ms")
        logs.write_batch(orders.where(F.col("event_ms").isNull()), self.untimed, batch_id)
        orders = orders.where(F.col("event_ms").isNotNull()).select(*msg.KEY, "item_id", "qty", "event_ms", "arrival_ms", floor_div("arrival_ms", HOUR_MS).alias("hour"))
        logs.write_parts(orders, self.waiting, "hour", batch_id)

        before = progress.load(self.spark, self.progress, batch_id - 1)
        after = before.after(batch, self.partitions, self.lateness_ms)
        known = logs.read_batch(self.spark, self.open, COUNTS, batch_id - 1)
        if after.upto_ms is not None:
            start = after.first_ms if before.upto_ms is None else before.upto_ms
            hours = list(range(start // HOUR_MS, after.upto_ms // HOUR_MS + 1))
            turn = F.col("arrival_ms").between(start, after.upto_ms - 1)
            due = logs.read_parts(self.spark, self.waiting, WAITING, "hour", hours).where(turn).drop("batch_id")
            judged = jobs.held_in_few_parts(with_event_watermark(due.unionByName(orders.where(F.col("arrival_ms") < start)), seen_ms=before.seen_ms))
            logs.write_batch(judged.where("dropped").select(*msg.KEY, "item_id", "qty", "event_ms", "window_start_ms", "watermark_ms"), self.late, batch_id)
            latest = judged.agg(F.max("event_ms")).first()[0]
            after.seen_ms = max((time for time in (before.seen_ms, latest) if time is not None), default=None)
            counts = known.unionByName(_counted(judged.where("not dropped"))).groupBy("item_id", "window_start_ms")
            known = jobs.held_in_few_parts(counts.agg(F.sum("orders").alias("orders"), F.sum("qty").alias("qty")))
            held += [judged, known]
            if after.seen_ms is not None:
                ended = F.col("window_start_ms") + (EVENT_WINDOW_MS - 1) <= after.seen_ms - WATERMARK_DELAY_MS
                logs.write_batch(known.where(ended), self.closed, batch_id)
                known = known.where(~ended)
        logs.write_batch(known, self.open, batch_id)
        progress.save(self.spark, self.progress, batch_id, after)
        for frame in held:
            frame.unpersist()

    def run(self, source: str | DataFrame, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read a stream of messages, or a topic folder, to its end; with a processing-time ``trigger``, run on."""
        messages = jobs.decoded(topics.as_stream(self.spark, source, files_per_batch), codec.ITEM_FORMAT)
        jobs.run_query(messages.writeStream.foreachBatch(self._fold), self.checkpoint, trigger)

    def figures(self) -> DataFrame:
        """``item_id, window_start_ms, orders, qty, late_orders, late_qty`` of all orders read, as if the topic ended here."""
        last = progress.last_batch(self.spark, self.progress)
        reached = progress.load(self.spark, self.progress, last)
        waiting = logs.read_log(self.spark, self.waiting, WAITING)
        if reached.upto_ms is not None:
            waiting = waiting.where((F.col("hour") >= reached.upto_ms // HOUR_MS) & (F.col("arrival_ms") >= reached.upto_ms))
        judged = with_event_watermark(waiting, seen_ms=reached.seen_ms)
        closed = logs.read_log(self.spark, self.closed, COUNTS).drop("batch_id")
        still_open = closed.limit(0) if last is None else logs.read_batch(self.spark, self.open, COUNTS, last)
        kept = closed.unionByName(still_open).unionByName(_counted(judged.where("not dropped")))
        late = _counted(logs.read_log(self.spark, self.late, LATE)).unionByName(_counted(judged.where("dropped")))
        none = F.lit(0).cast("long")
        both = kept.withColumns({"late_orders": none, "late_qty": none}).unionByName(
            late.select("item_id", "window_start_ms", none.alias("orders"), none.alias("qty"), F.col("orders").alias("late_orders"), F.col("qty").alias("late_qty"))
        )
        totals = (F.coalesce(F.sum(name), none).alias(name) for name in ("orders", "qty", "late_orders", "late_qty"))
        return both.groupBy("item_id", "window_start_ms").agg(*totals)


def event_time_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per item and 5 s window of order time, kept and late, after the whole topic has been read."""
    run_dir, messages = fresh_dir(spark, "event_time_items"), tables.item_messages(spark, data_dir)
    job = EventTimeItems(spark, run_dir, topics.partitions(messages), jobs.REPLAY_SLICE_MS)
    job.run(jobs.stage_topic(spark, messages, run_dir))
    return job.figures()
