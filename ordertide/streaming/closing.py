"""Daily sales that close a fixed time after the day, with later orders set aside.

A date closes ``grace_ms`` after the midnight that ends it. Whether an order still counts depends on its arrival
alone, so it doesn't matter in which order topic partitions are read. Each batch only adds its orders, summed by
date and buyer, to the folder of their date; a date is totalled once, when all partitions have reached its closing
time. After that no batch reads its folder again, unless a partition turns up that had not been read before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import DAY_MS, ZONE_OFFSET_MS
from ordertide.functions import codec
from ordertide.functions.timefmt import beyond_cents, cents, local_day, money, revenue
from ordertide.operators import messages as msg
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, progress, topics
from ordertide.streaming.workdir import fresh_dir

SPENT = "order_date string, user_id long, orders long, exact decimal(38,2), beyond double, day long"
FIGURES = "order_date string, day long, orders long, gmv double, buyers long"
LATE = "kafka_partition int, kafka_offset long, user_id long, price double, arrival_ms long, order_date string, day long"


class ClosingSales:
    """Orders, GMV and exact buyers per order date until it closes. ``partitions`` lists those of the topic."""

    def __init__(self, spark: SparkSession, run_dir: str, partitions: list[int], grace_ms: int = DAY_MS, lateness_ms: int = 0):
        self.spark = spark
        self.partitions = partitions
        self.grace_ms = grace_ms
        self.lateness_ms = lateness_ms
        self.checkpoint = f"{run_dir}/ckpt"
        self.spent = f"{run_dir}/spent"
        self.closed = f"{run_dir}/closed"
        self.late = f"{run_dir}/late"
        self.progress = f"{run_dir}/progress"
        self.quarantine = f"{run_dir}/quarantine"

    def _first_open_day(self, time_ms: int) -> int:
        """The day of the earliest date that is open at a time."""
        return (time_ms - self.grace_ms + ZONE_OFFSET_MS) // DAY_MS

    def _totals(self, spent: DataFrame) -> DataFrame:
        buyers = spent.groupBy("order_date", "day", "user_id").agg(*(F.sum(name).alias(name) for name in ("orders", "exact", "beyond")))
        gmv: Column = money(F.sum("exact")) + F.sum("beyond")
        return buyers.groupBy("order_date", "day").agg(F.sum("orders").alias("orders"), gmv.alias("gmv"), F.count(F.lit(1)).alias("buyers"))

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        jobs.quarantine(batch, self.quarantine, batch_id)
        accepted = batch.where(F.col("reason").isNull()).select(*msg.KEY, *codec.order_fields(codec.SALES_FORMAT), "arrival_ms")
        orders = msg.with_order_date(accepted).withColumn("day", local_day("event_ms"))
        in_time = F.col("day") >= local_day(F.col("arrival_ms") - self.grace_ms)
        logs.write_batch(orders.where(~in_time).select(*msg.KEY, "user_id", "price", "arrival_ms", "order_date", "day"), self.late, batch_id)
        spent = jobs.held_in_few_parts(orders.where(in_time).groupBy("order_date", "day", "user_id").agg(
            F.count(F.lit(1)).alias("orders"), F.sum(cents("price")).alias("exact"), F.sum(beyond_cents("price")).alias("beyond")
        ))
        logs.write_parts(spent, self.spent, "day", batch_id)

        before = progress.load(self.spark, self.progress, batch_id - 1)
        after = before.after(batch, self.partitions, self.lateness_ms)
        if after.upto_ms is not None:
            # An order in time is at most the grace older than its arrival, so no date before the first one can be open.
            start = self._first_open_day(after.first_ms if before.upto_ms is None else before.upto_ms)
            again = [row["day"] for row in spent.where(F.col("day") < start).select("day").distinct().collect()]
            days = [*again, *range(start, self._first_open_day(after.upto_ms))]
            logs.write_batch(self._totals(logs.read_parts(self.spark, self.spent, SPENT, "day", days)), self.closed, batch_id)
        progress.save(self.spark, self.progress, batch_id, after)
        for frame in (spent, batch):
            frame.unpersist()

    def run(self, source: str | DataFrame, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read a stream of messages, or a topic folder, to its end; with a processing-time ``trigger``, run on."""
        messages = jobs.decoded(topics.as_stream(self.spark, source, files_per_batch), codec.SALES_FORMAT)
        jobs.run_query(messages.writeStream.foreachBatch(self._fold), self.checkpoint, trigger)

    def final(self) -> DataFrame:
        """``order_date, day, orders, gmv, buyers`` of the closed dates."""
        return logs.latest(logs.read_log(self.spark, self.closed, FIGURES), ["day"], ["batch_id"]).drop("batch_id")

    def figures(self) -> DataFrame:
        """All dates so far: ``order_date, orders, gmv, buyers, late_orders, late_gmv, closed``."""
        reached = progress.load(self.spark, self.progress, progress.last_batch(self.spark, self.progress))
        spent = logs.read_log(self.spark, self.spent, SPENT)
        if reached.upto_ms is not None:
            spent = spent.where(F.col("day") >= self._first_open_day(reached.upto_ms))
        counted = self.final().unionByName(self._totals(spent))
        late = logs.read_log(self.spark, self.late, LATE).groupBy("order_date", "day").agg(
            F.count(F.lit(1)).alias("late_orders"), revenue("price").alias("late_gmv")
        )
        is_closed = F.lit(False) if reached.latest_ms is None else F.col("day") < self._first_open_day(reached.latest_ms)
        number = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
        amount = lambda name: F.coalesce(name, F.lit(0.0)).alias(name)
        return counted.join(late, ["order_date", "day"], "full_outer").select(
            "order_date", number("orders"), amount("gmv"), number("buyers"), number("late_orders"), amount("late_gmv"), is_closed.alias("closed")
        )


def close_sales_days_job(spark: SparkSession, data_dir: str, grace_ms: int = DAY_MS) -> DataFrame:
    """Each order date's sales up to its closing time, and what came later, after the whole topic has been read."""
    run_dir, messages = fresh_dir(spark, "close_sales_days"), tables.order_messages(spark, data_dir)
    job = ClosingSales(spark, run_dir, topics.partitions(messages), grace_ms, jobs.REPLAY_SLICE_MS)
    job.run(jobs.stage_topic(spark, messages, run_dir))
    return job.figures()
