"""Exact sets of buyers that can be merged over any span of dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.functions.timefmt import local_date, local_day
from ordertide.sources import tables
from ordertide.streaming import jobs, logs, topics
from ordertide.streaming.workdir import fresh_dir

SET = "order_date string, id_range long, buyers binary"


class BuyerSets:
    """Keeps the buyers of each order date as bitmaps, one for each range of 32,768 user IDs.

    A batch adds bitmaps for the dates and ranges that it touches and reads none, so it takes no longer
    the more is stored. Sets are merged when they are read, by which a buyer who was met in several batches, or whose
    batch was repeated, counts once. Every 64-bit user ID has a bit of its own.
    """

    def __init__(self, spark: SparkSession, run_dir: str):
        self.spark = spark
        self.sets = f"{run_dir}/buyer_sets"
        self.quarantine = f"{run_dir}/quarantine"
        self.checkpoint = f"{run_dir}/ckpt"

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        jobs.quarantine(batch, self.quarantine, batch_id)
        orders = batch.where(F.col("reason").isNull()).select(*codec.order_fields(codec.SALES_FORMAT))
        dated = orders.select(local_day("event_ms").alias("day"), local_date("event_ms").alias("order_date"), "user_id").distinct()
        sets = dated.groupBy("day", "order_date", F.bitmap_bucket_number("user_id").alias("id_range")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("user_id")).alias("buyers")
        )
        logs.write_parts(sets, self.sets, "day", batch_id)
        batch.unpersist()

    def run(self, source: str | DataFrame, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read a stream of messages, or a topic folder, to its end; with a processing-time ``trigger``, run on."""
        messages = jobs.decoded(topics.as_stream(self.spark, source, files_per_batch), codec.SALES_FORMAT)
        jobs.run_query(messages.writeStream.foreachBatch(self._fold), self.checkpoint, trigger)

    def trailing(self, days: int) -> DataFrame:
        """``order_date, buyers, trailing_buyers``: the buyers of each date, and of the ``days`` calendar dates that end with it."""
        stored = logs.read_log(self.spark, self.sets, f"day long, {SET}")
        sets = stored.groupBy("day", "order_date", "id_range").agg(F.bitmap_or_agg("buyers").alias("buyers"))
        dates = sets.groupBy("day", "order_date").agg(F.sum(F.bitmap_count("buyers")).alias("buyers"))
        spread = sets.select(F.explode(F.sequence(F.col("day"), F.col("day") + days - 1)).alias("day"), "id_range", "buyers")
        merged = spread.join(dates.select("day"), "day", "left_semi").groupBy("day", "id_range").agg(F.bitmap_or_agg("buyers").alias("buyers"))
        trailing = merged.groupBy("day").agg(F.sum(F.bitmap_count("buyers")).alias("trailing_buyers"))
        return dates.join(trailing, "day").select("order_date", "buyers", "trailing_buyers")


def trailing_week_buyers_job(spark: SparkSession, data_dir: str, days: int = 7) -> DataFrame:
    """Distinct buyers of each order date and of the week that ends with it, late orders included."""
    run_dir = fresh_dir(spark, "trailing_buyers")
    job = BuyerSets(spark, run_dir)
    job.run(jobs.stage_topic(spark, tables.order_messages(spark, data_dir), run_dir))
    return job.trailing(days)
