"""Structured Streaming jobs: sales totals, hot items, ingestion and publishing.

Every job reads a topic as a stream, checkpoints its source offsets and
state under a run folder of the shared checkpoint directory, and writes
through ``foreachBatch`` into batch-id-keyed log tables (see ``logs``), so a
micro-batch replayed after a failure overwrites its own output and the
tables never double count.

The sales job is one query. Each micro-batch adds its orders to the totals that
the batch before wrote, and counts as new the buyers not yet known on their date.

The ``(spark, data_dir)`` functions replay the topic dumps of ``data_dir``
with ``trigger(availableNow=True)`` and return what the jobs wrote.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import NAMESPACE_URL, uuid5

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ordertide.config import DAY_MS, ITEM_KEY_PREFIX, ITEM_TOPIC, PANE_MS, SALES_TOPIC, WINDOW_MS
from ordertide.functions import codec
from ordertide.functions.timefmt import day_text, floor_div, local_date, local_day
from ordertide.operators import messages as msg
from ordertide.operators import sales
from ordertide.operators.items import by_hour, change_points, item_panes, window_ends
from ordertide.plans.store import encoded_item_messages, encoded_sales_messages
from ordertide.sources import tables
from ordertide.streaming import logs, topics
from ordertide.streaming.workdir import fresh_dir

# Replays stage the dumps in slices of this much arrival time.
REPLAY_SLICE_MS = 2 * DAY_MS

# Totals of earlier batches come before every tick.
START = -(2**62)

DAY_TOTAL = "order_date string, tick_ms long, exact decimal(38,2), beyond double, buyers long"
BUYER = "order_date string, user_id long, tick_ms long"
STORE_ROW = "key string, value string, tick_ms long"
ITEM_STORE_ROW = "key string, value string, since_ms long, tick_ms long"
PANE = "item_id long, pane_end_ms long, qty long, orders long"
REACHED = "horizon_ms long, partitions map<int, long>"
EVENT_WINDOW = "item_id long, window_start_ms long, qty long"


def run_query(writer, checkpoint: str, trigger: dict | None) -> None:
    """Start a query and wait for it; ``trigger`` defaults to draining what is available."""
    q = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def held_in_few_parts(df: DataFrame) -> DataFrame:
    """Persist sums of a micro-batch with one part for each core, as every later step runs a task for each part."""
    return df.coalesce(df.sparkSession.sparkContext.defaultParallelism).persist()


def run_name(checkpoint: str) -> str:
    """A name for all batches that share a checkpoint."""
    return uuid5(NAMESPACE_URL, checkpoint).hex


def decoded(stream: DataFrame, fmt: codec.MessageFormat) -> DataFrame:
    """Messages as ``msg.classify`` gives them. Only rejected ones keep their text, so that jobs can hold a batch in little memory."""
    return msg.classify(stream, fmt).withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def rejection() -> Column:
    """What the quarantine keeps of a rejected message, as the column ``rejected``; null for the others."""
    return F.when(F.col("reason").isNotNull(), F.struct(*msg.KEY, "value", "reason")).alias("rejected")


def quarantine(batch: DataFrame, folder: str, batch_id: int) -> None:
    """Write the rejected messages of a batch that has ``decoded`` columns, or ``rejected`` instead."""
    rejected = batch if "rejected" in batch.columns else batch.select(rejection())
    logs.write_batch(rejected.where(F.col("rejected").isNotNull()).select("rejected.*"), folder, batch_id)


# ---------------------------------------------------------------- sales totals


class SalesTotals:
    """Per-date GMV and exact buyers, refreshed for every tick of arrival time by one streaming query.

    Batch ``n`` starts from the totals that batch ``n - 1`` wrote, one row per
    date, and looks up only the known buyers of the dates it touches. It writes its
    own totals and buyers, so a batch replayed after a failure gives the same result.

    ``write_store(rows, batch_id)`` receives ``key, value, tick_ms`` and may put them in
    any store; of several values of a key the one of the latest tick counts. By
    default they go to a Parquet log, which ``served`` and ``history`` read.
    """

    def __init__(self, spark: SparkSession, run_dir: str, write_store=None):
        self.spark = spark
        self.run_dir = run_dir
        self.buyers = f"{run_dir}/buyers"
        self.totals = f"{run_dir}/daily_totals"
        self.store = f"{run_dir}/store"
        self.quarantine = f"{run_dir}/quarantine"
        self.write_store = write_store or (lambda rows, batch_id: logs.write_batch(rows, self.store, batch_id))

    def table(self) -> DataFrame:
        """Current totals: ``order_date, gmv, buyers``."""
        rows = logs.read_log(self.spark, self.totals, DAY_TOTAL)
        last = rows.agg(F.max("batch_id")).first()[0]
        return rows.where(F.col("batch_id") == last).select("order_date", *sales.totals())

    def history(self) -> DataFrame:
        """``tick_ms, key, value``: what the store was given for each tick."""
        rows = logs.read_log(self.spark, self.store, STORE_ROW)
        return logs.latest(rows, ["tick_ms", "key"], ["batch_id"]).select("tick_ms", "key", "value")

    def served(self) -> DataFrame:
        rows = logs.read_log(self.spark, self.store, STORE_ROW)
        return logs.latest(rows, ["key"], ["tick_ms", "batch_id"]).select("key", "value")

    def remember(self, buyers: DataFrame, batch_id: int) -> None:
        """Add ``order_date, user_id, tick_ms`` to the known buyers, which are kept by date."""
        logs.write_parts(buyers, self.buyers, "order_date", batch_id)

    def _new_buyers(self, orders: DataFrame, dates: DataFrame, names: list[str], batch_id: int) -> DataFrame:
        """First tick of each buyer that no earlier batch has seen on that date."""
        seen = logs.read_parts(self.spark, self.buyers, BUYER, "order_date", names).where(F.col("batch_id") < batch_id)
        known = seen.join(dates, "order_date").select("day", "user_id", F.lit(START).alias("tick_ms"))
        firsts = orders.select("day", "user_id", "tick_ms").union(known).groupBy("day", "user_id").agg(F.min("tick_ms").alias("tick_ms"))
        new = firsts.where(~F.col("tick_ms").eqNullSafe(F.lit(START)))
        self.remember(new.join(dates, "day").select("order_date", "user_id", "tick_ms"), batch_id)
        return logs.read_parts(self.spark, self.buyers, BUYER, "order_date", names).where(F.col("batch_id") == batch_id)

    @staticmethod
    def counted(messages: DataFrame) -> DataFrame:
        """What the totals need of ``decoded`` messages: ``rejected, day, user_id, price, tick_ms``."""
        user_id, _, price, _, event_ms = codec.order_fields(codec.SALES_FORMAT)
        return messages.select(rejection(), local_day(event_ms).alias("day"), user_id, price, sales.tick_of("arrival_ms").alias("tick_ms"))

    def fold(self, batch: DataFrame, batch_id: int, dated: bool = False) -> None:
        """Add a batch of decoded messages to the totals and refresh the store."""
        self.add(self.counted(batch), batch_id, dated)

    def add(self, batch: DataFrame, batch_id: int, dated: bool = False) -> None:
        """Add a batch with the columns of ``counted`` to the totals and refresh the store."""
        batch = batch.persist()
        quarantine(batch, self.quarantine, batch_id)
        orders = batch.where(F.col("rejected").isNull())
        # Orders are summed up by the number of their day; only the few sums take its date as text.
        days = orders.select("day").distinct().select("day", day_text("day").alias("order_date")).collect()
        dates = F.broadcast(self.spark.createDataFrame(days, "day long, order_date string"))
        new_buyers = self._new_buyers(orders, dates, [row["order_date"] for row in days], batch_id)
        amounts = sales.amounts_per_tick(orders, "day").join(dates, "day").drop("day")
        changes = held_in_few_parts(sales.with_new_buyers(amounts, new_buyers))

        before = logs.read_batch(self.spark, self.totals, DAY_TOTAL, batch_id - 1)
        start = before.select("order_date", F.lit(START).alias("tick_ms"), "exact", "beyond", "buyers")
        # A date last refreshed in a tick that goes on in this batch still takes part in that tick.
        going_on = before.join(changes.select("tick_ms").distinct(), "tick_ms", "left_semi").join(changes, ["order_date", "tick_ms"], "left_anti")
        unchanged = going_on.select(
            "order_date", "tick_ms", F.lit(0).cast("decimal(38,2)").alias("exact"), F.lit(0.0).alias("beyond"), F.lit(0).cast("long").alias("buyers")
        )
        running = held_in_few_parts(sales.accumulate(changes.unionByName(start).unionByName(unchanged)))
        ticks = running.where(F.col("tick_ms") > START)

        last = F.max_by(F.struct("exact", "beyond", "buyers"), "tick_ms").alias("last")
        after = running.groupBy("order_date").agg(F.max("tick_ms").alias("seen_ms"), last).select("order_date", "seen_ms", "last.*")
        after = after.join(before.select("order_date", F.col("tick_ms").alias("before_ms")), "order_date", "left")
        after = after.withColumn("tick_ms", F.greatest("seen_ms", "before_ms")).select("order_date", "tick_ms", "exact", "beyond", "buyers")
        logs.write_batch(after, self.totals, batch_id)

        if dated:
            touched = logs.read_batch(self.spark, self.totals, DAY_TOTAL, batch_id).join(changes.select("order_date").distinct(), "order_date", "left_semi")
            keys = sales.dated_keys(touched.select("order_date", "tick_ms", *sales.totals()))
        else:
            # A late order changes its date's totals under an old tick, so the newest tick is served from the totals of its date.
            last = logs.read_batch(self.spark, self.totals, DAY_TOTAL, batch_id).orderBy(F.desc("tick_ms"), F.desc("order_date")).limit(1)
            newest = sales.serve_by_tick(last.select("order_date", "tick_ms", *sales.totals()))
            earlier = sales.serve_by_tick(ticks.select("order_date", "tick_ms", *sales.totals()))
            keys = newest.union(earlier.join(F.broadcast(last.select("tick_ms")), "tick_ms", "left_anti"))
        self.write_store(keys.select("key", "value", "tick_ms"), batch_id)
        for frame in (running, changes, batch):
            frame.unpersist()

    def run(self, source: str | DataFrame, dated: bool = False, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read a stream of messages, or a topic folder, to its end; with a processing-time ``trigger``, run on."""
        messages = decoded(topics.as_stream(self.spark, source, files_per_batch), codec.SALES_FORMAT)
        writer = self.counted(messages).writeStream.foreachBatch(lambda batch, batch_id: self.add(batch, batch_id, dated))
        run_query(writer, f"{self.run_dir}/ckpt", trigger)


def stage_topic(spark: SparkSession, messages: DataFrame, run_dir: str, part: str = "all", files: int | None = None) -> str:
    """Stage dump rows for replay into ``<run_dir>/source``; later parts extend it. ``files`` sets the number of files of a time slice."""
    return topics.stage_replay(
        spark,
        messages.select(*[f.name for f in topics.MESSAGE_SCHEMA.fields]),
        F.unix_millis("kafka_ts"),
        REPLAY_SLICE_MS,
        f"{run_dir}/staging_{part}",
        f"{run_dir}/source",
        files,
    )


def _sales_run(spark: SparkSession, data_dir: str, dated: bool) -> SalesTotals:
    run_dir = fresh_dir(spark, "daily_sales")
    source = stage_topic(spark, tables.order_messages(spark, data_dir), run_dir)
    job = SalesTotals(spark, run_dir)
    job.run(source, dated=dated)
    return job


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two undated store keys after the sales job has read the whole topic."""
    return _sales_run(spark, data_dir, dated=False).served()


def daily_sales_dated_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date-qualified store keys, one pair per order date."""
    return _sales_run(spark, data_dir, dated=True).served()


def streaming_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed per-date table the streaming job upserts."""
    return _sales_run(spark, data_dir, dated=False).table()


def _split_at_stop(messages: DataFrame, stop_share: float) -> tuple[DataFrame, DataFrame]:
    """Rows up to and after a stop offset per partition (a share of each partition's offset range)."""
    bounds = messages.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_lo"), F.max("kafka_offset").alias("_hi"))
    stop = bounds.select(
        "kafka_partition", (F.col("_lo") + ((F.col("_hi") - F.col("_lo")) * stop_share).cast("long")).alias("_stop")
    )
    marked = messages.join(F.broadcast(stop), "kafka_partition")
    first = marked.where(F.col("kafka_offset") <= F.col("_stop")).drop("_stop")
    rest = marked.where(F.col("kafka_offset") > F.col("_stop")).drop("_stop")
    return first, rest


def resume_daily_sales_after_stop(spark: SparkSession, data_dir: str, stop_share: float = 0.5) -> DataFrame:
    """Stop the sales job part way through the topic, restart from its checkpoint, finish.

    The partition-level stop table has one row per topic partition, a number
    fixed by the topic's configuration, so it is broadcast.
    """
    run_dir = fresh_dir(spark, "daily_sales_resume")
    first, rest = _split_at_stop(tables.order_messages(spark, data_dir), stop_share)
    source = stage_topic(spark, first, run_dir)
    job = SalesTotals(spark, run_dir)
    job.run(source)
    stage_topic(spark, rest, run_dir, part="rest")
    job.run(source)
    return job.table()


# ------------------------------------------------------------------ hot items


class HotItems:
    """Units of each item in the trailing hour at every 5 s window end, and the closed panes.

    The *horizon* is the time up to which all windows have fired and all panes are closed. It follows the topic
    partition that has been read least far, less ``lateness_ms``, so orders of partitions that are
    read at different speeds still meet in their windows. A partition that lags more than ``patience_ms``
    behind the first one is not waited for; ``topics.heartbeats`` in the stream let time go on while no message arrives. Orders behind the horizon are never lost: their panes are
    added to ``late_panes``, and every window that counts them is written again.

    Batch ``n`` starts from the panes and the horizon that batch ``n - 1`` left. What it reads is bounded by
    the last hour and the hours that it corrects, and a batch replayed after a failure gives the same result.

    ``write_store(rows, number)`` receives ``key, value, since_ms, tick_ms``: the key has
    this value at every window end from ``since_ms`` to ``tick_ms``. Of several values of
    a key the one of the latest ``tick_ms`` counts, and then that of the greatest number. By default the rows go to a
    Parquet log, which ``served`` and ``history`` read.
    """

    def __init__(self, spark: SparkSession, run_dir: str, lateness_ms: int = 0, write_store=None, patience_ms: int = 60_000):
        self.spark = spark
        self.lateness_ms = lateness_ms
        self.patience_ms = patience_ms
        self.checkpoint = f"{run_dir}/ckpt"
        self.panes = f"{run_dir}/panes"
        self.reached = f"{run_dir}/reached"
        self.finished = f"{run_dir}/finished"
        self.closed = f"{run_dir}/closed_panes"
        self.late = f"{run_dir}/late_panes"
        self.store = f"{run_dir}/store"
        self.quarantine = f"{run_dir}/quarantine"
        self.write_store = write_store or (lambda rows, number: logs.write_batch(rows, self.store, number))

    def served(self) -> DataFrame:
        rows = logs.read_log(self.spark, self.store, ITEM_STORE_ROW)
        return logs.latest(rows, ["key"], ["tick_ms", "batch_id"]).select("key", "value")

    def history(self) -> DataFrame:
        """``item_id, window_end_ms, value``: the value last written to an item's key for each window end."""
        rows = logs.read_log(self.spark, self.store, ITEM_STORE_ROW)
        item = F.substring("key", len(ITEM_KEY_PREFIX) + 1, 20).cast("long").alias("item_id")
        written = by_hour(rows.select(item, F.col("since_ms").alias("first_ms"), F.col("tick_ms").alias("last_ms"), "value", "batch_id"))
        # A correction writes an item's whole hour again, up to the horizon. So it replaces every earlier stretch that does not end before it starts.
        later = Window.partitionBy("hour", "item_id").orderBy(F.desc("batch_id")).rangeBetween(Window.unboundedPreceding, -1)
        corrected = F.coalesce(F.min("first_ms").over(later) <= F.col("last_ms"), F.lit(False))
        return window_ends(written.withColumn("corrected", corrected).where(~F.col("corrected")), "value")

    def closed_panes(self) -> DataFrame:
        """``item_id, pane_end_ms, qty`` of all closed panes, with the orders that came after they were closed."""
        return self.written_panes().groupBy("item_id", "pane_end_ms").agg(F.sum("qty").alias("qty"))

    def written_panes(self) -> DataFrame:
        """What each batch closed or added later: ``item_id, pane_end_ms, qty, orders, batch_id``."""
        closed, late = (logs.read_log(self.spark, table, PANE).drop("hour") for table in (self.closed, self.late))
        return closed.unionByName(late)

    def _reached(self, table: str, batch_id: int) -> Row:
        """The horizon and the latest arrival in each topic partition after a batch."""
        return logs.read_batch(self.spark, table, REACHED, batch_id).first() or Row(horizon_ms=START, partitions={})

    def _save_reached(self, table: str, batch_id: int, horizon_ms: int, partitions: dict[int, int]) -> None:
        logs.write_batch(self.spark.createDataFrame([(horizon_ms, partitions)], REACHED), table, batch_id)

    def _values(self, points: DataFrame, item: str, since: Column, until: Column) -> DataFrame:
        """Store rows for the window ends from ``since`` to ``until`` in which an item has orders."""
        rows = points.where(F.col("orders") > 0).select(
            F.concat(F.lit(ITEM_KEY_PREFIX), F.col(item).cast("string")).alias("key"),
            F.col("qty").cast("string").alias("value"),
            F.greatest(F.col("t"), since).alias("since_ms"),
            F.least(F.col("next_t") - PANE_MS, until).alias("tick_ms"),
        )
        return rows.where(F.col("since_ms") <= F.col("tick_ms"))

    def _fired(self, panes: DataFrame, after_ms: int, upto_ms: int) -> DataFrame:
        """The values of all items for the window ends in ``(after_ms, upto_ms]``."""
        return self._values(change_points(panes), "item_id", F.lit(after_ms + PANE_MS), F.lit(upto_ms))

    def panes_of_hours(self, hours: list[int], horizon_ms: int) -> DataFrame:
        """The closed panes of some hours, with what came late."""
        known = [logs.read_parts(self.spark, table, PANE, "hour", hours) for table in (self.closed, self.late)]
        panes = known[0].union(known[1]).where(F.col("pane_end_ms") <= horizon_ms).groupBy("item_id", "pane_end_ms")
        return panes.agg(F.sum("qty").alias("qty"), F.sum("orders").alias("orders"))

    def _corrected(self, late: DataFrame, horizon_ms: int) -> DataFrame:
        """New values for the hours of windows up to the horizon that count a pane of ``late``, by item."""
        hour = floor_div(F.col("pane_end_ms") - 1, WINDOW_MS)
        touching = F.explode(F.array(hour, hour + 1)).alias("hour")  # a pane counts in windows of its own hour and the next
        touched = late.select("item_id", touching).distinct().persist()
        hours = sorted({row["hour"] + shift for row in touched.select("hour").distinct().collect() for shift in (-1, 0)})
        panes = self.panes_of_hours(hours, horizon_ms)
        spread = panes.select("item_id", "pane_end_ms", "qty", "orders", touching).join(touched, ["item_id", "hour"], "left_semi")
        points = change_points(spread.withColumn("item_id", F.struct("item_id", "hour")))
        start = F.col("item_id.hour") * WINDOW_MS
        return self._values(points, "item_id.item_id", start + PANE_MS, F.least(start + WINDOW_MS, F.lit(horizon_ms)))

    def _close(self, panes: DataFrame, table: str, after_ms: int, upto_ms: int, number: int) -> None:
        """Add the panes that end in ``(after_ms, upto_ms]`` to a table by hour."""
        ended = panes.where((F.col("pane_end_ms") > after_ms) & (F.col("pane_end_ms") <= upto_ms))
        hour = floor_div(F.col("pane_end_ms") - 1, WINDOW_MS)
        logs.write_parts(ended.select("item_id", "pane_end_ms", "qty", "orders", hour.alias("hour")), table, "hour", number)

    def _fold(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        quarantine(batch.where(F.col("kafka_partition") != topics.HEARTBEAT), self.quarantine, batch_id)
        orders = batch.where(F.col("rejected").isNull())
        before, finished = (self._reached(table, batch_id - 1) for table in (self.reached, self.finished))
        horizon = max(before.horizon_ms, finished.horizon_ms)
        partitions = dict(before.partitions)
        for row in batch.groupBy("kafka_partition").agg(F.max("arrival_ms").alias("latest")).collect():
            partitions[row["kafka_partition"]] = max(row["latest"], partitions.get(row["kafka_partition"], START))
        slowest = max(min(partitions.values(), default=START), max(partitions.values(), default=START) - self.patience_ms)
        upto = max(horizon, (slowest - self.lateness_ms) // PANE_MS * PANE_MS)

        new = held_in_few_parts(item_panes(orders))
        known = logs.read_batch(self.spark, self.panes, PANE, batch_id - 1)
        panes = known.unionByName(new).groupBy("item_id", "pane_end_ms").agg(F.sum("qty").alias("qty"), F.sum("orders").alias("orders"))
        panes = held_in_few_parts(panes)
        values, late = self._fired(panes, horizon, upto), new.where(F.col("pane_end_ms") <= horizon)
        if not late.isEmpty():
            self._close(late, self.late, START, horizon, 2 * batch_id)
            values = values.union(self._corrected(late, horizon))
        self.write_store(values, 2 * batch_id)
        self._close(panes, self.closed, horizon, upto, 2 * batch_id)
        logs.write_batch(panes.where(F.col("pane_end_ms") > upto - WINDOW_MS), self.panes, batch_id)
        self._save_reached(self.reached, batch_id, upto, partitions)
        for frame in (panes, new, batch):
            frame.unpersist()

    def run(self, source: str | DataFrame, trigger: dict | None = None, files_per_batch: int | None = None) -> None:
        """Read a stream of messages, or a topic folder, to its end; with a processing-time ``trigger``, run on."""
        messages = decoded(topics.as_stream(self.spark, source, files_per_batch), codec.ITEM_FORMAT)
        _, item_id, _, qty, _ = codec.order_fields(codec.ITEM_FORMAT)
        needed = messages.select("kafka_partition", rejection(), item_id, qty, "arrival_ms")
        run_query(needed.writeStream.foreachBatch(self._fold), self.checkpoint, trigger)

    def finish(self) -> None:
        """Fire every window that is left and close every pane, when the topic has ended.

        If the topic goes on after all, its orders correct the windows fired here.
        """
        last = logs.read_log(self.spark, self.reached, REACHED).agg(F.max("batch_id")).first()[0]
        if last is None:
            return
        reached, panes = self._reached(self.reached, last), logs.read_batch(self.spark, self.panes, PANE, last)
        latest = panes.agg(F.max("pane_end_ms")).first()[0]
        if latest is None:
            return
        end = max(reached.horizon_ms, latest + WINDOW_MS)
        self.write_store(self._fired(panes, reached.horizon_ms, end), 2 * last + 1)
        self._close(panes, self.closed, reached.horizon_ms, end, 2 * last + 1)
        self._save_reached(self.finished, last, end, {})


def _items_run(spark: SparkSession, data_dir: str, name: str) -> HotItems:
    run_dir = fresh_dir(spark, name)
    source = stage_topic(spark, tables.item_messages(spark, data_dir), run_dir)
    job = HotItems(spark, run_dir, lateness_ms=REPLAY_SLICE_MS)
    job.run(source)
    job.finish()
    return job


def served_item_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every value that the hot-item job writes to an item's key, by window end."""
    return _items_run(spark, data_dir, "item_history").history()


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-item store keys once every window of the whole topic has fired."""
    return _items_run(spark, data_dir, "hot_items").served()


def stream_item_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5 s panes appended by the streaming job, each written once."""
    return _items_run(spark, data_dir, "item_panes").closed_panes()


def resume_hot_items_after_stop(spark: SparkSession, data_dir: str, stop_share: float = 0.5) -> DataFrame:
    run_dir = fresh_dir(spark, "hot_items_resume")
    first, rest = _split_at_stop(tables.item_messages(spark, data_dir), stop_share)
    source = stage_topic(spark, first, run_dir)
    job = HotItems(spark, run_dir, lateness_ms=REPLAY_SLICE_MS)
    job.run(source)
    stage_topic(spark, rest, run_dir, part="rest")
    job.run(source)
    job.finish()
    return job.served()


def recover_hot_items_job(spark: SparkSession, data_dir: str, partition: int | None = None) -> DataFrame:
    """The panes that change when a topic partition can be read only after all others.

    Every window fires from the other partitions first. The late partition, by default the one with
    the least number, then corrects panes, windows and store keys.
    """
    run_dir = fresh_dir(spark, "recover_hot_items")
    messages = tables.item_messages(spark, data_dir)
    if partition is None:
        partition = messages.agg(F.min("kafka_partition")).first()[0]
    is_late = F.col("kafka_partition") == partition
    source = stage_topic(spark, messages.where(~is_late), run_dir)
    job = HotItems(spark, run_dir, lateness_ms=REPLAY_SLICE_MS)
    job.run(source)
    job.finish()
    return recovered_panes(job, stage_topic(spark, messages.where(is_late), run_dir, part="late"))


def recovered_panes(job: HotItems, source: str | DataFrame) -> DataFrame:
    """Read what was missing and return each changed pane: ``item_id, pane_end_ms, late_orders, qty_before, qty``."""
    known = logs.read_log(job.spark, job.reached, REACHED).agg(F.max("batch_id")).first()[0]
    job.run(source)
    job.finish()
    is_new = F.col("batch_id") > 2 * (-1 if known is None else known) + 1
    return (
        job.written_panes().groupBy("item_id", "pane_end_ms")
        .agg(
            F.sum(F.when(is_new, F.col("orders")).otherwise(0)).alias("late_orders"),
            F.coalesce(F.sum(F.when(~is_new, F.col("qty"))), F.lit(0)).cast("long").alias("qty_before"),
            F.sum("qty").alias("qty"),
        )
        .where(F.col("late_orders") > 0)
    )


# ------------------------------------------------------- event-time watermark


def watermark_micro_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event-time 5 s item counts with a 30 s watermark, as Spark's micro-batches emit them.

    Append mode emits a window once the watermark (greatest event time seen
    minus 30 s, advanced between micro-batches) passes its end; rows behind
    the watermark are dropped. Windows still open when the replay ends are
    not emitted.

    A micro-batch is one whole time slice: the rows of a slice are in no order, so
    the watermark of one part of it would drop most of the other parts.
    """
    run_dir = fresh_dir(spark, "event_time_counts")
    files = topics.files_at_once(spark)
    source = stage_topic(spark, tables.item_messages(spark, data_dir), run_dir, files=files)
    messages = decoded(topics.message_stream(spark, source, files), codec.ITEM_FORMAT)
    orders = (
        messages.where(F.col("reason").isNull())
        .select(*codec.order_fields(codec.ITEM_FORMAT))
        .where(F.col("event_ms").isNotNull())
        .withColumn("event_ts", F.timestamp_millis("event_ms"))
    )
    counts = (
        orders.withWatermark("event_ts", "30 seconds")
        .groupBy("item_id", F.window("event_ts", "5 seconds"))
        .agg(F.sum("qty").alias("qty"))
        .select("item_id", F.unix_millis("window.start").alias("window_start_ms"), "qty")
    )
    out = f"{run_dir}/counts"
    run_query(counts.writeStream.outputMode("append").format("parquet").option("path", out), f"{run_dir}/ckpt", None)
    return spark.read.schema(EVENT_WINDOW).parquet(out)


# ------------------------------------------------------------------ ingestion


def ingest_topic(
    spark: SparkSession,
    source: str | DataFrame,
    fmt: codec.MessageFormat,
    table: str,
    quarantine: str,
    checkpoint: str,
    with_date: bool,
    trigger: dict | None = None,
) -> None:
    """Land a topic as a typed table (partitioned by order date for the sales feed).

    Rejected messages go to ``quarantine`` with their reason. Both tables hold
    each ``(kafka_partition, kafka_offset)`` once: offsets delivered again, by a
    retried batch or a run with a new checkpoint, leave them unchanged.
    """
    run = run_name(checkpoint)
    messages = decoded(topics.as_stream(spark, source), fmt)

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty():
            return
        batch = batch.persist()
        rejected = batch.where(F.col("reason").isNotNull()).select(*msg.KEY, "value", "reason", "arrival_ms")
        if not rejected.isEmpty():
            logs.insert_new(rejected, quarantine, run, batch_id)
        ok = batch.where(F.col("reason").isNull()).select(*msg.KEY, *codec.order_fields(fmt), "arrival_ms")
        if with_date:
            ok = ok.withColumn("order_date", local_date("event_ms"))
        if not ok.isEmpty():
            logs.insert_new(ok, table, run, batch_id, partition_by=["order_date"] if with_date else None)
        batch.unpersist()

    run_query(messages.writeStream.foreachBatch(batch_fn), checkpoint, trigger)


def _ingest(spark: SparkSession, source: str, fmt: codec.MessageFormat, name: str, with_date: bool) -> DataFrame:
    run_dir = fresh_dir(spark, name)
    table = f"{run_dir}/table"
    ingest_topic(spark, source, fmt, table, f"{run_dir}/quarantine", f"{run_dir}/ckpt", with_date)
    return read_ingested(spark, table, with_date)


def read_ingested(spark: SparkSession, table: str, with_date: bool, run: str | None = None) -> DataFrame:
    """The landed table, or what one run added to it; empty when no message was accepted yet."""
    cols = msg.ORDER_SCHEMA_COLUMNS + (["order_date"] if with_date else [])
    schema = "kafka_partition int, kafka_offset long, user_id long, item_id long, price double, qty long, event_ms long, arrival_ms long, run string"
    rows = logs.read_log(spark, table, schema + (", order_date string" if with_date else ""))
    return (rows.where(F.col("run") == run) if run else rows).select(*cols)


def ingest_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, tables.stream_path(data_dir, "order_messages"), codec.SALES_FORMAT, "ingest_orders", True)


def ingest_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, tables.stream_path(data_dir, "item_messages"), codec.ITEM_FORMAT, "ingest_items", False)


# ------------------------------------------------------------------ tap


def _print_rows(rows: Iterator[Row]) -> None:
    for row in rows:
        print(*row, sep="\t")


def tap_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded sales orders, printed as they arrive and kept in a table.

    The tasks of each micro-batch print their own rows, all of them, so on a
    cluster the printed copy is in the executors' output.
    """
    run_dir = fresh_dir(spark, "tap")
    table = f"{run_dir}/tap"
    messages = decoded(topics.as_stream(spark, tables.stream_path(data_dir, "order_messages")), codec.SALES_FORMAT)
    orders = messages.where(F.col("reason").isNull()).select(*msg.KEY, *codec.order_fields(codec.SALES_FORMAT), "arrival_ms")

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.foreachPartition(_print_rows)
        logs.write_batch(batch, table, batch_id)
        batch.unpersist()

    run_query(orders.writeStream.foreachBatch(batch_fn), f"{run_dir}/ckpt", None)
    return logs.read_log(spark, table, orders.schema).select(*msg.ORDER_SCHEMA_COLUMNS)


# ------------------------------------------------------------------ publishing


def publish(orders: DataFrame, topic: str, run_dir: str, write_messages=None, trigger: dict | None = None) -> None:
    """Encode a stream of placed orders as messages of ``topic`` and hand them to ``write_messages``.

    ``write_messages(rows, batch_id)`` receives ``order_seq, topic, value``, the columns that
    Spark's Kafka writer takes from a batch; by default they go to the folder
    ``<run_dir>/topic``. Orders that cannot be encoded (a ``count`` beyond 32 bits on the
    sales topic) go to ``<run_dir>/rejected``.
    """
    encoded = encoded_sales_messages(orders) if topic == SALES_TOPIC else encoded_item_messages(orders).withColumn("ok", F.lit(True))
    write_messages = write_messages or (lambda rows, batch_id: logs.write_batch(rows, f"{run_dir}/topic", batch_id))

    def batch_fn(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        logs.write_batch(batch.where(~F.col("ok")).drop("ok", "value"), f"{run_dir}/rejected", batch_id)
        write_messages(batch.where(F.col("ok")).select("order_seq", F.lit(topic).alias("topic"), "value"), batch_id)
        batch.unpersist()

    run_query(encoded.writeStream.foreachBatch(batch_fn), f"{run_dir}/ckpt", trigger)


def _published(spark: SparkSession, data_dir: str, topic: str, name: str) -> DataFrame:
    run_dir = fresh_dir(spark, name)
    schema = tables.placed_orders(spark, data_dir).schema
    publish(topics.file_stream(spark, tables.stream_path(data_dir, "placed_orders"), schema), topic, run_dir)
    return logs.read_log(spark, f"{run_dir}/topic", "order_seq long, value string").select("order_seq", "value")


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, SALES_TOPIC, "publish_orders")


def publish_item_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _published(spark, data_dir, ITEM_TOPIC, "publish_items")
