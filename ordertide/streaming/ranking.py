"""A live ranking of the items with most units in the trailing hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import PANE_MS, WINDOW_MS
from ordertide.functions.timefmt import floor_div
from ordertide.operators.items import change_points, top_items_per_window
from ordertide.sources import tables
from ordertide.streaming import jobs, logs
from ordertide.streaming.workdir import fresh_dir

RANKED = "window_end_ms long, rank int, item_id long, qty long, changed boolean"


def rank_changes(panes: DataFrame, n: int, after_ms: int, upto_ms: int) -> DataFrame:
    """Ranks 1 to ``n`` at the window ends in ``(after_ms, upto_ms]``, and whether each differs from the window before.

    ``item_id`` and ``qty`` are null where a rank has become vacant; ranks that stay vacant have no row.
    """
    points = change_points(panes).withColumns(
        {"t": F.greatest("t", F.lit(after_ms)), "next_t": F.least("next_t", F.lit(upto_ms + PANE_MS))}
    )
    top = top_items_per_window(points.where(F.col("t") < F.col("next_t")), n)
    # Each row counts at its own window end, and at the next one as what stood there before. So the ranking is computed once.
    seen = top.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("earlier"))
    end = F.when(F.col("earlier"), F.col("window_end_ms") + PANE_MS).otherwise(F.col("window_end_ms"))
    both = seen.groupBy(end.alias("window_end_ms"), "rank").agg(
        *[F.max(F.when(~F.col("earlier"), F.col(c))).alias(c) for c in ("item_id", "qty")],
        *[F.max(F.when(F.col("earlier"), F.col(c))).alias(f"{c}_before") for c in ("item_id", "qty")],
    )
    same = F.col("item_id").eqNullSafe(F.col("item_id_before")) & F.col("qty").eqNullSafe(F.col("qty_before"))
    return both.where((F.col("window_end_ms") > after_ms) & (F.col("window_end_ms") <= upto_ms)).select(
        "window_end_ms", "rank", "item_id", "qty", (~same).alias("changed")
    )


class TopItems(jobs.HotItems):
    """The ``n`` items with most units at every window end, written only where a rank changes.

    Windows fire as in ``HotItems``; with ``topics.heartbeats`` in the stream they also do while the topic is silent,
    until every rank is vacant. ``write_store(rows, number)`` receives the columns of ``RANKED``. Rows with ``changed`` false come only after
    orders that a slow partition delivered late; they withdraw a change written before.
    """

    def __init__(self, spark: SparkSession, run_dir: str, n: int = 3, **options):
        super().__init__(spark, run_dir, **options)
        self.n = n

    def _fired(self, panes: DataFrame, after_ms: int, upto_ms: int) -> DataFrame:
        return rank_changes(panes, self.n, after_ms, upto_ms).where("changed")

    def _corrected(self, late: DataFrame, horizon_ms: int) -> DataFrame:
        hour = floor_div(F.col("pane_end_ms") - 1, WINDOW_MS)
        # A pane counts in windows of its own hour and the next; their number is bounded by the time span.
        touched = sorted({row["hour"] + shift for row in late.select(hour.alias("hour")).distinct().collect() for shift in (0, 1)})
        hours = sorted({hour + shift for hour in touched for shift in (-1, 0)})
        panes = self.panes_of_hours(hours, horizon_ms)
        ranked = rank_changes(panes, self.n, jobs.START, horizon_ms)
        return ranked.where(floor_div(F.col("window_end_ms") - 1, WINDOW_MS).isin(touched))

    def history(self) -> DataFrame:
        """``window_end_ms, rank, item_id, qty``: every change of a rank."""
        rows = logs.read_log(self.spark, self.store, RANKED)
        last = rows.groupBy("window_end_ms", "rank").agg(F.max_by(F.struct("item_id", "qty", "changed"), "batch_id").alias("last"))
        return last.where("last.changed").select("window_end_ms", "rank", "last.item_id", "last.qty")

    def served(self) -> DataFrame:
        """The ranking now: ``rank, item_id, qty``, without vacant ranks."""
        now = self.history().groupBy("rank").agg(F.max_by(F.struct("item_id", "qty"), "window_end_ms").alias("now"))
        return now.select("rank", "now.*").where(F.col("item_id").isNotNull())


def live_top_items_job(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """Every change in the ranking of the ``n`` items with most units in the trailing hour."""
    run_dir = fresh_dir(spark, "top_items")
    job = TopItems(spark, run_dir, n, lateness_ms=jobs.REPLAY_SLICE_MS)
    job.run(jobs.stage_topic(spark, tables.item_messages(spark, data_dir), run_dir))
    job.finish()
    return job.history()
