"""Time-ordered 64-bit IDs ("Snowflake" layout), assigned to whole tables.

An ID is ``(ms - epoch) << 22 | dc << 17 | machine << 12 | sequence``. A
worker issues up to 4096 IDs per millisecond; past that, IDs spill into the
following milliseconds instead of waiting for the clock. For a worker's
requests numbered ``i`` by ``(ms, request_seq)``, the combined time/sequence
"slot" is ``i + max_{j<=i}((ms_j - epoch) * 4096 - j)``: it never falls behind
the clock, never repeats, and only runs ahead when a millisecond overflows.

The running count and running maximum are computed as a blocked scan (see
``ordertide.operators.scan``) over one-second blocks of the worker's clock,
so a worker that serves a large share of all requests is still spread over
many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordertide.config import (
    ID_DC_SHIFT,
    ID_EPOCH_MS,
    ID_MACHINE_SHIFT,
    ID_SEQUENCE_BITS,
    ID_SEQUENCE_SIZE,
    ID_TIME_BITS,
    ID_TIME_SHIFT,
    ID_WORKER_MAX,
)
from ordertide.functions.timefmt import floor_div
from ordertide.operators.scan import max_before

WORKER = ["dc", "machine"]
ID_TIME_LIMIT_MS = ID_EPOCH_MS + (1 << ID_TIME_BITS)

BAD_WORKER = "bad_worker"
NO_TIME = "no_time"
TIME_RANGE = "time_range"


def invalid_reason(dc: Column, machine: Column, ms: Column) -> Column:
    """Why a request cannot get an ID, or null when it is in range."""
    bad_worker = (
        dc.isNull() | machine.isNull() | ~dc.between(0, ID_WORKER_MAX) | ~machine.between(0, ID_WORKER_MAX)
    )
    return (
        F.when(bad_worker, F.lit(BAD_WORKER))
        .when(ms.isNull(), F.lit(NO_TIME))
        .when((ms < ID_EPOCH_MS) | (ms >= ID_TIME_LIMIT_MS), F.lit(TIME_RANGE))
    )


def with_reason(requests: DataFrame) -> DataFrame:
    return requests.withColumn("reason", invalid_reason(F.col("dc"), F.col("machine"), F.col("ms")))


def in_range(requests: DataFrame) -> DataFrame:
    return with_reason(requests).where(F.col("reason").isNull()).drop("reason")


def id_from_slot(slot: Column, dc: Column, machine: Column) -> Column:
    time_part = F.shiftleft(F.shiftright(slot, ID_SEQUENCE_BITS), ID_TIME_SHIFT)
    return (
        time_part
        .bitwiseOR(F.shiftleft(dc, ID_DC_SHIFT))
        .bitwiseOR(F.shiftleft(machine, ID_MACHINE_SHIFT))
        .bitwiseOR(slot.bitwiseAND(F.lit(ID_SEQUENCE_SIZE - 1)))
    )


def slot_of_id(id_col: Column) -> Column:
    """Time/sequence slot encoded in an ID: ``(id >> 22) * 4096 + id mod 4096``."""
    return F.shiftright(id_col, ID_TIME_SHIFT) * ID_SEQUENCE_SIZE + id_col.bitwiseAND(F.lit(ID_SEQUENCE_SIZE - 1))


def decode_id(id_col: Column) -> list[Column]:
    return [
        (F.shiftright(id_col, ID_TIME_SHIFT) + F.lit(ID_EPOCH_MS)).alias("id_ms"),
        F.shiftright(id_col, ID_DC_SHIFT).bitwiseAND(F.lit(ID_WORKER_MAX)).alias("dc"),
        F.shiftright(id_col, ID_MACHINE_SHIFT).bitwiseAND(F.lit(ID_WORKER_MAX)).alias("machine"),
        id_col.bitwiseAND(F.lit(ID_SEQUENCE_SIZE - 1)).alias("sequence"),
    ]


def assign_slots(
    requests: DataFrame,
    keys: list[str] | None = None,
    floor_slot: Column | None = None,
    block_ms: int = 1000,
) -> DataFrame:
    """Add ``slot`` and ``id`` to in-range requests.

    ``keys`` names the generator that numbers the requests (default: the
    worker pair). ``floor_slot``, when given, is the lowest slot a generator
    may issue (one above its previous highest), applied as in
    ``slot = i + max(floor, running max)``.
    """
    keys = keys or WORKER
    t4096 = (F.col("ms") - F.lit(ID_EPOCH_MS)) * F.lit(ID_SEQUENCE_SIZE)
    df = requests.withColumn("_blk", floor_div(F.col("ms") - F.lit(ID_EPOCH_MS), block_ms))
    # 1. Inside each block: local index and local running max of t*4096 - local index.
    w_in = Window.partitionBy(*keys, "_blk").orderBy("ms", "request_seq")
    df = df.withColumn("_li", F.row_number().over(w_in) - 1)
    df = df.withColumn("_lv", t4096 - F.col("_li"))
    df = df.withColumn("_lm", F.max("_lv").over(w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # 2. One row per block, 3. exclusive running count and running max over the blocks.
    stats = df.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"), F.max("_lv").alias("_bm"))
    w_blk = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_off", F.coalesce(F.sum("_n").over(w_blk), F.lit(0)).cast("long"))
    stats = stats.withColumn("_adj", F.col("_bm") - F.col("_off"))
    stats = stats.withColumn("_carry", F.max("_adj").over(w_blk)).select(*keys, "_blk", "_off", "_carry")
    # 4. Combine: global index and running max over everything before.
    df = df.join(stats, [*keys, "_blk"])
    i = F.col("_off") + F.col("_li")
    run = F.greatest(F.col("_carry"), F.col("_lm") - F.col("_off"))
    if floor_slot is not None:
        run = F.greatest(run, floor_slot)
    df = df.withColumn("slot", i + run)
    df = df.withColumn("id", id_from_slot(F.col("slot"), F.col("dc"), F.col("machine")))
    return df.drop("_blk", "_li", "_lv", "_lm", "_off", "_carry")


def seq_blocks(requests: DataFrame, n_blocks: int = 1 << 16) -> Column:
    """Block number of ``request_seq``: equal-width ranges between its min and max.

    The bounds are scalar subqueries, evaluated once per query.
    """
    bounds = requests.agg(F.min("request_seq").alias("lo"), F.max("request_seq").alias("hi"))
    lo = bounds.select("lo").scalar()
    width = bounds.select(F.greatest(F.lit(1), F.ceil((F.col("hi") - F.col("lo") + 1) / n_blocks)).cast("long")).scalar()
    # Division by a positive constant is monotone, which is all a block number needs.
    return ((F.col("request_seq") - lo) / width).cast("long")


def with_prior_max(requests: DataFrame) -> DataFrame:
    """Add ``prior_max_ms``: the worker's greatest ``ms`` among earlier requests (by request_seq)."""
    return max_before(
        requests,
        keys=WORKER,
        order=["request_seq"],
        block=seq_blocks(requests),
        value="ms",
        out="prior_max_ms",
    )


def clock_regressions(in_range_requests: DataFrame) -> DataFrame:
    marked = with_prior_max(in_range_requests)
    return marked.where(F.col("ms") < F.col("prior_max_ms")).select("request_seq", "dc", "machine", "ms", "prior_max_ms")


def registry_floor(workers: DataFrame) -> DataFrame:
    """Per worker pair the lowest slot a new run may issue: one above the highest issued."""
    return (
        workers.where(F.col("last_id").isNotNull())
        .groupBy("dc", "machine")
        .agg((F.max(slot_of_id(F.col("last_id"))) + 1).alias("floor_slot"))
    )


def updated_registry(workers: DataFrame, issued: DataFrame) -> DataFrame:
    """``host, dc, machine, last_id`` after a run that issued ``issued``.

    Hosts that share a worker pair get the pair's highest ID. Pairs without a new
    ID keep what they had, and hosts new to the registry gain a row.
    """
    place = ["host", *WORKER]
    highest = issued.groupBy(*place).agg(F.max("id").alias("id"))
    per_pair = highest.groupBy(*WORKER).agg(F.max("id").alias("new_id"))
    rows = workers.select(*place, "last_id").unionByName(highest.select(*place), allowMissingColumns=True)
    known = rows.groupBy(*place).agg(F.max("last_id").alias("last_id"))
    return known.join(per_pair, WORKER, "left").select(*place, F.coalesce("new_id", "last_id").alias("last_id"))
