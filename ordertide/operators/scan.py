"""Ordered scans (running maxima) that stay parallel under a hot key.

A plain ``max(...).over(Window.partitionBy(key).orderBy(t))`` sorts every row
of a key in one task, so a key holding a third of the data becomes a third of
the job in a single task. These helpers split the ordered sequence into
blocks of a column that is monotone in the sort order (for example arrival
time in seconds):

1. inside each ``(key, block)`` a window computes the running value,
2. a per-block aggregate summarises each block in one row,
3. an exclusive running value over those summary rows gives each block the
   carry of everything before it,
4. the carry is joined back and combined with the in-block value.

Steps 1 and 3 sort at most one block, respectively one summary row per
block, so their cost is bounded by the block width and the time span, not by
how many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Number of blocks summarised together when there is no partitioning key, so
# that the carry over blocks is itself a two-level scan.
SUPERBLOCK_FANOUT = 4096


def _exclusive_carry_max(stats: DataFrame, keys: list[str], block: str, value: str) -> DataFrame:
    """Per (keys, block): the greatest ``value`` of all earlier blocks (null if none)."""
    before = Window.unboundedPreceding, -1
    if keys:
        w = Window.partitionBy(*keys).orderBy(block).rowsBetween(*before)
        return stats.withColumn("_carry", F.max(value).over(w)).select(*keys, block, "_carry")
    # No key: scan the blocks in superblocks, then scan the (few) superblocks.
    sb = stats.withColumn("_sb", F.floor(F.col(block) / SUPERBLOCK_FANOUT).cast("long"))
    inner = Window.partitionBy("_sb").orderBy(block).rowsBetween(*before)
    sb = sb.withColumn("_in", F.max(value).over(inner))
    sb_stats = sb.groupBy("_sb").agg(F.max(value).alias("_sbmax"))
    outer = Window.orderBy("_sb").rowsBetween(*before)
    sb_carry = sb_stats.withColumn("_sbcarry", F.max("_sbmax").over(outer)).select("_sb", "_sbcarry")
    return sb.join(sb_carry, "_sb").select(block, F.greatest("_in", "_sbcarry").alias("_carry"))


def max_before(
    df: DataFrame,
    keys: list[str],
    order: list[Column | str],
    block: Column,
    value: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the greatest ``value`` among earlier rows of the same ``keys``.

    Rows are ordered by ``order``; ``block`` must be non-decreasing along that
    order. ``out`` is null for the first row of a key.
    """
    blocked = df.withColumn("_blk", block)
    w = Window.partitionBy(*keys, "_blk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    blocked = blocked.withColumn("_local", F.max(value).over(w))
    stats = blocked.groupBy(*keys, "_blk").agg(F.max(value).alias("_bmax"))
    carry = _exclusive_carry_max(stats, keys, "_blk", "_bmax")
    return (
        blocked.join(carry, [*keys, "_blk"], "left")
        .withColumn(out, F.greatest("_local", "_carry"))
        .drop("_blk", "_local", "_carry")
    )
