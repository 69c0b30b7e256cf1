"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.streaming.workdir import fresh_dir

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def _shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query of the block when it ends, not at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)


def _written(df: DataFrame, path: str) -> DataFrame:
    with _shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    The result no longer depends on the executors that computed it, so a lost
    executor costs at most the tasks it was running, and a table used twice is
    computed once. What was shuffled for it leaves the disk at once.
    """
    return _written(df, fresh_dir(df.sparkSession, name))


class Temporary:
    """Saves tables that are needed only within a ``with`` block, and removes them when it ends."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._made: list[str] = []

    def __enter__(self) -> Temporary:
        return self

    def saved(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function ``saved``, for the time of the block."""
        path = fresh_dir(self._spark, name)
        self._made.append(path)
        return _written(df, path)

    def __exit__(self, *error) -> None:
        for path in self._made:
            folder = self._spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(folder, True)


def joinable(df: DataFrame, rows: int = 1_000_000) -> DataFrame:
    """``df``, marked for broadcasting if it has at most ``rows`` rows; else Spark shuffles both sides.

    For narrow tables: with a few numbers to a row, a million rows take tens of megabytes.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def joinable_by_size(df: DataFrame, row_bytes: Column, most: int = 64 << 20) -> DataFrame:
    """``df``, marked for broadcasting if its rows take at most ``most`` bytes together; else Spark shuffles both sides."""
    return F.broadcast(df) if (df.agg(F.sum(row_bytes)).first()[0] or 0) <= most else df
