"""How far a job has read each partition of its topic, kept batch by batch."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.streaming import logs

STATE = "first_ms long, upto_ms long, seen_ms long, partitions map<int, long>"


@dataclass
class Progress:
    """``partitions`` holds the latest arrival in each topic partition, ``first_ms`` the earliest of all.

    Everything that arrived before ``upto_ms`` has been read. ``seen_ms`` is for the job's own use.
    """

    first_ms: int | None = None
    upto_ms: int | None = None
    seen_ms: int | None = None
    partitions: dict[int, int] = field(default_factory=dict)

    @property
    def latest_ms(self) -> int | None:
        return max(self.partitions.values(), default=None)

    def after(self, batch: DataFrame, expected: list[int], lateness_ms: int) -> Progress:
        """Progress once ``batch`` has been read too. It waits for every ``expected`` partition, however far behind."""
        partitions, first = dict(self.partitions), self.first_ms
        times = batch.groupBy("kafka_partition").agg(F.min("arrival_ms").alias("first"), F.max("arrival_ms").alias("latest"))
        for row in times.collect():  # one row for each topic partition
            partitions[row["kafka_partition"]] = max(row["latest"], partitions.get(row["kafka_partition"], row["latest"]))
            first = row["first"] if first is None else min(first, row["first"])
        upto = self.upto_ms
        if partitions and partitions.keys() >= set(expected):
            slowest = min(partitions.values()) - lateness_ms
            upto = slowest if upto is None else max(upto, slowest)
        return Progress(first, upto, self.seen_ms, partitions)


def load(spark: SparkSession, table: str, batch_id: int | None) -> Progress:
    row = None if batch_id is None else logs.read_batch(spark, table, STATE, batch_id).first()
    return Progress(**row.asDict()) if row else Progress()


def save(spark: SparkSession, table: str, batch_id: int, progress: Progress) -> None:
    logs.write_batch(spark.createDataFrame([tuple(asdict(progress).values())], STATE), table, batch_id)


def last_batch(spark: SparkSession, table: str) -> int | None:
    return logs.read_log(spark, table, STATE).agg(F.max("batch_id")).first()[0]
