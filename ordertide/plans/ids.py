"""ID queries over ``id_requests`` and ``id_workers``: each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordertide.config import ID_EPOCH_MS, ID_SEQUENCE_BITS, ID_SEQUENCE_SIZE
from ordertide.operators import ids
from ordertide.sources import tables
from ordertide.streaming.workdir import fresh_dir


def _in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.in_range(tables.id_requests(spark, data_dir))


def assigned(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.assign_slots(_in_range(spark, data_dir))


def assign_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return assigned(spark, data_dir).select("request_seq", "id")


def clock_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.clock_regressions(_in_range(spark, data_dir))


def invalid_id_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return ids.with_reason(tables.id_requests(spark, data_dir)).where(F.col("reason").isNotNull()).select(
        "request_seq", "host", "reason"
    )


def continue_ids_from_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """IDs above each worker's previously issued highest ID."""
    return issued_above(tables.id_requests(spark, data_dir), tables.id_workers(spark, data_dir)).select("request_seq", "id")


def issued_above(requests: DataFrame, registry: DataFrame) -> DataFrame:
    """In-range requests with IDs above those that ``registry`` lists for their workers.

    The worker space is bounded (32 x 32 pairs), so the floor table is broadcast.
    """
    floors = F.broadcast(ids.registry_floor(registry))
    return ids.assign_slots(ids.in_range(requests).join(floors, ids.WORKER, "left"), floor_slot=F.col("floor_slot"))


def id_registry_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """The worker registry after a run, so that the next run goes on above it.

    The issued IDs and the new registry are written under the shared checkpoint folder.
    """
    registry, out = tables.id_workers(spark, data_dir), fresh_dir(spark, "id_registry")
    issued_above(tables.id_requests(spark, data_dir), registry).select("request_seq", "host", *ids.WORKER, "id").write.parquet(f"{out}/issued")
    ids.updated_registry(registry, spark.read.parquet(f"{out}/issued")).write.parquet(f"{out}/registry")
    return spark.read.parquet(f"{out}/registry")


def id_spill_report(spark: SparkSession, data_dir: str) -> DataFrame:
    ahead = F.shiftright(F.col("slot"), ID_SEQUENCE_BITS) + F.lit(ID_EPOCH_MS) - F.col("ms")
    return (
        assigned(spark, data_dir)
        .groupBy("dc", "machine", "ms")
        .agg(F.count(F.lit(1)).alias("requests"), F.max(ahead).alias("max_ahead_ms"))
        .where(F.col("requests") > ID_SEQUENCE_SIZE)
    )


def issue_ids(requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split requests into (issued IDs, out-of-range requests, clock regressions).

    A request is refused when its worker pair or time is out of range, or when
    its clock reads earlier than an earlier in-range request of the same worker.
    """
    reasoned = ids.with_reason(requests)
    invalid = reasoned.where(F.col("reason").isNotNull()).select("request_seq", "host", "dc", "machine", "ms", "reason")
    good = reasoned.where(F.col("reason").isNull()).drop("reason")
    marked = ids.with_prior_max(good)
    regress = F.coalesce(F.col("ms") < F.col("prior_max_ms"), F.lit(False))
    regressions = marked.where(regress).select("request_seq", "host", "dc", "machine", "ms", "prior_max_ms")
    valid = marked.where(~regress).drop("prior_max_ms")
    issued = ids.assign_slots(valid).select("request_seq", "host", "dc", "machine", "ms", "id")
    return issued, invalid, regressions


def issue_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Issue IDs and write the issued IDs and both refusal side tables.

    The three outputs are written under a new folder of the session's shared
    checkpoint directory; the issued table is read back, so later use does not
    recompute the scans.
    """
    issued, invalid, regressions = issue_ids(tables.id_requests(spark, data_dir))
    out = fresh_dir(spark, "issue_ids")
    issued.write.mode("overwrite").parquet(f"{out}/issued")
    invalid.write.mode("overwrite").parquet(f"{out}/invalid")
    regressions.write.mode("overwrite").parquet(f"{out}/regressions")
    return spark.read.parquet(f"{out}/issued").select("request_seq", "id")


def decode_issued_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    issued, _, _ = issue_ids(tables.id_requests(spark, data_dir))
    return issued.select("request_seq", *ids.decode_id(F.col("id")))


def ids_per_worker_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.id_requests(spark, data_dir)
    issued, invalid, regressions = issue_ids(requests)
    base = requests.groupBy("dc", "machine").agg(F.count(F.lit(1)).alias("requests"))
    got = issued.groupBy("dc", "machine").agg(
        F.count(F.lit(1)).alias("issued"), F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    bad = invalid.groupBy("dc", "machine").agg(F.count(F.lit(1)).alias("invalid"))
    reg = regressions.groupBy("dc", "machine").agg(F.count(F.lit(1)).alias("regressions"))
    out = base
    for part in (got, bad, reg):
        out = out.join(part, ["dc", "machine"], "left")
    return out.select(
        "dc",
        "machine",
        "requests",
        F.coalesce("issued", F.lit(0)).cast("long").alias("issued"),
        "first_id",
        "last_id",
        F.coalesce("invalid", F.lit(0)).cast("long").alias("invalid"),
        F.coalesce("regressions", F.lit(0)).cast("long").alias("regressions"),
    )


def shared_worker_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.id_requests(spark, data_dir)
    hosts = (
        tables.id_workers(spark, data_dir)
        .select("host", "dc", "machine")
        .unionByName(requests.select("host", "dc", "machine"))
        .distinct()
    )
    shared = (
        hosts.groupBy("dc", "machine")
        .agg(F.array_sort(F.collect_set("host")).alias("hosts"))
        .where(F.size("hosts") >= 2)
    )
    counts = requests.groupBy("dc", "machine").agg(F.count(F.lit(1)).alias("requests"))
    return shared.join(counts, ["dc", "machine"], "left").select(
        "dc", "machine", "hosts", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")
    )


def id_collisions_by_host(spark: SparkSession, data_dir: str) -> DataFrame:
    numbered = ids.assign_slots(_in_range(spark, data_dir), keys=["host"])
    return (
        numbered.groupBy("id")
        .agg(F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_set("host")).alias("hosts"))
        .where(F.col("copies") >= 2)
    )
