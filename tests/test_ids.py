"""Snowflake IDs: layout, millisecond spill, refusals and the blocked scan."""

import random

import pytest
from pyspark.sql import functions as F

from ordertide.operators import ids
from ordertide.plans.ids import issue_ids
from tests.helpers import BASE

EPOCH = 1480166465631


def requests(spark, rows):
    return spark.createDataFrame(rows, "request_seq long, host string, dc long, machine long, ms long, purpose string")


def sequential(rows, floor=None):
    """Reference model: one generator per worker, numbering by (ms, request_seq)."""
    by = {}
    for r in rows:
        by.setdefault((r[2], r[3]), []).append(r)
    out = {}
    for (dc, m), rs in by.items():
        rs.sort(key=lambda r: (r[4], r[0]))
        run = None
        for i, r in enumerate(rs):
            v = (r[4] - EPOCH) * 4096 - i
            run = v if run is None else max(run, v)
            eff = run if floor is None else max(run, floor.get((dc, m), run))
            slot = i + eff
            out[r[0]] = ((slot >> 12) << 22) | (dc << 17) | (m << 12) | (slot & 4095)
    return out


def test_fixture_ids_spill_into_next_millisecond(spark):
    rows = [(i, "w", 2, 3, 1664496000000, "order") for i in range(4097)]
    got = {r.request_seq: r.id for r in ids.assign_slots(requests(spark, rows)).collect()}
    assert got[0] == 773134103322308608
    assert got[15] == 773134103322308623
    assert got[4095] == 773134103322312703
    assert got[4096] == 773134103326502912


def test_blocked_scan_equals_sequential_model_with_hot_worker(spark):
    rnd = random.Random(3)
    rows = []
    for s in range(6000):
        hot = rnd.random() < 0.5
        dc, m = (1, 1) if hot else (rnd.randrange(3), rnd.randrange(3))
        ms = BASE + (rnd.randrange(3) if hot and rnd.random() < 0.8 else rnd.randrange(10_000))
        rows.append((s, f"h{dc}{m}", dc, m, ms, "order"))
    got = {r.request_seq: r.id for r in ids.assign_slots(requests(spark, rows), block_ms=1000).collect()}
    assert got == sequential(rows)
    assert len(set(got.values())) == len(got)


@pytest.mark.parametrize("dc,m", [(-1, 0), (32, 0), (0, -1), (0, 32)])
def test_bad_worker_is_refused(spark, dc, m):
    issued, invalid, _ = issue_ids(requests(spark, [(1, "x", dc, m, BASE, "order")]))
    assert issued.count() == 0
    assert invalid.first().reason == "bad_worker"


def test_time_out_of_range_and_missing(spark):
    rows = [(1, "x", 0, 0, None, "order"), (2, "x", 0, 0, EPOCH - 1, "order"), (3, "x", 0, 0, EPOCH + 2**41, "order")]
    _, invalid, _ = issue_ids(requests(spark, rows))
    assert {r.request_seq: r.reason for r in invalid.collect()} == {1: "no_time", 2: "time_range", 3: "time_range"}


def test_clock_regressions(spark):
    rows = [(i, "w", 1, 1, BASE + d, "order") for i, d in enumerate([10, 12, 11, 11, 12])]
    reg = ids.clock_regressions(requests(spark, rows)).orderBy("request_seq").collect()
    assert [(r.request_seq, r.prior_max_ms) for r in reg] == [(2, BASE + 12), (3, BASE + 12)]
    issued, _, regressions = issue_ids(requests(spark, rows))
    assert sorted(r.request_seq for r in issued.collect()) == [0, 1, 4]
    assert regressions.count() == 2


def test_registry_floor_continues_above_last_id(spark):
    rows = [(i, "w", 2, 3, 1664496000000, "order") for i in range(3)]
    last = ids.id_from_slot(F.lit((1664496000000 - EPOCH) * 4096 + 10), F.lit(2), F.lit(3))
    workers = spark.range(1).select(F.lit("w").alias("host"), F.lit(2).cast("long").alias("dc"), F.lit(3).cast("long").alias("machine"), last.alias("last_id"))
    floors = ids.registry_floor(workers)
    reqs = requests(spark, rows).join(floors, ["dc", "machine"], "left")
    got = sorted(r.id for r in ids.assign_slots(reqs, floor_slot=F.col("floor_slot")).collect())
    assert got == [773134103322308608 + 11, 773134103322308608 + 12, 773134103322308608 + 13]


def test_decode_id_inverts_layout(spark):
    df = spark.range(1).select(F.lit(773134103326502912).alias("id"))
    r = df.select(*ids.decode_id(F.col("id"))).first()
    assert (r.id_ms, r.dc, r.machine, r.sequence) == (1664496000001, 2, 3, 0)


def test_registry_holds_the_highest_id_of_each_pair(spark):
    workers = spark.createDataFrame([("a", 1, 1, 5), ("b", 1, 1, None), ("c", 2, 2, 7), ("d", 3, 3, None)], "host string, dc long, machine long, last_id long")
    issued = spark.createDataFrame([("a", 1, 1, 10), ("new", 1, 1, 12), ("c", 4, 4, 9)], "host string, dc long, machine long, id long")
    got = {tuple(row) for row in ids.updated_registry(workers, issued).collect()}
    assert got == {("a", 1, 1, 12), ("b", 1, 1, 12), ("new", 1, 1, 12), ("c", 2, 2, 7), ("c", 4, 4, 9), ("d", 3, 3, None)}
