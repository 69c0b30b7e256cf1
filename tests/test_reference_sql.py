"""Queries compared with DuckDB statements of what they return, at sf0.01."""

import os

import duckdb
import pytest

from ordertide.plans import ids, items, reference_sql, sales

QUERIES = {
    "decode_order_messages": sales.decode_order_messages,
    "reject_order_messages": sales.reject_order_messages,
    "daily_metrics": sales.daily_metrics,
    "buyer_summary": sales.buyer_summary,
    "late_order_totals": sales.late_order_totals,
    "running_daily_metrics": sales.running_daily_metrics,
    "decode_item_messages": items.decode_item_messages,
    "item_units_per_pane": items.item_units_per_pane,
    "item_daily_units": items.item_daily_units,
    "invalid_id_requests": ids.invalid_id_requests,
    "assign_ids": ids.assign_ids,
    "clock_regressions": ids.clock_regressions,
    "shared_worker_ids": ids.shared_worker_ids,
}


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, list):
        return tuple(v)
    return v


@pytest.fixture(scope="module")
def duck(sf001):
    con = duckdb.connect()
    for t in ["order_messages", "item_messages", "id_requests", "id_workers"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf001, t + '.parquet')}')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, sf001, duck, name):
    assert set(QUERIES) == set(reference_sql.ORACLES)
    got = QUERIES[name](spark, sf001)
    cols = got.columns
    rel = duck.sql(reference_sql.ORACLES[name])
    want = sorted(tuple(_norm(v) for v in r) for r in rel.select(*[f'"{c}"' for c in cols]).fetchall())
    have = sorted(tuple(_norm(v) for v in r) for r in got.collect())
    assert len(have) == len(want)
    assert have == want
