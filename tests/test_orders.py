"""Orders sent more than once, lost or changed on the way, and the jobs that repair or count them."""

import datetime as dt

from pyspark.sql import functions as F

from ordertide.plans import sales as sales_plans
from ordertide.plans import store as store_plans
from ordertide.sources import tables
from ordertide.streaming import orders, serving

PLACED = "order_seq long, user_id long, item_id long, price double, qty long, event_ms long"
KEYED = "order_seq long, value string"
BASE_TIME = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def value(user=1, price="10.0", extra=""):
    return f'{{"count":1,"itemId":2,"price":{price},"time":5,"userId":{user}{extra}}}'


def test_delivery_problems(spark):
    placed = spark.createDataFrame(
        [(i, 1, 2, 10.0, 1, 5) for i in (1, 1, 2, 3, 4, 5, 7)] + [(6, None, 2, 10.0, 1, 5)], PLACED
    )
    sent = [(1, value()), (3, value()), (3, value(price="10")), (4, value()), (4, value(user=9)), (5, "broken"), (6, value(user="null")), (7, value(extra=',"channel":"x"')), (8, value()), (None, value())]
    found = {tuple(row) for row in store_plans.delivery_problems(placed, spark.createDataFrame(sent, KEYED)).collect()}
    assert found == {(2, "missing", 0), (3, "repeated", 2), (4, "changed", 2), (5, "changed", 1), (8, "unknown", 1)}


def test_orders_and_resends_add_up_to_the_accepted_messages(spark, sf0001):
    accepted = orders.jobs.decoded(tables.keyed_order_messages(spark, sf0001), orders.codec.SALES_FORMAT).where("reason is null").toPandas()
    accepted = accepted.assign(price=[m["price"] for m in accepted["_msg"]], time=[m["time"] for m in accepted["_msg"]], user=[m["userId"] for m in accepted["_msg"]])
    accepted = accepted.sort_values(["kafka_ts", "kafka_partition", "kafka_offset"])
    known = accepted[accepted["order_seq"].notna()]
    counted = {**{("own", i): row for i, row in accepted[accepted["order_seq"].isna()].iterrows()}}
    for _, row in known.iterrows():
        counted.setdefault(row["order_seq"], row)
    by_date = {}
    for row in counted.values():
        by_date.setdefault((int(row["time"]) + 8 * 3_600_000) // 86_400_000, []).append(row)
    got = orders.sales_once_per_order_job(spark, sf0001).orderBy("order_date").collect()
    assert [(r["orders"], r["buyers"]) for r in got] == [(len(x), len({row["user"] for row in x})) for _, x in sorted(by_date.items())]
    assert sum(r["orders"] + r["resends"] for r in got) == len(accepted)


def test_repaired_orders_are_added_once(spark, sf0001):
    repaired = orders.repair_rejected_orders_job(spark, sf0001)
    accepted = sales_plans.decode_order_messages(spark, sf0001)
    key = ["kafka_partition", "kafka_offset"]
    assert repaired.count() == repaired.select(*key).distinct().count()
    assert repaired.join(accepted, key, "left_semi").isEmpty()
    assert repaired.where(F.col("user_id").isNull() | F.col("price").isNull() | F.col("order_date").isNull()).isEmpty()


def test_repaired_messages_leave_the_quarantine(spark, tmp_path):
    table, quarantine = f"{tmp_path}/orders", f"{tmp_path}/quarantine"
    # Made-up faults: a quoted number, a misspelt field name, a missing field and broken JSON.
    values = [value(user='"7"'), value().replace("itemId", "itemid"), '{"count":1}', "broken"]
    rows = [(0, offset, text, "bad_type", 5) for offset, text in enumerate(values)]
    orders.logs.write_batch(spark.createDataFrame(rows, orders.REJECTED), quarantine, 0)
    first, second = (orders.repair_quarantine(spark, table, quarantine) for _ in range(2))
    offsets = lambda rows: sorted(row["kafka_offset"] for row in rows.collect())
    assert offsets(orders.jobs.read_ingested(spark, table, True, first)) == [0, 1]
    assert offsets(orders.jobs.read_ingested(spark, table, True, second)) == []
    assert offsets(orders.quarantined(spark, quarantine)) == [2, 3]


def test_counting_goes_on_where_it_stopped(spark, tmp_path):
    schema = "kafka_partition int, kafka_offset long, kafka_ts timestamp, order_seq long, value string"
    at = lambda second: BASE_TIME + dt.timedelta(seconds=second)
    # The second part holds a resent order, an earlier message of a known order, a new order and one without a number.
    parts = [
        [(0, 0, at(10), 1, value(price="10.0")), (0, 1, at(11), 2, value(user=2, price="20.0")), (0, 2, at(12), 3, "broken")],
        [(0, 3, at(20), 1, value(price="10.0")), (1, 0, at(1), 2, value(user=3, price="5.0")), (1, 1, at(2), 4, value(price="1.0")), (1, 2, at(3), None, value(price="1.0"))],
    ]
    found = []
    for part in [*parts, []]:
        if part:
            spark.createDataFrame(part, schema).write.mode("append").parquet(f"{tmp_path}/topic")
        stream = orders.topics.file_stream(spark, f"{tmp_path}/topic", spark.createDataFrame([], schema).schema)
        found.append([tuple(row) for row in orders.count_each_order_once(spark, stream, f"{tmp_path}/run").collect()])
    assert found == [[("1970-01-01", 2, 30.0, 2, 0)], [("1970-01-01", 4, 17.0, 2, 2)], [("1970-01-01", 4, 17.0, 2, 2)]]


def test_both_jobs_overwrite_their_keys_in_one_store(spark, sf0001):
    store = {row["key"]: row["value"] for row in serving.serve_store_job(spark, sf0001).collect()}
    expected = {row["key"]: row["value"] for row in tables.kv_snapshot(spark, sf0001).collect()}
    for keys in (store_plans.daily_store_keys(spark, sf0001), store_plans.item_store_keys(spark, sf0001)):
        expected |= {row["key"]: row["value"] for row in keys.collect()}
    assert store == expected
