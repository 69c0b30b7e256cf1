"""Inspection of topic dumps: fields, offsets, daily quality and arrival lags."""

import random

from ordertide.functions import codec
from ordertide.operators import messages as msg
from ordertide.operators import sales
from ordertide.plans import items
from tests.helpers import BASE, messages, orders

DAY = 86_400_000


def test_field_census_judges_values_by_their_spelling(spark):
    # Made-up messages: repeated and odd fields.
    values = [
        '{"a":1,"a":"x"}',
        '{"a":"x","a":12345678901234567890123456789012345678901234567}',
        '{"n":{"k":1,"k":2},"a":null}',
        '{"a":"16", ":":"\\"a", "A ":16.0}',
        '{"a":[1]}',
        '{"a":7} {"a":8}',
        '{"a":7',
        "[1]",
        None,
    ]
    got = {r.field: (r.messages, r.nulls, r.non_integer) for r in msg.field_census(messages(spark, values)).collect()}
    assert got == {"a": (5, 1, 3), "n": (1, 0, 1), ":": (1, 0, 1), "A ": (1, 0, 1)}


def test_offset_gaps_within_and_between_ranges(spark):
    held = [0, 1, 2, 5, 9, 10, 31, 32, 32]
    dump = spark.createDataFrame([("t", p, o) for p in (0, 1) for o in held], "topic string, kafka_partition int, kafka_offset long")
    got = sorted((r.kafka_partition, r.gap_start, r.missing) for r in msg.offset_gaps(dump, range_size=10).collect())
    assert got == [(p, *gap) for p in (0, 1) for gap in ((3, 2), (6, 3), (11, 20))]


def test_quality_by_day_counts_repeats_on_the_day_they_arrive(spark):
    good = '{"userId":1,"time":0,"price":1.5}'
    dump = messages(spark, [good, good, "x", None, good, "x", '{"userId":1}'], [BASE, BASE, BASE, BASE, BASE + DAY, BASE + DAY, BASE + DAY])
    got = {r.arrival_date: tuple(r)[2:] for r in msg.quality_by_day(dump, codec.SALES_FORMAT).collect()}
    # messages, accepted, not_json, bad_type, missing_field, repeats
    assert got == {"2024-01-01": (4, 2, 2, 0, 0, 1), "2024-01-02": (3, 1, 1, 0, 1, 2)}


def test_arrival_lag_has_the_exact_lower_median(spark):
    rnd = random.Random(3)
    hour = BASE - BASE % 3_600_000
    lags = [[rnd.choice([5, 70_000, rnd.randrange(-9_000, 200_000)]) for _ in range(n)] for n in (1, 2, 40, 41)]
    feed = orders(spark, [(1, 1, 1.0, 1, hour + h * 3_600_000 - lag, hour + h * 3_600_000) for h, some in enumerate(lags) for lag in some])
    got = [tuple(r)[1:] for r in sales.arrival_lag_by_hour(feed).orderBy("arrival_hour_ms").collect()]
    assert got == [(len(x), sum(lag > 60_000 for lag in x), sorted(x)[(len(x) - 1) // 2], max(x)) for x in lags]


def test_arrival_lag_survives_extreme_times(spark):
    feed = orders(spark, [(1, 1, 1.0, 1, event, BASE) for event in (-(2**63), 2**63 - 1, BASE - 10)])
    (row,) = sales.arrival_lag_by_hour(feed).collect()
    assert (row.orders, row.over_minute, row.median_lag_ms, row.max_lag_ms) == (3, 1, 10, 2**63 - 1)


def test_repaired_messages_follow_the_last_fitting_key(spark):
    good = '"price":1.5,"time":1704067200000,"itemId":7,"count":1'
    values = [
        '{"userId":"12",' + good + "}",
        '{"userid":3,"USERID":4,' + good + "}",
        '{"userId":null,"userid":5,' + good + "}",
        '{"userId":" 12",' + good + "}",
        '{"userId":"a\\"b",' + good + "}",
        '{"userId":"9","userId":"10","other":{"userId":1},' + good + "}",
        "[1]",
        None,
    ]
    rejected = msg.rejects(messages(spark, values), codec.SALES_FORMAT)
    found = {row["kafka_offset"]: (row["reason"], row["_msg"]["userId"] if row["_msg"] else None) for row in msg.repaired(rejected, codec.SALES_FORMAT).collect()}
    assert {i: user for i, (reason, user) in found.items() if reason is None} == {0: 12, 1: 4, 5: 10}
    assert found[2][0] == "missing_field" and found[3][0] == found[4][0] == "bad_type" and found[6][0] == found[7][0] == "not_json"
