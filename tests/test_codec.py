"""Decoding and encoding of the two message formats."""

from pyspark.sql import functions as F

from ordertide.functions import codec
from ordertide.operators.messages import consumer_backlog
from ordertide.operators import messages as msg
from tests.helpers import messages


def _reasons(spark, values, fmt):
    df = msg.classify(messages(spark, values), fmt)
    return [r.reason for r in df.orderBy("kafka_offset").collect()]


def test_sales_reasons(spark):
    values = [
        '{"count":1,"itemId":170170001,"price":100.0,"time":1704067200000,"userId":1}',
        '{"userId": 1, "time": 5, "price": 2, "itemId": 3, "count": 4}',  # reversed keys with spaces
        '{"count":1,"price":1.0,"time":5,"userId":1,"z":1}',  # unknown field, no item
        "{oops",
        "",
        "null",
        "[]",
        None,
        '{"count":1,"itemId":5,"time":5,"userId":1}',  # no price
        '{"count":"2","itemId":5,"price":1.0,"time":5,"userId":1}',  # quoted number
        '{"count":1,"itemId":5,"price":1.0,"time":5,"userid":1}',  # wrong case
        '{"count":3000000000,"itemId":5,"price":1.0,"time":5,"userId":1}',  # count beyond 32 bits
        '{"count":1.5,"itemId":5,"price":1.0,"time":5,"userId":1}',
        '{"count":null,"itemId":null,"price":1.0,"time":5,"userId":1}',  # nulls are absent
        '{"count":1,"itemId":5,"price":1.0,"time":5,"userId":null}',
        "{'count':1}",
        '{"count":1,"itemId":5,"price":1.0,"time":5,"userId":1} trailing',
        '{"count":1}{"count":1}',
        '{"count":"x"}',
        '{"count":1,"itemId":5,"price":"NaN","time":5,"userId":1}',
    ]
    assert _reasons(spark, values, codec.SALES_FORMAT) == [
        None,
        None,
        None,
        "not_json",
        "not_json",
        "not_json",
        "not_json",
        "not_json",
        "missing_field",
        "bad_type",
        "missing_field",
        "bad_type",
        "bad_type",
        None,
        "missing_field",
        "not_json",
        "not_json",
        "not_json",
        "bad_type",
        "bad_type",
    ]


def test_item_format_requires_item_and_count(spark):
    values = [
        '{"count":1,"itemId":100,"timeStamp":1704067200000,"userId":1}',
        '{"count":3000000000,"itemId":100}',  # 64-bit count is fine here
        '{"itemId":100,"timeStamp":1}',
        '{"count":1,"timeStamp":1}',
    ]
    assert _reasons(spark, values, codec.ITEM_FORMAT) == [None, None, "missing_field", "missing_field"]


def test_decode_and_reject_partition_the_topic(spark):
    values = ['{"count":1,"itemId":1,"price":1.5,"time":5,"userId":7}', "{oops", None, '{"time":1}']
    df = messages(spark, values)
    ok = msg.decode(df, codec.SALES_FORMAT).collect()
    bad = msg.rejects(df, codec.SALES_FORMAT).collect()
    assert len(ok) + len(bad) == len(values)
    assert ok[0].user_id == 7 and ok[0].qty == 1 and ok[0].price == 1.5
    assert {r.value for r in bad} == {"{oops", None, '{"time":1}'}


def test_encode_matches_the_published_layout(spark):
    df = spark.createDataFrame([(1, 170170001, 100.0, 1, 1704067200000)], "u long, i long, p double, q long, t long")
    out = df.select(codec.encode_sales(F.col("u"), F.col("i"), F.col("p"), F.col("q"), F.col("t")).alias("v")).first().v
    assert out == '{"count":1,"itemId":170170001,"price":100.0,"time":1704067200000,"userId":1}'
    item = df.select(codec.encode_item(F.col("u"), F.col("i"), F.lit(None).cast("double"), F.col("q"), F.col("t")).alias("v"))
    assert item.first().v == '{"count":1,"itemId":170170001,"timeStamp":1704067200000,"userId":1}'


def test_encode_then_decode_round_trips(spark):
    rows = [(1, 2, 3.25, 4, 5), (-(2**63), 2**63 - 1, 1e7, 0, 0), (1, None, 0.1, None, 9)]
    df = spark.createDataFrame(rows, "user_id long, item_id long, price double, qty long, event_ms long")
    enc = df.select("*", codec.encode_sales(*[F.col(c) for c in ["user_id", "item_id", "price", "qty", "event_ms"]]).alias("value"))
    dec = msg.classify(enc, codec.SALES_FORMAT).select("user_id", "item_id", "price", "qty", "reason", *codec.order_fields(codec.SALES_FORMAT))
    for r in dec.collect():
        assert r.reason is None
        assert r[5] == r.user_id and r[6] == r.item_id and r[7] == r.price and r[8] == r.qty


def test_consumer_backlog_counts_unread_messages(spark):
    messages = spark.createDataFrame(
        [("a", 0, 5, 100), ("a", 0, 7, 300), ("a", 1, 1, 50), ("a", 1, 2, 900)], "topic string, kafka_partition int, kafka_offset long, arrival_ms long"
    )
    committed = [("new", "a", 0, None), ("slow", "a", 0, 6), ("done", "a", 1, 3), ("lost", "b", 0, 1)]
    found = consumer_backlog(messages, spark.createDataFrame(committed, "consumer_group string, topic string, kafka_partition int, committed_offset long"))
    assert {row["consumer_group"]: tuple(row)[3:] for row in found.collect()} == {
        "new": (2, 100, 800), "slow": (1, 300, 600), "done": (0, None, None), "lost": (0, None, None)
    }
