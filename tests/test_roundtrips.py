"""Encoding round trips, schema merging and CSV extracts."""

from pyspark.sql import functions as F

from builders import payment, records
from txnscope.operators.encoding import encode_keyed_messages
from txnscope.operators.layers import decode_messages
from txnscope.schemas import PAYMENT_COLUMNS


def test_keyed_messages_decode_to_the_same_fields(spark, small_dir):
    rows = [
        payment("q\"uote", merchant='Café "Le\tChat" \\ back', amount=1e7, location="São Paulo, Brasil"),
        payment("nulls", user=None, amount=None, merchant=None, ts=None, fraud=None, method=None, location=None,
                device=None),
        payment("long", merchant="x" * 600, amount=0.1 + 0.2),
    ]
    src = records(spark, rows)
    encoded = encode_keyed_messages(src).select(
        "key", "value", F.lit("payments").alias("topic"), F.lit(0).alias("partition"),
        F.lit(0).cast("long").alias("offset"), F.current_timestamp().alias("timestamp"))
    back = decode_messages(encoded)
    got = sorted(tuple(r) for r in back.select(*PAYMENT_COLUMNS).collect())
    want = sorted(tuple(r) for r in src.select(*PAYMENT_COLUMNS).collect())
    assert got == want
    keys = {r.kafka_key for r in back.collect()}
    assert keys == {"1", None}


def test_contract_reasons(spark):
    # Made-up payloads for the test, one per rule.
    values = [
        None, "", "not json", '{"transaction_id": "a"', "[1, 2]",
        '{"transaction_id": "t", "user_id": 1, "amount": 5.0, "timestamp": "2025-06-01T00:00:00", "is_fraud": false}',
        '{"user_id": "U1", "amount": "5", "timestamp": "03/06/2025 10:11", "is_fraud": "yes"}',
        '{"transaction_id": "t", "user_id": 1, "amount": -1, "timestamp": "x", "is_fraud": 0}',
        '{}',
    ]
    from txnscope.operators.contract import check_message_contract

    df = spark.createDataFrame([(None if v is None else v.encode(), "p", 0, i) for i, v in enumerate(values)],
                               "value binary, topic string, partition int, offset long")
    got = {r.offset: list(r.reasons) for r in check_message_contract(df).collect()}
    for i in range(5):
        assert got[i] == ["not_json"]
    assert got[5] == []
    assert got[6] == ["missing_transaction_id", "missing_user_id", "missing_amount", "missing_is_fraud",
                      "bad_timestamp"]
    assert got[7] == ["missing_is_fraud", "bad_timestamp", "non_positive_amount"]
    assert got[8] == ["missing_transaction_id", "missing_user_id", "missing_amount", "missing_timestamp",
                      "missing_is_fraud"]
