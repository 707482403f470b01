"""Message contract check: split landed records into valid rows and rejects with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.parsing import decode_payment, parse_event_time, payment_fields

# Reject reasons, in the order they are reported.
REASONS = [
    "not_json",
    "missing_transaction_id",
    "missing_user_id",
    "missing_amount",
    "missing_timestamp",
    "missing_is_fraud",
    "bad_timestamp",
    "non_positive_amount",
]


def check_message_contract(messages: DataFrame) -> DataFrame:
    """One row per message: raw text, validity, the list of reasons it fails and the decoded payment fields.

    A record that is not one JSON object gets only 'not_json'.  Otherwise each
    required field that is absent, null or wrongly typed is 'missing_*';
    unparseable time text is 'bad_timestamp' and an amount at or below zero
    'non_positive_amount'.  Merchant, method, location and device are not
    checked.
    """
    raw = F.col("value").cast("string")
    d = messages.select(
        "topic",
        "partition",
        "offset",
        raw.alias("raw_text"),
        decode_payment(raw).alias("_r"),
    )
    obj = F.col("_r").isNotNull()

    def r(name: str):
        return F.col(f"_r.{name}")

    checks = [
        ("not_json", ~obj),
        ("missing_transaction_id", obj & r("transaction_id").isNull()),
        ("missing_user_id", obj & r("user_id").isNull()),
        ("missing_amount", obj & r("amount").isNull()),
        ("missing_timestamp", obj & r("timestamp").isNull()),
        ("missing_is_fraud", obj & r("is_fraud").isNull()),
        ("bad_timestamp", obj & r("timestamp").isNotNull() & parse_event_time(r("timestamp")).isNull()),
        ("non_positive_amount", obj & (r("amount") <= 0)),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    reasons = F.filter(flags, lambda x: x.isNotNull())
    return d.select(
        "topic",
        "partition",
        "offset",
        "raw_text",
        (F.size(reasons) == 0).alias("is_valid"),
        reasons.alias("reasons"),
        *payment_fields("_r"),
    )
