"""Bronze and silver layers: decode landed messages, then clean and enrich payments."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnscope.functions.bands import silver_amount_category
from txnscope.functions.parsing import (
    city_of,
    country_of,
    decode_payment,
    parse_event_time,
    payment_fields,
)
from txnscope.schemas import SILVER_COLUMNS


def stamp_processing(df: DataFrame, clock: Column | None = None) -> DataFrame:
    """Add (or overwrite) ``processing_time`` and ``processing_date``.

    ``clock`` defaults to the wall clock; pass a literal timestamp to make a
    run reproducible.
    """
    now = F.current_timestamp() if clock is None else clock
    return df.withColumn("processing_time", now).withColumn("processing_date", F.to_date(now))


def decode_messages(messages: DataFrame, clock: Column | None = None) -> DataFrame:
    """Bronze: one row per landed message, the JSON value decoded into the nine
    payment fields beside the envelope.  No row is dropped; an undecodable
    value yields nulls in all nine fields.
    """
    # Exploded from an array of one, since Spark would move later filters on the
    # fields below a plain column and parse the text again for each of them.
    decoded = messages.select(
        F.col("key").cast("string").alias("kafka_key"),
        F.explode(F.array(decode_payment(F.col("value").cast("string")))).alias("_record"),
        "topic",
        "partition",
        "offset",
        F.col("timestamp").alias("kafka_timestamp"),
    )
    out = decoded.select(
        "kafka_key", *payment_fields("_record"), "topic", "partition", "offset", "kafka_timestamp"
    )
    return stamp_processing(out, clock)


def is_kept_payment(df: DataFrame) -> Column:
    """Silver validity rule: a transaction id and a positive amount."""
    return F.col("transaction_id").isNotNull() & (F.col("amount") > 0)


def on_weekend(time: Column) -> Column:
    """Whether a time is on a Saturday or Sunday; false for a null time."""
    return F.coalesce(F.dayofweek(time).isin(1, 7), F.lit(False))


def clean_payments(payments: DataFrame, clock: Column | None = None, keep: list[str] | None = None) -> DataFrame:
    """Silver: keep valid payments, parse event time and add time, location and
    amount features.  Works on bronze or on the warehouse's raw relation, batch
    or stream.  ``keep`` names extra input columns carried through (such as
    ``loaded_at``).
    """
    t = parse_event_time(F.col("timestamp"))
    kept = payments.where(is_kept_payment(payments)).withColumn("timestamp_parsed", t)
    enriched = kept.select(
        "transaction_id",
        "user_id",
        "amount",
        silver_amount_category(F.col("amount")).alias("amount_category"),
        F.coalesce(F.col("amount") > 1000, F.lit(False)).alias("is_high_value"),
        "merchant",
        "payment_method",
        "location",
        city_of(F.col("location")).alias("city"),
        country_of(F.col("location")).alias("country"),
        "device_id",
        "is_fraud",
        "timestamp_parsed",
        F.to_date("timestamp_parsed").alias("transaction_date"),
        F.hour("timestamp_parsed").alias("transaction_hour"),
        F.dayofweek("timestamp_parsed").alias("transaction_day_of_week"),
        on_weekend(F.col("timestamp_parsed")).alias("is_weekend"),
        *(keep or []),
    )
    stamped = stamp_processing(enriched, clock)
    return stamped.select(*SILVER_COLUMNS, *(keep or []))
