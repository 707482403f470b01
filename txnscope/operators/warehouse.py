"""Warehouse models: the staging view and the payments fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.bands import warehouse_amount_category
from txnscope.functions.parsing import parse_event_time_ntz

STAGING_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "merchant",
    "transaction_timestamp",
    "is_fraud",
    "payment_method",
    "location",
    "device_id",
]
FACT_COLUMNS = [c for c in STAGING_COLUMNS if c != "device_id"] + ["amount_category", "transaction_hour"]


def staging(raw: DataFrame) -> DataFrame:
    """Rows with a transaction id, event time as a zone-less timestamp (null
    when the text does not parse).  No amount filter."""
    return raw.where(F.col("transaction_id").isNotNull()).select(
        "transaction_id",
        "user_id",
        "amount",
        "merchant",
        parse_event_time_ntz(F.col("timestamp")).alias("transaction_timestamp"),
        "is_fraud",
        "payment_method",
        "location",
        "device_id",
    )


def fact(staged: DataFrame) -> DataFrame:
    """Fact rows: staging without the device, a three-band amount category and the hour."""
    return staged.select(
        *[c for c in STAGING_COLUMNS if c != "device_id"],
        warehouse_amount_category(F.col("amount")).alias("amount_category"),
        F.hour("transaction_timestamp").alias("transaction_hour"),
    )


def publish_fact(fact_rows: DataFrame, path: str, jdbc_url: str | None = None,
                 jdbc_table: str | None = None, jdbc_properties: dict | None = None) -> None:
    """Rebuild the fact table in full (overwrite), and optionally publish it to
    an external database table over JDBC."""
    fact_rows.write.mode("overwrite").parquet(path)
    if jdbc_url and jdbc_table:
        fact_rows.write.mode("overwrite").jdbc(jdbc_url, jdbc_table, properties=jdbc_properties or {})
