"""Deduplication of payments by transaction id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEPT_COLUMNS = [
    "transaction_id",
    "user_id",
    "amount",
    "merchant",
    "payment_method",
    "is_fraud",
    "timestamp_parsed",
    "loaded_at",
]


def earliest_per_transaction(silver: DataFrame) -> DataFrame:
    """One row per ``transaction_id``: the earliest by event time (nulls last),
    then by load time, plus ``copies``, the number of rows with that id.

    Implemented as a grouped minimum over an ordering struct, so copies of a
    hot id are combined map-side before the shuffle instead of being sorted
    together in one task.
    """
    order_and_row = F.struct(
        F.col("timestamp_parsed").isNull().alias("_t_null"),
        F.col("timestamp_parsed").alias("_t"),
        F.col("loaded_at").alias("_l"),
        *[F.col(c) for c in KEPT_COLUMNS if c != "transaction_id"],
    )
    grouped = silver.groupBy("transaction_id").agg(
        F.min(order_and_row).alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        "transaction_id",
        *[F.col(f"_first.{c}").alias(c) for c in KEPT_COLUMNS if c != "transaction_id"],
        "copies",
    )
