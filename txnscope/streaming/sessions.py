"""Sessions of a user's payments, live from the silver stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SESSION_GAP = "30 minutes"
SESSION_DELAY = "10 minutes"


def payment_sessions(silver: DataFrame, gap: str = SESSION_GAP, delay: str = SESSION_DELAY) -> DataFrame:
    """One row per session, emitted once when the watermark has passed its last payment by the gap.

    Neighbouring payments of a user share a session if at most ``gap`` lies between
    them.  Rows without a user or a time are ignored.  Payments are merged into
    partial sessions before the shuffle, so a very busy account sends a few rows per
    task, and its open session keeps totals and distinct values, not payments.
    """
    silver.sparkSession.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    timed = silver.where("user_id is not null and timestamp_parsed is not null").withWatermark("timestamp_parsed", delay)

    def distinct(column: str):
        return F.size(F.collect_set(column)).cast("long")

    return (timed.groupBy(F.session_window("timestamp_parsed", gap), "user_id")
            .agg(F.min("timestamp_parsed").alias("session_start"), F.max("timestamp_parsed").alias("session_end"),
                 F.count("*").alias("transaction_count"), F.sum("amount").alias("total_spent"),
                 distinct("merchant").alias("unique_merchants"), distinct("device_id").alias("unique_devices"),
                 distinct("country").alias("unique_countries"))
            .drop("session_window"))
