"""Bronze-to-silver reconciliation: account for every landed record per day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnscope.functions.parsing import decode_payment, is_json_object, parse_event_time


def reconcile_bronze_to_silver(messages: DataFrame) -> DataFrame:
    """Per broker date: all records, undecodable, null id, bad amount, kept,
    and kept rows whose time does not parse.  Every record lands in exactly
    one of undecodable, null_id, bad_amount and kept.
    """
    raw = F.col("value").cast("string")
    d = messages.select(
        F.to_date("timestamp").alias("broker_date"),
        is_json_object(raw).alias("_obj"),
        decode_payment(raw).alias("_r"),
    )
    obj = F.coalesce(F.col("_obj"), F.lit(False))
    has_id = obj & F.col("_r.transaction_id").isNotNull()
    good_amount = F.coalesce(F.col("_r.amount") > 0, F.lit(False))
    kept = has_id & good_amount
    return (
        d.groupBy("broker_date")
        .agg(
            F.count(F.lit(1)).alias("bronze_rows"),
            F.count_if(~obj).alias("undecodable"),
            F.count_if(obj & F.col("_r.transaction_id").isNull()).alias("null_id"),
            F.count_if(has_id & ~good_amount).alias("bad_amount"),
            F.count_if(kept).alias("kept"),
            F.count_if(kept & parse_event_time(F.col("_r.timestamp")).isNull()).alias("bad_time"),
        )
    )
