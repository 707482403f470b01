"""Training features of each payment, as they were known when it was made."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnscope.operators.risk import apply_points
from txnscope.operators.velocity import add_user_velocity

# Codes of the payment methods that the classifiers are trained with.
PAYMENT_METHOD_CODES = {"credit_card": 0, "debit_card": 1, "crypto": 2, "bank_transfer": 3}


def payment_method_code(method: Column) -> Column:
    """The method's code; null for others."""
    code = F.lit(None).cast("int")
    for name, number in PAYMENT_METHOD_CODES.items():
        code = F.when(method == name, F.lit(number)).otherwise(code)
    return code


def earlier_payments(payments: DataFrame) -> DataFrame:
    """(user_id, timestamp_parsed, user_tx_count): the user's payments before each moment.

    Counts are summed per hour first and then within the hour, so that an account
    with very many payments is spread over its hours.
    """
    moments = (payments.where("user_id is not null and timestamp_parsed is not null")
               .groupBy("user_id", "timestamp_parsed").agg(F.count("*").alias("n"))
               .withColumn("hour", F.date_trunc("hour", "timestamp_parsed")))
    earlier = (Window.unboundedPreceding, -1)
    by_hour = Window.partitionBy("user_id").orderBy("hour").rowsBetween(*earlier)
    in_hour = Window.partitionBy("user_id", "hour").orderBy("timestamp_parsed").rowsBetween(*earlier)
    hours = moments.groupBy("user_id", "hour").agg(F.sum("n").alias("n")).select(
        "user_id", "hour", F.coalesce(F.sum("n").over(by_hour), F.lit(0)).alias("before"))
    count = F.col("before") + F.coalesce(F.sum("n").over(in_hour), F.lit(0))
    return moments.join(hours, ["user_id", "hour"]).select(
        "user_id", "timestamp_parsed", count.cast("int").alias("user_tx_count"))


def payment_features(silver: DataFrame) -> DataFrame:
    """One row per labelled silver payment with a user and a time, repeats kept.

    History covers all silver payments, labelled or not.  The score leaves out the
    points for confirmed fraud, which would give the label away.
    """
    first_use = (silver.where("device_id is not null and timestamp_parsed is not null")
                 .groupBy("device_id").agg(F.min("timestamp_parsed").alias("first_use")))
    labelled = silver.where("user_id is not null and timestamp_parsed is not null and is_fraud is not null")
    scored = apply_points(add_user_velocity(labelled, counted=silver), include_label=False)
    age = (F.unix_micros("timestamp_parsed") - F.unix_micros("first_use")) / F.lit(86_400_000_000)
    return (scored.join(earlier_payments(silver), ["user_id", "timestamp_parsed"]).join(first_use, "device_id", "left")
            .select("transaction_id", "user_id", "timestamp_parsed", "amount", "transaction_hour",
                    F.col("is_weekend").cast("int").alias("is_weekend"),
                    F.col("is_high_value").cast("int").alias("is_high_value"),
                    F.col("fraud_score").cast("double").alias("fraud_score"),
                    payment_method_code(F.col("payment_method")).alias("payment_method_code"),
                    "user_tx_count", age.alias("device_age_days"), F.col("is_fraud").cast("int").alias("is_fraud")))
