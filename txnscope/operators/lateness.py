"""How many payments arrive behind the watermarks of the KPI streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Watermark delays of the KPI streams, in minutes.
DELAYS = (10, 15, 30, 60)


def latest_event_before(moments: DataFrame) -> DataFrame:
    """(arrived, latest): the largest event time of all payments that arrived earlier.

    The running maximum is taken within each minute and over the minutes, so that
    only one row per minute of history meets in one task.
    """
    earlier = (Window.unboundedPreceding, -1)
    arrivals = moments.groupBy("arrived").agg(F.max("happened").alias("newest")).withColumn("minute", F.date_trunc("minute", "arrived"))
    minutes = arrivals.groupBy("minute").agg(F.max("newest").alias("newest")).select(
        "minute", F.max("newest").over(Window.orderBy("minute").rowsBetween(*earlier)).alias("before"))
    in_minute = Window.partitionBy("minute").orderBy("arrived").rowsBetween(*earlier)
    return (arrivals.withColumn("within", F.max("newest").over(in_minute)).join(minutes, "minute")
            .select("arrived", F.greatest("before", "within").alias("latest")))


def late_payments(payments: DataFrame, delays: tuple[int, ...] = DELAYS) -> DataFrame:
    """One row per event date and delay: all payments of the date, the late ones and their value.

    ``payments`` has ``timestamp_parsed``, ``kafka_timestamp`` (when the broker got
    it) and ``amount``; rows without an event time are left out.  A payment is late
    if it happened more than the delay before the latest event among all payments
    that had arrived earlier.  Repeated payments count each time.
    """
    moments = (payments.where("timestamp_parsed is not null")
               .groupBy(F.col("kafka_timestamp").alias("arrived"), F.col("timestamp_parsed").alias("happened"))
               .agg(F.count("*").alias("n"), F.sum("amount").alias("value")))
    behind = moments.join(latest_event_before(moments), "arrived", "left")
    per_delay = []
    for minutes in delays:
        late = F.col("happened") < F.col("latest") - F.make_interval(mins=F.lit(minutes))
        per_delay.append(F.struct(
            F.lit(minutes).alias("delay_minutes"), F.sum("n").alias("payments"),
            F.coalesce(F.sum(F.when(late, F.col("n"))), F.lit(0)).alias("late_payments"),
            F.coalesce(F.sum(F.when(late, F.col("value"))), F.lit(0.0)).alias("late_amount")))
    return (behind.groupBy(F.to_date("happened").alias("event_date")).agg(F.array(*per_delay).alias("by_delay"))
            .select("event_date", F.inline("by_delay")))
