"""Users who pay from many devices within a rolling hour.

A device is in use at second ``s`` if the user paid from it in ``[s - window, s]``.
Each use therefore holds from its own second until the device is used again or the
window has passed, and these spans never overlap for one device.  The number of
devices in use is a running sum of spans begun less spans ended, so no task gathers
the devices themselves.  Users are split by time, each part with the part before it
as context, which bounds the rows of one task by the seconds of two windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEVICE_WINDOW_SECONDS = 3600
DEVICES_ALLOWED = 3


def _device_changes(rows: DataFrame, window_seconds: int) -> DataFrame:
    """(user_id, part, second, change): how the number of devices in use changes."""
    part = F.floor(F.col("second") / window_seconds)
    uses = (rows.where("device_id is not null").select("user_id", "device_id", "second").distinct()
            .withColumn("part", F.explode(F.array(part, part + 1))))
    next_use = F.lead("second").over(Window.partitionBy("user_id", "device_id", "part").orderBy("second"))
    end = F.least(next_use, F.col("second") + window_seconds + 1)
    changes = F.array(F.struct(F.col("second"), F.lit(1).alias("change")),
                      F.struct(F.col("end").alias("second"), F.lit(-1).alias("change")))
    return uses.withColumn("end", end).select("user_id", "part", F.inline(changes))


def multi_device_users(payments: DataFrame, devices_allowed: int = DEVICES_ALLOWED,
                       window_seconds: int = DEVICE_WINDOW_SECONDS) -> DataFrame:
    """One row per user: ``most_devices`` used within a window up to a payment, and
    how many payments exceed ``devices_allowed``, the first of them at ``first_flagged_at``.

    Payments without a user or a time are ignored.  One without a device adds
    none but can be flagged; an empty device name is a device.
    """
    rows = (payments.where("user_id is not null and timestamp_parsed is not null")
            .select("user_id", "device_id", "timestamp_parsed", F.unix_seconds("timestamp_parsed").alias("second")))
    paid = (rows.groupBy("user_id", F.floor(F.col("second") / window_seconds).alias("part"), "second")
            .agg(F.count("*").alias("payments"), F.min("timestamp_parsed").alias("first_at")))
    moments = (_device_changes(rows, window_seconds).unionByName(paid, allowMissingColumns=True)
               .groupBy("user_id", "part", "second")
               .agg(F.coalesce(F.sum("change"), F.lit(0)).alias("change"), F.max("payments").alias("payments"),
                    F.min("first_at").alias("first_at")))
    so_far = Window.partitionBy("user_id", "part").orderBy("second").rowsBetween(Window.unboundedPreceding, 0)
    flagged = F.col("devices") > devices_allowed
    return (moments.withColumn("devices", F.sum("change").over(so_far)).where("payments is not null")
            .groupBy("user_id")
            .agg(F.max("devices").alias("most_devices"),
                 F.coalesce(F.sum(F.when(flagged, F.col("payments"))), F.lit(0)).alias("flagged_payments"),
                 F.min(F.when(flagged, F.col("first_at"))).alias("first_flagged_at"))
            .select("user_id", "most_devices", (F.col("flagged_payments") > 0).alias("is_multi_device"),
                    "flagged_payments", "first_flagged_at"))
