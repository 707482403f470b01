"""Keeps one current row per payment while later loads correct earlier ones.

The current table lies in numbered versions under one folder.  Merging a load writes
the next version and leaves the earlier ones, so readers are never disturbed and a
merge that was cut off is simply ignored.  Old versions can be deleted at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.schemas import TXN_RECORD_SCHEMA
from txnscope.sources.tables import folder_names, path_exists

# Of two rows of a payment the greater in these columns, taken in turn, is current.
PRECEDENCE = ["loaded_at", "amount", "user_id", "merchant", "timestamp", "is_fraud", "payment_method", "location", "device_id"]


def latest_per_payment(rows: DataFrame) -> DataFrame:
    """One whole row per transaction id: the one loaded last.

    Rows loaded at the same time are ordered by their values, nulls lowest, so the
    result depends neither on the order of rows nor on how they are split into
    loads.  Rows without an id are dropped.
    """
    latest = rows.where("transaction_id is not null").groupBy("transaction_id").agg(F.max(F.struct(*PRECEDENCE)).alias("_row"))
    return latest.select("transaction_id", "_row.*").select(*TXN_RECORD_SCHEMA.names)


def _versions(spark: SparkSession, folder: str) -> list[str]:
    return sorted(name for name in folder_names(spark, folder) if name.startswith("version-"))


def current_payments(spark: SparkSession, folder: str) -> DataFrame:
    """The newest complete version of the table; empty before the first load."""
    complete = [v for v in _versions(spark, folder) if path_exists(spark, f"{folder}/{v}/_SUCCESS")]
    if not complete:
        return spark.createDataFrame([], TXN_RECORD_SCHEMA)
    return spark.read.schema(TXN_RECORD_SCHEMA).parquet(f"{folder}/{complete[-1]}")


def merge_load(load: DataFrame, folder: str) -> None:
    """Merge a load into the table under ``folder``.  Merging it again, or after a newer one, changes nothing."""
    spark = load.sparkSession
    current = current_payments(spark, folder)
    last = max((int(v.removeprefix("version-")) for v in _versions(spark, folder)), default=0)
    latest_per_payment(current.unionByName(load.select(*current.columns))).write.parquet(f"{folder}/version-{last + 1:09d}")
