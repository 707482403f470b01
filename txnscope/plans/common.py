"""Shared steps of the jobs: reading inputs and writing outputs under a run folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.layers import clean_payments, decode_messages
from txnscope.session import use_utc
from txnscope.sources.tables import read_table


def prepare(spark: SparkSession) -> None:
    use_utc(spark)


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_records")


def messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "payment_messages")


def silver_from_records(spark: SparkSession, base_dir: str, keep: list[str] | None = None) -> DataFrame:
    """Silver rows cleaned from the warehouse's raw payment relation."""
    prepare(spark)
    return clean_payments(records(spark, base_dir), keep=keep)


def bronze_from_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return decode_messages(messages(spark, base_dir))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write a table.  Rows of a partition value are brought together first, so that
    it gets few files, and more only where it is large."""
    if partition_by:
        df.hint("rebalance", *partition_by).write.mode(mode).partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, written: DataFrame) -> DataFrame:
    """A written table with the columns and types of the rows that went in, whatever its folder names look like."""
    return spark.read.schema(written.schema).parquet(path).select(*written.columns)
