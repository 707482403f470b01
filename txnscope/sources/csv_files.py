"""Headered CSV extracts with declared column types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_csv(df: DataFrame, path: str) -> None:
    """Headered CSV, nulls as empty fields, no index column."""
    df.write.mode("overwrite").option("header", "true").option("nullValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV with its declared schema; a missing path is an error."""
    return spark.read.option("header", "true").option("nullValue", "").option("mode", "FAILFAST").schema(
        schema
    ).csv(path)
