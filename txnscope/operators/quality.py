"""Table tests: freshness, key uniqueness, relationships and a layer audit."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.sources.tables import path_exists


def freshness_check(name: str, table: DataFrame, column: str, as_of: Column, max_age_hours: float) -> DataFrame:
    """One row: the latest value of ``column``, its age at ``as_of`` in hours and the verdict."""
    latest = table.agg(F.max(column).alias("latest"))
    age = (F.unix_micros(as_of) - F.unix_micros(F.col("latest"))) / 3.6e9
    passed = F.col("latest").isNotNull() & (F.col("age_hours") <= F.lit(float(max_age_hours)))
    return (
        latest.select(F.lit(name).alias("check_name"), "latest", age.cast("double").alias("age_hours"))
        .withColumn("passed", F.coalesce(passed, F.lit(False)))
        .withColumn("violations", F.when(F.col("passed"), 0).otherwise(1).cast("bigint"))
    )


def uniqueness_check(name: str, table: DataFrame, keys: list[str]) -> DataFrame:
    """One row: rows, rows with a null key part, duplicated key values and extra rows.

    One grouped count per key value (combined map-side), then one global
    aggregate over the groups; groups with a null key part only add to
    ``null_keys``.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_key = table.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).withColumn("_null", any_null)
    keyed = ~F.col("_null")
    stats = per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)).alias("null_keys"),
        F.count_if(keyed & (F.col("_n") > 1)).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(keyed, F.col("_n") - 1)), F.lit(0)).alias("extra_rows"),
    )
    return stats.select(
        F.lit(name).alias("check_name"),
        F.col("rows").cast("bigint"),
        F.col("null_keys").cast("bigint"),
        F.col("duplicate_keys").cast("bigint"),
        F.col("extra_rows").cast("bigint"),
        ((F.col("null_keys") == 0) & (F.col("duplicate_keys") == 0) & (F.col("extra_rows") == 0)).alias("passed"),
    )


def relationship_check(name: str, child: DataFrame, child_key: str, parent: DataFrame, parent_key: str) -> DataFrame:
    """One row: child rows with a key, those whose key is absent from the parent,
    and the distinct absent keys.

    Child keys are first counted per value, so a hot key is one row before
    the shuffle join against the parent's distinct keys.
    """
    per_key = (
        child.select(F.col(child_key).alias("_k"))
        .where(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    parent_keys = (
        parent.select(F.col(parent_key).alias("_k"))
        .where(F.col("_k").isNotNull())
        .distinct()
        .withColumn("_found", F.lit(True))
    )
    marked = per_key.join(parent_keys, on="_k", how="left")
    orphan = F.col("_found").isNull()
    stats = marked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"),
    )
    return stats.select(
        F.lit(name).alias("check_name"),
        F.col("child_rows").cast("bigint"),
        F.col("orphan_rows").cast("bigint"),
        F.col("orphan_keys").cast("bigint"),
        (F.col("orphan_rows") == 0).alias("passed"),
    )


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("layer", T.StringType()),
        T.StructField("exists", T.BooleanType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("file_count", T.LongType()),
        T.StructField("latest_event_time", T.TimestampType()),
    ]
)


def audit_layer(spark: SparkSession, layer: str, path: str, time_column: str) -> DataFrame:
    """Rows, data files holding rows and the latest event time of a stored table.
    A table that does not exist reports ``exists = false`` and zero rows."""
    if not path_exists(spark, path):
        return spark.createDataFrame([(layer, False, 0, 0, None)], AUDIT_SCHEMA)
    table = spark.read.parquet(path)
    return table.agg(
        F.lit(layer).alias("layer"),
        F.lit(True).alias("exists"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct(F.col("_metadata.file_path")).alias("file_count"),
        F.max(time_column).cast("timestamp").alias("latest_event_time"),
    )
