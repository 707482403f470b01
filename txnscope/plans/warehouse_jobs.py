"""Warehouse models and table tests."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.kpis import GOLD, windowed_kpis
from txnscope.operators.quality import audit_layer, freshness_check, relationship_check, uniqueness_check
from txnscope.operators.warehouse import FACT_COLUMNS, fact, publish_fact, staging
from txnscope.plans.common import bronze_from_messages, prepare, records, silver_from_records, write_table
from txnscope.session import run_folder
from txnscope.sources.tables import read_table

STAGING_VIEW = "stg_transactions"


def warehouse_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Staging rows, published as a temporary view."""
    prepare(spark)
    staged = staging(records(spark, base_dir))
    staged.createOrReplaceTempView(STAGING_VIEW)
    return spark.table(STAGING_VIEW)


def warehouse_fact(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the staging view, then rebuild the fact table in full."""
    warehouse_staging(spark, base_dir)
    out = run_folder(spark, "fct_transactions")
    publish_fact(fact(spark.table(STAGING_VIEW)), out)
    return spark.read.parquet(out).select(*FACT_COLUMNS)


def table_freshness_test(spark: SparkSession, base_dir: str, as_of: Column | None = None,
                         max_age_hours: float = 24.0) -> DataFrame:
    """Latest load and broker times against ``as_of`` (default: now)."""
    prepare(spark)
    cut = F.current_timestamp() if as_of is None else as_of
    checks = [
        freshness_check("txn_records.loaded_at", records(spark, base_dir), "loaded_at", cut, max_age_hours),
        freshness_check(
            "payment_messages.timestamp", read_table(spark, base_dir, "payment_messages"), "timestamp", cut,
            max_age_hours,
        ),
    ]
    return reduce(DataFrame.unionByName, checks)


# (check name, table, key columns)
UNIQUENESS_CHECKS = [
    ("txn_records.transaction_id", "txn_records", ["transaction_id"]),
    ("payment_messages (topic, partition, offset)", "payment_messages", ["topic", "partition", "offset"]),
    ("feature_rows.row_id", "feature_rows", ["row_id"]),
    ("score_requests.request_id", "score_requests", ["request_id"]),
    ("kb_passages.passage_id", "kb_passages", ["passage_id"]),
]


def table_uniqueness_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key uniqueness and non-null keys of each source table, with violation counts."""
    prepare(spark)
    checks = [uniqueness_check(name, read_table(spark, base_dir, table), keys) for name, table, keys in UNIQUENESS_CHECKS]
    return reduce(DataFrame.unionByName, checks)


# (check name, child table, child key, parent table, parent key)
RELATIONSHIP_CHECKS = [
    ("holdout_scores.row_id -> feature_rows.row_id", "holdout_scores", "row_id", "feature_rows", "row_id"),
    ("score_requests.user_id -> txn_records.user_id", "score_requests", "user_id", "txn_records", "user_id"),
]


def table_relationship_test(spark: SparkSession, base_dir: str) -> DataFrame:
    """Child rows whose key is missing from the parent table, with orphan counts."""
    prepare(spark)
    checks = [
        relationship_check(name, read_table(spark, base_dir, child), ck, read_table(spark, base_dir, parent), pk)
        for name, child, ck, parent, pk in RELATIONSHIP_CHECKS
    ]
    return reduce(DataFrame.unionByName, checks)


def layer_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write bronze, silver and gold, then report rows, files and latest event time of each."""
    out = run_folder(spark, "layers")
    write_table(bronze_from_messages(spark, base_dir), f"{out}/bronze", partition_by=["processing_date"])
    silver = silver_from_records(spark, base_dir)
    write_table(silver, f"{out}/silver", partition_by=["transaction_date"])
    write_table(windowed_kpis(spark.read.parquet(f"{out}/silver"), GOLD), f"{out}/gold")
    audits = [
        audit_layer(spark, "bronze", f"{out}/bronze", "kafka_timestamp"),
        audit_layer(spark, "silver", f"{out}/silver", "timestamp_parsed"),
        audit_layer(spark, "gold", f"{out}/gold", "window_end"),
    ]
    return reduce(DataFrame.unionByName, audits)
