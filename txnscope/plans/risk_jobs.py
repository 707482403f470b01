"""Risk jobs: batch scoring, alerts, velocity, the first-match score and rescoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators import devices
from txnscope.operators.risk import (
    SCORED_COLUMNS,
    alert_rate_by_merchant,
    first_match_score,
    score_payments,
)
from txnscope.operators.velocity import add_user_velocity
from txnscope.plans.common import read_back, silver_from_records, write_table
from txnscope.session import run_folder
from txnscope.streaming.risk_stream import alert_stream
from txnscope.streaming.runner import ensure_folder, finish, start_table_sink

ALERT_COLUMNS = [
    "transaction_id", "user_id", "amount", "merchant", "country", "timestamp_parsed",
    "fraud_score", "risk_level", "tx_count_30min",
]


def score_to_table(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Score every silver payment, write the scored table partitioned by risk level and read it back."""
    scored = score_payments(silver_from_records(spark, base_dir))
    write_table(scored, path, partition_by=["risk_level"])
    return read_back(spark, path, scored)


def fraud_scoring_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every silver payment with the points rules and 30-minute user velocity, classify its risk and write the scored table partitioned by risk level."""
    return score_to_table(spark, base_dir, run_folder(spark, "scored"))


def fraud_alert_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts published as they come into the stored scored table, of which only
    the CRITICAL and HIGH partitions are read."""
    out = run_folder(spark, "alerts")
    score_to_table(spark, base_dir, f"{out}/scored")
    alerts = alert_stream(spark, f"{out}/scored").select(*ALERT_COLUMNS)
    ensure_folder(spark, f"{out}/alerts")
    finish(start_table_sink(alerts, f"{out}/alerts", f"{out}/_checkpoint"))
    return spark.read.schema(alerts.schema).parquet(f"{out}/alerts")


def merchant_alert_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily alert counts and alert rate per merchant, from the stored scored table."""
    return alert_rate_by_merchant(score_to_table(spark, base_dir, run_folder(spark, "scored")))


def user_velocity_30min(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each user's payments in the 30 minutes up to and including each payment, with the high-velocity flag."""
    silver = silver_from_records(spark, base_dir)
    rows = silver.where(F.col("user_id").isNotNull() & F.col("timestamp_parsed").isNotNull())
    return add_user_velocity(rows).select(
        "transaction_id", "user_id", "timestamp_parsed", "tx_count_30min", "is_high_velocity"
    )


def multi_device_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Users who pay from more than three devices within a rolling hour, and how many of their payments do."""
    return devices.multi_device_users(silver_from_records(spark, base_dir))


def first_match_fraud_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """The simple first-match score: confirmed fraud, else a large amount, else crypto, else the base score."""
    return first_match_score(silver_from_records(spark, base_dir))


# A payment counts as scored by the stream when it was loaded within this
# long after its event time; later loads were missed.
STREAM_REACH_HOURS = 2
RESCORE_COLUMNS = ["transaction_id", "user_id", "timestamp_parsed", "fraud_score", "risk_level", "tx_count_30min"]
_ROW_IDENTITY = ["transaction_id", "loaded_at", "timestamp_parsed"]


def rescore_missing(scored_table: DataFrame, scored_history: DataFrame) -> DataFrame:
    """Rows of ``scored_history`` (every silver payment scored with full-history
    velocity) that have a user and a time but are absent from the scored table."""
    candidates = scored_history.where(F.col("user_id").isNotNull() & F.col("timestamp_parsed").isNotNull())
    present = scored_table.select(*_ROW_IDENTITY).distinct()
    return candidates.join(present, on=_ROW_IDENTITY, how="left_anti")


def rescore_missing_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fill the gaps a streaming scorer leaves (late loads): score the missed
    rows with full-history velocity and append them to the scored table.
    A rerun appends nothing."""
    out = run_folder(spark, "rescore")
    silver = silver_from_records(spark, base_dir, keep=["loaded_at"])
    write_table(score_payments(silver, extra=["loaded_at"]), f"{out}/history")
    history = spark.read.parquet(f"{out}/history")
    reach = F.col("timestamp_parsed") + F.make_interval(hours=F.lit(STREAM_REACH_HOURS))
    write_table(history.where(F.col("loaded_at") <= reach), f"{out}/scored", partition_by=["risk_level"])
    missed = rescore_missing(spark.read.parquet(f"{out}/scored"), history)
    write_table(missed, f"{out}/missed")
    missed = spark.read.parquet(f"{out}/missed")
    write_table(missed.select(*SCORED_COLUMNS, "loaded_at"), f"{out}/scored",
                partition_by=["risk_level"], mode="append")
    return missed.select(*RESCORE_COLUMNS)
