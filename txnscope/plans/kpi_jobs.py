"""Batch KPI jobs over silver: gold, merchant, user, geography and platform."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.kpis import GOLD, GEO, MERCHANT, PLATFORM, USER, windowed_kpis
from txnscope.plans.common import silver_from_records


def gold_window_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold layer: revenue, fraud and distinct users and devices per ten-minute window, merchant, payment method and country."""
    return windowed_kpis(silver_from_records(spark, base_dir), GOLD)


def merchant_sliding_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchant and payment-method KPIs over fifteen-minute windows sliding every five minutes (each payment counts in three windows)."""
    return windowed_kpis(silver_from_records(spark, base_dir), MERCHANT)


def user_hourly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly spending profile per user and country, flagged suspicious for many devices, any fraud or many payments."""
    return windowed_kpis(silver_from_records(spark, base_dir), USER)


def geo_window_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Volume, value, fraud and enterprise share per thirty-minute window, country and city."""
    return windowed_kpis(silver_from_records(spark, base_dir), GEO)


def platform_hourly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform-wide hourly totals: volume, distinct users, merchants, devices and countries, fraud, high value and payment-method mix."""
    return windowed_kpis(silver_from_records(spark, base_dir), PLATFORM)


GOLD_APPROX_COLUMNS = [
    "window_start", "window_end", "merchant", "payment_method", "country", "transaction_count",
    "total_amount", "fraud_count", "high_value_count", "unique_users", "unique_devices", "fraud_rate",
    "aggregation_time",
]
PLATFORM_APPROX_COLUMNS = [
    "window_start", "window_end", "total_transactions", "total_volume", "total_users", "total_devices",
    "countries_active", "fraud_transactions", "crypto_tx", "avg_transactions_per_user",
]


def gold_kpis_approx_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gold KPIs with HLL-sketch distinct users and devices, for inputs too large for exact distinct state."""
    return windowed_kpis(silver_from_records(spark, base_dir), GOLD, distinct="approx", columns=GOLD_APPROX_COLUMNS)


def hourly_summary_approx_distinct(spark: SparkSession, base_dir: str) -> DataFrame:
    """Platform hourly summary with approximate distinct counts, so the single hourly group keeps a small sketch instead of every id."""
    return windowed_kpis(
        silver_from_records(spark, base_dir), PLATFORM, distinct="approx", columns=PLATFORM_APPROX_COLUMNS
    )
