"""Scoring of probability requests with the serving heuristic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnscope.operators.serving import compare_versions, score_requests
from txnscope.plans.common import prepare
from txnscope.sources.tables import read_table


def heuristic_fraud_probability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud probability of each request from the serving heuristic, routed to the requested variant."""
    prepare(spark)
    return score_requests(read_table(spark, base_dir, "score_requests"))


def dual_version_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Both heuristic variants for every request side by side, marking requests whose fraud decision differs."""
    prepare(spark)
    return compare_versions(read_table(spark, base_dir, "score_requests"))
