"""Explanation jobs: query text, top-3 passages, confidence and explanations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.operators.embedding import encode_texts
from txnscope.operators.retrieval import (
    confidence,
    explanation_sentence,
    query_text,
    retrieve_top_k,
    risk_band,
    top_k_rows,
)
from txnscope.operators.serving import heuristic_probability
from txnscope.plans.common import prepare
from txnscope.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    prepare(spark)
    return read_table(spark, base_dir, "explain_requests"), read_table(spark, base_dir, "kb_passages")


def explanation_query_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """The retrieval query text of each explanation request, built from its amount and merchant."""
    requests, _ = _inputs(spark, base_dir)
    return requests.select("request_id", query_text(F.col("amount"), F.col("merchant")).alias("query_text"))


def top3_passage_retrieval(spark: SparkSession, base_dir: str) -> DataFrame:
    """The three knowledge-base passages with the highest inner product to each request's vector."""
    requests, passages = _inputs(spark, base_dir)
    return top_k_rows(retrieve_top_k(requests, passages, k=3))


def retrieval_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confidence of each explanation: the mean of its three retrieval scores over ten, capped at 1."""
    requests, passages = _inputs(spark, base_dir)
    top = retrieve_top_k(requests, passages, k=3)
    return top.select("request_id", confidence(F.col("top_scores")).alias("confidence"))


def explain_fraud_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Explain each supplied fraud probability with a sentence, sources and a confidence."""
    requests, passages = _inputs(spark, base_dir)
    asked = requests.where(F.col("fraud_probability").isNotNull())
    top = retrieve_top_k(asked, passages, k=3,
                         carry=["request_id", "transaction_id", "fraud_probability", "amount", "merchant"])
    return top.select(
        "request_id",
        "transaction_id",
        explanation_sentence(F.col("fraud_probability"), F.col("amount"), F.col("merchant")).alias("explanation"),
        F.col("top_texts").alias("sources"),
        confidence(F.col("top_scores")).alias("confidence"),
    )


def score_and_explain(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score each request with the v1 serving heuristic, then explain that score."""
    requests, passages = _inputs(spark, base_dir)
    top = retrieve_top_k(requests, passages, k=3, carry=["request_id", "amount", "merchant"])
    p = F.round(heuristic_probability(F.col("amount"), F.col("merchant"), F.lit("v1")), 3)
    scored = top.withColumn("fraud_probability", p)
    return scored.select(
        "request_id",
        "fraud_probability",
        risk_band(F.col("fraud_probability")).alias("risk_level"),
        explanation_sentence(F.col("fraud_probability"), F.col("amount"), F.col("merchant")).alias("explanation"),
        F.col("top_texts").alias("sources"),
        confidence(F.col("top_scores")).alias("confidence"),
    )


def embed_passages(spark: SparkSession, base_dir: str, encoder=None) -> DataFrame:
    """Vectors for every passage text and every request's query text."""
    requests, passages = _inputs(spark, base_dir)
    texts = passages.select(F.lit("passage").alias("source"), F.col("passage_id").alias("id"), "text").unionByName(
        requests.select(
            F.lit("request").alias("source"),
            F.col("request_id").alias("id"),
            query_text(F.col("amount"), F.col("merchant")).alias("text"),
        )
    )
    return encode_texts(texts, "text", out_col="vector", encoder=encoder)
