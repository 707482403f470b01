"""The serving heuristic: fraud probability from amount and merchant, in two variants."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Heuristic constants: amount scale, cap of the amount part, bonus for a
# merchant whose upper-cased name contains the marker, and the v2 factor.
AMOUNT_SCALE = 1000.0
AMOUNT_PART_CAP = 0.8
MERCHANT_MARKER = "SUSPICIOUS"
MERCHANT_BONUS = 0.3
V2_FACTOR = 0.95
FRAUD_ABOVE = 0.5
VARIANTS = ("v1", "v2")


def route_version(requested: Column) -> Column:
    """'v2' only when the request says exactly 'v2'; anything else is 'v1'."""
    return F.when(requested == F.lit("v2"), F.lit("v2")).otherwise(F.lit("v1"))


def heuristic_probability(amount: Column, merchant: Column, version: Column) -> Column:
    """Unrounded probability: min(amount/1000, 0.8), +0.3 for a marked merchant,
    x0.95 for v2, clamped to [0, 1].  A null amount gives null; a null
    merchant adds nothing."""
    base = F.when(amount.isNotNull(), F.least(amount / AMOUNT_SCALE, F.lit(AMOUNT_PART_CAP)))
    marked = F.coalesce(F.upper(merchant).contains(MERCHANT_MARKER), F.lit(False))
    with_bonus = base + F.when(marked, F.lit(MERCHANT_BONUS)).otherwise(F.lit(0.0))
    scaled = F.when(version == F.lit("v2"), with_bonus * V2_FACTOR).otherwise(with_bonus)
    return F.when(scaled.isNotNull(), F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)))


def score_requests(requests: DataFrame) -> DataFrame:
    """One scored row per request, routed to its requested variant."""
    version = route_version(F.col("model_version"))
    p = heuristic_probability(F.col("amount"), F.col("merchant"), version)
    return requests.select(
        "request_id",
        F.col("request_id").cast("string").alias("transaction_id"),
        F.round(p, 3).alias("fraud_probability"),
        F.coalesce(p > FRAUD_ABOVE, F.lit(False)).alias("is_fraud"),
        version.alias("model_version"),
    )


def compare_versions(requests: DataFrame) -> DataFrame:
    """Both variants side by side for every request with an amount, and whether
    their fraud decisions disagree."""
    rows = requests.where(F.col("amount").isNotNull()).select(
        "request_id", "amount", "merchant", route_version(F.col("model_version")).alias("requested")
    )
    p = {v: heuristic_probability(F.col("amount"), F.col("merchant"), F.lit(v)) for v in VARIANTS}
    decided = {v: F.coalesce(p[v] > FRAUD_ABOVE, F.lit(False)) for v in VARIANTS}
    disagrees = decided["v1"] != decided["v2"]
    pairs = rows.select(
        "request_id",
        "requested",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(v).alias("model_version"),
                        F.round(p[v], 3).alias("fraud_probability"),
                        decided[v].alias("is_fraud"),
                    )
                    for v in VARIANTS
                ]
            )
        ).alias("_v"),
        disagrees.alias("disagrees"),
    )
    return pairs.select(
        "request_id", "_v.model_version", "requested", "_v.fraud_probability", "_v.is_fraud", "disagrees"
    )
