"""Banding rules: amount categories and risk levels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Silver amount bands: (upper bound, exclusive; label).  Anything at or
# above the last bound, and a null amount, is 'enterprise'.
SILVER_AMOUNT_BANDS = [(10, "micro"), (100, "small"), (1000, "medium"), (10000, "large")]
SILVER_TOP_BAND = "enterprise"

# Warehouse amount bands: (lower bound, exclusive; label), checked from the
# top; anything else, a null amount included, is 'low'.
WAREHOUSE_AMOUNT_BANDS = [(500, "high"), (100, "medium")]
WAREHOUSE_BOTTOM_BAND = "low"

# Risk levels by points score: (minimum score, level), checked from the top.
RISK_LEVELS = [(75, "CRITICAL"), (50, "HIGH"), (25, "MEDIUM"), (10, "LOW")]
RISK_BOTTOM_LEVEL = "MINIMAL"
REVIEW_MIN_SCORE = 50


def silver_amount_category(amount: Column) -> Column:
    expr = None
    for bound, label in SILVER_AMOUNT_BANDS:
        expr = F.when(amount < bound, label) if expr is None else expr.when(amount < bound, label)
    return expr.otherwise(SILVER_TOP_BAND)


def warehouse_amount_category(amount: Column) -> Column:
    expr = None
    for bound, label in WAREHOUSE_AMOUNT_BANDS:
        expr = F.when(amount > bound, label) if expr is None else expr.when(amount > bound, label)
    return expr.otherwise(WAREHOUSE_BOTTOM_BAND)


def risk_level(score: Column) -> Column:
    expr = None
    for minimum, level in RISK_LEVELS:
        expr = F.when(score >= minimum, level) if expr is None else expr.when(score >= minimum, level)
    return expr.otherwise(RISK_BOTTOM_LEVEL)
