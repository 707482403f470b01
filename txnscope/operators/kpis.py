"""Event-time windowed KPI sets over silver payments (gold, merchant, user, geography, platform).

Each KPI set is a small specification: window length and slide, grouping keys,
aggregate measures and measures derived from them.  The same specification
serves batch tables and streams; only the distinct-count method differs:

* ``"exact"``  - ``count_distinct`` (batch; Spark rewrites several distinct
  counts into one expanded aggregation, shuffled on the distinct values, so a
  hot window is spread across tasks);
* ``"set"``    - ``size(collect_set(x))``, exact and accepted by streaming
  aggregation; the state row of a group grows with its distinct values (streams
  without keys use the two-step form in ``txnscope.streaming.staged_distinct``);
* ``"approx"`` - an HLL sketch (``hll_sketch_agg``, Apache DataSketches): small,
  bounded state per group for very large inputs; it keeps exact lists while a
  group's distinct values are few, so small counts are exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch size (log2 of the register count) of the approximate distinct
# counts: about 1.6% relative standard error and at most a few KB per group.
APPROX_SKETCH_LG_K = 12


def distinct_count(col: str, method: str) -> Column:
    if method == "exact":
        return F.count_distinct(F.col(col))
    if method == "set":
        return F.size(F.collect_set(F.col(col))).cast("bigint")
    if method == "approx":
        marked = F.concat(F.lit("="), F.col(col))  # a sketch skips empty text
        return F.hll_sketch_estimate(F.hll_sketch_agg(marked, APPROX_SKETCH_LG_K))
    raise ValueError(f"unknown distinct-count method: {method}")


def _pct(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator), F.col(denominator)) * 100


def _ratio(numerator: str, denominator: str) -> Column:
    return F.try_divide(F.col(numerator).cast("double"), F.col(denominator))


Measure = Callable[[str], Column]


@dataclass(frozen=True)
class KpiSet:
    """One windowed KPI table: window, keys, measures and derived measures."""

    name: str
    window: str
    slide: str | None
    keys: tuple[str, ...]
    measures: tuple[tuple[str, Measure], ...]
    derived: tuple[tuple[str, Callable[[], Column], tuple[str, ...]], ...] = field(default=())
    clock_column: str = "aggregation_timestamp"

    def columns(self) -> list[str]:
        return (
            ["window_start", "window_end", *self.keys]
            + [n for n, _ in self.measures]
            + [n for n, _, _ in self.derived]
            + [self.clock_column]
        )


def _count(_: str) -> Column:
    return F.count(F.lit(1))


def _amount(fn: Callable[[str], Column]) -> Measure:
    return lambda _m: fn("amount")


def _count_if(predicate: Callable[[], Column]) -> Measure:
    return lambda _m: F.count_if(predicate())


def _distinct(col: str) -> Measure:
    def measure(method: str) -> Column:
        return distinct_count(col, method)

    measure.distinct_column = col
    return measure


def distinct_column(measure: Measure) -> str | None:
    """The input column of a distinct-count measure (None for other measures)."""
    return getattr(measure, "distinct_column", None)


def _is_true(col: str) -> Callable[[], Column]:
    return lambda: F.col(col)


def _equals(col: str, value: str) -> Callable[[], Column]:
    return lambda: F.col(col) == value


GOLD = KpiSet(
    name="gold",
    window="10 minutes",
    slide=None,
    keys=("merchant", "payment_method", "country"),
    measures=(
        ("transaction_count", _count),
        ("total_amount", _amount(F.sum)),
        ("avg_amount", _amount(F.avg)),
        ("max_amount", _amount(F.max)),
        ("min_amount", _amount(F.min)),
        ("fraud_count", _count_if(_is_true("is_fraud"))),
        ("high_value_count", _count_if(_is_true("is_high_value"))),
        ("unique_users", _distinct("user_id")),
        ("unique_devices", _distinct("device_id")),
    ),
    derived=(("fraud_rate", lambda: _pct("fraud_count", "transaction_count"), ("fraud_count", "transaction_count")),),
    clock_column="aggregation_time",
)

MERCHANT = KpiSet(
    name="merchant",
    window="15 minutes",
    slide="5 minutes",
    keys=("merchant", "payment_method"),
    measures=(
        ("total_transactions", _count),
        ("total_revenue", _amount(F.sum)),
        ("avg_transaction_value", _amount(F.avg)),
        ("max_transaction", _amount(F.max)),
        ("min_transaction", _amount(F.min)),
        ("amount_stddev", _amount(F.stddev_samp)),
        ("fraud_count", _count_if(_is_true("is_fraud"))),
        ("unique_customers", _distinct("user_id")),
        ("unique_devices", _distinct("device_id")),
        ("high_value_count", _count_if(_is_true("is_high_value"))),
    ),
    derived=(
        ("fraud_rate", lambda: _pct("fraud_count", "total_transactions"), ("fraud_count", "total_transactions")),
        ("high_value_rate", lambda: _pct("high_value_count", "total_transactions"), ("high_value_count", "total_transactions")),
        ("avg_devices_per_user", lambda: _ratio("unique_devices", "unique_customers"), ("unique_devices", "unique_customers")),
    ),
)

USER = KpiSet(
    name="user",
    window="1 hour",
    slide=None,
    keys=("user_id", "country"),
    measures=(
        ("transaction_count", _count),
        ("total_spent", _amount(F.sum)),
        ("avg_amount_per_transaction", _amount(F.avg)),
        ("unique_merchants", _distinct("merchant")),
        ("unique_payment_methods", _distinct("payment_method")),
        ("unique_devices_used", _distinct("device_id")),
        ("largest_transaction", _amount(F.max)),
        ("fraud_transactions", _count_if(_is_true("is_fraud"))),
        ("weekend_transactions", _count_if(_is_true("is_weekend"))),
    ),
    derived=(
        (
            "is_suspicious",
            lambda: (F.col("unique_devices_used") > 3)
            | (F.col("fraud_transactions") > 0)
            | (F.col("transaction_count") > 20),
            ("unique_devices_used", "fraud_transactions", "transaction_count"),
        ),
        ("weekend_ratio", lambda: _ratio("weekend_transactions", "transaction_count"), ("weekend_transactions", "transaction_count")),
    ),
)

GEO = KpiSet(
    name="geo",
    window="30 minutes",
    slide=None,
    keys=("country", "city"),
    measures=(
        ("transaction_volume", _count),
        ("total_value", _amount(F.sum)),
        ("avg_transaction_size", _amount(F.avg)),
        ("active_users", _distinct("user_id")),
        ("active_merchants", _distinct("merchant")),
        ("fraud_count", _count_if(_is_true("is_fraud"))),
        ("enterprise_transactions", _count_if(_equals("amount_category", "enterprise"))),
    ),
    derived=(
        ("fraud_percentage", lambda: _pct("fraud_count", "transaction_volume"), ("fraud_count", "transaction_volume")),
        ("enterprise_percentage", lambda: _pct("enterprise_transactions", "transaction_volume"), ("enterprise_transactions", "transaction_volume")),
        ("avg_value_per_user", lambda: _ratio("total_value", "active_users"), ("total_value", "active_users")),
    ),
)

# Payment methods with their own count in the platform summary.  There is no
# bucket for 'paypal', so the four counts need not add up to the total.
PLATFORM_METHOD_COUNTS = [
    ("credit_card_tx", "credit_card"),
    ("debit_card_tx", "debit_card"),
    ("crypto_tx", "crypto"),
    ("bank_transfer_tx", "bank_transfer"),
]

PLATFORM = KpiSet(
    name="platform",
    window="1 hour",
    slide=None,
    keys=(),
    measures=(
        ("total_transactions", _count),
        ("total_volume", _amount(F.sum)),
        ("avg_transaction_value", _amount(F.avg)),
        ("total_users", _distinct("user_id")),
        ("total_merchants", _distinct("merchant")),
        ("total_devices", _distinct("device_id")),
        ("countries_active", _distinct("country")),
        ("fraud_transactions", _count_if(_is_true("is_fraud"))),
        ("high_value_transactions", _count_if(_is_true("is_high_value"))),
        *[(name, _count_if(_equals("payment_method", method))) for name, method in PLATFORM_METHOD_COUNTS],
    ),
    derived=(
        ("platform_fraud_rate", lambda: _pct("fraud_transactions", "total_transactions"), ("fraud_transactions", "total_transactions")),
        ("high_value_rate", lambda: _pct("high_value_transactions", "total_transactions"), ("high_value_transactions", "total_transactions")),
        ("credit_card_percentage", lambda: _pct("credit_card_tx", "total_transactions"), ("credit_card_tx", "total_transactions")),
        ("avg_transactions_per_user", lambda: _ratio("total_transactions", "total_users"), ("total_transactions", "total_users")),
    ),
)

KPI_SETS = {k.name: k for k in (GOLD, MERCHANT, USER, GEO, PLATFORM)}


def windowed_kpis(
    silver: DataFrame,
    kpi: KpiSet,
    distinct: str = "exact",
    clock: Column | None = None,
    columns: list[str] | None = None,
) -> DataFrame:
    """Aggregate silver rows into one KPI row per event-time window and key.

    Rows without an event time fall in no window; null keys form their own
    group; empty windows produce no row.  ``columns`` selects a subset of the
    KPI set's columns (all by default).
    """
    wanted = set(columns or kpi.columns())
    needed_inputs = {"timestamp_parsed", "amount", "is_fraud", "is_high_value", "is_weekend",
                     "amount_category", "payment_method", "user_id", "device_id", "merchant",
                     "country", *kpi.keys}
    rows = silver.where(F.col("timestamp_parsed").isNotNull()).select(
        *[c for c in silver.columns if c in needed_inputs]
    )
    win = (
        F.window("timestamp_parsed", kpi.window, kpi.slide)
        if kpi.slide
        else F.window("timestamp_parsed", kpi.window)
    )
    needed = set(wanted)
    for name, _, deps in kpi.derived:
        if name in wanted:
            needed.update(deps)
    measures = [(name, fn) for name, fn in kpi.measures if name in needed]
    grouped = rows.groupBy(win.alias("window"), *kpi.keys).agg(
        *[fn(distinct).alias(name) for name, fn in measures]
    )
    out = grouped.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *kpi.keys,
        *[name for name, _ in measures],
    )
    for name, expr, _ in kpi.derived:
        if name in wanted:
            out = out.withColumn(name, expr())
    if kpi.clock_column in wanted:
        out = out.withColumn(kpi.clock_column, F.current_timestamp() if clock is None else clock)
    return out.select(*[c for c in kpi.columns() if c in wanted])
