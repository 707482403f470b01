"""Approximate distinct counts stay close to the exact ones; everything else is exact."""

from pyspark.sql import functions as F


def _check(approx, exact, keys, counted, exact_cols):
    cond = [F.col(f"a.{k}").eqNullSafe(F.col(f"e.{k}")) for k in keys]
    joined = approx.alias("a").join(exact.alias("e"), on=cond, how="full_outer")
    assert joined.where(F.col("a.window_end").isNull() | F.col("e.window_end").isNull()).count() == 0
    for c in counted:
        a, e = F.col(f"a.{c}"), F.col(f"e.{c}")
        bad = joined.where(((e <= 1) & (a != e)) | (F.abs(a - e) > 0.15 * e))
        assert bad.count() == 0, (c, bad.select(a, e).take(3))
    for c in exact_cols:
        a, e = F.col(f"a.{c}"), F.col(f"e.{c}")
        assert joined.where(~a.eqNullSafe(e) & ~(F.abs(a - e) <= 1e-9 * F.abs(e))).count() == 0, c


def test_gold_approx_distinct(spark, data_root):
    from txnscope.plans.kpi_jobs import gold_kpis_approx_distinct, gold_window_kpis

    base = str(data_root / "sf0.01")
    keys = ["window_start", "merchant", "payment_method", "country"]
    _check(gold_kpis_approx_distinct(spark, base), gold_window_kpis(spark, base), keys,
           ["unique_users", "unique_devices"], ["transaction_count", "total_amount", "fraud_count", "fraud_rate"])


def test_hourly_approx_distinct(spark, data_root):
    from txnscope.plans.kpi_jobs import hourly_summary_approx_distinct, platform_hourly_summary

    base = str(data_root / "sf0.01")
    _check(hourly_summary_approx_distinct(spark, base), platform_hourly_summary(spark, base), ["window_start"],
           ["total_users", "total_devices", "countries_active"],
           ["total_transactions", "total_volume", "fraud_transactions", "crypto_tx"])
