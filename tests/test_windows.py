"""Window boundaries and KPI rules."""

import datetime as dt

from builders import payment, records
from txnscope.operators.kpis import GOLD, MERCHANT, USER, windowed_kpis
from txnscope.operators.layers import clean_payments


def _silver(spark, rows):
    return clean_payments(records(spark, rows))


def test_tumbling_window_edges(spark):
    rows = [payment("a", ts="2025-06-01T00:09:59.999"), payment("b", ts="2025-06-01T00:10:00")]
    out = windowed_kpis(_silver(spark, rows), GOLD).orderBy("window_start").collect()
    assert [r.window_start for r in out] == [dt.datetime(2025, 6, 1, 0, 0), dt.datetime(2025, 6, 1, 0, 10)]


def test_sliding_window_places_each_row_three_times(spark):
    out = windowed_kpis(_silver(spark, [payment("a", ts="2025-06-01T00:07:00")]), MERCHANT).orderBy(
        "window_start").collect()
    assert [r.window_start.strftime("%H:%M") for r in out] == ["23:55", "00:00", "00:05"]
    assert all(r.amount_stddev is None for r in out)


def test_null_users_give_null_devices_per_user(spark):
    rows = [payment("a", user=None), payment("b", user=None, device="d2")]
    (r,) = windowed_kpis(_silver(spark, rows), MERCHANT).where("window_start = '2025-06-03 10:00:00'").collect()
    assert r.unique_customers == 0 and r.avg_devices_per_user is None and r.unique_devices == 2


def test_rows_without_time_fall_in_no_window(spark):
    rows = [payment("a", ts="junk"), payment("b")]
    assert windowed_kpis(_silver(spark, rows), GOLD).collect()[0].transaction_count == 1


def _user_window(spark, n_rows, devices, fraud_rows=0):
    base = dt.datetime(2025, 6, 3, 10, 0, 0)
    rows = [
        payment(f"t{i}", ts=(base + dt.timedelta(seconds=i)).isoformat(), device=f"d{i % devices}",
                fraud=i < fraud_rows)
        for i in range(n_rows)
    ]
    (r,) = windowed_kpis(_silver(spark, rows), USER).collect()
    return r.is_suspicious


def test_suspicious_user_rules(spark):
    assert _user_window(spark, 20, 3) is False
    assert _user_window(spark, 5, 4) is True
    assert _user_window(spark, 21, 1) is True
    assert _user_window(spark, 2, 1, fraud_rows=1) is True


def test_sliding_counts_sum_to_three_times_timed_rows(spark, small_dir):
    from txnscope.plans.kpi_jobs import merchant_sliding_kpis
    from txnscope.plans.common import silver_from_records

    timed = silver_from_records(spark, small_dir).where("timestamp_parsed IS NOT NULL").count()
    total = merchant_sliding_kpis(spark, small_dir).agg({"total_transactions": "sum"}).first()[0]
    assert total == 3 * timed
