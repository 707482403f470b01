"""Boundary cases of cleaning, banding, risk rules, velocity and the serving heuristic."""

import datetime as dt

from pyspark.sql import functions as F

from builders import payment, records
from txnscope.operators.layers import clean_payments
from txnscope.operators.serving import compare_versions, score_requests
from txnscope.operators.warehouse import fact, staging


def _silver(spark, rows):
    return clean_payments(records(spark, rows))


def test_validity_filter_drops_null_ids_and_non_positive_amounts(spark):
    rows = [payment("a", amount=0.0), payment("b", amount=-1.0), payment("c", amount=None), payment(None),
            payment("d", amount=0.01)]
    assert [r.transaction_id for r in _silver(spark, rows).collect()] == ["d"]


def test_time_features_weekdays_and_bad_text(spark):
    rows = [payment("sat", ts="2024-01-06T12:00:00"), payment("sun", ts="2024-01-07 12:00:00"),
            payment("mon", ts="2024-01-08T12:00:00.5Z"), payment("bad", ts="nope"),
            payment("slash", ts="03/06/2025 10:11"), payment("impossible", ts="2025-02-30T10:00:00"),
            payment("none", ts=None)]
    got = {r.transaction_id: r for r in _silver(spark, rows).collect()}
    assert (got["sat"].transaction_day_of_week, got["sat"].is_weekend) == (7, True)
    assert (got["sun"].transaction_day_of_week, got["sun"].is_weekend) == (1, True)
    assert (got["mon"].transaction_day_of_week, got["mon"].is_weekend) == (2, False)
    for bad in ("bad", "slash", "impossible", "none"):
        r = got[bad]
        assert r.timestamp_parsed is None and r.transaction_hour is None and r.is_weekend is False


def test_location_split(spark):
    rows = [payment("a", location="Paris"), payment("b", location="Paris,France"),
            payment("c", location="Austin, TX, USA"), payment("d", location=None), payment("e", location="")]
    got = {r.transaction_id: (r.city, r.country) for r in _silver(spark, rows).collect()}
    assert got == {"a": ("Paris", None), "b": ("Paris,France", None), "c": ("Austin", "TX"), "d": (None, None),
                   "e": ("", None)}


def test_amount_bands_and_high_value(spark):
    amounts = {"a": 9.99, "b": 10.0, "c": 100.0, "d": 1000.0, "e": 1000.01, "f": 10000.0}
    got = {r.transaction_id: (r.amount_category, r.is_high_value)
           for r in _silver(spark, [payment(k, amount=v) for k, v in amounts.items()]).collect()}
    assert got == {"a": ("micro", False), "b": ("small", False), "c": ("medium", False), "d": ("large", False),
                   "e": ("large", True), "f": ("enterprise", True)}


def test_warehouse_bands_keep_non_positive_amounts(spark):
    amounts = {"a": 100.0, "b": 100.01, "c": 500.0, "d": 500.01, "e": None, "f": -5.0}
    got = {r.transaction_id: r.amount_category
           for r in fact(staging(records(spark, [payment(k, amount=v) for k, v in amounts.items()]))).collect()}
    assert got == {"a": "low", "b": "medium", "c": "medium", "d": "high", "e": "low", "f": "low"}


def test_risk_level_thresholds(spark):
    from txnscope.functions.bands import risk_level

    df = spark.createDataFrame([(s,) for s in (9, 10, 24, 25, 49, 50, 74, 75)], "s int")
    assert [r[0] for r in df.select(risk_level(F.col("s"))).collect()] == [
        "MINIMAL", "LOW", "LOW", "MEDIUM", "MEDIUM", "HIGH", "HIGH", "CRITICAL"]


def _requests(spark, rows):
    return spark.createDataFrame(
        [(i, 1, a, m, "credit_card", "x", v, dt.datetime(2025, 6, 1)) for i, (a, m, v) in enumerate(rows)],
        "request_id long, user_id int, amount double, merchant string, payment_method string, location string, "
        "model_version string, requested_at timestamp",
    )


def test_serving_heuristic_and_routing(spark):
    reqs = _requests(spark, [(50.0, "Coffee Shop", "v1"), (1500.0, "SUSPICIOUS_STORE", "v2"), (500.0, "a", None),
                             (500.4, "a", "v3"), (None, "a", "v2"), (-20.0, None, " v2"), (50.0, "Coffee Shop", "v2")])
    got = {r.request_id: (r.fraud_probability, r.is_fraud, r.model_version) for r in score_requests(reqs).collect()}
    assert got[0] == (0.05, False, "v1")
    assert got[1] == (1.0, True, "v2")
    assert got[2] == (0.5, False, "v1")
    assert got[3] == (0.5, True, "v1")
    assert got[4] == (None, False, "v2")
    assert got[5] == (0.0, False, "v1")
    assert got[6] == (0.048, False, "v2")


def test_dual_versions_disagree_near_the_threshold(spark):
    reqs = _requests(spark, [(520.0, "a", "v1"), (50.0, "a", "v2"), (None, "a", "v1")])
    got = {(r.request_id, r.model_version): (r.is_fraud, r.disagrees, r.requested)
           for r in compare_versions(reqs).collect()}
    assert got[(0, "v1")] == (True, True, "v1") and got[(0, "v2")] == (False, True, "v1")
    assert got[(1, "v1")] == (False, False, "v2")
    assert (2, "v1") not in got
