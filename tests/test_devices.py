"""Devices in use within a rolling hour."""

import datetime as dt

from builders import payment, records
from txnscope.operators.devices import multi_device_users
from txnscope.operators.layers import clean_payments

START = dt.datetime(2025, 6, 3, 10, 59, 30)


def _judge(spark, uses):
    rows = [payment(f"t{i}", user=user, device=device, ts=(START + dt.timedelta(seconds=at)).isoformat())
            for i, (user, device, at) in enumerate(uses)]
    found = multi_device_users(clean_payments(records(spark, rows)), devices_allowed=2)
    return {r.user_id: (r.most_devices, r.flagged_payments) for r in found.collect()}


def test_hour_includes_both_ends_and_ends_after_that(spark):
    assert _judge(spark, [
        (1, "a", 0), (1, "b", 10), (1, "c", 3600),
        (2, "a", 0), (2, "b", 10), (2, "c", 3601),
        (3, "a", 0), (3, "b", 10), (3, "a", 3000), (3, "c", 3605), (3, "c", 3605),
    ]) == {1: (3, 1), 2: (2, 0), 3: (3, 2)}


def test_missing_device_is_none_but_can_be_flagged(spark):
    assert _judge(spark, [(1, None, 0), (2, "a", 0), (2, "", 0), (2, "b", 1), (2, None, 2)]) == {1: (0, 0), 2: (3, 2)}
