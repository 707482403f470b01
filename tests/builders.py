"""Small hand-built inputs for boundary tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from txnscope.schemas import TXN_RECORD_SCHEMA

LOADED = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def payment(
    tid="t1", user=1, amount=10.0, merchant="shop", ts="2025-06-03T10:11:12", fraud=False, method="credit_card",
    location="Austin, USA", device="d1", loaded=LOADED,
):
    return (tid, user, amount, merchant, ts, fraud, method, location, device, loaded)


def records(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, TXN_RECORD_SCHEMA)
