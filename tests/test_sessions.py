"""Payment sessions at the edges of the gap, and a restart from the checkpoint."""

import datetime as dt

from builders import payment, records
from txnscope.operators.layers import clean_payments
from txnscope.schemas import TXN_RECORD_SCHEMA
from txnscope.session import run_folder
from txnscope.sources.tables import stream_table
from txnscope.streaming.runner import finish, start_table_sink
from txnscope.streaming.sessions import payment_sessions

START = dt.datetime(2025, 6, 3, 10)


def _run(spark, folder):
    silver = clean_payments(stream_table(spark, f"{folder}/in", TXN_RECORD_SCHEMA))
    finish(start_table_sink(payment_sessions(silver), f"{folder}/out", f"{folder}/_checkpoint"))
    return sorted((r.user_id, r.transaction_count, r.unique_devices) for r in spark.read.parquet(f"{folder}/out").collect())


def _land(spark, folder, uses):
    rows = [payment(f"t{i}", user=user, device=device, ts=(START + dt.timedelta(seconds=at)).isoformat())
            for i, (user, device, at) in enumerate(uses)]
    records(spark, rows).coalesce(1).write.mode("append").parquet(f"{folder}/in")


def test_gap_is_inclusive_and_a_restart_goes_on(spark):
    folder = run_folder(spark, "session-test")
    _land(spark, folder, [(1, "a", 0), (1, None, 1800), (2, "a", 0), (2, "b", 1801), (3, "a", 9000), (None, "a", 0)])
    first = [(1, 2, 1), (2, 1, 1), (2, 1, 1)]
    assert _run(spark, folder) == first
    assert _run(spark, folder) == first
    _land(spark, folder, [(3, "b", 9600), (4, "a", 20000)])
    assert _run(spark, folder) == [*first, (3, 2, 2)]
