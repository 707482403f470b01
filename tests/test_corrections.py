"""One current row per payment, however its loads arrive."""

import datetime as dt
import itertools

from builders import LOADED, payment, records
from txnscope.operators.corrections import current_payments, merge_load
from txnscope.session import run_folder

LATER = LOADED + dt.timedelta(days=1)
LOADS = [
    [payment("a", amount=10.0), payment("b", amount=1.0, merchant=None), payment(None)],
    [payment("a", amount=None, loaded=LATER), payment("b", amount=1.0, merchant="")],
    [payment("a", amount=99.0), payment("c"), payment("c")],
]


def test_loads_in_any_order_and_repeated_give_one_table(spark):
    assert current_payments(spark, run_folder(spark, "none")).count() == 0
    for order in itertools.islice(itertools.permutations(LOADS), 0, 6, 2):
        folder = run_folder(spark, "current")
        for load in [*order, order[0]]:
            merge_load(records(spark, load), folder)
        found = {r.transaction_id: (r.amount, r.merchant) for r in current_payments(spark, folder).collect()}
        assert found == {"a": (None, "shop"), "b": (1.0, ""), "c": (10.0, "shop")}
