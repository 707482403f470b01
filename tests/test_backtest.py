"""The weekly backtest: what each model learns from, and its report."""

import datetime as dt
import random

from builders import payment, records
from txnscope.operators.evaluation import confusion_counts
from txnscope.operators.layers import clean_payments
from txnscope.plans.backtest_jobs import backtest, score_week, weekly_rows
from txnscope.session import run_folder

SUNDAY = dt.datetime(2025, 6, 1)


def _payments(weeks, seed=1):
    rng = random.Random(seed)
    rows = []
    for i in range(150 * weeks):
        fraud = rng.random() < 0.3
        at = SUNDAY + dt.timedelta(weeks=i // 150, minutes=rng.randrange(7 * 24 * 60))
        rows.append(payment(f"t{i}", user=i, fraud=fraud, ts=at.isoformat(), amount=rng.uniform(3000, 9000) if fraud else rng.uniform(1, 4000)))
    return rows


def test_report_agrees_with_stored_scores_and_later_weeks_change_no_model(spark):
    payments, folder, shorter = _payments(3), run_folder(spark, "backtest"), run_folder(spark, "backtest")
    rows = weekly_rows(clean_payments(records(spark, payments))).checkpoint()
    report = {r.week_start: r for r in backtest(rows, folder).collect()}
    second, third = (SUNDAY.date() + dt.timedelta(weeks=n) for n in (1, 2))
    assert {w: (r.training_rows, r.scored_rows) for w, r in report.items()} == {second: (150, 150), third: (300, 150)}
    scored = spark.read.parquet(f"{folder}/scored")
    for r in confusion_counts(scored, ["week_start"], label_col="is_fraud").collect():
        assert r.tp + r.fn == report[r.week_start].fraud_rows
        assert abs(r.tp / (r.tp + r.fn) - report[r.week_start].recall) < 1e-12
        assert report[r.week_start].roc_auc > 0.5

    earlier = weekly_rows(clean_payments(records(spark, payments[:300]))).checkpoint()
    backtest(earlier, shorter)
    again = score_week(rows, second, f"{shorter}/models/{second}")
    assert sorted(again.select("timestamp_parsed", "probability").collect()) == sorted(
        scored.where(scored.week_start == second).select("timestamp_parsed", "probability").collect())


def test_no_week_without_both_labels_before_it(spark):
    rows = weekly_rows(clean_payments(records(spark, [payment("a"), payment("b", ts="2025-06-10T00:00:00")])))
    assert backtest(rows, run_folder(spark, "backtest")).count() == 0
