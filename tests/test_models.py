"""Splits, scaling, evaluation and the logistic-regression optimum."""

import numpy as np
import pytest

from txnscope.operators.evaluation import binary_metrics, class_report, rank_by_f1, release_gate


def _preds(spark, tp, fp, fn, tn):
    rows = [(1, 1, 0.9)] * tp + [(0, 1, 0.8)] * fp + [(1, 0, 0.2)] * fn + [(0, 0, 0.1)] * tn
    return spark.createDataFrame([("m",) + r for r in rows], "model_name string, label int, prediction int, probability double")


def test_metrics_and_gate(spark):
    m = release_gate(binary_metrics(_preds(spark, 8, 2, 2, 88), ["model_name"])).first()
    assert (m.accuracy, m.precision, m.recall, m.f1_score, m.passed) == pytest.approx((0.96, 0.8, 0.8, 0.8, True))


def test_gate_fails_at_exact_precision_and_recall_bounds(spark):
    m = release_gate(binary_metrics(_preds(spark, 56, 14, 24, 100), ["model_name"])).first()
    assert m.precision == pytest.approx(0.8) and m.recall == pytest.approx(0.7)
    assert m.f1_score == pytest.approx(0.7467, abs=1e-4) and m.passed is False


def test_auc_counts_ties_as_half(spark):
    rows = [("m", 1, 1, 0.5), ("m", 0, 1, 0.5), ("m", 1, 1, 0.9), ("m", 0, 0, 0.1), ("m", 0, 0, 0.5)]
    df = spark.createDataFrame(rows, "model_name string, label int, prediction int, probability double")
    auc = binary_metrics(df, ["model_name"]).first().roc_auc
    pos = [0.5, 0.9]
    neg = [0.5, 0.1, 0.5]
    brute = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert auc == pytest.approx(brute)


def test_crowded_scores_are_spread_over_many_ranges(spark):
    from txnscope.operators.evaluation import binary_metrics, with_range

    rng = np.random.default_rng(2)
    scores = np.concatenate([rng.random(3000) * 1e-6, rng.random(20)])
    labels = (rng.random(len(scores)) < 0.3 + 0.4 * (scores > np.median(scores))).astype(int)
    rows = spark.createDataFrame([("m", int(y), 0, float(p)) for y, p in zip(labels, scores)],
                                 "model_name string, label int, prediction int, probability double")
    ranges = with_range(rows, ["model_name"], "probability")
    sizes = [r["count"] for r in ranges.groupBy("_b").count().collect()]
    assert len(sizes) > 200 and max(sizes) < 40
    ordered = [r._b for r in ranges.orderBy("probability").collect()]
    assert ordered == sorted(ordered)
    positive, negative = scores[labels == 1], scores[labels == 0]
    brute = (positive[:, None] > negative).mean() + (positive[:, None] == negative).mean() / 2
    assert binary_metrics(rows, ["model_name"]).first().roc_auc == pytest.approx(brute)


def test_auc_null_without_both_classes(spark):
    df = spark.createDataFrame([("m", 1, 1, 0.4)], "model_name string, label int, prediction int, probability double")
    assert binary_metrics(df, ["model_name"]).first().roc_auc is None


def test_class_report_and_ranking(spark):
    metrics = binary_metrics(_preds(spark, 8, 2, 2, 88), ["model_name"])
    rep = {r.class_name: r for r in class_report(metrics, ["model_name"]).collect()}
    assert rep["1"].support == 10 and rep["0"].support == 90 and rep["macro avg"].support == 100
    assert rep["weighted avg"].precision == pytest.approx((0.8 * 10 + 88 / 90 * 90) / 100)
    zero = spark.createDataFrame([(n, 0.0) for n in ("gradient_boosting", "random_forest", "logistic_regression")],
                                 "model_name string, f1_score double")
    ranked = {r.model_name: r.rank for r in rank_by_f1(zero).collect()}
    assert ranked == {"logistic_regression": 1, "random_forest": 2, "gradient_boosting": 3}


def _newton_logistic(X, y, C=1.0, iters=50):
    n, d = X.shape
    Xb = np.hstack([X, np.ones((n, 1))])
    w = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[-1, -1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-Xb @ w))
        g = reg @ w + C * Xb.T @ (p - y)
        H = reg + C * (Xb.T * (p * (1 - p))) @ Xb
        w -= np.linalg.solve(H, g)
    return w
