"""Evaluation of binary classifiers from prediction tables (label, prediction,
positive-class probability), per model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Score ranges used to compute ROC AUC without ordering all scores of a model in
# one task: STEP times STEP of them, cut where a sketch of the scores says.
STEP = 16


def _safe_div(n: Column, d: Column) -> Column:
    return F.when(d != 0, n.cast("double") / d).otherwise(F.lit(0.0))


def with_range(values: DataFrame, group_cols: list[str], value_col: str) -> DataFrame:
    """Adds ``_b``, the number of the range that a value lies in, counted from its
    group's lowest.  Ranges hold about equally many rows, however crowded the values are."""
    shares = [i / (STEP * STEP) for i in range(STEP * STEP)]
    cuts = values.groupBy(*group_cols).agg(F.percentile_approx(value_col, shares).alias("_cuts"))

    def below(some: Column) -> Column:
        return F.size(F.filter(some, lambda cut: cut < F.col(value_col)))

    # First the step that the value lies in, then its place within the step.
    step = F.greatest(below(F.transform(F.sequence(F.lit(0), F.lit(STEP - 1)), lambda i: F.get("_cuts", i * STEP))) - 1, F.lit(0))
    return (values.join(cuts, on=group_cols).withColumn("_step", step)
            .withColumn("_b", F.col("_step") * STEP + below(F.slice("_cuts", F.col("_step") * STEP + 1, F.lit(STEP))))
            .drop("_cuts", "_step"))


def roc_auc(scored: DataFrame, group_cols: list[str], label_col: str = "label",
            prob_col: str = "probability") -> DataFrame:
    """Exact ROC AUC per group: the probability that a random positive scores
    above a random negative, ties counting one half; null without both classes.

    Scores are first counted per distinct value; the number of negatives below
    each value comes from per-range totals (a small table) plus a running
    sum within the value's range.
    """
    values = scored.groupBy(*group_cols, F.col(prob_col).alias("_p")).agg(
        F.count_if(F.col(label_col) == 1).alias("_pos"), F.count_if(F.col(label_col) == 0).alias("_neg")
    )
    values = with_range(values, group_cols, "_p")
    per_bucket = values.groupBy(*group_cols, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*group_cols).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*group_cols, "_b", F.coalesce(F.sum("_bneg").over(before), F.lit(0)).alias("_off"))
    within = Window.partitionBy(*group_cols, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = values.join(offsets, on=[*group_cols, "_b"]).withColumn(
        "_below", F.col("_off") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    totals = ranked.groupBy(*group_cols).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") * 0.5)).alias("_u"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    return totals.select(
        *group_cols,
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_u") / (F.col("_P") * F.col("_N"))).alias("roc_auc"),
    )


def confusion_counts(scored: DataFrame, group_cols: list[str], label_col: str = "label",
                     pred_col: str = "prediction") -> DataFrame:
    label, pred = F.col(label_col), F.col(pred_col)
    return scored.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if((label == 1) & (pred == 1)).alias("tp"),
        F.count_if((label == 0) & (pred == 1)).alias("fp"),
        F.count_if((label == 1) & (pred == 0)).alias("fn"),
        F.count_if((label == 0) & (pred == 0)).alias("tn"),
    )


def binary_metrics(scored: DataFrame, group_cols: list[str] | None = None, label_col: str = "label",
                   pred_col: str = "prediction", prob_col: str = "probability") -> DataFrame:
    """Counts, accuracy, positive-class precision, recall and F1 (0 when
    undefined) and ROC AUC per group."""
    if not group_cols:
        whole = binary_metrics(scored.withColumn("_all", F.lit(1)), ["_all"], label_col, pred_col, prob_col)
        return whole.drop("_all")
    group_cols = list(group_cols)
    counts = confusion_counts(scored, group_cols, label_col, pred_col)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    precision = _safe_div(tp, tp + fp)
    recall = _safe_div(tp, tp + fn)
    with_rates = counts.select(
        *group_cols, "rows", "tp", "fp", "fn", "tn",
        _safe_div(tp + tn, F.col("rows")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
    ).withColumn(
        "f1_score",
        _safe_div(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
    )
    auc = roc_auc(scored, group_cols, label_col, prob_col)
    return with_rates.join(auc, on=group_cols, how="left")


def class_report(metrics: DataFrame, group_cols: list[str]) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted
    averages, from the confusion counts of :func:`binary_metrics`."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def cls(name: str, hit: Column, predicted: Column, actual: Column) -> Column:
        p = _safe_div(hit, predicted)
        r = _safe_div(hit, actual)
        f1 = F.when(p + r > 0, 2 * p * r / (p + r)).otherwise(F.lit(0.0))
        return F.struct(F.lit(name).alias("class_name"), p.alias("precision"), r.alias("recall"),
                        f1.alias("f1_score"), actual.cast("bigint").alias("support"))

    c0 = cls("0", tn, tn + fn, tn + fp)
    c1 = cls("1", tp, tp + fp, tp + fn)
    rows = metrics.select(*group_cols, c0.alias("c0"), c1.alias("c1"), F.col("rows").cast("bigint").alias("n"))

    def avg(name: str, w0: Column, w1: Column, total: Column) -> Column:
        fields = []
        for m in ("precision", "recall", "f1_score"):
            fields.append(_safe_div(F.col(f"c0.{m}") * w0 + F.col(f"c1.{m}") * w1, total).alias(m))
        return F.struct(F.lit(name).alias("class_name"), *fields, F.col("n").alias("support"))

    macro = avg("macro avg", F.lit(1.0), F.lit(1.0), F.lit(2.0))
    weighted = avg("weighted avg", F.col("c0.support"), F.col("c1.support"), F.col("n"))
    return rows.select(*group_cols, F.explode(F.array("c0", "c1", macro, weighted)).alias("r")).select(
        *group_cols, "r.class_name", "r.precision", "r.recall", "r.f1_score", "r.support"
    )


# Order in which models are preferred when their F1 ties.
MODEL_PRIORITY = ["logistic_regression", "random_forest", "gradient_boosting"]


def rank_by_f1(metrics: DataFrame, priority: list[str] | None = None) -> DataFrame:
    """Rank models by F1 (highest first), ties to the earlier model in
    ``priority``; rank 1 is the winner, even when every F1 is 0.  The metrics
    table holds one row per model, so the ranking runs over a handful of rows."""
    order = priority or MODEL_PRIORITY
    prio = F.coalesce(F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model_name")),
                      F.lit(len(order) + 1))
    w = Window.orderBy(F.desc("f1_score"), prio, F.col("model_name"))
    return metrics.withColumn("rank", F.row_number().over(w).cast("int")).withColumn(
        "is_best", F.col("rank") == 1
    )


# Release thresholds: minimum precision, recall and F1 on the hold-out split.
GATE_MIN_PRECISION = 0.80
GATE_MIN_RECALL = 0.70
GATE_MIN_F1 = 0.75


def release_gate(metrics: DataFrame) -> DataFrame:
    passed = (
        (F.col("precision") >= GATE_MIN_PRECISION)
        & (F.col("recall") >= GATE_MIN_RECALL)
        & (F.col("f1_score") >= GATE_MIN_F1)
    )
    return metrics.withColumn("passed", passed)
