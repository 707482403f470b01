"""Weekly backtest of the fraud model: fit on the past, score the week that follows."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnscope.models import classifiers as C
from txnscope.models.features import label_double
from txnscope.operators.evaluation import binary_metrics, release_gate
from txnscope.operators.risk import apply_points
from txnscope.operators.velocity import add_user_velocity
from txnscope.plans.common import silver_from_records, write_table
from txnscope.plans.model_jobs import SCHEDULED_FEATURES, TRAINING_ROWS_PER_PARTITION, training_extract
from txnscope.schemas import LABEL_COLUMN
from txnscope.session import run_folder
from txnscope.streaming.runner import ensure_folder

SCORED_WEEK = "timestamp_parsed timestamp, is_fraud int, probability double, prediction int, week_start date"


def weekly_rows(silver: DataFrame) -> DataFrame:
    """Training rows with their time and the Sunday that began their week.

    A new payment has no label yet, so its score leaves out the points for
    confirmed fraud.
    """
    scored = apply_points(add_user_velocity(silver), include_label=False)
    day = F.to_date("timestamp_parsed")
    return training_extract(scored, keep=["timestamp_parsed"]).withColumn("week_start", F.date_sub(day, F.dayofweek(day) - 1))


def fit_on_past(rows: DataFrame, week: dt.date) -> PipelineModel:
    """The forest fitted on all rows before ``week``.

    Forests draw their samples by partition and order, so both are made to depend
    on the rows before the week alone: later payments cannot change its model.
    """
    past = label_double(rows.where(F.col("week_start") < F.lit(week)))
    partitions = -(-past.count() // TRAINING_ROWS_PER_PARTITION)
    order = ["timestamp_parsed", *SCHEDULED_FEATURES, LABEL_COLUMN]
    past = past.repartition(max(1, partitions), *order).sortWithinPartitions(*order).persist()
    try:
        return C.pipeline(C.forest(), features=SCHEDULED_FEATURES, scale=False).fit(past)
    finally:
        past.unpersist()


def score_week(rows: DataFrame, week: dt.date, model_path: str) -> DataFrame:
    """The week's payments with probability and prediction of a saved model."""
    of_week = rows.where(F.col("week_start") == F.lit(week))
    return C.predictions(PipelineModel.load(model_path), of_week, ["timestamp_parsed", LABEL_COLUMN, "week_start"])


def backtest(rows: DataFrame, folder: str) -> DataFrame:
    """One row per week whose past holds both labels: sizes, quality and release verdict.

    Under ``folder`` it leaves a model per week (``models``), the scored payments
    (``scored``) and the returned report (``report``).
    """
    spark = rows.sparkSession
    weeks = rows.groupBy("week_start").agg(F.count("*").alias("rows"), F.count_if(F.col(LABEL_COLUMN) == 1).alias("fraud"))
    past_rows = past_fraud = 0
    trained = []
    ensure_folder(spark, f"{folder}/scored")
    for week, count, fraud in sorted(map(tuple, weeks.collect())):
        if 0 < past_fraud < past_rows:
            model_path = f"{folder}/models/{week}"
            fit_on_past(rows, week).save(model_path)
            write_table(score_week(rows, week, model_path), f"{folder}/scored", partition_by=["week_start"], mode="append")
            trained.append((week, past_rows))
        past_rows, past_fraud = past_rows + count, past_fraud + fraud
    scored = spark.read.schema(SCORED_WEEK).parquet(f"{folder}/scored")
    judged = release_gate(binary_metrics(scored, ["week_start"], label_col=LABEL_COLUMN))
    report = judged.join(spark.createDataFrame(trained, "week_start date, training_rows long"), "week_start").select(
        "week_start", "training_rows", F.col("rows").alias("scored_rows"), (F.col("tp") + F.col("fn")).alias("fraud_rows"),
        "precision", "recall", "f1_score", "roc_auc", "passed")
    write_table(report, f"{folder}/report")
    return spark.read.schema(report.schema).parquet(f"{folder}/report")


def weekly_model_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each week, fit and save the fraud model on all earlier payments, score the week with it and report its quality."""
    folder = run_folder(spark, "backtest")
    rows = weekly_rows(silver_from_records(spark, base_dir))
    write_table(rows, f"{folder}/rows", partition_by=["week_start"])
    return backtest(spark.read.schema(rows.schema).parquet(f"{folder}/rows"), folder)
