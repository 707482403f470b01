"""Fitted models: quality floors, save/reload and the search machinery on a small grid."""

import pytest

from txnscope.operators.evaluation import binary_metrics


@pytest.fixture(scope="module")
def medium_dir(data_root):
    return str(data_root / "sf0.01")


def _auc(preds):
    return binary_metrics(preds, label_col="is_fraud").first().roc_auc


def test_forest_beats_chance(spark, medium_dir):
    from txnscope.plans.model_jobs import fit_random_forest

    preds = fit_random_forest(spark, medium_dir)
    assert preds.where("probability < 0 OR probability > 1").count() == 0
    assert preds.where("(probability > 0.5) != (prediction = 1)").count() == 0
    assert _auc(preds) > 0.5


def test_boosting_beats_chance(spark, medium_dir):
    from txnscope.plans.model_jobs import fit_gradient_boosting

    assert _auc(fit_gradient_boosting(spark, medium_dir)) > 0.5


def test_importances_sum_to_one(spark, small_dir):
    from txnscope.plans.model_jobs import feature_importance_ranking

    rows = feature_importance_ranking(spark, small_dir).collect()
    assert len(rows) == 8 and abs(sum(r.importance for r in rows) - 1.0) < 1e-9
    assert [r.rank for r in sorted(rows, key=lambda r: (-r.importance, r.feature))] == list(range(1, 9))


def test_saved_model_scores_identically(spark, small_dir):
    from txnscope.plans.model_jobs import model_save_reload

    out = model_save_reload(spark, small_dir)
    assert out.count() > 0
    assert out.where("probability != probability_reloaded").count() == 0


def test_stream_scoring_equals_batch_scoring(spark, small_dir, tmp_path):
    from pyspark.sql import functions as F

    from txnscope.plans.model_jobs import complete_feature_rows, score_with_saved, train_and_select
    from txnscope.schemas import FEATURE_COLUMNS, FEATURE_ROW_SCHEMA, LABEL_COLUMN
    from txnscope.sources.tables import read_table, stream_table
    from txnscope.streaming.runner import finish, start_table_sink

    _, model_path, _ = train_and_select(spark, small_dir, str(tmp_path / "models"))
    batch = score_with_saved(model_path, complete_feature_rows(spark, small_dir).drop(LABEL_COLUMN))
    # Deliver the rows in three files, one per micro-batch.
    rows = read_table(spark, small_dir, "feature_rows").withColumn("_f", F.abs(F.hash("row_id")) % 3)
    for i in range(3):
        rows.where(F.col("_f") == i).drop("_f").coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
    stream = stream_table(spark, str(tmp_path / "in"), FEATURE_ROW_SCHEMA, max_files_per_trigger=1)
    scored = score_with_saved(model_path, stream.dropna(subset=FEATURE_COLUMNS).drop(LABEL_COLUMN))
    finish(start_table_sink(scored, str(tmp_path / "out"), str(tmp_path / "ck")))
    streamed = spark.read.parquet(str(tmp_path / "out")).select("row_id", "probability", "prediction")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_training_table_has_parts_for_many_cores(spark, tmp_path):
    from txnscope.plans.model_jobs import SEARCH_ROWS_PER_PARTITION, split_rows
    from txnscope.schemas import FEATURE_ROW_SCHEMA

    values = {"row_id": "id", "is_fraud": "id % 10"}
    columns = [f"cast({values.get(f.name, '1')} as {f.dataType.simpleString()}) as {f.name}" for f in FEATURE_ROW_SCHEMA]
    spark.range(120_000).selectExpr(*columns).write.parquet(f"{tmp_path}/feature_rows.parquet")
    assert len(split_rows(spark, str(tmp_path), f"{tmp_path}/fit").inputFiles()) == 3
    assert len(split_rows(spark, str(tmp_path), f"{tmp_path}/search", SEARCH_ROWS_PER_PARTITION).inputFiles()) == 1
