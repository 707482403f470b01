"""Model jobs: splits, scaling, the three classifiers, selection, persistence,
scoring and hold-out evaluation."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnscope.models import classifiers as C
from txnscope.models import tuning
from txnscope.models.features import fit_population_scaling, label_double, scaled_name, training_rows
from txnscope.operators.evaluation import binary_metrics, class_report, rank_by_f1, release_gate
from txnscope.operators.payment_features import payment_features
from txnscope.operators.splits import seeded_order, stratified_split
from txnscope.plans.common import prepare, silver_from_records, write_table
from txnscope.plans.risk_jobs import score_to_table
from txnscope.schemas import FEATURE_COLUMNS, FEATURE_ROW_SCHEMA, LABEL_COLUMN
from txnscope.session import run_folder
from txnscope.sources.csv_files import read_csv, write_csv
from txnscope.sources.tables import read_table, stream_table, table_path
from txnscope.streaming.runner import finish, start_table_sink

# ---------------------------------------------------------------- data side

TRAINING_ROWS_PER_PARTITION = 50_000
# A search keeps the machines busy with many fits at once, so each fit has larger parts.
SEARCH_ROWS_PER_PARTITION = 500_000


def split_rows(spark: SparkSession, base_dir: str, folder: str | None = None,
               partition_rows: int = TRAINING_ROWS_PER_PARTITION) -> DataFrame:
    """Complete, de-duplicated feature rows with ``split``, ``fold`` and ``label``,
    written once to the run folder so every later fit reads the same table."""
    prepare(spark)
    folder = folder or run_folder(spark, "split")
    raw = read_table(spark, base_dir, "feature_rows")
    # Iterative fits run one Spark job per tree level or boosting round, so the
    # training table is laid out in partitions sized by rows (the input's row
    # count bounds it): one for small tables, many for large ones.
    partitions = max(1, -(-raw.count() // partition_rows))
    split = label_double(stratified_split(training_rows(raw)))
    write_table(split.repartition(partitions), f"{folder}/split")
    return spark.read.parquet(f"{folder}/split")


def stratified_split_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 train/test assignment within each label class, reproducible for seed 42."""
    return split_rows(spark, base_dir).select("row_id", LABEL_COLUMN, "split")


def stratified_kfold_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five class-balanced cross-validation folds over the train rows, reproducible for seed 42."""
    return split_rows(spark, base_dir).where("split = 'train'").select("row_id", LABEL_COLUMN, "fold")


def standardize_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features standardised with the train split's mean and population deviation, applied to both splits."""
    rows = split_rows(spark, base_dir)
    scaler = fit_population_scaling(rows.where("split = 'train'"))
    return scaler.transform(rows).select("row_id", "split", *[scaled_name(f) for f in FEATURE_COLUMNS])


def payment_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the classifiers' features of every labelled payment, each as known when the payment was made, and read them back."""
    out = run_folder(spark, "payment-features")
    features = payment_features(silver_from_records(spark, base_dir))
    write_table(features, out)
    return spark.read.parquet(out).select(*features.columns)


# ---------------------------------------------------------------- fits


def _fit(rows: DataFrame, estimator, scale: bool = True) -> PipelineModel:
    return C.pipeline(estimator, scale=scale).fit(rows.where("split = 'train'"))


def _forest() -> RandomForestClassifier:
    """The forest for whole tables: each row's node is kept, so that no level walks
    the trees from their roots again; the trees are the same."""
    return C.forest().setCacheNodeIds(True)


def fit_logistic_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coefficients (per standardised feature) and intercept of the L2 logistic regression."""
    rows = split_rows(spark, base_dir)
    n_train = rows.where("split = 'train'").count()
    model = _fit(rows, C.logistic(n_train)).stages[-1]
    terms = [(scaled_name(f), float(w)) for f, w in zip(FEATURE_COLUMNS, model.coefficients.toArray())]
    terms.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(terms, "term string, coefficient double")


def _test_predictions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    return C.predictions(model, rows.where("split = 'test'"), ["row_id", LABEL_COLUMN])


def fit_random_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit the 100-tree forest (depth 10, seed 42) on the train rows; probability and class for each test row."""
    rows = split_rows(spark, base_dir)
    return _test_predictions(_fit(rows, _forest(), scale=False), rows)


def fit_gradient_boosting(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fit boosted trees (100 rounds, rate 0.1, depth 5, seed 42) on the train rows; probability and class for each test row."""
    rows = split_rows(spark, base_dir)
    return _test_predictions(_fit(rows, C.boosting(), scale=False), rows)


def importance_table(spark: SparkSession, names: list[str], importances) -> DataFrame:
    """Feature importances, descending; ties by feature name."""
    values = [(n, float(v)) for n, v in zip(names, importances.toArray())]
    ranked = sorted(values, key=lambda t: (-t[1], t[0]))
    return spark.createDataFrame(
        [(n, v, i + 1) for i, (n, v) in enumerate(ranked)], "feature string, importance double, rank int"
    )


def feature_importance_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Impurity importances of the fitted forest, largest first."""
    rows = split_rows(spark, base_dir)
    forest = _fit(rows, _forest(), scale=False).stages[-1]
    return importance_table(spark, FEATURE_COLUMNS, forest.featureImportances)


# ---------------------------------------------------------------- selection


def train_and_select(spark: SparkSession, base_dir: str, folder: str) -> tuple[DataFrame, str, PipelineModel]:
    """Fit the three pipelines (scaling inside), evaluate on the test split,
    write the metrics table and save the winner with its scaling.
    Returns (metrics, saved model path, fitted winner)."""
    rows = split_rows(spark, base_dir, folder)
    n_train = rows.where("split = 'train'").count()
    candidates = {
        C.LOGISTIC: C.logistic(n_train),
        C.FOREST: _forest(),
        C.BOOSTING: C.boosting(),
    }
    # Side by side, as boosting runs many short jobs that leave machines idle.
    with ThreadPoolExecutor(len(candidates)) as pool:
        fitted = dict(zip(candidates, pool.map(lambda est: _fit(rows, est), candidates.values())))
    scored = None
    for name in candidates:
        preds = _test_predictions(fitted[name], rows).withColumn("model_name", F.lit(name))
        scored = preds if scored is None else scored.unionByName(preds)
    metrics = rank_by_f1(binary_metrics(scored, ["model_name"], label_col=LABEL_COLUMN))
    write_table(metrics, f"{folder}/metrics")
    metrics = spark.read.parquet(f"{folder}/metrics")
    best = metrics.where("is_best").select("model_name").first()[0]
    model_path = f"{folder}/model"
    fitted[best].write().overwrite().save(model_path)
    return metrics, model_path, fitted[best]


def train_and_select_models(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train the three classifiers, evaluate them on the test split and save the best by F1; one metrics row per model."""
    metrics, _, _ = train_and_select(spark, base_dir, run_folder(spark, "models"))
    return metrics.select("model_name", "accuracy", "precision", "recall", "f1_score", "roc_auc", "is_best")


def complete_feature_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feature row with no null feature, repeats included."""
    return read_table(spark, base_dir, "feature_rows").dropna(subset=FEATURE_COLUMNS)


def score_with_saved(model_path: str, rows: DataFrame) -> DataFrame:
    """Positive-class probability and class from a saved pipeline (scaling included)."""
    return C.predictions(PipelineModel.load(model_path), rows, ["row_id"])


def model_batch_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every complete feature row with the model saved at ``model_path``; without one, train and save the winner first."""
    prepare(spark)
    if model_path is None:
        _, model_path, _ = train_and_select(spark, base_dir, run_folder(spark, "models"))
    return score_with_saved(model_path, complete_feature_rows(spark, base_dir).drop(LABEL_COLUMN))


def model_stream_scoring(spark: SparkSession, base_dir: str, model_path: str | None = None) -> DataFrame:
    """Feature rows read as a stream, scored by the model saved at ``model_path`` (without one, by a newly trained winner), appended to a table."""
    prepare(spark)
    folder = run_folder(spark, "models")
    if model_path is None:
        _, model_path, _ = train_and_select(spark, base_dir, folder)
    stream = stream_table(spark, table_path(base_dir, "feature_rows"), FEATURE_ROW_SCHEMA)
    scored = score_with_saved(model_path, stream.dropna(subset=FEATURE_COLUMNS).drop(LABEL_COLUMN))
    finish(start_table_sink(scored, f"{folder}/predictions", f"{folder}/_checkpoints/predictions"))
    return spark.read.parquet(f"{folder}/predictions").select("row_id", "probability", "prediction")


def model_save_reload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score the test rows with the in-memory winner and with the copy reloaded
    from storage in a fresh session."""
    folder = run_folder(spark, "models")
    _, model_path, in_memory = train_and_select(spark, base_dir, folder)
    fresh = spark.newSession()
    reloaded = PipelineModel.read().session(fresh).load(model_path)
    a = C.predictions(in_memory, spark.read.parquet(f"{folder}/split").where("split = 'test'"), ["row_id"])
    b = C.predictions(reloaded, fresh.read.parquet(f"{folder}/split").where("split = 'test'"), ["row_id"])
    return a.select("row_id", "probability").join(
        b.select("row_id", F.col("probability").alias("probability_reloaded")), "row_id"
    )


# ---------------------------------------------------------------- CSV


def feature_csv_load_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export feature rows as headered CSV, read them back with declared types
    and profile them."""
    prepare(spark)
    path = f"{run_folder(spark, 'features-csv')}/features"
    write_csv(read_table(spark, base_dir, "feature_rows"), path)
    rows = read_csv(spark, path, FEATURE_ROW_SCHEMA)
    return rows.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(LABEL_COLUMN) == 1).alias("positives"),
        (F.count_if(F.col(LABEL_COLUMN) == 1) / F.count(F.lit(1))).alias("fraud_rate"),
        F.count_if(~reduce(lambda a, b: a | b, [F.col(c).isNull() for c in rows.columns])).alias("complete_rows"),
        F.lit(len(FEATURE_COLUMNS)).alias("feature_count"),
    )


EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("amount", T.DoubleType()),
        T.StructField("transaction_hour", T.IntegerType()),
        T.StructField("is_weekend", T.IntegerType()),
        T.StructField("fraud_score", T.IntegerType()),
        T.StructField("is_fraud", T.IntegerType()),
    ]
)


def training_extract(scored: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Training rows from scored payments: amount, hour, weekend flag, rule score, label and the columns to ``keep``."""
    return scored.where(F.col("is_fraud").isNotNull() & F.col("transaction_hour").isNotNull()).select(
        "amount",
        "transaction_hour",
        F.col("is_weekend").cast("int").alias("is_weekend"),
        "fraud_score",
        F.col("is_fraud").cast("int").alias("is_fraud"),
        *(keep or []),
    )


def training_extract_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows extracted from scored payments, exported as headered CSV and read back with declared types."""
    folder = run_folder(spark, "extract")
    score_to_table(spark, base_dir, f"{folder}/scored")
    write_csv(training_extract(spark.read.parquet(f"{folder}/scored")), f"{folder}/extract")
    return read_csv(spark, f"{folder}/extract", EXTRACT_SCHEMA)


SCHEDULED_FEATURES = ["amount", "transaction_hour", "is_weekend", "fraud_score"]


def scheduled_model_training(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extract training rows from scored payments, fit a forest on four unscaled
    features, write importances, gate the model and save it with its verdict."""
    folder = run_folder(spark, "scheduled")
    extract = training_extract_csv(spark, base_dir)
    content = F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in EXTRACT_SCHEMA.names])
    rows = label_double(stratified_split(extract, order=seeded_order(content), id_col=None))
    write_table(rows, f"{folder}/split")
    rows = spark.read.parquet(f"{folder}/split")
    model = C.pipeline(_forest(), features=SCHEDULED_FEATURES, scale=False).fit(rows.where("split = 'train'"))
    preds = C.predictions(model, rows.where("split = 'test'"), [LABEL_COLUMN])
    metrics = release_gate(binary_metrics(preds, label_col=LABEL_COLUMN))
    write_table(importance_table(spark, SCHEDULED_FEATURES, model.stages[-1].featureImportances),
                f"{folder}/importances")
    write_table(metrics, f"{folder}/verdict")
    model.write().overwrite().save(f"{folder}/model")
    return spark.read.parquet(f"{folder}/verdict").select(
        "accuracy", "precision", "recall", "f1_score", "roc_auc", "passed"
    )


# ---------------------------------------------------------------- hold-out scores


def _holdout_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare(spark)
    return binary_metrics(read_table(spark, base_dir, "holdout_scores"), ["model_name"])


def binary_classification_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, accuracy, precision, recall, F1 and ROC AUC of each model's hold-out predictions."""
    return _holdout_metrics(spark, base_dir).select(
        "model_name", F.col("rows").cast("bigint"), "tp", "fp", "fn", "tn", "accuracy", "precision", "recall",
        "f1_score", "roc_auc",
    )


def confusion_and_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support with macro and weighted averages, per model."""
    return class_report(_holdout_metrics(spark, base_dir), ["model_name"])


def best_model_by_f1(spark: SparkSession, base_dir: str) -> DataFrame:
    """Models ranked by hold-out F1; rank 1 is the winner even when every F1 is 0."""
    return rank_by_f1(_holdout_metrics(spark, base_dir)).select("model_name", "f1_score", "rank", "is_best")


def release_gate_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each model's hold-out precision, recall and F1 pass the release thresholds."""
    return release_gate(_holdout_metrics(spark, base_dir)).select(
        "model_name", "precision", "recall", "f1_score", "passed"
    )


# ---------------------------------------------------------------- tuning


def _train_rows(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    rows = split_rows(spark, base_dir, folder, SEARCH_ROWS_PER_PARTITION)
    return rows.where("split = 'train'")


def rf_grid_search(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Five-fold grid search over the forest grid; one row per distinct forest.

    A search that stopped goes on if ``ledger`` names its folder again."""
    train = _train_rows(spark, base_dir, run_folder(spark, "rf-grid"))
    found = tuning.cross_validate(train, tuning.forest_settings(), tuning.forest_fits, ledger=ledger)
    return tuning.results_table(spark, found, distinct=True)


def gbt_random_search(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Five-fold random search of 50 boosting settings drawn with seed 42; ``ledger`` as in the grid search."""
    train = _train_rows(spark, base_dir, run_folder(spark, "gbt-search"))
    found = tuning.cross_validate(train, tuning.boosting_settings(), tuning.boosting_fits, ledger=ledger)
    return tuning.results_table(spark, found, distinct=False)


def tune_and_select_models(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Best forest (grid) and best boosting (random search) by mean fold F1, each
    refitted on all train rows and scored on test; the higher test F1 wins (ties
    to boosting) and is saved."""
    folder = run_folder(spark, "tuned")
    rows = split_rows(spark, base_dir, folder, SEARCH_ROWS_PER_PARTITION)
    train = rows.where("split = 'train'")
    families = [
        (C.FOREST, tuning.forest_settings(), tuning.forest_fits, tuning.forest_model),
        (C.BOOSTING, tuning.boosting_settings(), tuning.boosting_fits, tuning.boosting_model),
    ]
    out, models = [], {}
    for name, settings, plan, build in families:
        result = tuning.cross_validate(train, settings, plan, ledger=ledger)
        best = max(range(len(settings)), key=lambda i: (result.mean_f1[i], -i))
        models[name] = C.pipeline(build(settings[best])).fit(train)
        preds = _test_predictions(models[name], rows)
        f1 = binary_metrics(preds, label_col=LABEL_COLUMN).select("f1_score").first()[0]
        out.append((name, tuning.settings_text(settings[best]), result.mean_f1[best], float(f1)))
    top = max(out, key=lambda r: (r[3], r[0] == C.BOOSTING))[0]
    models[top].write().overwrite().save(f"{folder}/model")
    return spark.createDataFrame(
        [(n, p, cv, f1, n == top) for n, p, cv, f1 in out],
        "model_name string, best_params string, best_cv_f1 double, f1_score double, is_best boolean",
    )
