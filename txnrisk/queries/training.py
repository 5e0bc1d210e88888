"""Queries that fit, tune and save classifiers."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import margin, probability
from txnrisk.model import BALANCED, STANDARD, Model, Scaling
from txnrisk.operators import experiments
from txnrisk.operators.comparison import evaluate_models
from txnrisk.operators.logistic import fit_grid
from txnrisk.operators.scoring import lookup_by_model
from txnrisk.operators.splits import FOLD, SUBSET
from txnrisk.operators.tuning import (
    BALANCED_GRID,
    STANDARD_GRID,
    tune_by_accuracy,
    tune_by_auc,
)
from txnrisk.plans import alerts, datasets, training
from txnrisk.queries.inputs import (
    SCORABLE_SQL,
    load_active_model,
    read_scorable_history,
    scored_sql,
    read_usable_history,
)
from txnrisk.schema import ID, LABEL
from txnrisk.sources.mllib import save_mllib_model, score_with_mllib
from txnrisk.sources.models import read_model_store
from txnrisk.sources.tables import table_path
from txnrisk.sources.topic import FolderTopic
from txnrisk.workspace import new_temp_folder, small_table


def _get_model_terms(model: Model) -> Iterator[tuple[str, float]]:
    return zip(
        (*model.feature_names, "intercept"), (*model.coefficients, model.intercept)
    )


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each elastic-net candidate in the standard grid on the full history and return the coefficients."""
    rows = [
        (
            fit.model.penalty.reg_param,
            fit.model.penalty.elastic_net,
            *term,
            fit.n_rows,
            fit.objective,
        )
        for fit in fit_grid(
            read_usable_history(spark, data_dir), STANDARD_GRID, Scaling.UNIT_VARIANCE
        )
        for term in _get_model_terms(fit.model)
    ]
    schema = "reg_param double, elastic_net double, term string, coefficient double, n_rows bigint, objective double"
    return small_table(spark, rows, schema)


def fit_logistic_c(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the coefficients for each C in the balanced grid, fitted on the z-scored history without oversampling."""
    rows = [
        (fit.model.penalty.c_value, *term, fit.n_rows, fit.objective)
        for fit in fit_grid(
            read_usable_history(spark, data_dir), BALANCED_GRID, Scaling.Z_SCORE
        )
        for term in _get_model_terms(fit.model)
    ]
    return small_table(
        spark,
        rows,
        "c_value double, term string, coefficient double, n_rows bigint, objective double",
    )


def cv_by_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the standard grid on three random folds; return per-fold AUC and flag the best candidate."""
    cv_result = tune_by_auc(read_usable_history(spark, data_dir))
    rows = [
        (
            trial.penalty.reg_param,
            trial.penalty.elastic_net,
            trial.fold,
            cv_result.refits[trial.penalty].n_rows,
            trial.n_rows,
            trial.score,
            cv_result.mean_score(trial.penalty),
            trial.penalty == cv_result.best,
        )
        for trial in cv_result.trials
    ]
    schema = """reg_param double, elastic_net double, fold int, n_rows bigint, fold_rows bigint,
        auc double, mean_auc double, best boolean"""
    return small_table(spark, rows, schema)


def cv_stratified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate each C on five stratified folds; return per-fold accuracy and flag the best candidate."""
    cv_result = tune_by_accuracy(read_usable_history(spark, data_dir))
    rows = [
        (
            trial.penalty.c_value,
            trial.fold,
            trial.n_rows,
            trial.n_frauds,
            trial.score,
            cv_result.mean_score(trial.penalty),
            trial.penalty == cv_result.best,
        )
        for trial in cv_result.trials
    ]
    schema = """c_value double, fold int, fold_rows bigint, fold_frauds bigint,
        accuracy double, mean_accuracy double, best boolean"""
    return small_table(spark, rows, schema)


def train_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the standard (streaming) model; return each payment's subset, fold and predicted probability."""
    result = training.train_standard(
        spark, table_path(data_dir, "card_txns"), new_temp_folder(spark, "models")
    )
    return result.split.select(
        ID,
        LABEL,
        SUBSET,
        FOLD,
        F.lit(result.model.penalty.reg_param).alias("reg_param"),
        F.lit(result.model.penalty.elastic_net).alias("elastic_net"),
        probability(margin(result.model)).alias("probability"),
    )


def train_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the balanced (batch) model; return each payment's subset and predicted probability."""
    result = training.train_balanced(
        spark, table_path(data_dir, "card_txns"), new_temp_folder(spark, "models")
    )
    c_value = F.lit(result.model.penalty.c_value).alias("c_value")
    return result.split.select(
        ID,
        LABEL,
        SUBSET,
        c_value,
        probability(margin(result.model)).alias("probability"),
    )


def train_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and write the report; return each saved model with its metrics on the full history."""
    history_path = table_path(data_dir, "card_txns")
    output_dir = new_temp_folder(spark, "training")
    training_results = training.train_and_report(
        spark, history_path, f"{output_dir}/models", f"{output_dir}/report"
    )
    models = [result.model for result in training_results]
    return evaluate_models(read_usable_history(spark, data_dir), models).select(
        lookup_by_model([model.trainer for model in models], "string").alias("trainer"),
        lookup_by_model(
            [model.scaler.means for model in models], "array<double>"
        ).alias("means"),
        lookup_by_model([model.scaler.stds for model in models], "array<double>").alias(
            "stds"
        ),
        lookup_by_model(
            [model.coefficients for model in models], "array<double>"
        ).alias("coefficients"),
        lookup_by_model([model.intercept for model in models], "double").alias(
            "intercept"
        ),
        (F.col("n_frauds") + F.col("n_legitimate")).alias("n_rows"),
        "n_frauds",
        (F.col("true_positives") + F.col("false_positives")).alias("n_flagged"),
        "auc",
    )


def train_any_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save one classifier per column set in the labelled uploads; return its coefficients and metrics."""
    lines_path = table_path(data_dir, "upload_lines")
    output_dir = new_temp_folder(spark, "training")
    return datasets.train_datasets(
        spark, lines_path, f"{output_dir}/models", f"{output_dir}/report"
    )


def retrain_and_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the standard model, save it to a copy of the model store, then score the topic and the uploads."""
    history_path = table_path(data_dir, "card_txns")
    lines_path = table_path(data_dir, "upload_lines")
    topic = FolderTopic(table_path(data_dir, "txn_messages"))
    models_path = new_temp_folder(spark, "models")
    read_model_store(spark, table_path(data_dir, "saved_models")).write.parquet(
        models_path
    )
    return alerts.retrain_and_score(
        spark,
        history_path,
        topic,
        lines_path,
        models_path,
        new_temp_folder(spark, "alerts"),
    )


def model_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the standard model to MLlib format and return MLlib's margins and predictions for the history."""
    model = load_active_model(spark, data_dir, STANDARD)
    paths = save_mllib_model(spark, model, new_temp_folder(spark, "export"))
    scored_df = score_with_mllib(
        read_scorable_history(spark, data_dir), *paths, model.feature_names
    )
    return scored_df.select(ID, "margin", "prediction")


MODEL_EXPORT_SQL = f"SELECT txn_id, margin, (margin > 0)::DOUBLE AS prediction FROM {scored_sql(SCORABLE_SQL, STANDARD)}"


def held_out_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train both models and evaluate each on its own held-out test set."""
    training_results = training.train_both(
        spark, table_path(data_dir, "card_txns"), new_temp_folder(spark, "models")
    )
    return training.held_out_results(training_results)


def retrain_with_stream_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the standard model on the history plus labelled topic payments, save it and return its coefficients."""
    history_path = table_path(data_dir, "card_txns")
    topic = FolderTopic(table_path(data_dir, "txn_messages"))
    result = training.retrain_with_stream_labels(
        spark, history_path, topic, new_temp_folder(spark, "models")
    )
    rows = [
        (
            *term,
            std,
            result.fit.n_rows - result.message_rows,
            result.message_rows,
            result.fit.objective,
        )
        for term, std in zip(
            _get_model_terms(result.fit.model), (*result.fit.model.scaler.stds, None)
        )
    ]
    schema = "term string, coefficient double, std double, history_rows bigint, message_rows bigint, objective double"
    return small_table(spark, rows, schema)


def balancing_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how oversampling affects true and false positives on the most recent 20% of the history."""
    return experiments.compare_balancing(read_usable_history(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nightly retraining by evaluating each model on the following day's payments."""
    return experiments.backtest_daily(read_usable_history(spark, data_dir))


def refit_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the performance lost by training on only the balanced model's ten most important features."""
    return experiments.compare_feature_sets(
        read_usable_history(spark, data_dir),
        load_active_model(spark, data_dir, BALANCED),
    )
