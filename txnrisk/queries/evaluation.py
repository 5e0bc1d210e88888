"""Queries that evaluate the saved models against the labelled history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.model import BALANCED, STANDARD
from txnrisk.operators import comparison, metrics
from txnrisk.operators.curves import (
    MarginRanking,
    compute_auc_by_group,
    approx_roc_curve,
)
from txnrisk.operators.scoring import lookup_by_model
from txnrisk.plans.report import write_auc
from txnrisk.queries.inputs import (
    ACCURACY,
    AUC_SQL,
    CONFUSION_COUNTS_SQL,
    MARGIN_SQL,
    FEATURE_NAMES_SQL,
    USABLE_SQL,
    load_active_model,
    model_sql,
    ranked_sql,
    score_history,
    scored_sql,
    read_usable_history,
)
from txnrisk.sources.models import load_models
from txnrisk.sources.tables import table_path
from txnrisk.workspace import new_temp_folder

_SCORED = scored_sql(USABLE_SQL, BALANCED)
_CUTOFFS = f"""(
    SELECT margin AS cutoff, sum(is_fraud) AS frauds, sum(1 - is_fraud) AS legitimate,
           (sum(frauds) OVER (ORDER BY margin DESC))::BIGINT AS true_positives,
           (sum(legitimate) OVER (ORDER BY margin DESC))::BIGINT AS false_positives
    FROM {_SCORED} GROUP BY margin)"""
_SIZES = f"""(SELECT count(*) FILTER (is_fraud = 1) AS n_frauds, count(*) FILTER (is_fraud = 0) AS n_legitimate
    FROM {USABLE_SQL})"""


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by true label and the balanced model's prediction."""
    return metrics.confusion_matrix(score_history(spark, data_dir, BALANCED))


CONFUSION_MATRIX_SQL = f"""
SELECT is_fraud, predicted, count(margin) AS n_rows
FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cells(is_fraud, predicted)
LEFT JOIN (SELECT *, (margin > 0)::INT AS predicted FROM {_SCORED}) USING (is_fraud, predicted) GROUP BY ALL"""


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's accuracy and the baseline accuracy of flagging no payments."""
    counts = score_history(spark, data_dir, BALANCED).agg(
        F.count("*").alias("n_rows"), *metrics.confusion_counts()
    )
    baseline_accuracy = F.expr(
        "try_divide(true_negatives + false_positives, n_rows) AS accuracy_without_alerts"
    )
    return counts.select("n_rows", metrics.accuracy(), baseline_accuracy)


ACCURACY_SQL = f"""
SELECT count(*) AS n_rows, {ACCURACY} AS accuracy, avg(1 - is_fraud) AS accuracy_without_alerts FROM {_SCORED}"""


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact AUC of the standard (streaming) model and write it as a line of text."""
    summary = write_auc(
        MarginRanking(score_history(spark, data_dir, STANDARD)),
        new_temp_folder(spark, "auc"),
    )
    return summary.select("n_frauds", "n_legitimate", "auc", "auc_text")


ROC_AUC_SQL = f"""
SELECT *, printf('ROC-AUC Score: %.4f', round(auc, 4)) AS auc_text
FROM {_SIZES}, (SELECT {AUC_SQL} AS auc FROM {ranked_sql(scored_sql(USABLE_SQL, STANDARD))})"""


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's exact ROC curve, dropping redundant intermediate points."""
    return MarginRanking(score_history(spark, data_dir, BALANCED)).roc_curve()


ROC_CURVE_SQL = f"""
WITH points AS (
    SELECT false_positives, true_positives, cutoff FROM {_CUTOFFS} WINDOW downwards AS (ORDER BY cutoff DESC)
    QUALIFY row_number() OVER downwards = 1
        OR lead([frauds, legitimate]) OVER downwards IS DISTINCT FROM [frauds, legitimate]
    UNION ALL SELECT 0, 0, NULL)
SELECT points.*, false_positives / nullif(n_legitimate, 0) AS fpr, true_positives / nullif(n_frauds, 0) AS tpr
FROM points, {_SIZES}"""


def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the balanced model's ROC curve with 1,001 points, regardless of the history's size."""
    return approx_roc_curve(score_history(spark, data_dir, BALANCED))


def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's precision-recall curve, which is more informative than ROC when fraud is rare."""
    return MarginRanking(
        score_history(spark, data_dir, BALANCED)
    ).precision_recall_curve()


PRECISION_RECALL_CURVE_SQL = f"""
SELECT true_positives, true_positives + false_positives AS n_flagged, cutoff,
       true_positives / n_flagged AS precision_rate, true_positives / n_frauds AS recall_rate,
       sum(frauds * precision_rate) OVER () / n_frauds AS average_precision
FROM {_CUTOFFS}, {_SIZES} WHERE frauds > 0"""


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's confusion counts and true/false positive amounts at each whole-percent threshold."""
    return metrics.threshold_sweep(score_history(spark, data_dir, BALANCED))


THRESHOLD_SWEEP_SQL = f"""
WITH shifted AS (SELECT pct::INT AS threshold_pct, is_fraud, amount, 1 / (1 + exp(-scored.margin)) - pct / 100 AS margin
                 FROM range(1, 100) AS thresholds(pct) LEFT JOIN {_SCORED} AS scored ON true)
SELECT threshold_pct, {CONFUSION_COUNTS_SQL},
       sum(if(is_fraud = 1 AND margin > 0, amount, 0)) AS caught_amount,
       sum(if(is_fraud = 0 AND margin > 0, amount, 0)) AS blocked_amount
FROM shifted GROUP BY threshold_pct"""


def operating_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's best cutoff for each of four false positive rate budgets."""
    return metrics.operating_points(score_history(spark, data_dir, BALANCED))


OPERATING_POINTS_SQL = f"""
SELECT budget, min(cutoff) AS cutoff, coalesce(max(point.true_positives), 0) AS true_positives,
       coalesce(max(point.false_positives), 0) AS false_positives,
       coalesce(max(point.true_positives), 0) / nullif(n_frauds, 0) AS recall_rate
FROM (SELECT unnest([1, 10, 100, 500]) AS budget, * FROM {_SIZES})
LEFT JOIN {_CUTOFFS} AS point ON point.false_positives * 10000 <= budget * n_legitimate GROUP BY budget, n_frauds"""


def score_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the standard (streaming) model's gains and calibration table by score decile."""
    return metrics.score_deciles(score_history(spark, data_dir, STANDARD))


SCORE_DECILES_SQL = f"""
WITH tenths AS (
    SELECT *, (10 * (row_number() OVER (ORDER BY margin DESC, txn_id) - 1) // count(*) OVER () + 1)::INT AS decile
    FROM {scored_sql(USABLE_SQL, STANDARD)})
SELECT decile, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds, avg(is_fraud) AS fraud_rate,
       avg(1 / (1 + exp(-margin))) AS mean_probability,
       sum(n_frauds) OVER (ORDER BY decile) / nullif(sum(n_frauds) OVER (), 0) AS captured_share
FROM tenths GROUP BY decile"""


def file_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's metrics per source file to show where it underperforms."""
    return compute_auc_by_group(
        score_history(spark, data_dir, BALANCED), ["file_id"]
    ).selectExpr(
        "file_id",
        "n_frauds + n_legitimate AS n_rows",
        "n_frauds",
        "true_positives + false_positives AS n_flagged",
        "true_positives",
        "auc",
    )


FILE_SCORECARD_SQL = f"""
SELECT file_id, count(*) AS n_rows, sum(is_fraud)::BIGINT AS n_frauds, count(*) FILTER (margin > 0) AS n_flagged,
       count(*) FILTER (margin > 0 AND is_fraud = 1) AS true_positives, {AUC_SQL} AS auc
FROM {ranked_sql(_SCORED, "file_id")} GROUP BY file_id"""


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every saved model's exact metrics on the history, ranked by AUC."""
    models = load_models(spark, table_path(data_dir, "saved_models"))
    return comparison.rank_models(read_usable_history(spark, data_dir), models)


MODEL_COMPARISON_SQL = f"""
WITH scored AS (SELECT model_id, trainer, is_fraud, {MARGIN_SQL} AS margin FROM saved_models LEFT JOIN {USABLE_SQL} ON true)
SELECT model_id, trainer, {CONFUSION_COUNTS_SQL}, {ACCURACY} AS accuracy, {AUC_SQL} AS auc,
       (row_number() OVER (ORDER BY auc DESC NULLS LAST, model_id DESC))::INT AS auc_rank
FROM {ranked_sql("scored", "model_id")} GROUP BY model_id, trainer"""


def roc_auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate every saved model's AUC to within 0.2% without sorting the history."""
    models = load_models(spark, table_path(data_dir, "saved_models"))
    model_id = lookup_by_model([model.model_id for model in models], "bigint").alias(
        "model_id"
    )
    estimates = comparison.estimate_aucs(read_usable_history(spark, data_dir), models)
    return estimates.select(model_id, "n_frauds", "n_legitimate", "auc")


def feature_ablation_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's AUC with each feature ablated in turn."""
    return comparison.ablate_features(
        read_usable_history(spark, data_dir),
        load_active_model(spark, data_dir, BALANCED),
    )


FEATURE_ABLATION_AUC_SQL = f"""
WITH ablated AS (
    SELECT * REPLACE ([if(feature_names[at_place] = feature, 0, weight) FOR weight, at_place IN coefficients]
                      AS coefficients)
    FROM {model_sql(BALANCED)}, (SELECT unnest({FEATURE_NAMES_SQL}) AS feature)),
scored AS (SELECT feature, is_fraud, {MARGIN_SQL} AS margin FROM ablated LEFT JOIN {USABLE_SQL} ON true)
SELECT feature, {AUC_SQL} AS auc_without, (SELECT {AUC_SQL} FROM {ranked_sql(_SCORED)}) AS full_auc
FROM {ranked_sql("scored", "feature")} GROUP BY feature"""
