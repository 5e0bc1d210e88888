"""Queries for unsupervised anomaly detection on payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import is_flagged, margin
from txnrisk.model import BALANCED
from txnrisk.operators.forest import (
    anomaly_flag,
    count_anomalies,
    grow_forest,
    score_and_cut,
    sketched_cutoff,
)
from txnrisk.operators.scaling import lookup_by_feature
from txnrisk.plans.report import write_anomalies
from txnrisk.queries.inputs import (
    SCORABLE_SQL,
    anomaly_scores_sql,
    load_active_model,
    load_saved_forest,
    read_scorable_history,
    scored_sql,
)
from txnrisk.schema import FEATURE_NAMES, ID, LABEL
from txnrisk.sources.tables import read_table
from txnrisk.workspace import new_temp_folder

MARKED_HISTORY = f"""(SELECT *, quantile_cont(score, 0.95) OVER () AS cutoff, (score > cutoff)::INT AS anomaly
    FROM {anomaly_scores_sql(SCORABLE_SQL)})"""


def iforest_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the history and return its nodes."""
    feature = lookup_by_feature(FEATURE_NAMES, "string").alias("feature")
    nodes = grow_forest(read_scorable_history(spark, data_dir))
    return nodes.select(
        "tree_no", "node_no", feature, "split_value", "n_rows", "txn_ids"
    )


def iforest_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every scorable payment with the saved forest and flag the top 5% as anomalies."""
    scores, cutoff = score_and_cut(
        read_scorable_history(spark, data_dir), load_saved_forest(spark, data_dir)
    )
    return scores.select(
        ID, "score", F.lit(cutoff).cast("double").alias("cutoff"), anomaly_flag(cutoff)
    )


IFOREST_SCORE_SQL = f"SELECT txn_id, score, cutoff, anomaly FROM {MARKED_HISTORY}"


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact 95th percentile of the history's anomaly scores and the number of payments above it."""
    return count_anomalies(
        *score_and_cut(
            read_scorable_history(spark, data_dir), load_saved_forest(spark, data_dir)
        )
    )


ANOMALY_THRESHOLD_SQL = f"""
SELECT count(*) AS n_rows, max(cutoff) AS cutoff, count(*) FILTER (anomaly = 1) AS n_anomalies FROM {MARKED_HISTORY}"""


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payments by the forest's anomaly flag, the balanced model's prediction and the true label."""
    predicted = (
        is_flagged(margin(load_active_model(spark, data_dir, BALANCED)))
        .cast("int")
        .alias("predicted")
    )
    scores, cutoff = score_and_cut(
        read_scorable_history(spark, data_dir),
        load_saved_forest(spark, data_dir),
        predicted,
        LABEL,
    )
    actual = (
        F.when(F.col(LABEL) == 1, "fraud")
        .when(F.col(LABEL) == 0, "legitimate")
        .otherwise("unknown")
    )
    return scores.groupBy(
        anomaly_flag(cutoff), "predicted", actual.alias("actual")
    ).agg(F.count("*").alias("n_rows"))


ANOMALY_COUNTS_SQL = f"""
SELECT anomaly, (margin > 0)::INT AS predicted,
       CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legitimate' ELSE 'unknown' END AS actual, count(*) AS n_rows
FROM {scored_sql(MARKED_HISTORY, BALANCED)} GROUP BY ALL"""


def anomaly_cutoff_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 95th percentile of the history's anomaly scores with a quantile sketch."""
    return sketched_cutoff(
        read_scorable_history(spark, data_dir), load_saved_forest(spark, data_dir)
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a forest, write the history with the top 5% flagged as anomalies, and return the scores and flags."""
    return write_anomalies(
        read_table(spark, data_dir, "card_txns"), new_temp_folder(spark, "anomalies")
    )
