"""Queries that run a streaming job over all available input and return its stored output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.model import BALANCED, STANDARD
from txnrisk.operators.forest import score_and_cut
from txnrisk.queries.anomalies import MARKED_HISTORY
from txnrisk.queries.inputs import (
    ACCURACY,
    CONFUSION_COUNTS_SQL,
    DECODED_MESSAGES_SQL,
    MARGIN_SQL,
    FEATURE_NAMES_SQL,
    TOPIC_PAYMENTS_SQL,
    UPLOADED_PAYMENTS_SQL,
    anomaly_scores_sql,
    feature_values_sql,
    load_active_model,
    model_sql,
    load_saved_forest,
    read_scorable_history,
    scored_sql,
)
from txnrisk.sources.alert_store import read_alert_files
from txnrisk.sources.tables import read_table, table_path
from txnrisk.sources.topic import FolderTopic, stream_table
from txnrisk.streaming import learning, merging, monitors, scoring
from txnrisk.streaming.console import Console
from txnrisk.workspace import new_temp_folder

_SCORED = scored_sql(TOPIC_PAYMENTS_SQL, STANDARD)


def _read_topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return FolderTopic(table_path(data_dir, "txn_messages")).stream(spark)


def stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all topic messages and return the archived rows."""
    return scoring.start_archive(
        _read_topic_stream(spark, data_dir), new_temp_folder(spark, "stream")
    ).finish()


STREAM_SOURCE_SQL = (
    "SELECT partition_no, msg_offset, sent_at, payload FROM txn_messages"
)


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the messages flagged by the standard model to an alert store and return them."""
    topic = FolderTopic(table_path(data_dir, "txn_messages"))
    return scoring.score_topic(
        spark,
        topic,
        table_path(data_dir, "saved_models"),
        new_temp_folder(spark, "stream"),
    ).finish()


STREAM_ALERTS_SQL = f"""
SELECT partition_no, msg_offset, time_s, amount, 1::DOUBLE AS prediction FROM {_SCORED} WHERE margin > 0"""


def stream_console_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print alerts to the console as the topic is scored, and return them parsed from the console transcript."""
    topic = FolderTopic(table_path(data_dir, "txn_messages"))
    console = Console(new_temp_folder(spark, "transcript"))
    models_path = table_path(data_dir, "saved_models")
    output_dir = new_temp_folder(spark, "stream")
    scoring.score_topic(spark, topic, models_path, output_dir, console=console).finish()
    return read_alert_files(spark, console.transcript)


STREAM_CONSOLE_SINK_SQL = (
    f"SELECT time_s, amount, prediction FROM ({STREAM_ALERTS_SQL})"
)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine incoming messages that cannot be scored, and return them with the rejection reason."""
    return scoring.start_quarantine(
        _read_topic_stream(spark, data_dir), new_temp_folder(spark, "stream")
    ).finish()


STREAM_QUARANTINE_SQL = f"""
WITH checked AS (
    SELECT *, list_position([coalesce(token::VARCHAR, 'null') = 'null' FOR token IN tokens[:30]], true) AS missing,
           list_position([number IS NULL FOR number IN numbers[:30]], true) AS unusable
    FROM {DECODED_MESSAGES_SQL})
SELECT partition_no, msg_offset,
       CASE WHEN object IS NULL THEN 'malformed' WHEN missing > 0 THEN 'missing_feature' ELSE 'bad_value' END AS reason,
       if(object IS NULL, NULL, {FEATURE_NAMES_SQL}[coalesce(missing, unusable)]) AS bad_feature, payload
FROM checked WHERE unusable > 0"""


def stream_model_rollover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each message with the model version that was active when it was sent, and return the alerts."""
    models_path = table_path(data_dir, "saved_models")
    output_dir = new_temp_folder(spark, "stream")
    return scoring.start_versioned_scoring(
        _read_topic_stream(spark, data_dir), models_path, output_dir
    ).finish()


STREAM_MODEL_ROLLOVER_SQL = f"""
SELECT partition_no, msg_offset, model_id, time_s, amount, {MARGIN_SQL} AS margin
FROM {TOPIC_PAYMENTS_SQL} JOIN saved_models ON trainer = 'standard' AND saved_at <= sent_at
QUALIFY row_number() OVER (PARTITION BY partition_no, msg_offset ORDER BY saved_at DESC, model_id DESC) = 1
    AND margin > 0"""


def stream_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streamed payments whose anomaly score from the saved forest exceeds the history's 95th percentile."""
    forest = load_saved_forest(spark, data_dir)
    _, cutoff = score_and_cut(read_scorable_history(spark, data_dir), forest)
    return scoring.start_anomaly_detection(
        _read_topic_stream(spark, data_dir),
        forest,
        cutoff,
        new_temp_folder(spark, "stream"),
    ).finish()


STREAM_ANOMALIES_SQL = f"""
SELECT partition_no, msg_offset, time_s, amount, score FROM {anomaly_scores_sql(TOPIC_PAYMENTS_SQL)}
WHERE score > (SELECT max(cutoff) FROM {MARKED_HISTORY})"""


def stream_alert_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert streaming alerts into the prior alerts, keeping one row per payment so resends create no duplicates."""
    model = load_active_model(spark, data_dir, STANDARD)
    prior_alerts_df = read_table(spark, data_dir, "prior_alerts")
    return merging.start_alert_upsert(
        _read_topic_stream(spark, data_dir),
        model,
        prior_alerts_df,
        new_temp_folder(spark, "stream"),
    ).finish()


STREAM_ALERT_UPSERT_SQL = f"""
SELECT time_s, amount, count(*) - count(sent_at) AS prior_count, count(sent_at) AS stream_count,
       min(sent_at) AS first_sent_at, max(sent_at) AS last_sent_at
FROM (SELECT time_s, amount, sent_at FROM {_SCORED} WHERE margin > 0
      UNION ALL SELECT time_s, amount, NULL FROM prior_alerts WHERE isfinite(time_s) AND isfinite(amount))
GROUP BY time_s, amount"""


def stream_upload_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score uploads as they arrive, keeping only the alerts from the latest upload of each file name."""
    uploads_df = stream_table(spark, table_path(data_dir, "uploads"), "uploads")
    model = load_active_model(spark, data_dir, BALANCED)
    output_dir = new_temp_folder(spark, "stream")
    return merging.start_upload_scoring(
        uploads_df, table_path(data_dir, "upload_lines"), model, output_dir
    ).finish()


STREAM_UPLOAD_ALERTS_SQL = f"""
WITH standing AS (
    SELECT * FROM uploads
    QUALIFY row_number() OVER (PARTITION BY file_name ORDER BY uploaded_at DESC, upload_id DESC) = 1
        OR file_name IS NULL)
SELECT upload_id, line_no, file_name, time_s, amount
FROM {scored_sql(UPLOADED_PAYMENTS_SQL, BALANCED)} JOIN standing USING (upload_id) WHERE margin > 0"""


def stream_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate message volume, invalid messages and alerts over hourly windows."""
    model = load_active_model(spark, data_dir, STANDARD)
    output_dir = new_temp_folder(spark, "stream")
    return monitors.start_hourly_traffic(
        _read_topic_stream(spark, data_dir), model, output_dir
    ).finish()


STREAM_ALERT_WINDOWS_SQL = f"""
SELECT date_trunc('hour', txn_messages.sent_at) AS hour_start, count(*) AS n_messages,
       count(*) - count(margin) AS n_invalid, count(*) FILTER (margin > 0) AS n_alerts,
       sum(if(margin > 0, amount, 0)) AS alert_amount
FROM txn_messages LEFT JOIN {_SCORED} USING (partition_no, msg_offset) GROUP BY hour_start"""


def stream_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the standard model's daily confusion matrix from labelled messages."""
    model = load_active_model(spark, data_dir, STANDARD)
    output_dir = new_temp_folder(spark, "stream")
    return monitors.start_daily_confusion(
        _read_topic_stream(spark, data_dir), model, output_dir
    ).finish()


STREAM_CONFUSION_SQL = f"""
SELECT sent_at::DATE AS sent_date, {CONFUSION_COUNTS_SQL}, count(*) - count(is_fraud) AS n_unlabelled,
       {ACCURACY} AS accuracy
FROM {_SCORED} GROUP BY sent_date"""


def stream_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the topic's running feature statistics with those of the stored scaler."""
    model = load_active_model(spark, data_dir, STANDARD)
    output_dir = new_temp_folder(spark, "stream")
    return monitors.start_scaler_drift(
        _read_topic_stream(spark, data_dir), model, output_dir
    ).finish()


STREAM_SCALER_DRIFT_SQL = f"""
SELECT feature, count(*) AS n_messages, avg(value) AS mean, stddev_samp(value) AS sample_std,
       stddev_samp(value) / nullif(any_value(stds[place]), 0) AS std_ratio
FROM {feature_values_sql(TOPIC_PAYMENTS_SQL)}, {model_sql(STANDARD)} GROUP BY feature"""


def stream_model_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the standard model from labelled messages; return each model version and its metrics."""
    model = load_active_model(spark, data_dir, STANDARD)
    output_dir = new_temp_folder(spark, "stream")
    return learning.start_learning(
        _read_topic_stream(spark, data_dir), model, output_dir
    ).finish()
