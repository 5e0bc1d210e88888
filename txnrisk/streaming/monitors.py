"""Streaming aggregations for monitoring the topic.

No watermark is set because late messages must always be counted. The state still stays small:
one row per hour, day or feature, regardless of traffic volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import literal_array
from txnrisk.functions.scoring import is_flagged
from txnrisk.model import Model, Scaler
from txnrisk.operators.messages import parse_messages, filter_valid_messages
from txnrisk.operators.metrics import accuracy, confusion_counts
from txnrisk.operators.monitoring import sent_date
from txnrisk.operators.scaling import compute_feature_moments
from txnrisk.operators.scoring import MARGIN, with_margin
from txnrisk.schema import LABEL
from txnrisk.streaming.sinks import StreamJob, overwrite_each_batch


def hourly_traffic(messages: DataFrame, model: Model) -> DataFrame:
    """Count messages, invalid messages and alerts, and sum the alert amounts, by hour of `sent_at`."""
    is_valid = F.col("reason").isNull()
    is_alert = is_valid & is_flagged(F.col(MARGIN))
    hour_start = F.expr(
        "cast(date(sent_at) AS timestamp_ntz) + hour(sent_at) * INTERVAL 1 HOUR"
    )
    return (
        with_margin(parse_messages(messages, model.feature_names), model)
        .groupBy(hour_start.alias("hour_start"))
        .agg(
            F.count("*").alias("n_messages"),
            F.count_if(~is_valid).alias("n_invalid"),
            F.count_if(is_alert).alias("n_alerts"),
            F.sum(F.when(is_alert, F.col("amount")).otherwise(0.0)).alias(
                "alert_amount"
            ),
        )
    )


def compute_daily_confusion(messages: DataFrame, model: Model) -> DataFrame:
    """Compute the model's confusion matrix and accuracy on valid, labelled messages, by send date."""
    return (
        with_margin(
            filter_valid_messages(parse_messages(messages, model.feature_names)), model
        )
        .groupBy(sent_date())
        .agg(
            *confusion_counts(), F.count_if(F.col(LABEL).isNull()).alias("n_unlabelled")
        )
        .select("*", accuracy())
    )


def compute_scaler_drift(messages: DataFrame, scaler: Scaler) -> DataFrame:
    """Compute each feature's mean and sample std over valid messages, and the ratio of that std to the scaler's."""
    feature_position = F.array_position(
        literal_array(scaler.feature_names, "string"), F.col("feature")
    ).cast("int")
    scaler_std = F.element_at(literal_array(scaler.stds, "double"), feature_position)
    return compute_feature_moments(
        filter_valid_messages(parse_messages(messages, scaler.feature_names)),
        scaler.feature_names,
    ).select(
        "feature",
        F.col("n_rows").alias("n_messages"),
        "mean",
        "sample_std",
        F.try_divide("sample_std", scaler_std).alias("std_ratio"),
    )


def start_hourly_traffic(
    messages: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamJob:
    """Start a stream that refreshes the `hourly_traffic` table on each micro-batch."""
    return overwrite_each_batch(
        hourly_traffic(messages, model), folder, "hourly_traffic", interval
    )


def start_daily_confusion(
    messages: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamJob:
    """Start a stream that refreshes the `daily_confusion` table on each micro-batch."""
    return overwrite_each_batch(
        compute_daily_confusion(messages, model), folder, "daily_confusion", interval
    )


def start_scaler_drift(
    messages: DataFrame, model: Model, folder: str, interval: str | None = None
) -> StreamJob:
    """Start a stream that refreshes the `scaler_drift` table for the model's scaler on each micro-batch."""
    return overwrite_each_batch(
        compute_scaler_drift(messages, model.scaler), folder, "scaler_drift", interval
    )
