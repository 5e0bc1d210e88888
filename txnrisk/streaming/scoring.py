"""Stateless scoring of the topic: each message is scored independently on arrival, including late messages."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import groupby, zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import evaluate_once
from txnrisk.functions.scoring import DEFAULT_THRESHOLD, is_flagged
from txnrisk.model import STANDARD, Model
from txnrisk.operators.forest import Forest, with_anomaly_score
from txnrisk.operators.messages import (
    MESSAGE_KEY,
    parse_messages,
    filter_rejected_messages,
    filter_valid_messages,
)
from txnrisk.operators.scoring import (
    MARGIN,
    get_alerts_and_rejects,
    format_alerts,
    with_margin_as_of,
)
from txnrisk.schema import FEATURE_NAMES
from txnrisk.sources.alert_store import ALERT_COLUMNS, AlertStore, to_file_columns
from txnrisk.sources.batch_log import BatchId
from txnrisk.sources.models import load_model, load_models
from txnrisk.sources.topic import Topic
from txnrisk.streaming.console import Console
from txnrisk.streaming.sinks import (
    StreamJob,
    append_to_table,
    for_each_batch,
    get_output_log,
)
from txnrisk.workspace import cached, run_concurrently

FLAGGED_MESSAGES = "flagged_messages"
QUARANTINE = "quarantine"
ROWS_PER_FILE = 100_000

_FLAGGED_SCHEMA = "partition_no bigint, msg_offset bigint, time_s double, amount double, prediction double"
_QUARANTINE_SCHEMA = "partition_no bigint, msg_offset bigint, reason string, bad_feature string, payload binary"
_VERSIONED_SCHEMA = """partition_no bigint, msg_offset bigint, model_id bigint,
    time_s double, amount double, margin double"""


def _coalesce_for_write(cached_df: DataFrame, n_rows: int) -> DataFrame:
    """Coalesce partitions to avoid writing one small file per scoring task."""
    return cached_df.coalesce(1 + n_rows // ROWS_PER_FILE)


def start_scoring(
    messages: DataFrame,
    model: Model,
    store: AlertStore,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    console: Console | None = None,
    interval: str | None = None,
) -> StreamJob:
    """Append flagged payments to the store's "stream" channel, and also print them if `console` is given.

    Messages are parsed once, using the model's feature names. Invalid messages go to the `quarantine` table in
    `folder`. Alerts are also written to `folder` with their topic partition and offset, and form the job's result.
    """
    spark = messages.sparkSession
    alert_log = store.stream_log("stream")
    flagged_log = get_output_log(spark, folder, FLAGGED_MESSAGES, _FLAGGED_SCHEMA)
    quarantine_log = get_output_log(spark, folder, QUARANTINE, _QUARANTINE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as cached_df:
            n_rows, n_rejected = cached_df.agg(
                F.count("*"), F.count("reason")
            ).collect()[0]
            alerts = filter_valid_messages(cached_df).select(
                *MESSAGE_KEY, *ALERT_COLUMNS
            )
            has_no_alerts = n_rows == n_rejected
            run_concurrently(
                cached_df.sparkSession,
                lambda: alert_log.append(
                    _coalesce_for_write(to_file_columns(alerts), n_rows),
                    batch_id,
                    has_no_alerts,
                ),
                lambda: flagged_log.append(
                    _coalesce_for_write(alerts, n_rows), batch_id, has_no_alerts
                ),
                lambda: quarantine_log.append(
                    _coalesce_for_write(filter_rejected_messages(cached_df), n_rows),
                    batch_id,
                    not n_rejected,
                ),
            )
            if console and not has_no_alerts:
                console.show(_coalesce_for_write(alerts, n_rows), batch_id)

    parsed, _ = run_concurrently(
        spark, lambda: parse_messages(messages, model.feature_names), store.create
    )
    alerts_and_rejects = get_alerts_and_rejects(parsed, model, threshold)
    return StreamJob(
        for_each_batch(alerts_and_rejects, folder, interval, process_batch),
        flagged_log.read,
    )


def score_topic(
    spark: SparkSession,
    topic: Topic,
    models_path: str,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    console: Console | None = None,
    interval: str | None = None,
) -> StreamJob:
    """Start scoring a topic with the saved standard model, using the job's folder for the alert store."""
    model, messages = run_concurrently(
        spark,
        lambda: load_model(spark, models_path, STANDARD),
        lambda: topic.stream(spark, interval),
    )
    return start_scoring(
        messages, model, AlertStore(spark, folder), folder, threshold, console, interval
    )


def start_archive(
    messages: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Append all raw messages to the `txn_messages` table to keep them beyond the topic's retention period."""
    return append_to_table(messages, folder, "txn_messages.parquet", interval)


def start_quarantine(
    messages: DataFrame,
    folder: str,
    interval: str | None = None,
    feature_names: Sequence[str] = FEATURE_NAMES,
) -> StreamJob:
    """Append invalid messages to the quarantine table, with their rejection reason and raw payload."""
    return append_to_table(
        filter_rejected_messages(parse_messages(messages, feature_names)),
        folder,
        QUARANTINE,
        interval,
    )


def _generate_versioned_alerts(
    messages: DataFrame, model_versions: Sequence[Model], threshold: float
) -> DataFrame:
    """Generate alerts using the model as of `sent_at`, scoring consecutive versions with the same features together."""
    sorted_versions = sorted(
        model_versions, key=lambda model: (model.saved_at, model.model_id)
    )
    version_groups = [
        list(group)
        for _, group in groupby(sorted_versions, lambda model: model.feature_names)
    ]
    alert_dfs = []
    for group, next_group in zip_longest(version_groups, version_groups[1:]):
        is_superseded = F.expr(
            f"sent_at >= TIMESTAMP_NTZ '{next_group[0].saved_at}'"
            if next_group
            else "false"
        )
        payments = filter_valid_messages(
            parse_messages(messages.filter(~is_superseded), group[0].feature_names)
        )
        scored = with_margin_as_of(payments, group, "sent_at").withColumn(
            MARGIN, evaluate_once(MARGIN)
        )
        alerts = format_alerts(scored.filter(is_flagged(F.col(MARGIN), threshold)))
        alert_dfs.append(
            alerts.select(*MESSAGE_KEY, "model_id", "time_s", "amount", MARGIN)
        )
    return reduce(DataFrame.union, alert_dfs)


def start_versioned_scoring(
    messages: DataFrame,
    models_path: str,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
    interval: str | None = None,
) -> StreamJob:
    """Append alerts, scoring each message with the standard model as of its send time so replays are reproducible.

    Models are reloaded for every micro-batch, so a running stream picks up new versions automatically.
    """
    spark = messages.sparkSession
    load_model(spark, models_path, STANDARD)
    alert_log = get_output_log(spark, folder, "versioned_alerts", _VERSIONED_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(
            _generate_versioned_alerts(
                batch_df, load_models(spark, models_path, STANDARD), threshold
            )
        ) as alerts:
            n_rows = alerts.count()
            alert_log.append(
                _coalesce_for_write(alerts, n_rows), batch_id, is_empty=not n_rows
            )

    return StreamJob(
        for_each_batch(messages, folder, interval, process_batch), alert_log.read
    )


def start_anomaly_detection(
    messages: DataFrame,
    forest: Forest,
    cutoff: float,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Append payments whose anomaly score exceeds a fixed cutoff to the `anomalies` table."""
    scored = with_anomaly_score(filter_valid_messages(parse_messages(messages)), forest)
    anomaly_scores = scored.select(
        *MESSAGE_KEY, "time_s", "amount", evaluate_once("score").alias("score")
    )
    return append_to_table(
        anomaly_scores.filter(F.col("score") > F.lit(cutoff)),
        folder,
        "anomalies",
        interval,
    )
