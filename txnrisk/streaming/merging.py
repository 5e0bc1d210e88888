"""Streaming jobs that upsert rows into a table instead of appending to it.

Tables are merge-on-read: a micro-batch never reads the target table and writes only its own changes, which are merged
with earlier ones on read or during compaction. See `txnrisk.sources.batch_log`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.columns import all_finite
from txnrisk.model import Model
from txnrisk.operators.joins import salted_lookup_join
from txnrisk.operators.messages import parse_messages, filter_valid_messages
from txnrisk.operators.scoring import generate_alerts
from txnrisk.operators.uploads import filter_valid_lines, line_salt, parse_lines
from txnrisk.sources.batch_log import BatchId, BatchLog
from txnrisk.sources.tables import read_table_at
from txnrisk.streaming.sinks import StreamJob, for_each_batch, get_output_log
from txnrisk.workspace import cached

# Maximum number of upload IDs per batch to push down to the lines scan, so it can skip non-matching row groups.
MAX_PUSHED_IDS = 100_000

_PAYMENT_ALERTS = """time_s double, amount double, prior_count bigint, stream_count bigint,
    first_sent_at timestamp_ntz, last_sent_at timestamp_ntz"""
# Each row is either an upload (line_no is null) or an alert for one of its lines.
_FILE_CHANGES = """upload_id bigint, file_name string, uploaded_at timestamp_ntz,
    line_no bigint, time_s double, amount double"""
_LINE_ALERT = ("upload_id", "line_no", "time_s", "amount")


def _aggregate_by_payment(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy("time_s", "amount").agg(
        F.sum("prior_count").alias("prior_count"),
        F.sum("stream_count").alias("stream_count"),
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
    )


def _to_alert_events(alerts: DataFrame, prior_count: int, sent_at: Column) -> DataFrame:
    return alerts.select(
        "time_s",
        "amount",
        F.lit(prior_count).alias("prior_count"),
        F.lit(1 - prior_count).alias("stream_count"),
        sent_at.alias("first_sent_at"),
        sent_at.alias("last_sent_at"),
    )


def _get_payment_alert_log(spark: SparkSession, folder: str) -> BatchLog:
    return get_output_log(
        spark, folder, "payment_alerts", _PAYMENT_ALERTS, fold=_aggregate_by_payment
    )


def read_payment_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the payment alerts written to `folder` by `start_alert_upsert`."""
    return _get_payment_alert_log(spark, folder).read()


def start_alert_upsert(
    messages: DataFrame,
    model: Model,
    prior_alerts: DataFrame,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Upsert one alert row per payment, keyed by time and amount, with alert counts and first and last send times."""
    alert_log = _get_payment_alert_log(messages.sparkSession, folder)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as alert_events:
            alert_log.append(
                _aggregate_by_payment(alert_events),
                batch_id,
                is_empty=not alert_events.count(),
            )

    valid_prior_alerts = prior_alerts.filter(all_finite(["time_s", "amount"]))
    alert_log.begin_with(
        _to_alert_events(valid_prior_alerts, 1, F.lit(None).cast("timestamp_ntz"))
    )
    alerts = generate_alerts(
        filter_valid_messages(parse_messages(messages, model.feature_names)), model
    )
    return StreamJob(
        for_each_batch(
            _to_alert_events(alerts, 0, F.col("sent_at")),
            folder,
            interval,
            process_batch,
        ),
        alert_log.read,
    )


def _get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the latest upload for each file name, plus all uploads with a null file name."""
    unnamed_upload_id = F.when(F.col("file_name").isNull(), F.col("upload_id"))
    latest_by_name = uploads.groupBy("file_name", unnamed_upload_id).agg(
        F.max(F.struct("uploaded_at", "upload_id")).alias("latest")
    )
    return latest_by_name.select("latest.upload_id", "file_name", "latest.uploaded_at")


def _drop_superseded_uploads(changes: DataFrame) -> DataFrame:
    """Keep only the latest uploads and their alerts, adding the file name to each alert."""
    latest_uploads = _get_latest_uploads(changes.filter(F.col("line_no").isNull()))
    alerts = changes.filter(F.col("line_no").isNotNull()).select(*_LINE_ALERT)
    latest_alerts = salted_lookup_join(
        alerts, latest_uploads, ["upload_id"], line_salt(), "inner"
    )
    return latest_alerts.unionByName(latest_uploads, allowMissingColumns=True)


def _get_file_alert_log(spark: SparkSession, folder: str) -> BatchLog:
    return get_output_log(
        spark, folder, "file_alerts", _FILE_CHANGES, fold=_drop_superseded_uploads
    )


def read_file_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Read the file alerts written to `folder` by `start_upload_scoring`."""
    alerts = (
        _get_file_alert_log(spark, folder).read().filter(F.col("line_no").isNotNull())
    )
    return alerts.select("upload_id", "line_no", "file_name", "time_s", "amount")


def _filter_lines_by_upload(uploads: DataFrame, lines: DataFrame) -> DataFrame:
    upload_ids = (
        uploads.select("upload_id")
        .limit(MAX_PUSHED_IDS + 1)
        .toArrow()["upload_id"]
        .drop_null()
        .to_pylist()
    )
    if len(upload_ids) > MAX_PUSHED_IDS:
        return lines.join(uploads, "upload_id", "left_semi")
    return lines.filter(
        f"upload_id IN ({', '.join(f'{upload_id}L' for upload_id in upload_ids) or 'NULL'})"
    )


def start_upload_scoring(
    uploads: DataFrame,
    lines_path: str,
    model: Model,
    folder: str,
    interval: str | None = None,
) -> StreamJob:
    """Score a stream of uploads, keeping only the alerts from the latest upload of each file name.

    An upload's lines must already be in the table at `lines_path` when it arrives. Upload IDs may arrive out of order.
    """
    spark = uploads.sparkSession
    alert_log = _get_file_alert_log(spark, folder)

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as new_uploads:
            latest_uploads = _get_latest_uploads(new_uploads)
            with cached(
                _filter_lines_by_upload(
                    latest_uploads, read_table_at(spark, lines_path, "upload_lines")
                )
            ) as lines:
                alerts = generate_alerts(
                    filter_valid_lines(parse_lines(lines, model.feature_names)), model
                ).select(*_LINE_ALERT)
                alert_log.append(
                    latest_uploads.unionByName(alerts, allowMissingColumns=True),
                    batch_id,
                    new_uploads.isEmpty(),
                )

    return StreamJob(
        for_each_batch(uploads, folder, interval, process_batch),
        lambda: read_file_alerts(spark, folder),
    )
