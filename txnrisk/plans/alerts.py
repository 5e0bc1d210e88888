"""Jobs that score uploaded files, store the resulting alerts and export them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.scoring import DEFAULT_THRESHOLD
from txnrisk.model import BALANCED, STANDARD, Model
from txnrisk.operators.messages import (
    encode_messages,
    parse_messages,
    filter_valid_messages,
)
from txnrisk.operators.scoring import generate_alerts, get_alerts_and_rejects
from txnrisk.operators.uploads import filter_valid_lines, parse_lines
from txnrisk.plans.ingest import LINE_KEY, quarantine_rejects
from txnrisk.plans.training import train_standard
from txnrisk.schema import DEFAULT_SEED
from txnrisk.sources.alert_store import ALERT_COLUMNS, AlertStore, to_file_columns
from txnrisk.sources.csv_files import read_upload_lines
from txnrisk.sources.models import load_model, saved_row
from txnrisk.sources.outputs import OutputFolder
from txnrisk.sources.topic import FolderTopic, Topic
from txnrisk.streaming.scoring import score_topic, start_scoring
from txnrisk.workspace import (
    new_temp_folder,
    releasing_tables,
    run_concurrently,
    ensure_min_partitions,
)


@releasing_tables()
def score_uploads(
    spark: SparkSession,
    uploads_path: str,
    models_path: str,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score CSV files with the balanced model and return the flagged lines.

    The flagged lines overwrite the previous run's alerts in the store's "batch" channel. They are also written to
    `flagged_lines` with their upload IDs and line numbers.
    """
    model = load_model(spark, models_path, BALANCED)
    lines = read_upload_lines(spark, uploads_path)
    alerts_and_rejects = get_alerts_and_rejects(
        parse_lines(lines, model.feature_names), model, threshold
    )
    flagged_lines = quarantine_rejects(
        lines, alerts_and_rejects, folder, model.feature_names
    ).select(*LINE_KEY, *ALERT_COLUMNS)
    stored_lines, _ = run_concurrently(
        spark,
        lambda: OutputFolder(folder).write_table("flagged_lines", flagged_lines),
        lambda: AlertStore(spark, folder).deliver(flagged_lines, "batch", "files"),
    )
    return stored_lines


@releasing_tables()
def process_uploads(
    spark: SparkSession,
    uploads_path: str,
    models_path: str,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Run the end-to-end upload pipeline and return the stored alerts with their channel.

    Clears the store, scores the files with the balanced model, then publishes and scores them as a stream with the
    standard model. Each run uses its own topic and checkpoint, so it scores exactly what it published.
    """
    batch_model, stream_model = (
        load_model(spark, models_path, trainer) for trainer in (BALANCED, STANDARD)
    )
    lines = read_upload_lines(spark, uploads_path)
    store = AlertStore(spark, folder)
    topic = FolderTopic(new_temp_folder(spark, "topic"))
    feature_names = list(
        dict.fromkeys([*batch_model.feature_names, *stream_model.feature_names])
    )
    payments = quarantine_rejects(
        lines, parse_lines(lines, feature_names), folder, feature_names
    )
    store.clear()
    run_concurrently(
        spark,
        lambda: store.deliver(
            generate_alerts(payments, batch_model, threshold), "batch", "files"
        ),
        lambda: topic.publish(encode_messages(payments, carry=LINE_KEY)),
    )
    start_scoring(
        topic.stream(spark),
        stream_model,
        store,
        new_temp_folder(spark, "stream"),
        threshold,
    ).finish()
    return store.read()


def retrain_and_score(
    spark: SparkSession,
    history_path: str,
    topic: Topic,
    uploads_path: str,
    models_path: str,
    folder: str,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train and save a new standard model, then score the topic and the files with the store's active models.

    Returns one row per trainer with its model, the number of scorable input payments, and the count and total amount
    of its stored alerts. If `folder` has been used before, the stream resumes from its checkpoint.
    """
    load_model(spark, models_path, BALANCED)
    train_standard(spark, history_path, models_path, seed)
    standard_model, balanced_model = (
        load_model(spark, models_path, trainer) for trainer in (STANDARD, BALANCED)
    )
    messages = filter_valid_messages(
        parse_messages(
            ensure_min_partitions(topic.read(spark)), standard_model.feature_names
        )
    )
    lines = filter_valid_lines(
        parse_lines(
            read_upload_lines(spark, uploads_path), balanced_model.feature_names
        )
    )
    n_messages, n_lines, *_ = run_concurrently(
        spark,
        messages.count,
        lines.count,
        lambda: score_topic(spark, topic, models_path, folder).finish(),
        lambda: score_uploads(spark, uploads_path, models_path, folder),
    )
    stored_alerts = AlertStore(spark, folder).read()

    def summarize_channel(model: Model, channel: str, n_scored: int) -> DataFrame:
        channel_alerts = stored_alerts.filter(F.col("channel") == channel)
        return saved_row(spark, models_path, model).select(
            *("trainer", "model_id", "means", "stds", "coefficients", "intercept"),
            F.lit(n_scored).cast("bigint").alias("n_scored"),
            channel_alerts.agg(F.count("*")).scalar().alias("n_alerts"),
            channel_alerts.agg(F.coalesce(F.sum("amount"), F.lit(0.0)))
            .scalar()
            .alias("alert_amount"),
        )

    return summarize_channel(standard_model, "stream", n_messages).union(
        summarize_channel(balanced_model, "batch", n_lines)
    )


def export_alerts(stored_alerts: DataFrame, folder: str) -> DataFrame:
    """Export alerts as CSV and JSON, overwriting earlier exports, then read both back and return their union."""
    outputs = OutputFolder(folder)
    rows = to_file_columns(stored_alerts)
    csv_alerts, json_alerts = run_concurrently(
        stored_alerts.sparkSession,
        lambda: outputs.write_csv("csv", rows),
        lambda: outputs.write_json("json", rows),
    )
    exported_alerts = csv_alerts.select(F.lit("csv"), "*").union(
        json_alerts.select(F.lit("json"), "*")
    )
    return exported_alerts.toDF("export_format", *ALERT_COLUMNS)


def export_store(spark: SparkSession, store_folder: str, folder: str) -> DataFrame:
    """Export all alerts in a store, compacting its many small batches into a few files."""
    return export_alerts(
        AlertStore(spark, store_folder).read().hint("rebalance"), folder
    )
