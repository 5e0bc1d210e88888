"""Train, apply and evaluate fraud models for card payments on Apache Spark."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from txnrisk.errors import TxnRiskError
from txnrisk.functions.scoring import DEFAULT_THRESHOLD
from txnrisk.model import BALANCED, STANDARD
from txnrisk.operators.forest import score_and_cut
from txnrisk.operators.history import filter_scorable
from txnrisk.plans import alerts, datasets, ingest, report, training
from txnrisk.queries.catalog import all_queries
from txnrisk.schema import DEFAULT_SEED, FEATURE_NAMES
from txnrisk.session import run_job
from txnrisk.sources.alert_store import AlertStore
from txnrisk.sources.csv_files import read_history
from txnrisk.sources.forests import load_forest
from txnrisk.sources.mllib import load_mllib_model, save_mllib_model
from txnrisk.sources.models import load_model, save_model
from txnrisk.sources.outputs import OutputFolder
from txnrisk.sources.tables import table_path
from txnrisk.sources.topic import stream_table, resolve_topic
from txnrisk.streaming import learning, merging, monitors, scoring
from txnrisk.streaming.console import Console

_MONITORS = {
    "traffic": monitors.start_hourly_traffic,
    "confusion": monitors.start_daily_confusion,
    "drift": monitors.start_scaler_drift,
    "learning": learning.start_learning,
}

# Every command parameter except the Spark session maps to the CLI option of the same name.
_OPTIONS = {
    "history": {
        "required": True,
        "help": "labelled payments: a Parquet table, or CSV files with a header",
    },
    "uploads": {
        "required": True,
        "help": "CSV files, or a Parquet table of their lines",
    },
    "models": {"required": True, "help": "folder of saved models"},
    "trees": {"required": True, "help": "the saved_trees table of a forest"},
    "topic": {
        "required": True,
        "help": "kafka://host:port/name, or a folder that stands in for the topic",
    },
    "store": {
        "required": True,
        "help": "output folder of the jobs that raised the alerts",
    },
    "output": {"required": True, "help": "folder for the results"},
    "data": {"required": True, "help": "folder of Parquet tables"},
    "scaler": {"required": True, "help": "a saved MLlib StandardScalerModel"},
    "classifier": {"required": True, "help": "a saved MLlib LogisticRegressionModel"},
    "trainer": {"required": True, "choices": [STANDARD, BALANCED]},
    "job": {"required": True, "choices": list(_MONITORS)},
    "name": {
        "required": True,
        "choices": list(all_queries()),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "features_of": {
        "help": "folder of models; take its standard model's features (default: the usual 30)"
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of all random choices (default: %(default)s)",
    },
    "threshold": {
        "type": float,
        "default": DEFAULT_THRESHOLD,
        "help": "flag above this probability (default: 0.5)",
    },
    "interval": {
        "help": 'keep running, with a batch every e.g. "1 second" (default: stop when caught up)'
    },
    "batch_limit": {
        "type": int,
        "help": "most Kafka messages, or files of a folder, in one batch",
    },
    "console": {"action": "store_true", "help": "also print each batch of alerts"},
}

_MAX_REJECTIONS_SHOWN = 20


def _fail_on_rejected_uploads(spark: SparkSession, output: str) -> None:
    """Raise an error to notify the user of any rejected uploads. Valid files have already been processed."""
    path = OutputFolder(output).path(ingest.REJECTED_UPLOADS)
    rejected = [
        row.asDict()
        for row in spark.read.parquet(path)
        .orderBy("upload_id")
        .take(_MAX_REJECTIONS_SHOWN)
    ]
    if rejected:
        lines = (
            f"  {row.get('file_name', row['upload_id'])}: {', '.join(row['bad_columns'])}"
            for row in rejected
        )
        raise TxnRiskError(
            "\n".join(
                [
                    f"Refused uploads that lack or repeat a column (all are in {path}):",
                    *lines,
                ]
            )
        )


def _feature_names(spark: SparkSession, models: str | None) -> Sequence[str]:
    return (
        load_model(spark, models, STANDARD).feature_names if models else FEATURE_NAMES
    )


def train(
    spark: SparkSession, history: str, models: str, output: str, seed: int
) -> None:
    """Train and save both models, and write the report."""
    training.train_and_report(spark, history, models, output, seed)
    spark.read.parquet(OutputFolder(output).path(training.HELD_OUT_RESULTS)).show()


def train_one(
    spark: SparkSession, trainer: str, history: str, models: str, seed: int
) -> None:
    """Train and save either the standard model (for stream scoring) or the balanced model (for file scoring)."""
    job = training.train_standard if trainer == STANDARD else training.train_balanced
    training.held_out_results([job(spark, history, models, seed)]).show()


def retrain(spark: SparkSession, history: str, topic: str, models: str) -> None:
    """Retrain the standard model on the history and the topic's labelled payments."""
    training.retrain_with_stream_labels(spark, history, resolve_topic(topic), models)


def train_datasets(spark: SparkSession, uploads: str, models: str, output: str) -> None:
    """Train, save and evaluate one classifier per distinct column set in the labelled CSV files."""
    datasets.train_datasets(spark, uploads, models, output).select(
        "dataset_id", "n_rows", "auc"
    ).distinct().show()


def retrain_and_score(
    spark: SparkSession,
    history: str,
    topic: str,
    uploads: str,
    models: str,
    output: str,
    seed: int,
) -> None:
    """Train and save a new standard model, then score the topic and the files."""
    summary_df = alerts.retrain_and_score(
        spark, history, resolve_topic(topic), uploads, models, output, seed
    )
    summary_df.select(
        "trainer", "model_id", "n_scored", "n_alerts", "alert_amount"
    ).show()


def train_forest(spark: SparkSession, history: str, output: str, seed: int) -> None:
    """Train and save an isolation forest."""
    training.train_forest(spark, history, output, seed)


def import_model(
    spark: SparkSession, scaler: str, classifier: str, trainer: str, models: str
) -> None:
    """Import a scaler and a classifier saved with MLlib."""
    save_model(spark, load_mllib_model(scaler, classifier), models, trainer)


def export_model(spark: SparkSession, trainer: str, models: str, output: str) -> None:
    """Export a trainer's active model as an MLlib scaler and classifier."""
    save_mllib_model(spark, load_model(spark, models, trainer), output)


def write_report(
    spark: SparkSession, history: str, models: str, output: str, seed: int
) -> None:
    """Write the report on the saved balanced model."""
    report.model_report(spark, history, models, output, seed).show(
        vertical=True, truncate=False
    )


def find_anomalies(spark: SparkSession, history: str, output: str, seed: int) -> None:
    """Write the history with the most anomalous 5 per cent of rows flagged."""
    report.write_anomalies(read_history(spark, history, None), output, seed)


def clean_history(spark: SparkSession, history: str, output: str) -> None:
    """Split the history into valid and quarantined rows."""
    ingest.quarantine_history(spark, history, output)


def load_files(
    spark: SparkSession, uploads: str, output: str, features_of: str | None
) -> None:
    """Load CSV files into one typed table."""
    ingest.ingest_uploads(spark, uploads, output, _feature_names(spark, features_of))
    _fail_on_rejected_uploads(spark, output)


def score_files(
    spark: SparkSession, uploads: str, models: str, output: str, threshold: float
) -> None:
    """Score CSV files with the balanced model and store the alerts."""
    print(
        f"{alerts.score_uploads(spark, uploads, models, output, threshold).count()} payments flagged"
    )
    _fail_on_rejected_uploads(spark, output)


def publish(
    spark: SparkSession, uploads: str, topic: str, output: str, features_of: str | None
) -> None:
    """Publish payments from CSV files as JSON messages."""
    ingest.publish_uploads(
        spark, uploads, resolve_topic(topic), output, _feature_names(spark, features_of)
    )
    _fail_on_rejected_uploads(spark, output)


def score_stream(
    spark: SparkSession,
    topic: str,
    models: str,
    output: str,
    threshold: float,
    console: bool,
    interval: str | None,
    batch_limit: int | None,
) -> None:
    """Score the topic with the standard model and append the alerts."""
    console_sink = Console() if console else None
    scoring.score_topic(
        spark,
        resolve_topic(topic, batch_limit),
        models,
        output,
        threshold,
        console_sink,
        interval,
    ).finish()


def watch(
    spark: SparkSession,
    job: str,
    topic: str,
    models: str,
    output: str,
    interval: str | None,
    batch_limit: int | None,
) -> None:
    """Monitor topic traffic, the active model's confusion matrix or feature drift, or run online learning."""
    messages = resolve_topic(topic, batch_limit).stream(spark, interval)
    _MONITORS[job](
        messages, load_model(spark, models, STANDARD), output, interval
    ).finish().show()


def archive_stream(
    spark: SparkSession, topic: str, output: str, interval: str | None
) -> None:
    """Append every message from the topic to a table."""
    scoring.start_archive(
        resolve_topic(topic).stream(spark, interval), output, interval
    ).finish()


def quarantine_stream(
    spark: SparkSession,
    topic: str,
    output: str,
    interval: str | None,
    features_of: str | None,
) -> None:
    """Append messages that cannot be scored to a quarantine table, with the rejection reason."""
    messages = resolve_topic(topic).stream(spark, interval)
    scoring.start_quarantine(
        messages, output, interval, _feature_names(spark, features_of)
    ).finish()


def replay_stream(
    spark: SparkSession,
    topic: str,
    models: str,
    output: str,
    threshold: float,
    interval: str | None,
) -> None:
    """Score each message with the version of the standard model that was active when it was sent."""
    messages = resolve_topic(topic).stream(spark, interval)
    scoring.start_versioned_scoring(
        messages, models, output, threshold, interval
    ).finish()


def watch_anomalies(
    spark: SparkSession,
    topic: str,
    trees: str,
    history: str,
    output: str,
    interval: str | None,
) -> None:
    """Append streamed payments that a saved isolation forest scores above the history's 95th percentile."""
    forest = load_forest(spark, trees)
    _, cutoff = score_and_cut(filter_scorable(read_history(spark, history)), forest)
    scoring.start_anomaly_detection(
        resolve_topic(topic).stream(spark, interval), forest, cutoff, output, interval
    ).finish()


def merge_alerts(
    spark: SparkSession,
    topic: str,
    models: str,
    store: str,
    output: str,
    interval: str | None,
) -> None:
    """Upsert alerts into a table with one row per flagged payment, initialized from an alert store."""
    model = load_model(spark, models, STANDARD)
    prior_alerts_df = AlertStore(spark, store).read()
    merging.start_alert_upsert(
        resolve_topic(topic).stream(spark, interval),
        model,
        prior_alerts_df,
        output,
        interval,
    ).finish()


def watch_uploads(
    spark: SparkSession, data: str, models: str, output: str, interval: str | None
) -> None:
    """Score a data folder's uploads as they arrive, keeping only alerts from the latest upload per file name."""
    upload_stream = stream_table(spark, table_path(data, "uploads"), "uploads")
    lines_path = table_path(data, "upload_lines")
    model = load_model(spark, models, BALANCED)
    merging.start_upload_scoring(
        upload_stream, lines_path, model, output, interval=interval
    ).finish()


def upload(
    spark: SparkSession, uploads: str, models: str, output: str, threshold: float
) -> None:
    """Clear the alert store, then score CSV files in both batch and streaming mode."""
    alerts.process_uploads(spark, uploads, models, output, threshold).groupBy(
        "channel"
    ).count().show()
    _fail_on_rejected_uploads(spark, output)


def export(spark: SparkSession, store: str, output: str) -> None:
    """Export the stored alerts as CSV and as JSON records."""
    alerts.export_store(spark, store, output)


def query(spark: SparkSession, name: str, data: str, output: str) -> None:
    """Run a predefined query, save the result under the query's name and show the first rows."""
    OutputFolder(output).write_table(name, all_queries()[name](spark, data)).show()


_COMMANDS: Sequence[Callable[..., None]] = (
    train,
    train_one,
    retrain,
    train_datasets,
    retrain_and_score,
    train_forest,
    import_model,
    export_model,
    write_report,
    find_anomalies,
    clean_history,
    load_files,
    score_files,
    publish,
    score_stream,
    watch,
    archive_stream,
    quarantine_stream,
    replay_stream,
    watch_anomalies,
    merge_alerts,
    watch_uploads,
    upload,
    export,
    query,
)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="txnrisk", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=help_text, description=help_text
        )
        subparser.set_defaults(command=command)
        for name in list(inspect.signature(command).parameters)[1:]:
            subparser.add_argument(f"--{name.replace('_', '-')}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = vars(_parser().parse_args(argv))
    command = options.pop("command")
    return run_job(command.__name__, lambda spark: command(spark, **options))
