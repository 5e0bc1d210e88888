"""Online learning: score the topic while updating the classifier from incoming labels.

Each update is Bayesian logistic regression under the Laplace approximation: the current weights and the precision
matrix accumulated from earlier labels form the prior for the new labels. A backlog is processed one day at a time, and
a message is always scored before its label is used for training.

To track concept drift, old evidence decays by a fixed factor whenever a date is seen for the first time.
Dates come from producer clocks; an incorrect date causes only one day's decay, however large the clock skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import evaluate_once, literal_array
from txnrisk.functions.scoring import is_flagged, log_loss, margin
from txnrisk.model import Model
from txnrisk.operators.blocks import CachedBlocks, to_feature_vectors, pack_vectors
from txnrisk.operators.messages import (
    MESSAGE_KEY,
    parse_messages,
    filter_valid_messages,
)
from txnrisk.operators.monitoring import sent_date
from txnrisk.operators.newton import Problem, minimise
from txnrisk.operators.scoring import (
    MARGIN,
    MODEL_NO,
    format_alerts,
    with_margin_by_model_no,
)
from txnrisk.schema import LABEL, PART
from txnrisk.sources.batch_log import BatchId
from txnrisk.streaming.sinks import StreamJob, for_each_batch, get_output_log
from txnrisk.workspace import cached, run_concurrently, small_table

# Precision of the initial prior on the saved weights, roughly the evidence from 100 fraud examples.
PRIOR_PRECISION = 100.0
DAILY_DECAY_FACTOR = 0.9
# Coalesce target: an update takes several passes, each launching one task per partition regardless of its size.
LABELS_PER_TASK = 50_000

_VERSIONS_SCHEMA = """version bigint, first_sent_date date, n_messages bigint, n_labelled bigint, n_alerts bigint,
    log_loss double, saved_model_log_loss double, coefficients array<double>, intercept double,
    stiffness array<double>"""
_ALERTS_SCHEMA = "partition_no bigint, msg_offset bigint, version bigint, time_s double, amount double, margin double"


@dataclass(frozen=True)
class ModelPosterior:
    """A model version and the precision matrix (`stiffness`) of its weights. The saved model is version 0."""

    model: Model
    stiffness: np.ndarray
    version: int = 0

    def updated(
        self, blocks: CachedBlocks, part: int, is_new_day: bool, n_labelled: int
    ) -> ModelPosterior:
        """Return the next posterior, updated with the labelled messages in the given part of `blocks`."""
        model = self.model
        decay_factor = DAILY_DECAY_FACTOR if is_new_day else 1.0
        precision = decay_factor * self.stiffness + (
            1 - decay_factor
        ) * _build_prior_precision(model)
        if n_labelled:
            weights = np.r_[model.coefficients, model.intercept]
            problem = Problem(
                {part}, model.scaler, start=weights, anchor=weights, stiffness=precision
            )
            (result,) = minimise(blocks, n_labelled, [problem])
            *coefficients, intercept = result.point.tolist()
            model = replace(
                model, coefficients=tuple(coefficients), intercept=intercept
            )
            precision = result.curvature
        return ModelPosterior(model, precision, self.version + 1)


def _build_prior_precision(model: Model) -> np.ndarray:
    return PRIOR_PRECISION * np.eye(len(model.coefficients) + 1)


def _get_latest_posterior(versions: DataFrame, saved: Model) -> ModelPosterior:
    latest = versions.orderBy(F.desc("version")).first()
    prior_precision = _build_prior_precision(saved)
    if latest is None:
        return ModelPosterior(saved, prior_precision)
    model = replace(
        saved, coefficients=tuple(latest.coefficients), intercept=latest.intercept
    )
    return ModelPosterior(
        model, np.reshape(latest.stiffness, prior_precision.shape), latest.version
    )


def _update_model_by_day(
    payments: DataFrame, versions: DataFrame, saved: Model
) -> tuple[DataFrame, list[ModelPosterior]]:
    """Update the model once per sent date, in date order.

    Return the payments with their day index in `PART`, and the initial posterior followed by one per day.
    """
    label_counts = dict(
        sorted(payments.groupBy("sent_date").agg(F.count(LABEL)).collect())
    )
    days = literal_array(map(str, label_counts), "date")
    indexed_df = payments.withColumn(
        PART, F.array_position(days, F.col("sent_date")).cast("int") - 1
    )
    seen_days_df = (
        versions.select("first_sent_date")
        .filter(F.array_contains(days, F.col("first_sent_date")))
        .distinct()
    )
    seen_days = {day for (day,) in seen_days_df.collect()}
    posteriors = [_get_latest_posterior(versions, saved)]
    labelled = indexed_df.filter(F.col(LABEL).isNotNull()).coalesce(
        1 + sum(label_counts.values()) // LABELS_PER_TASK
    )
    with CachedBlocks(
        pack_vectors(to_feature_vectors(labelled)), saved.feature_names
    ) as blocks:
        for part, (day, n_labelled) in enumerate(label_counts.items()):
            posteriors.append(
                posteriors[-1].updated(blocks, part, day not in seen_days, n_labelled)
            )
    return indexed_df, posteriors


def _build_version_rows(
    scored: DataFrame, posteriors: Sequence[ModelPosterior]
) -> DataFrame:
    """Build one row per new posterior, with the pre-update scoring metrics for that step's messages."""
    metrics_df = scored.groupBy(MODEL_NO).agg(
        F.min("sent_date"),
        F.count("*"),
        F.count(LABEL),
        F.count_if(is_flagged(F.col(MARGIN))),
        F.avg(log_loss(F.col(MARGIN), F.col(LABEL))),
        F.avg(log_loss(F.col("saved_margin"), F.col(LABEL))),
    )
    rows = [
        (
            p.version,
            *metrics[1:],
            p.model.coefficients,
            p.model.intercept,
            p.stiffness.ravel(),
        )
        for p, metrics in zip(posteriors, sorted(metrics_df.collect()), strict=True)
    ]
    return small_table(scored.sparkSession, rows, _VERSIONS_SCHEMA)


def start_learning(
    messages: DataFrame, saved: Model, folder: str, interval: str | None = None
) -> StreamJob:
    """Start a job that scores the topic and learns from its labels, initialized from a saved model and its scaler.

    Alerts are written to `adaptive_alerts` with the model version that raised them. The result has one row per new
    version: its weights, plus metrics for the previous version and the saved model on the messages used for the update.
    """
    spark = messages.sparkSession
    version_log = get_output_log(spark, folder, "versions", _VERSIONS_SCHEMA)
    alert_log = get_output_log(spark, folder, "adaptive_alerts", _ALERTS_SCHEMA)

    def write_outputs(
        indexed_df: DataFrame, posteriors: Sequence[ModelPosterior], batch_id: BatchId
    ) -> None:
        scored = with_margin_by_model_no(
            indexed_df, [p.model for p in posteriors[:-1]], F.col(PART)
        )
        alerts = format_alerts(
            scored.withColumn(MARGIN, evaluate_once(MARGIN)).filter(
                is_flagged(F.col(MARGIN))
            )
        )
        version = (
            (F.col(MODEL_NO) + posteriors[0].version).cast("bigint").alias("version")
        )
        alerts = alerts.select(*MESSAGE_KEY, version, "time_s", "amount", MARGIN)
        run_concurrently(
            spark,
            lambda: alert_log.append(
                alerts.hint("rebalance"), batch_id, alerts.isEmpty()
            ),
            lambda: version_log.append(
                _build_version_rows(scored, posteriors[1:]).coalesce(1), batch_id
            ),
        )

    def process_batch(batch_df: DataFrame, batch_id: BatchId) -> None:
        with cached(batch_df) as payments:
            indexed_df, posteriors = _update_model_by_day(
                payments, version_log.read(without=batch_id), saved
            )
            if len(posteriors) > 1:
                write_outputs(indexed_df, posteriors, batch_id)

    valid_df = filter_valid_messages(
        parse_messages(messages, saved.feature_names)
    ).withColumn("saved_margin", margin(saved))
    stream_df = valid_df.select(
        *MESSAGE_KEY, sent_date(), *saved.scaler.columns, LABEL, "saved_margin"
    )
    return StreamJob(
        for_each_batch(stream_df, folder, interval, process_batch),
        lambda: version_log.read().drop("stiffness"),
    )
