"""Queries that score the history with the saved models and explain the resulting alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.model import BALANCED, STANDARD
from txnrisk.operators import scoring
from txnrisk.queries.inputs import (
    SCORABLE_SQL,
    feature_values_sql,
    load_active_model,
    model_sql,
    read_scorable_history,
    scored_sql,
)
from txnrisk.schema import ID, LABEL
from txnrisk.sources.alert_store import ALERT_COLUMNS
from txnrisk.sources.tables import read_table


def score_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the balanced model's margin, fraud probability and prediction for each history row."""
    scored_df = scoring.score(
        read_table(spark, data_dir, "card_txns"),
        load_active_model(spark, data_dir, BALANCED),
    )
    return scored_df.select(ID, LABEL, scoring.MARGIN, "probability", "prediction")


SCORE_TRANSACTIONS_SQL = f"""
SELECT txn_id, card_txns.is_fraud, margin, 1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
FROM card_txns LEFT JOIN {scored_sql(SCORABLE_SQL, BALANCED)} USING (txn_id)"""


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that the balanced model would have raised on the history."""
    alerts_df = scoring.generate_alerts(
        read_scorable_history(spark, data_dir),
        load_active_model(spark, data_dir, BALANCED),
    )
    return alerts_df.select(ID, *ALERT_COLUMNS)


FILTER_FLAGGED_SQL = f"""
SELECT txn_id, time_s, amount, 1::DOUBLE AS prediction FROM {scored_sql(SCORABLE_SQL, BALANCED)} WHERE margin > 0"""


def model_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments on which the standard (streaming) and balanced (batch) models disagree."""
    models = (
        load_active_model(spark, data_dir, trainer) for trainer in (STANDARD, BALANCED)
    )
    return scoring.find_disagreements(read_scorable_history(spark, data_dir), *models)


MODEL_DISAGREEMENT_SQL = f"""
SELECT txn_id, if(standard.margin > 0, 'standard', 'balanced') AS flagged_by,
       standard.margin AS standard_margin, balanced.margin AS balanced_margin, standard.amount, standard.is_fraud
FROM {scored_sql(SCORABLE_SQL, STANDARD)} AS standard JOIN {scored_sql(SCORABLE_SQL, BALANCED)} AS balanced USING (txn_id)
WHERE (standard.margin > 0) <> (balanced.margin > 0)"""


def alert_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three features by score contribution for each payment flagged by the balanced model."""
    return scoring.explain_alerts(
        read_scorable_history(spark, data_dir),
        load_active_model(spark, data_dir, BALANCED),
    )


ALERT_REASONS_SQL = f"""
WITH terms AS (
    SELECT *, if(stds[place] > 0, coefficients[place] * (value - means[place]) / stds[place], 0) AS contribution
    FROM {feature_values_sql(scored_sql(SCORABLE_SQL, BALANCED))}, {model_sql(BALANCED)} WHERE margin > 0)
SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY contribution DESC, place))::INT AS reason_rank,
       feature, value AS feature_value, contribution
FROM terms QUALIFY reason_rank <= 3"""


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten alerts per source file for manual review, ranked by expected loss."""
    return scoring.build_review_queue(
        read_scorable_history(spark, data_dir),
        load_active_model(spark, data_dir, STANDARD),
    )


REVIEW_QUEUE_SQL = f"""
WITH flagged AS (SELECT *, 1 / (1 + exp(-margin)) AS probability, probability * amount AS expected_loss
                 FROM {scored_sql(SCORABLE_SQL, STANDARD)} WHERE margin > 0)
SELECT file_id, (row_number() OVER (PARTITION BY file_id ORDER BY expected_loss DESC, txn_id))::INT AS queue_rank,
       txn_id, amount, probability, expected_loss
FROM flagged QUALIFY queue_rank <= 10"""
