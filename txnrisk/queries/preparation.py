"""Queries that prepare the history for training: cleaning, scaling, splitting and balancing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.model import Scaling
from txnrisk.operators import oversampling, scaling, splits
from txnrisk.operators.history import compute_class_balance
from txnrisk.operators.neighbours import APPROXIMATE_REACH
from txnrisk.plans.ingest import quarantine_history
from txnrisk.queries.inputs import (
    FEATURE_NAMES_SQL,
    SCORABLE_SQL,
    USABLE_SQL,
    render_per_feature,
    feature_values_sql,
    read_scorable_history,
    read_usable_history,
)
from txnrisk.schema import FEATURES, ID, LABEL
from txnrisk.sources.models import save_scaler
from txnrisk.sources.tables import read_table, table_path
from txnrisk.workspace import new_temp_folder


def history_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows that are invalid for training, with the rejection reason and the invalid columns."""
    quarantined_df = quarantine_history(
        spark, table_path(data_dir, "card_txns"), new_temp_folder(spark, "history")
    )
    return quarantined_df.select(ID, "file_id", "reason", "bad_columns")


HISTORY_QUARANTINE_SQL = f"""
SELECT txn_id, file_id,
       CASE WHEN {render_per_feature("{column} IS NULL", " OR ")} THEN 'null_feature'
            WHEN {render_per_feature("NOT isfinite({column})", " OR ")} THEN 'not_finite' ELSE 'bad_label' END AS reason,
       [name FOR name IN [{render_per_feature("if(isfinite({column}), NULL, '{column}')")},
                          if(is_fraud IN (0, 1), NULL, 'is_fraud')] IF name IS NOT NULL] AS bad_columns
FROM card_txns ANTI JOIN {USABLE_SQL} USING (txn_id)"""


def class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the number of synthetic rows needed to balance it."""
    return compute_class_balance(read_usable_history(spark, data_dir))


CLASS_COUNTS_SQL = f"""
SELECT is_fraud, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share,
       max(count(*)) OVER () - count(*) AS synthetic_needed
FROM {USABLE_SQL} GROUP BY is_fraud"""


def feature_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scaler statistics for each feature: mean, and sample and population standard deviations."""
    return scaling.compute_feature_moments(read_scorable_history(spark, data_dir))


FEATURE_MOMENTS_SQL = f"""
SELECT feature, count(value) AS n_rows, avg(value) AS mean,
       stddev_samp(value) AS sample_std, stddev_pop(value) AS population_std
FROM (SELECT unnest({FEATURE_NAMES_SQL}) AS feature) LEFT JOIN {feature_values_sql(SCORABLE_SQL)} USING (feature) GROUP BY feature"""


def _scale_history(spark: SparkSession, data_dir: str, how: Scaling) -> DataFrame:
    payments_df = read_scorable_history(spark, data_dir)
    scaler = scaling.fit_scaler(payments_df, how)
    save_scaler(spark, scaler, new_temp_folder(spark, "scaler"))
    return scaling.apply_scaler(payments_df, scaler).select(ID, *FEATURES, LABEL)


def scale_unit_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the history for the standard trainer: divide by the sample standard deviation, without centring."""
    return _scale_history(spark, data_dir, Scaling.UNIT_VARIANCE)


SCALE_UNIT_VARIANCE_SQL = f"""
SELECT txn_id, {render_per_feature("coalesce({column} / nullif(stddev_samp({column}) OVER (), 0), 0) AS {column}")}, is_fraud
FROM {SCORABLE_SQL}"""


def scale_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the history for the balanced trainer: centre, then divide by the population standard deviation."""
    return _scale_history(spark, data_dir, Scaling.Z_SCORE)


_Z_SCORE = "coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_pop({column}) OVER (), 0), 0) AS {column}"
SCALE_ZSCORE_SQL = (
    f"SELECT txn_id, {render_per_feature(_Z_SCORE)}, is_fraud FROM {SCORABLE_SQL}"
)


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducibly assign each history row to "test" with probability 0.2, otherwise to "train"."""
    return splits.split_random(
        read_table(spark, data_dir, "card_txns").select(ID, "file_id", LABEL)
    )


def split_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each history row to train or test, holding out exactly 20% of the rows (rounded up)."""
    split_df, n_test = splits.split_exact(
        read_table(spark, data_dir, "card_txns").select(ID, "file_id", LABEL)
    )
    return split_df.withColumn("test_rows", F.lit(n_test).cast("bigint"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each usable payment to one of five folds, stratified by class."""
    return splits.stratified_folds(
        read_usable_history(spark, data_dir).select(ID, LABEL)
    )


STRATIFIED_FOLDS_SQL = f"""
SELECT txn_id, is_fraud, (ntile(5) OVER (PARTITION BY is_fraud ORDER BY txn_id) - 1)::INT AS fold FROM {USABLE_SQL}"""


def minority_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five exact nearest neighbours of each minority-class payment within that class."""
    return oversampling.minority_neighbours(read_usable_history(spark, data_dir))


MINORITY_NEIGHBOURS_SQL = f"""
WITH minority AS (SELECT * FROM {USABLE_SQL} QUALIFY is_fraud = (avg(is_fraud) OVER () <= 0.5)::INT),
pairs AS (
    SELECT own.txn_id, other.txn_id AS neighbour_id,
           sqrt({render_per_feature("(own.{column} - other.{column}) ** 2", " + ")}) AS distance
    FROM minority AS own JOIN minority AS other ON own.txn_id <> other.txn_id)
SELECT txn_id, (row_number() OVER (PARTITION BY txn_id ORDER BY distance, neighbour_id))::INT AS neighbour_rank,
       neighbour_id, distance
FROM pairs QUALIFY neighbour_rank <= 5"""


def minority_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours of each minority-class payment using a cheaper, high-recall search."""
    return oversampling.minority_neighbours(
        read_usable_history(spark, data_dir), reach=APPROXIMATE_REACH
    )


def smote_oversample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Oversample the minority class of the usable history with SMOTE until both classes are the same size."""
    return oversampling.oversample(read_usable_history(spark, data_dir))
