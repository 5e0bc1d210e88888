"""Compute feature statistics, and fit and apply scalers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import literal_array, vector
from txnrisk.functions.scoring import scaled_features
from txnrisk.model import Scaler, Scaling
from txnrisk.schema import FEATURE_NAMES, column_of

FEATURE_NO = "feature_no"


def unpivot_features(
    payments: DataFrame, feature_names: Sequence[str], *id_columns: Column | str
) -> DataFrame:
    """Unpivot to one row per payment and feature, with the feature's index and `value`.

    Aggregating in long format is faster than one aggregate per column, which is too wide for code generation.
    """
    rows = payments.select(
        *id_columns, vector(map(column_of, feature_names)).alias("values")
    )
    return rows.select("*", F.posexplode("values").alias(FEATURE_NO, "value")).drop(
        "values"
    )


def lookup_by_feature(values: Sequence, element_type: str) -> Column:
    """Index into `values` by the feature number of each `unpivot_features` row."""
    return F.get(literal_array(values, element_type), FEATURE_NO)


def compute_feature_moments(
    payments: DataFrame, feature_names: Sequence[str] = FEATURE_NAMES
) -> DataFrame:
    """Compute each feature's count, mean, and sample and population standard deviations, in batch or streaming.

    A constant feature has a standard deviation of exactly 0. An empty batch input still yields a row per feature.
    """
    values = unpivot_features(payments, feature_names)
    if not payments.isStreaming:
        feature_indices = payments.sparkSession.range(
            len(feature_names), numPartitions=1
        )
        values = values.union(feature_indices.selectExpr("int(id)", "double(NULL)"))
    has_variance = (F.min("value") < F.max("value")).cast("double")
    return (
        values.groupBy(FEATURE_NO)
        .agg(
            lookup_by_feature(feature_names, "string").alias("feature"),
            F.count("value").alias("n_rows"),
            F.avg("value").alias("mean"),
            (has_variance * F.stddev_samp("value")).alias("sample_std"),
            (has_variance * F.stddev_pop("value")).alias("population_std"),
        )
        .drop(FEATURE_NO)
    )


def fit_scaler(
    payments: DataFrame, scaling: Scaling, feature_names: Sequence[str] = FEATURE_NAMES
) -> Scaler:
    """Fit a scaler in one pass over payments with finite features."""
    moments_by_name = {
        row.feature: row
        for row in compute_feature_moments(payments, feature_names).collect()
    }
    moments = [moments_by_name[name] for name in feature_names]
    if scaling is Scaling.Z_SCORE:
        mean_std_pairs = [
            (row.mean or 0.0, row.population_std or 0.0) for row in moments
        ]
    else:
        mean_std_pairs = [(0.0, row.sample_std or 0.0) for row in moments]
    return Scaler(tuple(feature_names), *zip(*mean_std_pairs))


def apply_scaler(payments: DataFrame, scaler: Scaler) -> DataFrame:
    """Replace the feature columns with their scaled values."""
    return payments.withColumns(scaled_features(scaler))
