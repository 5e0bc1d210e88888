"""Model scoring as column expressions, which compile to a single generated loop with no shuffle or UDF."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import sql_double
from txnrisk.model import Model, Scaler

DEFAULT_THRESHOLD = 0.5

# Format of the ROC-AUC line in the report.
AUC_TEXT_FORMAT = "ROC-AUC Score: %.4f"


def scaled_features(scaler: Scaler) -> dict[str, Column]:
    """Return the scaled expression for each feature, keyed by column name."""
    return {
        column: F.expr(
            f"(`{column}` - {sql_double(mean)}) / {sql_double(std)}"
            if std > 0
            else "0D"
        )
        for column, mean, std in zip(scaler.columns, scaler.means, scaler.stds)
    }


def margin(model: Model) -> Column:
    """Return the log odds of fraud. Only valid when all features are finite, as Spark treats NaN as greater than 0."""
    terms = [
        (
            f"{sql_double(slope)} * (`{column}` - {sql_double(mean)})"
            if mean
            else f"{sql_double(slope)} * `{column}`"
        )
        for column, mean, slope in zip(
            model.scaler.columns, model.scaler.means, model.slopes
        )
        if slope
    ]
    return F.expr(" + ".join([sql_double(model.intercept), *terms]))


def probability(log_odds: Column) -> Column:
    """Convert log odds to a fraud probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def is_flagged(log_odds: Column, threshold: float = DEFAULT_THRESHOLD) -> Column:
    """Return whether the fraud probability is strictly above the threshold."""
    if not 0 < threshold < 1:
        raise ValueError(
            f"The alert threshold must lie between 0 and 1, not at {threshold}."
        )
    return log_odds > math.log(threshold / (1 - threshold))


def log_loss(log_odds: Column, label: Column) -> Column:
    """Compute the negative log-likelihood of the true class, avoiding overflow at large margins."""
    return (
        F.greatest(log_odds, F.lit(0.0))
        - label * log_odds
        + F.log1p(F.exp(-F.abs(log_odds)))
    )


def auc_text(auc: Column) -> Column:
    """Format the AUC for the report, or return null if it is null."""
    return F.when(auc.isNotNull(), F.format_string(AUC_TEXT_FORMAT, auc))
