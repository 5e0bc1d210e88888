"""Validation filters and class balance statistics for the payment history."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import all_finite, is_finite, literal_array, vector
from txnrisk.schema import LABEL, UNPARSED_LINE, feature_columns


def filter_scorable(payments: DataFrame) -> DataFrame:
    """Return the payments whose features are all finite."""
    return payments.filter(all_finite(feature_columns(payments.columns)))


def filter_usable(payments: DataFrame) -> DataFrame:
    """Return the payments valid for training and evaluation: finite features and a label of 0 or 1."""
    return filter_scorable(payments).filter(F.col(LABEL).isin(0, 1))


def filter_unusable(payments: DataFrame) -> DataFrame:
    """Return the payments that `filter_usable` rejects, with the first matching `reason` and all `bad_columns`."""
    features = feature_columns(payments.columns)
    values = vector(features)
    is_unparsed = (
        F.col(UNPARSED_LINE).isNotNull()
        if UNPARSED_LINE in payments.columns
        else F.lit(False)
    )
    has_label = F.col(LABEL).isin(0, 1).eqNullSafe(True)
    checks = F.array_append(
        F.transform(values, lambda value: is_finite(value).eqNullSafe(True)), has_label
    )
    bad_columns = F.zip_with(
        checks,
        literal_array([*features, LABEL], "string"),
        lambda ok, name: F.when(~ok, name),
    )
    reason = (
        F.when(is_unparsed, "field_count")
        .when(F.exists(values, F.isnull), "null_feature")
        .when(~F.forall(values, is_finite), "not_finite")
        .otherwise("bad_label")
    )
    rejected = payments.filter(~(all_finite(features) & has_label).eqNullSafe(True))
    return rejected.withColumns(
        {"reason": reason, "bad_columns": F.array_compact(bad_columns)}
    )


@dataclass(frozen=True)
class ClassSizes:
    """Number of usable payments in each class."""

    legitimate: int
    frauds: int

    @property
    def total(self) -> int:
        return self.legitimate + self.frauds

    @property
    def minority_label(self) -> int:
        """The label of the minority class; fraud on a tie."""
        return int(self.frauds <= self.legitimate)

    @property
    def minority(self) -> int:
        return min(self.legitimate, self.frauds)

    @property
    def deficit(self) -> int:
        """The number of additional minority rows needed to balance the classes."""
        return abs(self.legitimate - self.frauds)


def _count_classes(payments: DataFrame) -> DataFrame:
    label = F.col(LABEL)
    return payments.agg(
        F.count_if(label == 0).alias("legitimate"),
        F.count_if(label == 1).alias("frauds"),
    )


def get_class_sizes(payments: DataFrame) -> ClassSizes:
    """Count the legitimate and fraudulent payments."""
    return ClassSizes(*_count_classes(payments).first())


def compute_class_balance(payments: DataFrame) -> DataFrame:
    """Return each non-empty class's row count, share, and the synthetic rows needed to match the majority class."""
    legitimate = F.col("legitimate")
    frauds = F.col("frauds")
    n_rows = F.col("n_rows")
    return (
        _count_classes(payments)
        .select("*", F.posexplode(F.array(legitimate, frauds)).alias(LABEL, "n_rows"))
        .filter(n_rows > 0)
        .select(
            LABEL,
            n_rows,
            (n_rows / (legitimate + frauds)).alias("share"),
            (F.greatest(legitimate, frauds) - n_rows).alias("synthetic_needed"),
        )
    )
