"""Extract and validate payment columns from a parsed line or message.

Both parsers produce an array of doubles containing the features in model order, followed by the label.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from txnrisk.functions.columns import literal_array
from txnrisk.schema import LABEL, column_of


def payment_columns(array_col: str, feature_names: Sequence[str]) -> list[Column]:
    """Return one column per feature, plus the label column, which is null unless its value is 0 or 1."""
    features = [
        F.expr(f"get({array_col}, {i}) AS `{column_of(name)}`")
        for i, name in enumerate(feature_names)
    ]
    label = F.get(array_col, len(feature_names))
    return [*features, F.when(label == 0, 0).when(label == 1, 1).alias(LABEL)]


def all_features_finite(array_col: str, feature_names: Sequence[str]) -> Column:
    """Check that all features are finite, so valid rows skip per-feature checks. A null makes `array_contains` null."""
    features = F.slice(array_col, 1, len(feature_names))
    return (
        (F.array_max(features) < math.inf) & ~F.array_contains(features, -math.inf)
    ).eqNullSafe(True)


def first_invalid_feature(
    values: Column, feature_names: Sequence[str], is_invalid: Callable[[Column], Column]
) -> Column:
    """Return the name of the first feature matching `is_invalid`, or null if none does. The label is not checked."""
    index = F.array_position(F.transform(values, is_invalid), True).cast("int") - 1
    return F.get(literal_array(feature_names, "string"), index)
