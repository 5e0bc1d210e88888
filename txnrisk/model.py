"""Data classes for the fraud classifier: its scaler, coefficients on the scaled features and hyperparameters."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from datetime import datetime
from enum import Enum

from txnrisk.errors import TxnRiskError
from txnrisk.schema import column_of

# The standard trainer's model scores the topic; the balanced trainer's model scores files and is used in the report.
STANDARD = "standard"
BALANCED = "balanced"


class Scaling(Enum):
    """Feature scaling methods. A model must be used with the same method it was fitted with."""

    UNIT_VARIANCE = "divide by the sample deviation, without centring"
    Z_SCORE = "subtract the mean, then divide by the population deviation"


@dataclass(frozen=True)
class Scaler:
    """Standardizes each feature as (value - mean) / std, or 0 when std is 0."""

    feature_names: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]

    def __post_init__(self) -> None:
        for name, mean, std in zip(
            self.feature_names, self.means, self.stds, strict=True
        ):
            if not (math.isfinite(mean) and math.isfinite(std)):
                raise TxnRiskError(
                    f"{name} cannot be scaled: its values are so large that their variance overflows."
                )

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(column_of(name) for name in self.feature_names)


@dataclass(frozen=True)
class Penalty:
    """Regularization parameters for the weights w. The intercept is never regularized.

    With `reg_param` r and `elastic_net` a, the objective is mean log loss + r * (a * sum|w| + (1 - a) * sum(w^2) / 2).
    With `c_value` C, the objective is C * total log loss + sum(w^2) / 2.
    """

    reg_param: float | None = None
    elastic_net: float | None = None
    c_value: float | None = None


@dataclass(frozen=True)
class Model:
    """A logistic regression model and the scaler it was fitted with."""

    scaler: Scaler
    coefficients: tuple[float, ...]
    intercept: float
    penalty: Penalty = Penalty()
    trainer: str | None = None
    model_id: int | None = None
    saved_at: datetime | None = None

    @property
    def feature_names(self) -> tuple[str, ...]:
        return self.scaler.feature_names

    @property
    def slopes(self) -> tuple[float, ...]:
        """The coefficients with respect to the unscaled features."""
        return tuple(
            weight / std if std > 0 else 0.0
            for weight, std in zip(self.coefficients, self.scaler.stds)
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return (feature name, absolute coefficient) pairs, largest first, with ties broken by name."""
        magnitudes = zip(self.feature_names, map(abs, self.coefficients))
        return sorted(magnitudes, key=lambda entry: (-entry[1], entry[0]))

    def without(self, feature_name: str) -> Model:
        """Return a copy of the model with the given feature's coefficient set to zero."""
        terms = zip(self.feature_names, self.coefficients)
        return replace(
            self,
            coefficients=tuple(
                0.0 if name == feature_name else weight for name, weight in terms
            ),
        )
