import numpy as np
import pytest

from tests import by_hand
from txnrisk.model import Penalty
from txnrisk.operators.scaling import apply_scaler, fit_scaler
from txnrisk.queries import training

RIDGE = Penalty(0.01, 0.0)


def assert_optimality_conditions(
    coefficients, scaled_features, labels, l1, l2, objective
):
    """Check the optimality conditions, which prove a convex objective is minimised without refitting."""
    *weights, intercept = coefficients
    weights = np.array(weights)
    margins = scaled_features @ weights + intercept
    residuals = by_hand.sigmoid(margins) - labels
    gradient = scaled_features.T @ residuals / len(labels) + l2 * weights
    assert abs(residuals.mean()) < 1e-8
    assert (
        np.where(
            weights == 0,
            np.abs(gradient) - l1,
            np.abs(gradient + l1 * np.sign(weights)),
        ).max()
        < 1e-8
    )
    expected = (
        by_hand.mean_log_loss(margins, labels)
        + l1 * np.abs(weights).sum()
        + l2 * weights @ weights / 2
    )
    assert objective == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("data", ["tiny_data", "awkward_data"])
def test_fit_minimises_objective_for_each_c_value(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, features, labels = by_hand.load_valid_history(data_dir)
    fits = training.fit_logistic_c(spark, data_dir).toPandas().groupby("c_value")
    assert len(fits) == 3
    for c_value, fit in fits:
        loss_scale = c_value * len(labels)
        scaled = (features - features.mean(axis=0)) / features.std(axis=0)
        assert_optimality_conditions(
            fit.coefficient,
            scaled,
            labels,
            0,
            1 / loss_scale,
            fit.objective.iloc[0] / loss_scale,
        )
