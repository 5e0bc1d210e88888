"""Simple, unoptimised NumPy reference implementations of the library's Spark computations."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq

from txnrisk.model import Model
from txnrisk.schema import FEATURES, ID, LABEL
from txnrisk.sources.tables import table_path


def load_valid_history(data_dir: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids, features and labels of valid historical transactions, sorted by id."""
    txns = pq.read_table(table_path(data_dir, "card_txns")).to_pandas().sort_values(ID)
    txns = txns[
        np.isfinite(txns[list(FEATURES)]).all(axis=1) & txns[LABEL].isin([0, 1])
    ]
    return (
        txns[ID].to_numpy(),
        txns[list(FEATURES)].to_numpy(),
        txns[LABEL].to_numpy(int),
    )


def margins(model: Model, features: np.ndarray) -> np.ndarray:
    terms = zip(features.T, model.scaler.means, model.scaler.stds, model.coefficients)
    return model.intercept + sum(
        weight * (values - mean) / std for values, mean, std, weight in terms if std > 0
    )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def mean_log_loss(log_odds: np.ndarray, labels: np.ndarray) -> float:
    return np.mean(np.logaddexp(0, log_odds) - labels * log_odds)


def auc(scores: np.ndarray, labels: np.ndarray) -> float:
    """Compute ROC AUC by comparing every fraudulent transaction with every legitimate one."""
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def fit_ridge(features: np.ndarray, labels: np.ndarray, reg_param: float, ddof: int):
    """Minimise mean log loss + reg_param * sum(w^2) / 2 with damped Newton steps and return the margin function."""

    def design_matrix(rows: np.ndarray) -> np.ndarray:
        return np.c_[
            (rows - features.mean(axis=0)) / features.std(axis=0, ddof=ddof),
            np.ones(len(rows)),
        ]

    scaled, weights, l2 = (
        design_matrix(features),
        np.zeros(features.shape[1] + 1),
        [reg_param] * features.shape[1] + [0],
    )
    for _ in range(80):
        probs = sigmoid(scaled @ weights)
        gradient = scaled.T @ (probs - labels) / len(labels) + l2 * weights
        hessian = scaled.T * (probs * (1 - probs)) @ scaled / len(labels) + np.diag(l2)
        weights -= 0.3 * np.linalg.solve(hessian, gradient)
    return lambda rows: design_matrix(rows) @ weights


def nearest_neighbours(points: np.ndarray, k: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's k nearest neighbour indices and distances by brute force, breaking ties by lowest index."""
    distances = np.sqrt(sum((column[:, None] - column) ** 2 for column in points.T))
    np.fill_diagonal(distances, np.inf)
    nearest = np.argsort(distances, axis=1, kind="stable")[:, : min(k, len(points) - 1)]
    return nearest, np.take_along_axis(distances, nearest, axis=1)


def fit_oversampled(features: np.ndarray, labels: np.ndarray, c_value: float):
    """Fit on SMOTE-oversampled data and return the margin function. Random draws are independent of the library's."""
    rng = np.random.default_rng(0)
    frauds = features[labels == 1]
    n_synthetic = len(labels) - 2 * len(frauds)
    base_idx = rng.integers(len(frauds), size=n_synthetic)
    neighbour_idx = nearest_neighbours(frauds)[0][
        base_idx, rng.integers(5, size=n_synthetic)
    ]
    synthetic = frauds[base_idx] + rng.random((n_synthetic, 1)) * (
        frauds[neighbour_idx] - frauds[base_idx]
    )
    return fit_ridge(
        np.r_[features, synthetic],
        np.r_[labels, np.ones(n_synthetic)],
        1 / c_value / (len(labels) + n_synthetic),
        0,
    )
