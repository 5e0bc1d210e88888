"""Test hyperparameter searches and experiments against reference models fitted individually in NumPy."""

import numpy as np
import pytest

from tests import by_hand, samples
from txnrisk.model import BALANCED
from txnrisk.operators import experiments
from txnrisk.queries import training
from txnrisk.queries.inputs import load_active_model
from txnrisk.schema import FEATURE_NAMES


def test_cross_validation_accuracy_is_close_to_oversampled_reference(spark, small_data):
    _, features, labels = by_hand.load_valid_history(small_data)
    folds = np.empty(len(labels), int)
    for label in (0, 1):
        for fold, indices in enumerate(
            np.array_split(np.flatnonzero(labels == label), 5)
        ):
            folds[indices] = fold
    trials = training.cv_stratified(spark, small_data).toPandas()

    assert len(trials) == 15
    for trial in trials.itertuples():
        val_mask = folds == trial.fold
        assert (trial.fold_rows, trial.fold_frauds) == (
            val_mask.sum(),
            labels[val_mask].sum(),
        )
        model = by_hand.fit_oversampled(
            features[~val_mask], labels[~val_mask], trial.c_value
        )
        assert trial.accuracy == pytest.approx(
            np.mean((model(features[val_mask]) > 0) == labels[val_mask]), abs=0.01
        )
    top_trials = trials[trials.mean_accuracy == trials.mean_accuracy.max()]
    assert set(trials[trials.best].c_value) == {top_trials.c_value.min()}


def test_balancing_comparison_holds_out_latest_20_percent(spark, small_data):
    ids, features, labels = by_hand.load_valid_history(small_data)
    train_indices, test_indices = np.split(
        np.lexsort((ids, features[:, 0])), [len(ids) * 4 // 5]
    )
    results = {
        row.method: row
        for row in training.balancing_comparison(spark, small_data).collect()
    }

    baseline = by_hand.fit_ridge(
        features[train_indices], labels[train_indices], 1 / len(train_indices), ddof=0
    )
    balanced = by_hand.fit_oversampled(
        features[train_indices], labels[train_indices], 1.0
    )
    assert results["none"].fit_rows == len(train_indices)
    assert results["oversampled"].fit_rows == 2 * (labels[train_indices] == 0).sum()
    for row, model, tolerance in (
        (results["none"], baseline, 1e-9),
        (results["oversampled"], balanced, 0.1),
    ):
        margins = model(features[test_indices])
        test_labels = labels[test_indices]
        assert (row.test_rows, row.test_frauds) == (len(test_labels), test_labels.sum())
        assert row.true_positives == pytest.approx(
            (margins[test_labels == 1] > 0).sum(), rel=tolerance
        )
        assert row.false_positives == pytest.approx(
            (margins[test_labels == 0] > 0).sum(), rel=tolerance
        )
        assert row.auc == pytest.approx(
            by_hand.auc(margins, test_labels), abs=tolerance / 10
        )


def test_backtest_trains_on_all_prior_days_across_batches(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(experiments, "DAYS_AT_ONCE", 3)
    _, features, labels = by_hand.load_valid_history(small_data)
    days = features[:, 0] // 86_400
    results = training.walk_forward_backtest(spark, small_data).collect()

    assert {row.day_no for row in results} == {
        day for day in set(days) if len(set(labels[days < day])) == 2
    }
    for row in results:
        train_mask = days < row.day_no
        test_mask = days == row.day_no
        margins = by_hand.fit_ridge(
            features[train_mask], labels[train_mask], 0.01, ddof=1
        )(features[test_mask])
        assert (row.train_rows, row.test_rows, row.test_frauds) == (
            train_mask.sum(),
            test_mask.sum(),
            labels[test_mask].sum(),
        )
        assert row.log_loss == pytest.approx(
            by_hand.mean_log_loss(margins, labels[test_mask]), rel=1e-7
        )
        assert row.auc == pytest.approx(
            by_hand.auc(margins, labels[test_mask]), abs=1e-9
        )


def test_backtest_starts_once_both_classes_have_been_seen(spark):
    features, _ = samples.random_payments(8)
    features[:, 0] = np.repeat([-1.0, 10.0, 3 * 86_400, 1e15], 2)
    payments_df = samples.make_history(spark, features, [0, 0, 0, 1, 0, 0, 1, 0])
    results = sorted(experiments.backtest_daily(payments_df).collect())
    assert [(row.day_no, row.train_rows, row.auc is None) for row in results] == [
        (3, 4, True),
        (11574074074, 6, False),
    ]
    assert experiments.backtest_daily(payments_df.where("txn_id < 5")).collect() == []


def test_refits_use_only_top_ranked_features(spark, small_data):
    _, features, labels = by_hand.load_valid_history(small_data)
    ranked_names = [
        name for name, _ in load_active_model(spark, small_data, BALANCED).importances()
    ]
    top_10_result, full_result = sorted(
        training.refit_top_features(spark, small_data).collect()
    )

    assert (top_10_result.features, full_result.features) == (
        ranked_names[:10],
        ranked_names,
    )
    assert top_10_result.objective > full_result.objective
    for row in (top_10_result, full_result):
        selected_features = features[
            :, [FEATURE_NAMES.index(name) for name in row.features]
        ]
        margins = by_hand.fit_ridge(selected_features, labels, 0.01, ddof=1)(
            selected_features
        )
        assert (row.n_rows, row.auc) == (
            len(labels),
            pytest.approx(by_hand.auc(margins, labels), abs=1e-9),
        )
