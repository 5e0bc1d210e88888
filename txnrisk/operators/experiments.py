"""Experiments that compare training strategies. Input payments must have passed `filter_usable`."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.columns import literal_array
from txnrisk.functions.scoring import log_loss
from txnrisk.model import Model, Penalty, Scaling
from txnrisk.operators.comparison import evaluate_models
from txnrisk.operators.curves import compute_auc_by_group
from txnrisk.operators.logistic import Fit, TrainingSet, fit_sets, training_blocks
from txnrisk.operators.oversampling import synthetic_blocks
from txnrisk.operators.scoring import (
    MARGIN,
    MODEL_NO,
    lookup_by_model,
    with_margin_by_model_no,
)
from txnrisk.operators.splits import held_out_rows, split_latest, training_rows
from txnrisk.schema import DEFAULT_SEED, LABEL, PART
from txnrisk.workspace import materialize, small_table

SECONDS_PER_DAY = 86_400
# Backtest batch size. Days in a batch share their passes over the data; batches run sequentially.
DAYS_AT_ONCE = 366
# Default penalties when no hyperparameter search is run, one per scaling method.
DEFAULT_RIDGE = Penalty(reg_param=0.01, elastic_net=0.0)
DEFAULT_C = Penalty(c_value=1.0)

_BACKTEST = "day_no bigint, train_rows bigint, test_rows bigint, test_frauds bigint, log_loss double, auc double"


def compare_balancing(
    payments: DataFrame, penalty: Penalty = DEFAULT_C, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Train with and without oversampling on the earlier payments, and evaluate both models on the latest 20%."""
    split, _ = split_latest(payments)
    train = training_rows(split).withColumn(PART, F.lit(0))
    synthetic, (balanced_parts,) = synthetic_blocks(train, [{0}], seed=seed)
    with training_blocks(train, synthetic) as blocks:
        fits_by_set = fit_sets(
            blocks,
            [TrainingSet({0}), TrainingSet(balanced_parts)],
            [penalty],
            Scaling.Z_SCORE,
        )
    fits = [by_penalty[penalty] for by_penalty in fits_by_set]
    return evaluate_models(held_out_rows(split), [fit.model for fit in fits]).select(
        lookup_by_model(["none", "oversampled"], "string").alias("method"),
        lookup_by_model([fit.n_rows for fit in fits], "bigint").alias("fit_rows"),
        (F.col("n_frauds") + F.col("n_legitimate")).alias("test_rows"),
        F.col("n_frauds").alias("test_frauds"),
        "true_positives",
        "false_positives",
        "auc",
    )


def _evaluate_days(daily_payments: DataFrame, fits: dict[int, Fit]) -> DataFrame:
    """Compute test metrics for consecutive days, scoring each day with the model fitted for it."""
    model_no = (
        F.array_position(literal_array(fits, "bigint"), F.col(PART)).cast("int") - 1
    )
    test_payments = daily_payments.filter(F.col(PART).between(min(fits), max(fits)))
    with_margins = with_margin_by_model_no(
        test_payments, [fit.model for fit in fits.values()], model_no
    )
    scored = materialize(with_margins.select(MODEL_NO, LABEL, MARGIN))
    losses = scored.groupBy(MODEL_NO).agg(
        F.avg(log_loss(F.col(MARGIN), F.col(LABEL))).alias("log_loss")
    )
    return (
        compute_auc_by_group(scored, [MODEL_NO])
        .join(losses, MODEL_NO)
        .select(
            lookup_by_model(list(fits), "bigint").alias("day_no"),
            lookup_by_model([fit.n_rows for fit in fits.values()], "bigint").alias(
                "train_rows"
            ),
            (F.col("n_frauds") + F.col("n_legitimate")).alias("test_rows"),
            F.col("n_frauds").alias("test_frauds"),
            "log_loss",
            "auc",
        )
    )


def backtest_daily(payments: DataFrame, penalty: Penalty = DEFAULT_RIDGE) -> DataFrame:
    """Evaluate each day with a model fitted on all earlier days. Skip days whose training data lacks either class."""
    daily_payments = payments.withColumn(
        PART, F.floor(F.col("time_s") / SECONDS_PER_DAY)
    )
    all_days = (
        row[PART]
        for row in daily_payments.select(PART)
        .distinct()
        .orderBy(PART)
        .toLocalIterator()
    )
    results = [small_table(payments.sparkSession, [], _BACKTEST)]
    with training_blocks(daily_payments) as blocks:
        while days := list(islice(all_days, DAYS_AT_ONCE)):
            training_sets = [
                TrainingSet(range(-(2**63), day), optional=True) for day in days
            ]
            fits_by_set = fit_sets(
                blocks, training_sets, [penalty], Scaling.UNIT_VARIANCE
            )
            if fits := {
                day: by_penalty[penalty]
                for day, by_penalty in zip(days, fits_by_set)
                if by_penalty
            }:
                results.append(_evaluate_days(daily_payments, fits))
    return reduce(DataFrame.union, results)


def compare_feature_sets(
    payments: DataFrame,
    ranking_model: Model,
    sizes: Sequence[int] = (10, 30),
    penalty: Penalty = DEFAULT_RIDGE,
) -> DataFrame:
    """Refit on a model's top-k features for each k in `sizes`, and return each fit's objective and training AUC."""
    ranked_features = [name for name, _ in ranking_model.importances()]
    feature_sets = [ranked_features[:size] for size in sizes]
    training_sets = [TrainingSet(feature_names=names) for names in feature_sets]
    with training_blocks(payments) as blocks:
        fits_by_set = fit_sets(blocks, training_sets, [penalty], Scaling.UNIT_VARIANCE)
    fits = [by_penalty[penalty] for by_penalty in fits_by_set]
    return evaluate_models(payments, [fit.model for fit in fits]).select(
        lookup_by_model(sizes, "int").alias("n_features"),
        lookup_by_model(feature_sets, "array<string>").alias("features"),
        lookup_by_model([fit.n_rows for fit in fits], "bigint").alias("n_rows"),
        lookup_by_model([fit.objective for fit in fits], "double").alias("objective"),
        "auc",
    )
