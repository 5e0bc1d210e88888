"""Score payments with trained classifiers. Batch and streaming jobs share the same functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.errors import TxnRiskError
from txnrisk.functions.columns import all_finite, evaluate_once, literal_array, vector
from txnrisk.functions.scoring import DEFAULT_THRESHOLD, is_flagged, margin, probability
from txnrisk.model import Model
from txnrisk.schema import ID, LABEL

MARGIN = "margin"
MODEL_NO = "model_no"


def with_margin(payments: DataFrame, model: Model) -> DataFrame:
    """Add the model's margin to payments with finite features."""
    return payments.withColumn(MARGIN, margin(model))


def score(
    payments: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add margin, probability and prediction (0.0 or 1.0) columns. All are null if any feature is not finite."""
    log_odds = F.col(MARGIN)
    return payments.withColumn(
        MARGIN, F.when(all_finite(model.scaler.columns), margin(model))
    ).withColumns(
        {
            "probability": probability(log_odds),
            "prediction": is_flagged(log_odds, threshold).cast("double"),
        }
    )


def format_alerts(payments: DataFrame) -> DataFrame:
    """Add a prediction of 1.0 to flagged payments, and a null time or amount column if either is missing."""
    missing = {
        column: F.lit(None).cast("double")
        for column in ("time_s", "amount")
        if column not in payments.columns
    }
    return payments.withColumns({**missing, "prediction": F.lit(1.0)})


def generate_alerts(
    payments: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the flagged payments with their margin and a prediction of 1.0. Features must be finite."""
    return format_alerts(
        with_margin(payments, model).filter(is_flagged(F.col(MARGIN), threshold))
    )


def get_alerts_and_rejects(
    parsed: DataFrame, model: Model, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return the parsed lines or messages that a scoring job stores: those flagged, or rejected with a `reason`."""
    scored = with_margin(parsed, model).drop(
        *set(model.scaler.columns) - {"time_s", "amount"}
    )
    is_rejected_or_flagged = F.col("reason").isNotNull() | is_flagged(
        F.col(MARGIN), threshold
    )
    return format_alerts(scored.filter(is_rejected_or_flagged).drop(MARGIN))


def with_margin_by_model_no(
    payments: DataFrame, models: Sequence[Model], model_no: Column
) -> DataFrame:
    """Score each payment with the model at index `model_no`, adding that index and the margin.

    The weights are looked up in a literal array, so the generated code does not grow with the number of models
    and stays small enough for the JVM to compile.
    """
    columns = models[0].scaler.columns
    if any(model.scaler.columns != columns for model in models):
        raise TxnRiskError(
            "Models can only be applied together if they have the same features."
        )
    weights = [
        {
            "intercept": model.intercept,
            **{f"mean_{index}": mean for index, mean in enumerate(model.scaler.means)},
            **{f"slope_{index}": slope for index, slope in enumerate(model.slopes)},
        }
        for model in models
    ]
    weights_array = literal_array(
        weights,
        "struct<{}>".format(", ".join(f"{name}: double" for name in weights[0])),
    )
    terms = (
        f"weights.slope_{index} * (`{column}` - weights.mean_{index})"
        for index, column in enumerate(columns)
    )
    return (
        payments.withColumn(MODEL_NO, model_no)
        .withColumn("weights", evaluate_once(F.get(weights_array, MODEL_NO)))
        .withColumn(MARGIN, F.expr(" + ".join(["weights.intercept", *terms])))
        .drop("weights")
    )


def with_all_model_margins(payments: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Score payments with every model in a single scan, returning one row per payment and model."""
    return with_margin_by_model_no(
        payments, models, F.explode(F.sequence(F.lit(0), F.lit(len(models) - 1)))
    )


def lookup_by_model(values: Sequence, element_type: str) -> Column:
    """Index into `values` by each row's model number."""
    return F.get(literal_array(values, element_type), MODEL_NO)


def with_margin_as_of(
    payments: DataFrame, models: Sequence[Model], time_column: str
) -> DataFrame:
    """Score each payment with the latest model version saved at or before `time_column`, adding its `model_id`.

    Payments that predate the first version are dropped. This is an as-of join that needs no shuffle.
    """
    versions = sorted(models, key=lambda model: (model.saved_at, model.model_id))
    save_times = literal_array(
        [model.saved_at.isoformat() for model in versions], "timestamp_ntz"
    )
    latest_index = (
        F.size(F.filter(save_times, lambda saved_at: saved_at <= F.col(time_column)))
        - 1
    )
    scored = with_margin_by_model_no(
        payments.filter(F.col(time_column) >= save_times[0]), versions, latest_index
    )
    return scored.withColumn(
        "model_id", lookup_by_model([model.model_id for model in versions], "bigint")
    ).drop(MODEL_NO)


def find_disagreements(payments: DataFrame, first: Model, second: Model) -> DataFrame:
    """Return the payments flagged by exactly one of two models from different trainers, with both margins."""
    margin_columns = [f"{model.trainer}_margin" for model in (first, second)]
    flagged_by_first, flagged_by_second = (
        is_flagged(F.col(name)) for name in margin_columns
    )
    margins = F.struct(
        margin(first).alias(margin_columns[0]), margin(second).alias(margin_columns[1])
    )
    flagged_by = F.when(flagged_by_first, first.trainer).otherwise(second.trainer)
    return (
        payments.select(ID, "amount", LABEL, F.inline(F.array(margins)))
        .filter(flagged_by_first != flagged_by_second)
        .select(ID, flagged_by.alias("flagged_by"), *margin_columns, "amount", LABEL)
    )


def explain_alerts(payments: DataFrame, model: Model, n_reasons: int = 3) -> DataFrame:
    """Return each flagged payment's top features by contribution to the margin, breaking ties by feature order."""
    scaler = model.scaler
    terms = literal_array(
        (
            {
                "place": index,
                "feature": name,
                "mean": mean,
                "std": std,
                "weight": model.coefficients[index],
            }
            for index, (name, mean, std) in enumerate(
                zip(scaler.feature_names, scaler.means, scaler.stds)
            )
        ),
        "struct<place: int, feature: string, mean: double, std: double, weight: double>",
    )

    def build_reason(value: Column, term: Column) -> Column:
        contribution = F.when(
            term["std"] > 0, term["weight"] * (value - term["mean"]) / term["std"]
        ).otherwise(0.0)
        return F.struct(
            contribution.alias("contribution"),
            (-term["place"]).alias("precedence"),
            term["feature"].alias("feature"),
            value.alias("feature_value"),
        )

    reasons = F.slice(
        F.sort_array(
            F.zip_with(vector(scaler.columns), terms, build_reason), asc=False
        ),
        1,
        n_reasons,
    )
    return (
        generate_alerts(payments, model)
        .select(ID, F.posexplode(reasons).alias("place", "reason"))
        .selectExpr(
            ID,
            "place + 1 AS reason_rank",
            "reason.feature",
            "reason.feature_value",
            "reason.contribution",
        )
    )


def build_review_queue(payments: DataFrame, model: Model, top_n: int = 10) -> DataFrame:
    """Return each file's `top_n` flagged payments by expected loss.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most `top_n` rows per file.
    """
    loss_window = Window.partitionBy("file_id").orderBy(F.desc("expected_loss"), ID)
    return (
        generate_alerts(payments, model)
        .withColumn("probability", probability(F.col(MARGIN)))
        .withColumn("expected_loss", F.col("probability") * F.col("amount"))
        .withColumn("queue_rank", F.row_number().over(loss_window))
        .filter(F.col("queue_rank") <= top_n)
        .select("file_id", "queue_rank", ID, "amount", "probability", "expected_loss")
    )
