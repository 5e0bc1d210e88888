"""Train one classifier per distinct set of columns in labelled CSV uploads.

Uploads with the same column names, in any order, form a *dataset*, identified by its minimum upload id. The number of
datasets is unbounded, so their feature names and models are kept in DataFrames. Each row holds a `values` array with
the features sorted by name, followed by the label.
"""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.errors import TxnRiskError
from txnrisk.functions import csv_text
from txnrisk.functions.columns import evaluate_once, is_finite
from txnrisk.model import Penalty, Scaling
from txnrisk.operators.arrays import to_matrix
from txnrisk.operators.blocks import CachedBlocks, SingleBlock, pack_vectors
from txnrisk.operators.curves import compute_auc_by_group
from txnrisk.operators.joins import salted_lookup_join
from txnrisk.operators.logistic import TrainingSet, fit_sets
from txnrisk.operators.scoring import MARGIN
from txnrisk.operators.uploads import filter_data_lines, parse_headers, line_salt
from txnrisk.schema import LABEL, LABEL_NAME, PART
from txnrisk.workspace import materialize, ensure_min_partitions

DATASET = "dataset_id"

# A dataset with at most this many values is fitted in a single task, in parallel with other small datasets.
MAX_VALUES_PER_TASK = 2_000_000
MAX_BROADCAST_VALUES = 4_000_000
SALTS_PER_DATASET = 65_536

_MODELS = f"""{DATASET} bigint, feature_names array<string>, means array<double>, stds array<double>,
    coefficients array<double>, intercept double, n_rows bigint, objective double, failure string"""


def _join_lookup_table(
    rows: DataFrame, lookup: DataFrame, key: str, array_column: str
) -> DataFrame:
    """Join to a materialized lookup table, sized by `array_column`: a broadcast join if small, else a salted join."""
    if (
        lookup.agg(F.sum(F.size(array_column) + 8)).first()[0] or 0
    ) <= MAX_BROADCAST_VALUES:
        return rows.join(F.broadcast(lookup), key)
    return salted_lookup_join(
        rows,
        lookup,
        [key],
        F.pmod(F.hash("upload_id", line_salt()), SALTS_PER_DATASET),
        "inner",
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Return each upload's column `names`, sorted `feature_names` and rejection `reason` (null if valid)."""
    names = F.col("names")
    reason = (
        F.when(names.isNull(), "no_header")
        .when(F.size(F.array_distinct(names)) < F.size(names), "repeated_column")
        .when(~F.array_contains(names, LABEL_NAME), "no_label")
        .when(F.size(names) < 2, "no_feature")
    )
    uploads = (
        lines.select("upload_id")
        .distinct()
        .join(parse_headers(lines), "upload_id", "left")
    )
    features = F.sort_array(F.array_remove(names, LABEL_NAME))
    return uploads.select(
        "upload_id", names, features.alias("feature_names"), reason.alias("reason")
    )


def find_datasets(uploads: DataFrame) -> DataFrame:
    """Group valid uploads into datasets and return each dataset's `feature_names` and id."""
    return uploads.groupBy("feature_names").agg(F.min("upload_id").alias(DATASET))


def parse_dataset_lines(
    lines: DataFrame, uploads: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Parse valid uploads' data lines into a dataset id and `values`. Invalid lines get a `reason` and their text."""
    ordered_names = F.array_append("feature_names", LABEL_NAME)
    indices = F.transform(
        ordered_names, lambda name: F.array_position("names", name).cast("int") - 1
    )
    layouts = materialize(
        uploads.join(datasets, "feature_names").select(
            "upload_id", DATASET, indices.alias("places")
        )
    )
    fields, values = F.col("fields"), F.col("values")
    features = F.slice(values, 1, F.size(values) - 1)
    reason = (
        F.when(F.size(fields) != F.size("places"), "field_count")
        .when(~F.forall(features, is_finite).eqNullSafe(True), "bad_value")
        .when(~F.element_at(values, -1).isin(0.0, 1.0).eqNullSafe(True), "bad_label")
    )
    return (
        _join_lookup_table(
            ensure_min_partitions(filter_data_lines(lines)),
            layouts,
            "upload_id",
            "places",
        )
        .withColumn("fields", evaluate_once(csv_text.field_numbers(F.col("line_text"))))
        .withColumn(
            "values",
            evaluate_once(F.transform("places", lambda index: F.get(fields, index))),
        )
        .withColumn("reason", evaluate_once(reason))
        .withColumn(
            "line_text", F.when(F.col("reason").isNotNull(), F.col("line_text"))
        )
        .select(DATASET, "upload_id", "line_no", values, "reason", "line_text")
    )


def _fit_model_row(
    dataset_id: int, blocks: CachedBlocks | SingleBlock, penalty: Penalty
) -> dict:
    try:
        (fits,) = fit_sets(blocks, [TrainingSet()], [penalty], Scaling.UNIT_VARIANCE)
    except TxnRiskError as error:
        return {
            DATASET: dataset_id,
            "feature_names": blocks.feature_names,
            "failure": str(error),
        }
    fit = fits[penalty]
    weights = {"coefficients": fit.model.coefficients, "intercept": fit.model.intercept}
    metrics = {"n_rows": fit.n_rows, "objective": fit.objective}
    return {DATASET: dataset_id, **asdict(fit.model.scaler), **weights, **metrics}


def _fit_in_task(
    penalty: Penalty, schema: pa.Schema, dataset: pa.Table, rows: pa.Table
) -> pa.Table:
    (metadata,) = dataset.to_pylist()
    block = SingleBlock(
        to_matrix(rows["values"], len(metadata["feature_names"]) + 1),
        tuple(metadata["feature_names"]),
    )
    return pa.Table.from_pylist(
        [_fit_model_row(metadata[DATASET], block, penalty)], schema
    )


def fit_datasets(rows: DataFrame, datasets: DataFrame, penalty: Penalty) -> DataFrame:
    """Fit each dataset and return a row with its scaler, weights, `n_rows` and `objective`, or a `failure` message.

    Small datasets are fitted in one task each and large ones in distributed passes. Both use the same solver.
    """
    spark = rows.sparkSession
    schema = to_arrow_schema(StructType.fromDDL(_MODELS))
    dataset_sizes = datasets.join(rows.groupBy(DATASET).count(), DATASET, "left")
    is_large = F.zeroifnull("count") * F.size("feature_names") > MAX_VALUES_PER_TASK
    dataset_sizes = materialize(
        dataset_sizes.select(DATASET, "feature_names", is_large.alias("is_large"))
    )
    model_rows = []
    for dataset_id, feature_names, _ in dataset_sizes.where(
        "is_large"
    ).toLocalIterator():
        dataset_rows = rows.where(F.col(DATASET) == dataset_id).select(
            F.lit(0).alias(PART), "values"
        )
        with CachedBlocks(
            pack_vectors(ensure_min_partitions(dataset_rows)), tuple(feature_names)
        ) as blocks:
            model_rows.append(_fit_model_row(dataset_id, blocks, penalty))
    large_models = spark.createDataFrame(pa.Table.from_pylist(model_rows, schema))
    remaining_rows = rows.where(
        ~F.col(DATASET).isin([row[DATASET] for row in model_rows])
    ).select(DATASET, "values")
    fit_group = partial(_fit_in_task, penalty, schema)
    groups = (
        dataset_sizes.where("NOT is_large")
        .groupBy(DATASET)
        .cogroup(remaining_rows.groupBy(DATASET))
    )
    return groups.applyInArrow(
        lambda dataset, group: fit_group(dataset, group), _MODELS
    ).unionByName(large_models)


def compute_dataset_aucs(
    rows: DataFrame, datasets: DataFrame, models: DataFrame
) -> DataFrame:
    """Compute each model's exact `auc` on its dataset, matching dataset columns to model features by name."""
    slopes = F.zip_with(
        "coefficients",
        "stds",
        lambda weight, std: F.when(std > 0, weight / std).otherwise(0.0),
    )
    slope_maps = models.select(
        DATASET,
        "intercept",
        F.map_from_arrays("feature_names", slopes).alias("slope_of"),
    )
    aligned = F.transform("feature_names", lambda name: F.col("slope_of")[name])
    weights = materialize(
        slope_maps.join(datasets, DATASET).select(
            DATASET, "intercept", aligned.alias("slopes")
        )
    )
    terms = F.transform("slopes", lambda slope, index: slope * F.get("values", index))
    scored = _join_lookup_table(rows, weights, DATASET, "slopes").select(
        DATASET,
        F.element_at("values", -1).cast("int").alias(LABEL),
        F.aggregate(terms, F.col("intercept"), lambda acc, term: acc + term).alias(
            MARGIN
        ),
    )
    return compute_auc_by_group(scored, [DATASET]).select(DATASET, "auc")
