"""Model training on labelled CSV files with arbitrary schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.model import Penalty
from txnrisk.operators import datasets
from txnrisk.operators.datasets import DATASET
from txnrisk.operators.experiments import DEFAULT_RIDGE
from txnrisk.operators.importance import rank_features
from txnrisk.plans.ingest import REJECTED_LINES
from txnrisk.sources.csv_files import read_upload_lines
from txnrisk.sources.outputs import OutputFolder
from txnrisk.workspace import materialize, releasing_tables, run_concurrently

DATASET_MODELS = "dataset_models"


@releasing_tables()
def train_datasets(
    spark: SparkSession,
    uploads_path: str,
    models_path: str,
    report_folder: str,
    penalty: Penalty = DEFAULT_RIDGE,
) -> DataFrame:
    """Fit, save and evaluate a classifier for each set of columns; return one row per dataset and feature.

    The models overwrite the `DATASET_MODELS` table. The report contains the returned rows, each model's feature
    importances, and the rejected files, lines and datasets with their rejection reasons.
    """
    lines = read_upload_lines(spark, uploads_path)
    report = OutputFolder(report_folder)
    is_usable = F.col("reason").isNull()
    uploads = materialize(datasets.validate_headers(lines))
    dataset_schemas = materialize(datasets.find_datasets(uploads.filter(is_usable)))
    parsed_lines = materialize(
        datasets.parse_dataset_lines(lines, uploads.filter(is_usable), dataset_schemas)
    )
    valid_rows = parsed_lines.filter(is_usable)
    fit_results = materialize(
        datasets.fit_datasets(valid_rows, dataset_schemas, penalty)
    ).withColumnRenamed("failure", "reason")
    models = OutputFolder(models_path).write_table(
        DATASET_MODELS, fit_results.filter(is_usable).drop("reason")
    )

    def write_terms() -> DataFrame:
        terms = F.inline(F.arrays_zip("feature_names", "stds", "coefficients")).alias(
            "feature", "std", "coefficient"
        )
        models_with_auc = models.join(
            datasets.compute_dataset_aucs(valid_rows, dataset_schemas, models), DATASET
        )
        return report.write_table(
            "terms",
            models_with_auc.select(
                DATASET, terms, "n_rows", "intercept", "objective", "auc"
            ),
        )

    result, *_ = run_concurrently(
        spark,
        write_terms,
        lambda: report.write_table(
            "dataset_importance", rank_features(models, DATASET)
        ),
        lambda: report.write_table(
            "unused_uploads", uploads.filter(~is_usable).drop("feature_names")
        ),
        lambda: report.write_table(
            REJECTED_LINES, parsed_lines.filter(~is_usable).drop("values")
        ),
        lambda: report.write_table(
            "unused_datasets",
            fit_results.filter(~is_usable)[DATASET, "feature_names", "reason"],
        ),
    )
    return result
